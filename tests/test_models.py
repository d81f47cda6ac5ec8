"""Fitted models: a noiseless weekly pattern with a trend is forecast
exactly, lasting shifts alone split a series, and a planted spike scores highest."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import models
from pulsegrid.operators.level_shifts import level_shift_segments
from tests.fixtures import OBS_DDL, long_series


def _weekly(spark, days=21, spike_at=None):
    rows = []
    t0 = dt.datetime(2026, 2, 2)
    for i in range(days * 144):
        t = t0 + dt.timedelta(minutes=10 * i)
        v = 1000 + 10 * (i // 144) + (t.hour * 7 + t.weekday() * 3)
        if spike_at is not None and i == spike_at:
            v += 5000
        rows.append(("m", t, v))
    return spark.createDataFrame(rows, OBS_DDL)


def test_forecast_reproduces_pattern_and_trend(spark):
    obs = _weekly(spark)
    f = models.forecast_hour_of_week(obs, horizon_days=7).orderBy("ts").toPandas()
    assert len(f) == 7 * 144
    t0 = dt.datetime(2026, 2, 2)
    for r in f.itertuples():
        t = r.ts.to_pydatetime()
        day = (t - t0).days
        want = 1000 + 10 * day + (t.hour * 7 + t.weekday() * 3)
        assert abs(r.forecast - want) < 1e-6


def _hours(spark, level, days=84, skip=()):
    """Hourly counts with a strong daily and weekly rhythm around ``level(day)``, outages and spikes on top."""
    rows = []
    for day in range(days):
        for hour in range(24):
            t = dt.datetime(2025, 9, 1) + dt.timedelta(days=day, hours=hour)
            rhythm = (0.05 if hour < 6 else 1 + 0.5 * math.sin(hour / 4)) * (1.4 if t.weekday() > 4 else 1)
            odd = 0 if (day * 24 + hour) % 97 == 0 else 8 if (day * 24 + hour) % 211 == 0 else 1
            if day not in skip:
                rows.append(("m", t, round(level(day) * rhythm * odd * (1 + 0.01 * ((day * 7919) % 5 - 2)))))
    return spark.createDataFrame([*rows, ("m", dt.datetime(2026, 9, 1), None)], "metric STRING, hour_start TIMESTAMP_NTZ, store_count BIGINT")


@pytest.mark.parametrize(("level", "starts"), [
    (lambda day: 1000, [0]),
    (lambda day: 1000 if day < 40 else 1300, [0, 40]),
    (lambda day: 1000 if day < 20 else 400 if day < 60 else 700, [0, 20, 60]),
    (lambda day: 0 if day in (30, 31) else 1000, [0]),
    (lambda day: 0, [0]),
])
def test_lasting_shifts_split_a_series_and_rhythms_do_not(spark, level, starts):
    hours = _hours(spark, level, skip=(7, 50))
    found = level_shift_segments(hours).orderBy("segment").collect()
    assert [(r.start_ts - dt.datetime(2025, 9, 1)).days for r in found] == starts
    assert sum(r.hours for r in found) == hours.where("store_count is not null").count()
    assert found[-1].end_ts == dt.datetime(2025, 9, 1) + dt.timedelta(days=84)


def test_held_out_days_leave_the_forecast_unchanged(spark):
    obs, last_week = _weekly(spark), F.col("timestamp") >= F.lit("2026-02-16").cast("timestamp_ntz")
    r = models.forecast_backtest(obs).first()
    assert r.marks == 7 * 144 and r.no_forecast == 0 and r.mae < 1e-6
    higher = obs.withColumn("store_count", F.col("store_count") + F.when(last_week, 100).otherwise(0))
    r = models.forecast_backtest(higher).first()
    assert abs(r.mae - 100) < 1e-6 and abs(r.bias + 100) < 1e-6 and 5 < r.wape_pct < 10
    new = obs.where(last_week).withColumn("metric", F.lit("new"))
    r = {r.metric: r for r in models.forecast_backtest(obs.union(new)).collect()}["new"]
    assert (r.marks, r.no_forecast, r.mae, r.bias, r.wape_pct) == (0, 7 * 144, None, None, None)


def test_model_score_finds_spike(spark):
    obs = _weekly(spark, days=14, spike_at=1000)
    scored = models.anomaly_model_scoring(obs)
    assert scored.count() == obs.count()
    top = scored.orderBy(F.abs("score").desc()).first()
    assert top.store_count > 5000 and top.is_anomaly


def test_anomaly_model_shares_the_shuffles_of_its_rows(spark):
    obs = long_series(spark, n=400)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        scored = models.anomaly_model_scoring(obs)
        rows = {r.timestamp: r for r in scored.where("metric = 'a'").collect()}
        scored.collect()
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final = plan[: plan.index("== Initial Plan ==")]
    # The fit and the scores read the same rows, dealt out by block once.
    assert sum("hashpartitioning(metric" in x and "_blk" in x and "Reused" not in x for x in final.splitlines()) == 1
    residuals = [r.residual for r in rows.values()]
    mean = sum(residuals) / len(residuals)
    sigma = (sum((x - mean) ** 2 for x in residuals) / (len(residuals) - 1)) ** 0.5
    assert all(abs(r.score - r.residual / sigma) < 1e-6 for r in rows.values())
