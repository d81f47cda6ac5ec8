"""Golden cases for the enriched table and the reports built on it."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.periods import Period
from pulsegrid.operators import investigate as inv
from pulsegrid.operators import series_reports as rep
from pulsegrid.operators.enrich import enrich
from tests.fixtures import golden_series

INF = math.inf


@pytest.fixture(scope="module")
def e(spark):
    return enrich(golden_series(spark), block_rows=200).cache()


def test_enriched_columns(e):
    rows = e.orderBy("timestamp").collect()
    assert [r.pct_change for r in rows] == [None, 0.0, 0.0, 0.0, 0.0, 300.0, -100.0, None, INF, -70.0]
    assert [r.rolling_avg_30m for r in rows] == [96] * 10
    assert [r.daily_pct for r in rows] == [25.0] * 5 + [100.0, 0.0, 0.0, 100.0, 30.0]
    assert [r.z_score for r in rows] == [-0.408] * 5 + [2.041, -0.577, -0.577, 1.155, None]
    assert [r.is_anomaly for r in rows] == [False] * 5 + [True] + [False] * 4
    assert rows[0].day_of_week == "Sunday" and rows[0].day_num == 6
    assert rows[6].day_of_week == "Monday" and rows[6].day_num == 0


def test_downsample_every_third_row(e):
    got = [r.store_count for r in rep.downsample_timeline(e, resolution=30).orderBy("timestamp").collect()]
    assert got == [100, 400, 50]


def test_kpi_and_uptime(e):
    k = rep.kpi_summary(e).collect()[0]
    assert (k.peak, k.avg, k.min, k.anomaly_count, k.total_points, k.total_days) == (400, 97.0, 0, 1, 10, 2)
    assert k.uptime_pct == 22.2


def test_weekly_heatmap(e):
    got = [tuple(r)[1:] for r in rep.weekly_heatmap(e).collect()]
    assert got == [("Monday", 0, 9, 17.0, 33.3), ("Monday", 0, 23, 15.0, 30.0), ("Sunday", 6, 8, 150.0, 37.5)]


def test_density_and_distribution(e):
    d = [tuple(r)[1:] for r in rep.anomaly_density_by_hour(e).collect()]
    assert d == [(8, 1, 6, 16.67), (9, 0, 3, 0.0), (23, 0, 1, 0.0)]
    h = [tuple(r)[1:] for r in rep.hourly_distribution(e).collect()]
    assert h == [
        (8, 150.0, 100, 400, 100.0, 100.0, 122.0),
        (9, 17.0, 0, 50, 0.0, 25.0, 29.0),
        (23, 15.0, 15, 15, 15.0, 15.0, None),
    ]


def test_context_hour_zero_gives_empty_statistics(e):
    r = inv.anomaly_context(e, hour=0).collect()[0]
    assert (r.total_points, r.anomaly_count) == (0, 0)
    assert r.avg_count is None and r.min_count is None and r.std_dev is None


def test_period_without_wrap(e):
    assert inv.period_filter(e, Period(hour_start=22, hour_end=6)).count() == 0
    assert inv.period_filter(e, Period()).count() == 10
    assert inv.period_filter(e, Period(day_of_week="monday")).count() == 0


def test_compare_periods_always_two_rows(e):
    rows = inv.compare_periods(e, Period(date="2026-02-01"), Period(date="2026-2-1"), "x", "x").collect()
    assert [(r.side, r.label, r.total_points) for r in rows] == [("a", "x", 6), ("b", "x", 0)]
    assert rows[1].avg_count is None


def test_dense_heatmap_grid(e):
    grid = rep.dense_heatmap(rep.weekly_heatmap(e))
    assert grid.count() == 168
    assert grid.where(F.col("avg_daily_pct") == 0).count() == 165
    top = grid.where((F.col("day_num") == 6) & (F.col("hour") == 8)).collect()[0]
    assert top.intensity == 0.375


def test_daily_curves_match_text_dates(e):
    assert rep.daily_curves(e, "2026-2-2").count() == 0
    assert rep.daily_curves(e, " 2026-02-02 ,2026-02-30").count() == 2


def test_time_range_date_only_end(e):
    assert rep.time_range(e, "", "2026-02-02").count() == 6
    assert rep.time_range(e, "2026-02-02", None).count() == 4
    assert rep.time_range(e, "2026-02-03", "2026-02-01").count() == 0


def test_downsample_with_known_positions_matches_renumbering(spark):
    from tests.fixtures import long_series

    e_rn = enrich(long_series(spark, n=700), block_rows=200, keep_rn=True).cache()
    e = e_rn.drop("rn")
    for start, end, res in ((None, None, 120), ("2026-02-02 09:00:00", "2026-02-04", 60), ("2026-02-03", None, 30)):
        a = sorted(tuple(r) for r in rep.downsample_timeline(e_rn, start, end, res).collect())
        b = sorted(tuple(r) for r in rep.downsample_timeline(e, start, end, res).collect())
        assert a == b and len(a) > 0


def test_light_enrichment_equals_full_without_row_frames(spark):
    from tests.fixtures import long_series

    obs = long_series(spark, n=600)
    full = enrich(obs, block_rows=200).drop("pct_change", "rolling_avg_30m")
    light = enrich(obs, row_frames=False)
    assert full.columns == light.columns
    assert full.exceptAll(light).count() == 0 and light.exceptAll(full).count() == 0
