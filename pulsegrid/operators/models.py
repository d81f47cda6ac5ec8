"""Fitted per-metric models built from aggregates: a weekly-profile
forecast, its backtest and an autoregressive anomaly score.

Every fit is a grouped aggregate (``regr_slope``, means, deviations) over
the metric's rows, and applying a model is a join of its small parameter
table back to the rows, so metrics are fitted in parallel and no metric's
history passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.numeric import pct_of_positive
from pulsegrid.operators.sequence import blocked_row_window, number_series

K = "metric"
SLOT_S = 600
SLOTS_PER_WEEK = 7 * 24 * 3600 // SLOT_S


def _week_slot(ts) -> F.Column:
    """Ten-minute slot of the week, Monday 00:00 = 0."""
    return (
        F.weekday(F.to_date(ts)) * F.lit(144)
        + F.hour(ts) * F.lit(6)
        + F.floor(F.minute(ts) / F.lit(10))
    ).cast("int")


def fit_weekly_pattern(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Least squares with one level per ten-minute slot of the week and a common linear trend in days.

    Returns (metric, slot, slot_level) and (metric, first_day, slope, level). Sums
    per (metric, slot) give the slot means and the trend's slope (the within-slot
    estimator), so the fit is two grouped aggregates. ``level`` is for slots never observed.
    """
    first = obs.groupBy(K).agg(F.min(F.to_date("timestamp")).alias("first_day"))
    x = obs.join(first, K).select(
        K,
        _week_slot(F.col("timestamp")).alias("slot"),
        F.datediff(F.to_date("timestamp"), F.col("first_day")).cast("double").alias("d"),
        F.col("store_count").cast("double").alias("v"),
    )
    per_slot = x.groupBy(K, "slot").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_d"),
        F.avg("v").alias("mean_v"),
        (F.sum(F.col("d") * F.col("d")) - F.sum("d") * F.sum("d") / F.count(F.lit(1))).alias("sdd"),
        (F.sum(F.col("d") * F.col("v")) - F.sum("d") * F.sum("v") / F.count(F.lit(1))).alias("sdv"),
    )
    fit = per_slot.groupBy(K).agg(
        F.when(F.sum("sdd") > 0, F.sum("sdv") / F.sum("sdd")).otherwise(F.lit(0.0)).alias("slope"),
        (F.sum(F.col("n") * F.col("mean_v")) / F.sum("n")).alias("_mv"),
        (F.sum(F.col("n") * F.col("mean_d")) / F.sum("n")).alias("_md"),
    )
    slots = per_slot.join(fit, K).select(
        K, "slot", (F.col("mean_v") - F.col("slope") * F.col("mean_d")).alias("slot_level")
    )
    trends = fit.join(first, K).select(K, "first_day", "slope", (F.col("_mv") - F.col("slope") * F.col("_md")).alias("level"))
    return slots, trends


def forecast_at(marks: DataFrame, slots: DataFrame, trends: DataFrame) -> DataFrame:
    """``marks`` (metric, ts, ...) with ``slot, trend, seasonal, forecast``, null for metrics that were not fitted."""
    d = F.datediff(F.to_date("ts"), F.col("first_day")).cast("double")
    seasonal = F.coalesce(F.col("slot_level"), F.col("level"))
    fitted = marks.withColumn("slot", _week_slot(F.col("ts"))).join(trends, K, "left").join(slots, [K, "slot"], "left")
    trend = F.col("slope") * d
    return fitted.select(*marks.columns, "slot", trend.alias("trend"), seasonal.alias("seasonal"), (seasonal + trend).alias("forecast"))


def ten_minute_mark(ts: Column) -> Column:
    """The last clock mark of ten minutes at or before a wall-clock timestamp."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % 10, F.extract(F.lit("SECOND"), ts))


def forecast_hour_of_week(obs: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast each metric for ``horizon_days`` after its last reading at
    ten-minute steps, from its weekly pattern and trend."""
    steps = horizon_days * 24 * 3600 // SLOT_S
    last = obs.groupBy(K).agg(F.max("timestamp").alias("_last"))
    start = ten_minute_mark(F.col("_last")) + F.expr(f"INTERVAL {SLOT_S // 60} MINUTES")
    end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit((steps - 1) * SLOT_S // 60))
    future = last.select(K, F.explode(F.sequence(start, end, F.expr(f"INTERVAL {SLOT_S // 60} MINUTES"))).alias("ts"))
    return forecast_at(future, *fit_weekly_pattern(obs))


def forecast_backtest(obs: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Error of the weekly forecast per metric over the last ``held_out_days`` dates, learned from the dates before.

    The dates end with that of the newest reading of any metric. ``marks`` counts
    ten-minute marks with readings and a forecast, ``no_forecast`` those of metrics
    without earlier readings. Errors are null when ``marks`` is 0.
    """
    date = F.to_date("timestamp")
    newest = obs.agg(F.max(date)).first()[0]
    cut = F.date_sub(F.lit(newest), held_out_days - 1)
    actual = obs.where(date >= cut).groupBy(K, ten_minute_mark(F.col("timestamp")).alias("ts")).agg(F.avg("store_count").alias("actual"))
    off = F.col("forecast") - F.col("actual")
    return forecast_at(actual, *fit_weekly_pattern(obs.where(date < cut))).groupBy(K).agg(
        F.count("forecast").alias("marks"),
        F.count_if(F.col("forecast").isNull()).alias("no_forecast"),
        F.avg(F.abs(off)).alias("mae"),
        F.avg(off).alias("bias"),
        pct_of_positive(F.sum(F.abs(off)), F.sum(F.when(off.isNotNull(), F.col("actual")))).alias("wape_pct"),
    )


def anomaly_model_scoring(obs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score every reading with a model fitted per metric: the weekday-hour
    mean plus an AR(1) term on the previous reading's deviation from its own
    weekday-hour mean.  ``score`` is the residual over the metric's residual
    deviation; ``is_anomaly`` is ``abs(score) > threshold``.

    Rows get the means with their position in the series, and one aggregate
    gives both the term and the residual deviation, so that the rows are
    shuffled for the numbering and the previous reading only."""
    day_num, hour = F.weekday(F.to_date("timestamp")), F.hour("timestamp")
    means = obs.groupBy(K, day_num.alias("_weekday"), hour.alias("hour")).agg(F.avg("store_count").alias("mean"))
    by_weekday = means.groupBy(K, "_weekday").agg(F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("_hours"))
    numbered = number_series(
        obs.select(K, "timestamp", "store_count"),
        of_days=lambda days: days.withColumn("_weekday", F.weekday("_day")).join(by_weekday, [K, "_weekday"]),
    ).select(K, "timestamp", "store_count", "rn", F.col("_hours")[hour].alias("expected_base"))
    dev = F.col("store_count") - F.col("expected_base")
    lagged = blocked_row_window(numbered, (K,), lambda w: {"prev_dev": F.lag(dev).over(w)}, before=1, after=0).withColumn("dev", dev)
    before = F.coalesce("prev_dev", F.lit(0.0))
    fit = lagged.groupBy(K).agg(
        F.coalesce(F.regr_slope("dev", "prev_dev"), F.lit(0.0)).alias("phi"),
        F.coalesce(F.regr_intercept("dev", "prev_dev"), F.lit(0.0)).alias("c"),
        F.var_samp("dev").alias("_own"),
        F.var_samp(before).alias("_before"),
        F.covar_samp("dev", before).alias("_both"),
        # Reads the columns that the scores need as well, so that both share one shuffle.
        F.count("timestamp").alias("_n"),
    )
    phi = F.col("phi")
    variance = F.col("_own") + phi * phi * F.col("_before") - F.lit(2.0) * phi * F.col("_both")
    fit = fit.select(K, "phi", "c", F.when(F.col("_n") > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("sigma"))
    expected = F.col("expected_base") + F.col("c") + phi * before
    # One row per metric.
    scored = lagged.join(F.broadcast(fit), K).withColumn("expected", expected).withColumn("residual", F.col("store_count") - F.col("expected"))
    return scored.select(
        K,
        "timestamp",
        "store_count",
        "expected",
        "residual",
        F.when(F.col("sigma") > 0, F.col("residual") / F.col("sigma")).alias("score"),
        F.coalesce(F.abs(F.col("residual") / F.col("sigma")) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
