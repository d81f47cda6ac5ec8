"""Series reports over the readings feed (per metric)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import enrich as en
from pulsegrid.operators import level_shifts
from pulsegrid.operators import models
from pulsegrid.operators import runs
from pulsegrid.operators import series_reports as rep
from pulsegrid.operators import series_stats as st
from pulsegrid.operators.dedupe import duplicate_conflicts as _conflicts
from pulsegrid.operators.hourly_history import archived_hours
from pulsegrid.operators.sequence import number_series
from pulsegrid.plans.common import deduped, enriched, observed
from pulsegrid.sources.tables import read_table


def dedupe_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """One reading per metric and timestamp, first by file and position."""
    return deduped(spark, root)


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Timestamps whose overlapping readings disagree, with the kept value."""
    return _conflicts(read_table(spark, root, "readings"))


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """Dense time-order position per metric and the day offset behind it."""
    return number_series(observed(spark, root, shared=True).select("metric", "timestamp")).select(
        "metric", "timestamp", "rn", "day_offset"
    )


def calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Calendar columns of each deduplicated reading."""
    return en.with_calendar(observed(spark, root).select("metric", "timestamp")).select(
        "metric", "timestamp", "date", "hour", "minute", "day_of_week", "day_num"
    )


def pct_change_series(spark: SparkSession, root: str) -> DataFrame:
    """Percent change from the metric's previous reading."""
    numbered = number_series(observed(spark, root, shared=True))
    out = en.with_pct_and_rolling(numbered)
    return out.select("metric", "timestamp", "store_count", "pct_change")


def rolling_mean_180(spark: SparkSession, root: str) -> DataFrame:
    """Centred 180-row rolling mean, half-even to an integer."""
    numbered = number_series(observed(spark, root, shared=True))
    return en.with_pct_and_rolling(numbered).select("metric", "timestamp", "rolling_avg_30m")


def daily_peak_pct(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as a percent of the metric's peak that day."""
    return (
        en.with_day_peak(observed(spark, root))
        .withColumn("daily_pct", en.daily_pct(F.col("store_count"), F.col("day_peak")))
        .select("metric", "timestamp", "day_peak", "daily_pct")
    )


def hourly_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation per metric and hour of day."""
    return en.hourly_baseline(observed(spark, root))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    obs = observed(spark, root, shared=True)
    base = en.hourly_baseline(obs).select("metric", "hour", "mean_count", "std_count")
    return (
        obs.withColumn("hour", F.hour("timestamp").cast("int"))
        .join(base, ["metric", "hour"])
        .withColumn("z_score", en.z_score(F.col("store_count"), F.col("mean_count"), F.col("std_count")))
    )


def z_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of each reading against its metric's hour-of-day baseline."""
    return _scored(spark, root).select("metric", "timestamp", "store_count", "hour", "z_score")


def flag_anomalies(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Readings whose rounded score exceeds ``threshold`` in absolute value."""
    return _scored(spark, root).select(
        "metric", "timestamp", "z_score", en.anomaly_flag(F.col("z_score"), threshold).alias("is_anomaly")
    )


def weekday_hour_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Baseline per metric, weekday and hour, with scores against it."""
    obs = observed(spark, root, shared=True).withColumns(
        {
            "day_num": F.weekday(F.to_date("timestamp")).cast("int"),
            "hour": F.hour("timestamp").cast("int"),
        }
    )
    base = obs.groupBy("metric", "day_num", "hour").agg(
        F.avg("store_count").alias("mean_count"), en.deviation("store_count").alias("std_count")
    )
    z = en.z_score(F.col("store_count"), F.col("mean_count"), F.col("std_count"))
    return (
        obs.join(base, ["metric", "day_num", "hour"])
        .withColumn("z_score", z)
        .select(
            "metric", "timestamp", "day_num", "hour", "mean_count", "std_count", "z_score",
            en.anomaly_flag(F.col("z_score")).alias("is_anomaly"),
        )
    )


def time_range(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Enriched rows between optional inclusive bounds."""
    return rep.time_range(enriched(spark, root), start, end)


def downsample_timeline(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, resolution: int = 60
) -> DataFrame:
    """Every n-th row of each metric after the time filter."""
    return rep.downsample_timeline(enriched(spark, root, keep_rn=True), start, end, resolution)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per metric with business-hours uptime."""
    return rep.kpi_summary(enriched(spark, root, row_frames=False))


def uptime_pct(spark: SparkSession, root: str, hour_from: int = 8, hour_to: int = 22, floor: float = 50) -> DataFrame:
    """Share of business-hours readings above the daily-percent floor."""
    return rep.uptime_pct(enriched(spark, root, row_frames=False), hour_from, hour_to, floor)


def weekly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean count and daily percent per weekday and hour."""
    return rep.weekly_heatmap(enriched(spark, root, row_frames=False))


def daily_curves(spark: SparkSession, root: str, days: str | None = None) -> DataFrame:
    """Per-minute curves of the chosen days."""
    return rep.daily_curves(enriched(spark, root, row_frames=False), days)


def top_anomalies(spark: SparkSession, root: str, k: int = 500) -> DataFrame:
    """Most extreme flagged readings per metric."""
    return rep.top_anomalies(enriched(spark, root, row_frames=False), k)


def anomaly_density_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly count, total and rate per hour."""
    return rep.anomaly_density_by_hour(enriched(spark, root, row_frames=False))


def hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean, extremes, exact quartiles and deviation per hour."""
    return rep.hourly_distribution(enriched(spark, root, row_frames=False))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """One report line per metric and day."""
    return rep.daily_summary(enriched(spark, root, row_frames=False))


def daily_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day and metric levels of points, means, anomalies and peaks."""
    return rep.daily_hourly_rollup(enriched(spark, root, row_frames=False))


def week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means against the same weekday and hour a week earlier."""
    return rep.week_over_week(enriched(spark, root, row_frames=False))


def anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each metric's readings flagged."""
    return rep.anomaly_rate(rep.kpi_summary(enriched(spark, root, row_frames=False)))


def observed_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates present in each metric's 120-second timeline."""
    return rep.observed_days(enriched(spark, root, keep_rn=True))


def day_slice(spark: SparkSession, root: str, day: str = "all", resolution: int = 120) -> DataFrame:
    """Timeline points of one day, cut after downsampling."""
    return rep.day_slice(enriched(spark, root, keep_rn=True), day, resolution)


def dense_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Full weekday-by-hour grid per metric with colour intensity."""
    return rep.dense_heatmap(rep.weekly_heatmap(enriched(spark, root, row_frames=False)))


def rank_days_per_minute(spark: SparkSession, root: str, days: str | None = None) -> DataFrame:
    """Chosen days ranked by daily percent at each minute of day."""
    return rep.rank_days_per_minute(rep.daily_curves(enriched(spark, root, row_frames=False), days))


def day_overlay(spark: SparkSession, root: str, days: str | None = None) -> DataFrame:
    """Daily-percent curves of the chosen days side by side, one row per minute.

    Without ``days`` every observed date becomes a column (the date list is
    one row per day of history, collected to fix the pivot's columns).
    Days may lack leading zeros and repeat; what is no date is left out.
    """
    e = enriched(spark, root, row_frames=False)
    if days is None or not days.strip():
        items = [r[0].isoformat() for r in e.select("date").distinct().orderBy("date").collect()]
    else:
        items = rep.iso_dates(days)
    curves = rep.daily_curves(e, ",".join(items))
    return rep.day_overlay(curves, rep.day_labels(items))


def iqr_band(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile band per hour from the rounded quartiles."""
    return rep.iqr_band(rep.hourly_distribution(enriched(spark, root, row_frames=False)))


def anomaly_severity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Hours graded into five bands against the metric's worst hour."""
    return rep.anomaly_severity_bands(rep.anomaly_density_by_hour(enriched(spark, root, row_frames=False)))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's curve strays from the metric's usual daily rhythm."""
    return rep.unusual_days(rep.daily_curves(enriched(spark, root, row_frames=False)))


def resample_by_interval(spark: SparkSession, root: str, interval: int = 60) -> DataFrame:
    """Fixed clock buckets per metric."""
    return st.resample_by_interval(observed(spark, root), interval)


def rolling_mean_30m_range(spark: SparkSession, root: str) -> DataFrame:
    """Centred 30-minute mean measured in time."""
    return st.rolling_mean_time_range(observed(spark, root))


def metric_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as a share of the latest total reading within a minute."""
    return st.metric_share_of_total(observed(spark, root, shared=True))


def metric_correlation_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each metric with the total series."""
    return st.metric_correlation_with_total(observed(spark, root, shared=True))


def store_count_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-count groups by store count per metric."""
    return st.store_count_deciles(observed(spark, root, shared=True))


def robust_hourly_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Outlier-trimmed hour-of-day baseline."""
    return st.robust_hourly_baseline(observed(spark, root))


def approx_hourly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per hour."""
    return st.approx_hourly_quantiles(observed(spark, root))


def approx_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate sampling coverage per metric and day."""
    return st.approx_coverage_by_day(read_table(spark, root, "readings"))


def data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each metric's sampling."""
    return runs.data_gaps(observed(spark, root, shared=True))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of zero store count."""
    return runs.outage_episodes(observed(spark, root, shared=True))


def anomaly_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings grouped into episodes."""
    return runs.anomaly_episodes(enriched(spark, root, row_frames=False))



def forecast_hour_of_week(spark: SparkSession, root: str, horizon_days: int = 7) -> DataFrame:
    """Weekly-profile-plus-trend forecast for the next days at ten-minute steps."""
    return models.forecast_hour_of_week(observed(spark, root, shared=True), horizon_days)


def forecast_backtest(spark: SparkSession, root: str, held_out_days: int = 7) -> DataFrame:
    """How far the weekly forecast would have been off on the last days."""
    return models.forecast_backtest(observed(spark, root, shared=True), held_out_days)


def level_shift_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of stable level in the archived hours of each metric."""
    return level_shifts.level_shift_segments(archived_hours(read_table(spark, root, "hourly_history")))


def anomaly_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Per-metric fitted weekday-hour plus AR(1) model scores for every reading."""
    return models.anomaly_model_scoring(observed(spark, root, shared=True))


def metric_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Last reading per metric and how far it trails the newest one."""
    return rep.metric_freshness(observed(spark, root, shared=True))


def metric_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality line per metric and day: readings kept, sampling
    coverage of the day's 8,640 ten-second slots, zero and negative
    readings, anomalies, timestamps whose duplicate readings disagree, and
    readings delivered without a count.  A day with nothing but such
    readings is listed with 0 points.

    Each figure is an aggregate to (metric, date) first; the small per-day
    tables are then joined.
    """
    e = enriched(spark, root, row_frames=False)
    kept = e.groupBy("metric", "date").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("store_count") == 0, F.lit(1))).alias("zero_readings"),
        F.count(F.when(F.col("store_count") < 0, F.lit(1))).alias("negative_readings"),
        F.count(F.when(F.col("is_anomaly"), F.lit(1))).alias("anomalies"),
    )
    readings = read_table(spark, root, "readings")
    nulls = (
        readings.where(F.col("store_count").isNull())
        .groupBy("metric", F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("null_readings"))
    )
    conflicts = (
        _conflicts(readings)
        .groupBy("metric", F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("conflicting_timestamps"))
    )
    zero = F.lit(0).cast("long")
    return (
        kept.join(conflicts, ["metric", "date"], "left")
        .join(nulls, ["metric", "date"], "full")
        .select(
            "metric",
            "date",
            F.coalesce("points", zero).alias("points"),
            (F.coalesce("points", zero) / F.lit(8640.0) * F.lit(100.0)).alias("coverage_pct"),
            *(F.coalesce(c, zero).alias(c) for c in ("zero_readings", "negative_readings", "anomalies")),
            F.coalesce(F.col("conflicting_timestamps"), zero).alias("conflicting_timestamps"),
            F.coalesce(F.col("null_readings"), zero).alias("null_readings"),
        )
    )
