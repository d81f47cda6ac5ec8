"""Reports over the enriched availability table.

Each function takes the enriched table ``E`` (one row per metric and
timestamp, see :mod:`pulsegrid.operators.enrich`) and returns a DataFrame.
All statistics are per metric.  Means are rounded half away from zero where
a report shows them; the enriched columns themselves were rounded half to
even.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.aggregates import count_where, mean_pct_1dp, ratio_pct_1dp
from pulsegrid.functions.calendar import iso_day_list, ntz_literal, parse_bound
from pulsegrid.functions.numeric import away, percent_change, safe_ratio
from pulsegrid.operators.sequence import number_series

K = "metric"

TIMELINE_COLUMNS = (
    "metric",
    "timestamp",
    "store_count",
    "rolling_avg_30m",
    "daily_pct",
    "z_score",
    "is_anomaly",
)


def time_range(e: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``start <= timestamp <= end``; absent or empty bounds do not filter."""
    lo, hi = parse_bound(start), parse_bound(end)
    out = e
    if lo is not None:
        out = out.where(F.col("timestamp") >= ntz_literal(lo))
    if hi is not None:
        out = out.where(F.col("timestamp") <= ntz_literal(hi))
    return out


def downsample_timeline(
    e: DataFrame, start: str | None = None, end: str | None = None, resolution: int = 60
) -> DataFrame:
    """Every ``step``-th row per metric after the time filter,
    ``step = max(1, resolution // 10)``; numbering follows the filter."""
    step = max(1, int(resolution) // 10)
    kept = time_range(e, start, end)
    if step == 1:
        return kept.select(*TIMELINE_COLUMNS)
    if "rn" not in e.columns:
        numbered = number_series(kept.select(*TIMELINE_COLUMNS), (K,))
        return numbered.where(F.col("rn") % F.lit(step) == 0).select(*TIMELINE_COLUMNS)
    # Positions are already known: a time window is a contiguous run of each
    # metric's series, so the position after filtering is the position
    # minus the rows before the window's start.
    lo = parse_bound(start)
    if lo is None:
        return kept.where(F.col("rn") % F.lit(step) == 0).select(*TIMELINE_COLUMNS)
    earlier = (
        e.where(F.col("timestamp") < ntz_literal(lo))
        .groupBy(K)
        .agg(F.count(F.lit(1)).alias("_skip"))
    )
    return (
        kept.join(earlier, K, "left")
        .where((F.col("rn") - F.coalesce(F.col("_skip"), F.lit(0))) % F.lit(step) == 0)
        .select(*TIMELINE_COLUMNS)
    )


def _business_hours(hour_from: int, hour_to: int) -> Column:
    return (F.col("hour") >= F.lit(hour_from)) & (F.col("hour") <= F.lit(hour_to))


def kpi_summary(e: DataFrame, hour_from: int = 8, hour_to: int = 22, floor: float = 50) -> DataFrame:
    """Headline figures per metric, with business-hours uptime.

    Aggregated per (metric, date) first and then per metric, so the distinct
    day count needs no separate distinct aggregation.
    """
    in_hours = _business_hours(hour_from, hour_to)
    daily = e.groupBy(K, "date").agg(
        F.max("store_count").alias("peak"),
        F.min("store_count").alias("min"),
        F.sum("store_count").alias("total"),
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("is_anomaly")).alias("anom"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        count_where(in_hours).alias("win"),
        count_where(in_hours & (F.col("daily_pct") > F.lit(float(floor)))).alias("up"),
    )
    return daily.groupBy(K).agg(
        F.max("peak").alias("peak"),
        away(F.sum("total").cast("double") / F.sum("n"), 0).alias("avg"),
        F.min("min").alias("min"),
        F.sum("anom").cast("long").alias("anomaly_count"),
        F.sum("n").cast("long").alias("total_points"),
        F.min("first_ts").alias("date_start"),
        F.max("last_ts").alias("date_end"),
        F.count(F.lit(1)).cast("long").alias("total_days"),
        ratio_pct_1dp(F.sum("up"), F.sum("win")).alias("uptime_pct"),
    )


def uptime_pct(e: DataFrame, hour_from: int = 8, hour_to: int = 22, floor: float = 50) -> DataFrame:
    """Share of business-hours rows whose daily percent is above ``floor``."""
    return (
        e.where(_business_hours(hour_from, hour_to))
        .groupBy(K)
        .agg(
            F.count(F.lit(1)).alias("window_rows"),
            count_where(F.col("daily_pct") > F.lit(float(floor))).alias("up_rows"),
        )
        .withColumn("uptime_pct", ratio_pct_1dp(F.col("up_rows"), F.col("window_rows")))
    )


def weekly_heatmap(e: DataFrame) -> DataFrame:
    """Mean count and daily percent per metric, weekday and hour."""
    return (
        e.groupBy(K, "day_of_week", "day_num", "hour")
        .agg(
            away(F.avg("store_count"), 0).alias("avg_count"),
            mean_pct_1dp(F.col("daily_pct")).alias("avg_daily_pct"),
        )
        .orderBy(K, "day_num", "hour")
    )


def _day_filter(e: DataFrame, days: str | None) -> DataFrame:
    items = iso_day_list(days)
    if items is None:
        return e
    dates = []
    for item in items:
        try:
            d = _dt.date.fromisoformat(item)
        except ValueError:
            continue
        if d.isoformat() == item:
            dates.append(d)
    if not dates:
        return e.where(F.lit(False))
    return e.where(F.col("date").isin(dates))


def daily_curves(e: DataFrame, days: str | None = None) -> DataFrame:
    """Per-minute means of the chosen days (comma list of ISO dates)."""
    return (
        _day_filter(e, days)
        .groupBy(K, "date", "day_of_week", "hour", "minute")
        .agg(
            away(F.avg("store_count"), 0).alias("avg_count"),
            mean_pct_1dp(F.col("daily_pct")).alias("avg_daily_pct"),
        )
        .select(
            K,
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            "day_of_week",
            "hour",
            "minute",
            "avg_count",
            "avg_daily_pct",
        )
        .orderBy(K, "date", "hour", "minute")
    )


def _ranked_anomalies(e: DataFrame, k: int) -> DataFrame:
    """Flagged rows ranked per metric by ``abs(z_score)``, earlier first on ties.

    The ``rank <= k`` filter lets Spark keep only ``k`` rows per metric in
    each task before the shuffle (window group limit).
    """
    w = Window.partitionBy(K).orderBy(F.abs("z_score").desc(), F.col("timestamp").asc())
    return (
        e.where(F.col("is_anomaly"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
    )


def top_anomalies(e: DataFrame, k: int = 500) -> DataFrame:
    """The ``k`` most extreme flagged readings of each metric."""
    return _ranked_anomalies(e, k).select(
        K, "rank", "timestamp", "store_count", "z_score", "daily_pct", "hour", "date", "day_of_week"
    )


def anomaly_density_by_hour(e: DataFrame) -> DataFrame:
    """Anomaly count, total and rate per metric and hour."""
    return (
        e.groupBy(K, "hour")
        .agg(
            count_where(F.col("is_anomaly")).alias("anomaly_count"),
            F.count(F.lit(1)).alias("total_count"),
        )
        .withColumn(
            "anomaly_pct",
            away(F.lit(100.0) * F.col("anomaly_count") / F.col("total_count"), 2),
        )
        .orderBy(K, "hour")
    )


def hourly_distribution(e: DataFrame) -> DataFrame:
    """Mean, extremes, exact interpolated quartiles and deviation per hour."""
    return (
        e.groupBy(K, "hour")
        .agg(
            away(F.avg("store_count"), 0).alias("avg_count"),
            F.min("store_count").alias("min_count"),
            F.max("store_count").alias("max_count"),
            F.percentile(F.col("store_count"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
            away(F.stddev_samp("store_count"), 0).alias("std_dev"),
        )
        .select(
            K,
            "hour",
            "avg_count",
            "min_count",
            "max_count",
            away(F.col("q")[0], 0).alias("p25"),
            away(F.col("q")[1], 0).alias("p75"),
            "std_dev",
        )
        .orderBy(K, "hour")
    )


def daily_summary(e: DataFrame, hour_from: int = 8, hour_to: int = 22, floor: float = 50) -> DataFrame:
    """One line per metric and day for daily reports."""
    in_hours = _business_hours(hour_from, hour_to)
    return e.groupBy(K, "date", "day_of_week").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("store_count").alias("peak"),
        F.min("store_count").alias("trough"),
        away(F.avg("store_count"), 0).alias("avg_count"),
        count_where(F.col("is_anomaly")).alias("anomalies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        ratio_pct_1dp(
            count_where(in_hours & (F.col("daily_pct") > F.lit(float(floor)))),
            count_where(in_hours),
        ).alias("uptime_pct"),
    ).select(
        K, "date", "day_of_week", "points", "peak", "trough", "avg_count", "anomalies",
        "first_ts", "last_ts", "uptime_pct",
    )


def daily_hourly_rollup(e: DataFrame) -> DataFrame:
    """Points, mean, anomalies and peak per (metric, date, hour), per
    (metric, date) and per metric.

    The hour level is the only aggregation over the table; the coarser
    levels re-aggregate its exact sums, which equals grouping sets without
    expanding every row three times.
    """
    hourly = e.groupBy(K, "date", "hour").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("store_count").alias("total"),
        count_where(F.col("is_anomaly")).alias("anomalies"),
        F.max("store_count").alias("peak"),
    )

    def level(df: DataFrame, name: str, date: Column, hour: Column) -> DataFrame:
        return df.select(
            K,
            F.lit(name).alias("level"),
            date.alias("date"),
            hour.alias("hour"),
            F.col("points").cast("long").alias("points"),
            (F.col("total").cast("double") / F.col("points")).alias("avg_count"),
            F.col("anomalies").cast("long").alias("anomalies"),
            "peak",
        )

    def roll(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("points").alias("points"),
            F.sum("total").alias("total"),
            F.sum("anomalies").alias("anomalies"),
            F.max("peak").alias("peak"),
        )

    day = roll(hourly, [K, "date"])
    metric = roll(day, [K])
    none_int = F.lit(None).cast("int")
    return (
        level(hourly, "hour", F.col("date"), F.col("hour"))
        .unionByName(level(day, "day", F.col("date"), none_int))
        .unionByName(level(metric, "metric", F.lit(None).cast("date"), none_int))
    )


def week_over_week(e: DataFrame) -> DataFrame:
    """Hourly mean against the same weekday and hour one week earlier."""
    hourly = e.groupBy(K, "date", "hour").agg(F.avg("store_count").alias("avg_count"))
    prev = hourly.select(
        K,
        F.date_add("date", 7).alias("date"),
        "hour",
        F.col("avg_count").alias("prev_avg_count"),
    )
    return (
        hourly.join(prev, [K, "date", "hour"], "left")
        .withColumn("prev_date", F.date_sub("date", 7))
        .withColumn(
            "change_pct",
            F.when(
                F.col("prev_avg_count").isNull() | (F.col("prev_avg_count") == 0),
                F.lit(None).cast("double"),
            ).otherwise(percent_change(F.col("avg_count"), F.col("prev_avg_count"))),
        )
        .select(K, "date", "hour", "avg_count", "prev_date", "prev_avg_count", "change_pct")
    )


def anomaly_rate(kpi: DataFrame) -> DataFrame:
    """Percent of a metric's readings flagged, from :func:`kpi_summary`."""
    return kpi.select(
        K,
        "anomaly_count",
        "total_points",
        away(F.col("anomaly_count") / F.col("total_points") * F.lit(100.0), 1).alias(
            "anomaly_rate_pct"
        ),
    )


def observed_days(e: DataFrame, resolution: int = 120) -> DataFrame:
    """Dates present in each metric's downsampled timeline."""
    return (
        downsample_timeline(e, resolution=resolution)
        .select(K, F.to_date("timestamp").alias("date"))
        .distinct()
    )


def day_slice(e: DataFrame, day: str = "all", resolution: int = 120) -> DataFrame:
    """Points of one day cut from the whole downsampled timeline."""
    points = downsample_timeline(e, resolution=resolution)
    if day == "all":
        return points
    iso = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss")
    return points.where(iso.startswith(F.lit(day)))


def dense_heatmap(heatmap: DataFrame) -> DataFrame:
    """The full 7 x 24 grid per metric with a 0-1 colour intensity.

    Each metric's 168 cells come from a generator over its own row, then the
    observed cells are joined in on (metric, day_num, hour).
    """
    from pulsegrid.functions.calendar import day_name

    grid = (
        heatmap.select(K)
        .distinct()
        .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(167))))
        .select(
            K,
            (F.col("cell") / 24).cast("int").alias("day_num"),
            (F.col("cell") % 24).cast("int").alias("hour"),
        )
    )
    cells = heatmap.select(K, "day_num", "hour", "avg_count", "avg_daily_pct")
    pct = F.coalesce(F.col("avg_daily_pct"), F.lit(0.0))
    return (
        grid.join(cells, [K, "day_num", "hour"], "left")
        .select(
            K,
            "day_num",
            day_name(F.col("day_num")).alias("day_of_week"),
            "hour",
            "avg_count",
            pct.alias("avg_daily_pct"),
            F.when(pct <= 0, F.lit(0.0))
            .otherwise(F.least(pct / F.lit(100.0), F.lit(1.0)))
            .alias("intensity"),
        )
    )


def rank_days_per_minute(curves: DataFrame) -> DataFrame:
    """At each minute of day, the chosen days ranked by daily percent."""
    m = (F.col("hour") * 60 + F.col("minute")).cast("int")
    w = Window.partitionBy(K, "m").orderBy(F.col("avg_daily_pct").desc(), F.col("date").asc())
    return (
        curves.where(F.col("avg_daily_pct").isNotNull())
        .withColumn("m", m)
        .withColumn("t", F.format_string("%02d:%02d", F.col("hour"), F.col("minute")))
        .withColumn("rank", F.row_number().over(w))
        .select(K, "m", "t", "date", "day_of_week", "avg_daily_pct", "rank")
    )


def day_overlay(curves: DataFrame, labels: list[tuple[str, str]]) -> DataFrame:
    """Daily percent curves pivoted to one row per minute of day and one
    column per chosen day.

    ``labels`` lists ``(iso_date, column_label)`` pairs in display order;
    the pivot width is fixed by the caller, never by the data. Without labels
    there are no rows.
    """
    m = (F.col("hour") * 60 + F.col("minute")).cast("int")
    if not labels:
        return curves.where(F.lit(False)).select(K, m.alias("m"), F.lit("").alias("t"))
    label_of = F.create_map(*[x for d, lab in labels for x in (F.lit(d), F.lit(lab))])
    return (
        curves.withColumn("m", m)
        .withColumn("t", F.format_string("%02d:%02d", F.col("hour"), F.col("minute")))
        .withColumn("label", label_of[F.col("date")])
        .where(F.col("label").isNotNull())
        .groupBy(K, "m", "t")
        .pivot("label", [lab for _, lab in labels])
        .agg(F.first("avg_daily_pct"))
        .orderBy(K, "m")
    )


def iso_dates(days: str) -> list[str]:
    """Distinct ISO dates of a comma-separated list, in its order; what is no date is left out."""
    out = {}
    for d in days.split(","):
        try:
            out[_dt.date(*map(int, d.split("-"))).isoformat()] = None
        except (TypeError, ValueError):
            continue
    return list(out)


def day_labels(dates: list[str]) -> list[tuple[str, str]]:
    """Labels like ``Sun 02-01`` for ISO dates."""
    out = []
    for d in dates:
        x = _dt.date.fromisoformat(d)
        out.append((d, f"{x.strftime('%a')} {x.strftime('%m-%d')}"))
    return out


def iqr_band(dist: DataFrame) -> DataFrame:
    """Band bottom and span from the rounded quartiles of the hourly distribution."""
    return dist.select(
        K,
        "hour",
        F.col("p25").alias("band_bottom"),
        (F.col("p75") - F.col("p25")).alias("band_span"),
        "avg_count",
        "min_count",
        "max_count",
    )


def anomaly_severity_bands(density: DataFrame) -> DataFrame:
    """Each hour's anomaly count graded against the metric's worst hour."""
    w = Window.partitionBy(K)
    ratio = safe_ratio(F.col("anomaly_count"), F.col("max_count"))
    band = (
        F.when(F.col("ratio").isNull(), 0)
        .when(F.col("ratio") > 0.7, 4)
        .when(F.col("ratio") > 0.45, 3)
        .when(F.col("ratio") > 0.25, 2)
        .when(F.col("ratio") > 0.1, 1)
        .otherwise(0)
    )
    return (
        density.withColumn("max_count", F.max("anomaly_count").over(w))
        .withColumn("ratio", ratio)
        .withColumn("band", band.cast("int"))
        .select(K, "hour", "anomaly_count", "max_count", "ratio", "band")
    )


def metric_freshness(obs: DataFrame) -> DataFrame:
    """How current each metric's series is: its last reading and value, how
    many seconds it trails the newest reading of any metric, and how many
    readings it has in the hour up to its own last reading.  A metric that
    trails far behind the others has stopped reporting."""
    from pulsegrid.functions.calendar import wall_seconds

    last = obs.groupBy(K).agg(
        F.max("timestamp").alias("last_ts"),
        F.max_by("store_count", "timestamp").alias("last_count"),
    )
    # The newest reading overall, as a scalar subquery (a global maximum
    # over the per-metric table), so no join is needed to attach it.
    newest = last.agg(F.max("last_ts")).scalar()
    recent = (
        obs.join(last.select(K, "last_ts"), K)
        .where(F.col("timestamp") > F.col("last_ts") - F.expr("INTERVAL 1 HOUR"))
        .groupBy(K)
        .agg(F.count(F.lit(1)).alias("last_hour_readings"))
    )
    return (
        last.join(recent, K)
        .select(
            K,
            "last_ts",
            "last_count",
            (wall_seconds(newest) - wall_seconds(F.col("last_ts"))).alias("behind_s"),
            "last_hour_readings",
        )
    )


def unusual_days(curves: DataFrame) -> DataFrame:
    """How far each day of the daily curves strays from its metric's other days.

    At every minute, a day is compared with the median of the other days' percent;
    ``distance`` is the mean difference over its ``minutes``, those that another day has too.
    """
    shown = curves.where(F.col("avg_daily_pct").isNotNull())
    minute = shown.groupBy(K, "hour", "minute").agg(F.sort_array(F.collect_list(F.struct("avg_daily_pct", "date", "day_of_week"))).alias("all"))
    days = minute.select(K, F.posexplode("all").alias("i", "own"), F.transform("all", lambda x: x.avg_daily_pct).alias("all"))
    others = F.size("all") - 1

    def value(at: Column) -> Column:
        """The value at a place among the others, from 0."""
        return F.get("all", at + (at >= F.col("i")).cast("int"))

    middle = F.when(others > 0, (value(F.expr("(size(all) - 2) div 2").cast("int")) + value(F.expr("(size(all) - 1) div 2").cast("int"))) / 2)
    off = F.abs(F.col("own.avg_daily_pct") - middle)
    # Equal infinities, from days whose peak is 0, don't differ.
    off = F.when(F.col("own.avg_daily_pct") == middle, 0.0).otherwise(off)
    return days.groupBy(K, F.col("own.date").alias("date"), F.col("own.day_of_week").alias("day_of_week")).agg(
        F.count(off).alias("minutes"), F.avg(off).alias("distance")
    )
