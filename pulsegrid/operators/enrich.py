"""Enrichment of a deduplicated series into the availability table.

Per metric, in timestamp order:

* calendar fields of the wall-clock timestamp;
* ``pct_change`` from the previous row, across gaps and midnights;
* ``rolling_avg_30m``: centred mean of the rows 90 before to 89 after,
  shrinking at the ends, rounded half to even;
* ``daily_pct``: percent of the day's peak, half to even to 2 decimals;
* ``z_score`` against the metric's hour-of-day mean and sample deviation
  over all history, half to even to 3 decimals;
* ``is_anomaly``: ``abs(z_score) > threshold``, false without a score.

The hour-of-day baseline is a small aggregate (24 rows per metric).  Rows get
their metric's 24 hours together with their position in the series.  A join on
``(metric, hour)`` would deal the rows out by hour once the baseline is too
large to broadcast, and a table stored by metric and date would then get a file
for each hour of each date.  Only without row frames is the baseline joined so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.calendar import calendar_columns
from pulsegrid.functions.numeric import even, ieee_ratio, percent_change
from pulsegrid.operators.sequence import DEFAULT_BLOCK_ROWS, blocked_row_window, number_series

ROLLING_BEFORE = 90
ROLLING_AFTER = 89

ENRICHED_COLUMNS = (
    "timestamp",
    "store_count",
    "date",
    "hour",
    "minute",
    "day_of_week",
    "day_num",
    "pct_change",
    "rolling_avg_30m",
    "daily_pct",
    "z_score",
    "is_anomaly",
)

ENRICHED_DDL = (
    "metric STRING, timestamp TIMESTAMP_NTZ, store_count BIGINT, date DATE, hour INT, "
    "minute INT, day_of_week STRING, day_num INT, pct_change DOUBLE, "
    "rolling_avg_30m BIGINT, daily_pct DOUBLE, z_score DOUBLE, is_anomaly BOOLEAN"
)


def with_calendar(obs: DataFrame, ts: str = "timestamp") -> DataFrame:
    return obs.withColumns(calendar_columns(F.col(ts)))


def deviation(column: str) -> Column:
    """Sample standard deviation; exactly 0 for equal values, which merged partial sums can miss by a rounding error."""
    equal = (F.count(column) > 1) & (F.min(column) == F.max(column))
    return F.when(equal, F.lit(0.0)).otherwise(F.stddev_samp(column))


def hourly_baseline(obs: DataFrame, keys: tuple[str, ...] = ("metric",)) -> DataFrame:
    """``(*keys, hour, n_rows, mean_count, std_count)`` over all history."""
    return (
        obs.groupBy(*keys, F.hour("timestamp").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("store_count").alias("mean_count"),
            deviation("store_count").alias("std_count"),
        )
    )


def hours_by_key(baseline: DataFrame, keys: tuple[str, ...] = ("metric",)) -> DataFrame:
    """``(*keys, hours)``: the hour-of-day baseline as one map per key, from the hour to its mean and deviation."""
    entry = F.struct("hour", F.struct("mean_count", "std_count"))
    return baseline.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("hours"))


def z_score(value, mean, std):
    """Half-even 3-decimal score; null without a positive deviation."""
    return F.when(std.isNull() | (std == 0), F.lit(None).cast("double")).otherwise(
        even((value.cast("double") - mean) / std, 3)
    )


def anomaly_flag(z, threshold: float = 2.0):
    return F.coalesce(F.abs(z) > F.lit(float(threshold)), F.lit(False))


def daily_pct(value, peak):
    return even(ieee_ratio(value, peak) * F.lit(100.0), 2)


def with_day_peak(obs: DataFrame, keys: tuple[str, ...] = ("metric",)) -> DataFrame:
    """Add ``day_peak``: the key's largest ``store_count`` on the same date."""
    w = Window.partitionBy(*keys, F.to_date("timestamp"))
    return obs.withColumn("day_peak", F.max("store_count").over(w))


def with_pct_and_rolling(
    numbered: DataFrame,
    keys: tuple[str, ...] = ("metric",),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``pct_change`` and ``rolling_avg_30m`` to rows numbered by ``rn``.

    The centred mean comes from running sums: the frame's sum is the running
    sum ``ROLLING_AFTER`` rows ahead minus the one ``ROLLING_BEFORE + 1``
    rows back (both exact integers), so each row costs two offset lookups
    instead of a re-aggregation of its 180-row frame.
    """

    def cols(df, w):
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        x = df.withColumns(
            {
                "pct_change": percent_change(F.col("store_count"), F.lag("store_count", 1).over(w)),
                "_run": F.sum("store_count").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                "_total": F.sum("store_count").over(whole),
                "_first": F.min("rn").over(whole),
                "_last": F.max("rn").over(whole),
            }
        )
        ahead = F.coalesce(F.lead("_run", ROLLING_AFTER).over(w), F.col("_total"))
        back = F.coalesce(F.lag("_run", ROLLING_BEFORE + 1).over(w), F.lit(0))
        n = F.least(F.col("rn") + ROLLING_AFTER, F.col("_last")) - F.greatest(
            F.col("rn") - ROLLING_BEFORE, F.col("_first")
        ) + F.lit(1)
        mean = (ahead - back).cast("double") / n
        return x.withColumn("rolling_avg_30m", even(mean, 0).cast("long")).drop(
            "_run", "_total", "_first", "_last"
        )

    return blocked_row_window(
        numbered, keys, cols, ROLLING_BEFORE, ROLLING_AFTER, block_rows, staged=True
    )


def enrich(
    obs: DataFrame,
    keys: tuple[str, ...] = ("metric",),
    threshold: float = 2.0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_rn: bool = False,
    row_frames: bool = True,
) -> DataFrame:
    """The enriched table of a deduplicated ``(*keys, timestamp, store_count)``.

    ``keep_rn`` also returns ``rn``, each row's 1-based position in its
    metric's series, for reports that sample by position.

    ``row_frames=False`` leaves out the two columns that depend on row
    order (``pct_change`` and ``rolling_avg_30m``), for reports that do not
    read them: day peaks and hour baselines are then two small aggregates
    joined back, and the pass over the rows needs no shuffle or numbering.

    ``obs`` is read by three branches (numbering, day counts, baseline);
    pass a materialised input (see :func:`pulsegrid.session.materialize`)
    when it is costly to compute.
    """
    base = obs.select(*keys, "timestamp", "store_count")
    if not row_frames:
        return _enrich_without_row_frames(base, keys, threshold)
    hours = hours_by_key(hourly_baseline(base, keys), keys)
    numbered = number_series(
        base,
        keys,
        day_columns=lambda w: {"_peak": F.max("store_count").over(w)},
        of_days=lambda days: days.join(hours, list(keys)),
    )
    usual = F.col("hours")[F.hour("timestamp").cast("int")]
    scored = numbered.withColumn(
        "z_score", z_score(F.col("store_count"), usual["mean_count"], usual["std_count"])
    ).drop("hours")
    rolled = with_pct_and_rolling(scored, keys, block_rows)
    return rolled.withColumns(calendar_columns(F.col("timestamp"))).select(
        *keys,
        "timestamp",
        "store_count",
        "date",
        "hour",
        "minute",
        "day_of_week",
        "day_num",
        "pct_change",
        "rolling_avg_30m",
        daily_pct(F.col("store_count"), F.col("_peak")).alias("daily_pct"),
        "z_score",
        anomaly_flag(F.col("z_score"), threshold).alias("is_anomaly"),
        *(["rn"] if keep_rn else []),
    )


def _enrich_without_row_frames(base: DataFrame, keys: tuple[str, ...], threshold: float) -> DataFrame:
    peaks = base.groupBy(*keys, F.to_date("timestamp").alias("date")).agg(F.max("store_count").alias("_peak"))
    baseline = hourly_baseline(base, keys).select(*keys, "hour", "mean_count", "std_count")
    scored = (
        base.withColumns(calendar_columns(F.col("timestamp")))
        .join(peaks, [*keys, "date"])
        .join(baseline, [*keys, "hour"])
        .withColumn("z_score", z_score(F.col("store_count"), F.col("mean_count"), F.col("std_count")))
    )
    return scored.select(
        *keys,
        "timestamp",
        "store_count",
        "date",
        "hour",
        "minute",
        "day_of_week",
        "day_num",
        daily_pct(F.col("store_count"), F.col("_peak")).alias("daily_pct"),
        "z_score",
        anomaly_flag(F.col("z_score"), threshold).alias("is_anomaly"),
    )
