"""Investigation tools over the enriched table: drill-down, context
statistics, period filters and period comparison, and trusted ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pulsegrid.functions.aggregates import count_where, mean_pct_1dp
from pulsegrid.functions.numeric import away
from pulsegrid.functions.periods import Period, day_hour_filter

K = "metric"


def anomaly_drilldown(
    e: DataFrame, date: str | None = None, hour: int | None = None, k: int = 20
) -> DataFrame:
    """Most extreme flagged readings under optional date/hour filters."""
    w = Window.partitionBy(K).orderBy(F.abs("z_score").desc(), F.col("timestamp").asc())
    return (
        e.where(F.col("is_anomaly") & day_hour_filter(date, hour))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(
            K,
            "rank",
            "timestamp",
            "store_count",
            "z_score",
            "daily_pct",
            "hour",
            "minute",
            "day_of_week",
            F.date_format("date", "yyyy-MM-dd").alias("date"),
        )
    )


def _stats_where(cond: Column, prefix: str = "") -> list[Column]:
    v = F.when(cond, F.col("store_count"))
    return [
        count_where(cond).alias(prefix + "total_points"),
        count_where(cond & F.col("is_anomaly")).alias(prefix + "anomaly_count"),
        away(F.avg(v), 0).alias(prefix + "avg_count"),
        F.min(v).alias(prefix + "min_count"),
        F.max(v).alias(prefix + "max_count"),
        away(F.stddev_samp(v), 0).alias(prefix + "std_dev"),
    ]


def anomaly_context(e: DataFrame, date: str | None = None, hour: int | None = None) -> DataFrame:
    """Statistics of all rows under the drill-down filters, one row per metric.

    A conditional aggregate in one pass, so a metric without matching rows
    still gets its row (zero counts, null statistics).
    """
    return e.groupBy(K).agg(*_stats_where(day_hour_filter(date, hour)))


def period_filter(e: DataFrame, period: Period) -> DataFrame:
    """Rows inside a structured period."""
    return e.where(period.condition()).select(
        K, "timestamp", "store_count", "date", "hour", "day_of_week", "daily_pct", "is_anomaly"
    )


def compare_periods(
    e: DataFrame,
    period_a: Period,
    period_b: Period,
    label_a: str = "Period A",
    label_b: str = "Period B",
) -> DataFrame:
    """Side-by-side statistics of two (possibly overlapping) periods.

    Both periods are aggregated in the same pass over the table; the two
    sides are then unfolded into two rows per metric.
    """
    fields = ("total_points", "avg_count", "min_count", "max_count", "std_dev", "anomaly_count", "avg_daily_pct")
    aggs = []
    for side, period in (("a", period_a), ("b", period_b)):
        cond = period.condition()
        aggs += _stats_where(cond, f"{side}_")
        aggs.append(mean_pct_1dp(F.when(cond, F.col("daily_pct"))).alias(f"{side}_avg_daily_pct"))
    wide = e.groupBy(K).agg(*aggs)

    def side_struct(side: str, label: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.lit(label).alias("label"),
            *[F.col(f"{side}_{f}").alias(f) for f in fields],
        )

    return wide.select(K, F.inline(F.array(side_struct("a", label_a), side_struct("b", label_b)))).select(
        K, "side", "label", "total_points", "avg_count", "min_count", "max_count", "std_dev",
        "anomaly_count", "avg_daily_pct",
    )


def adhoc_select(
    spark: SparkSession,
    e: DataFrame,
    sql: str,
    args: dict | None = None,
    cap: int = 50,
    view: str = "availability",
) -> DataFrame:
    """Run a trusted caller's SELECT over the table registered as ``view``.

    Returns the first ``cap`` rows of the result with ``row_count``, the
    size of the full result, counted on the cluster.  An empty result gives
    one row of nulls with ``row_count`` 0.
    """
    e.createOrReplaceTempView(view)
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    total = result.count()
    if not total:
        schema = StructType([StructField(f.name, f.dataType) for f in result.schema] + [StructField("row_count", LongType())])
        return spark.createDataFrame([(*(None for _ in result.columns), 0)], schema)
    return result.limit(cap).withColumn("row_count", F.lit(total).cast("long"))
