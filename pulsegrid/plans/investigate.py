"""Investigation tools over the enriched table built from the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.periods import Period
from pulsegrid.operators import investigate as inv
from pulsegrid.operators.tool_calls import replay_calls
from pulsegrid.plans.availability import enrich_readings
from pulsegrid.plans.common import enriched
from pulsegrid.session import run_dir
from pulsegrid.sources.availability_table import read_parquet
from pulsegrid.sources.tables import read_table

DEFAULT_ADHOC_SQL = (
    "SELECT metric, date, count(*) AS points, max(store_count) AS peak, "
    "count_if(is_anomaly) AS anomalies FROM availability "
    "GROUP BY metric, date ORDER BY metric, date"
)


def anomaly_drilldown(
    spark: SparkSession, root: str, date: str | None = None, hour: int | None = None, k: int = 20
) -> DataFrame:
    """Most extreme flagged readings under optional day and hour filters."""
    return inv.anomaly_drilldown(enriched(spark, root, row_frames=False), date, hour, k)


def anomaly_context(spark: SparkSession, root: str, date: str | None = None, hour: int | None = None) -> DataFrame:
    """All-row statistics under the drill-down filters."""
    return inv.anomaly_context(enriched(spark, root, row_frames=False), date, hour)


def period_filter(spark: SparkSession, root: str, period: Period = Period()) -> DataFrame:
    """Enriched rows inside a structured period."""
    return inv.period_filter(enriched(spark, root, row_frames=False), period)


def compare_periods(
    spark: SparkSession,
    root: str,
    period_a: Period = Period(),
    period_b: Period = Period(),
    label_a: str = "Period A",
    label_b: str = "Period B",
) -> DataFrame:
    """Side-by-side statistics of two periods per metric (empty periods,
    the default, keep every row), e.g. ``Period(hour_start=18, hour_end=22)``
    against ``Period(day_of_week="Saturday", hour_start=18, hour_end=22)``."""
    return inv.compare_periods(enriched(spark, root, row_frames=False), period_a, period_b, label_a, label_b)


def adhoc_select(spark: SparkSession, root: str, sql: str = DEFAULT_ADHOC_SQL, args: dict | None = None) -> DataFrame:
    """A trusted caller's SELECT over ``availability``: full count, first 50 rows."""
    return inv.adhoc_select(spark, enriched(spark, root), sql, args)


def replay_tool_calls(spark: SparkSession, root: str, table: str | None = None, metric: str = "stores.visible.all") -> DataFrame:
    """The assistant's logged anomaly and comparison calls answered anew, to check the figures that users were given.

    ``table`` is the folder of the stored availability table, of which only the
    rows of ``metric`` are read; without it, the table is built first.
    """
    stored = read_parquet(spark, table) if table else enrich_readings(spark, root, run_dir(spark, "availability"))
    return replay_calls(read_table(spark, root, "tool_spans"), stored.where(F.col("metric") == metric))
