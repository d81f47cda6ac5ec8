"""Named input tables under a tables root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "readings",
    "metric_exports",
    "chat_turns",
    "traces",
    "generations",
    "tool_spans",
    "model_prices",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table; columns are pruned and filters pushed to
    the scan by the optimizer."""
    return spark.read.parquet(table_path(root, name))
