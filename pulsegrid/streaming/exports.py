"""Continuous ingestion of raw export files.

Export rows (``file_path, content, received_at``) land as Parquet files; each
micro-batch parses its files exactly as the batch ingestion does and merges
their cells into a keyed observation table, which keeps, per (metric,
timestamp), the cell with the lowest file path, then position, then value -
whenever it arrived.  The stream itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.calendar import WALL_CLOCK_UTC_OFFSET_HOURS, wall_seconds
from pulsegrid.operators.upsert import merge_min_by_key
from pulsegrid.sources.exports import dedupe_export_cells, ingest_exports, kept_cells_by_file
from pulsegrid.streaming import keyed_table as kt

EXPORTS_DDL = "file_path STRING, content STRING, received_at TIMESTAMP"


def start_exports_ingest(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge the cells of landing export files into the observation table at ``out``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_min_by_key(spark, dedupe_export_cells(batch), out, order=("file_path", "position", "store_count"))

    return _start(ingest_exports(_source(spark, landing, files_per_batch)), sink, checkpoint, available_now)


def _source(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(EXPORTS_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("update").foreachBatch(kt.stable_batch(sink)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def observations_table(spark: SparkSession, out: str) -> DataFrame:
    return kt.read_table(spark, out).select("metric", "timestamp", "store_count", "file_path", "position")


def start_late_exports(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 4, available_now: bool = True
) -> StreamingQuery:
    """Keep one line for each distinct export file at ``out``: its kept cells, the
    last time it covers and when it first arrived.

    A file delivered again changes its line only if that delivery was the
    earlier one, whatever order the two are read in.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_min_by_key(spark, kept_cells_by_file(batch), out, key=("file_path", "content_sha256"), order=("received_at",), ts="last_ts")

    return _start(_source(spark, landing, files_per_batch), sink, checkpoint, available_now)


def late_exports(spark: SparkSession, out: str, late_after_s: int = 86_400) -> DataFrame:
    """Per metric: files, late ones (received more than ``late_after_s`` after
    their last timestamp), the cells in these, and the longest delay of any file."""
    event_s = wall_seconds(F.col("last_ts")) + WALL_CLOCK_UTC_OFFSET_HOURS * 3600
    files = kt.read_table(spark, out).withColumn("delay_s", F.unix_seconds("received_at") - event_s)
    late = F.col("delay_s") > late_after_s
    return files.groupBy("metric").agg(
        F.count("*").alias("files"), F.count_if(late).alias("late_files"),
        F.sum(F.when(late, F.col("cells")).otherwise(0)).alias("late_cells"), F.max("delay_s").alias("max_delay_s"),
    )
