"""One reading per metric and timestamp.

Overlapping export files and repeated deliveries give several readings for
the same ``(metric, ts)``.  The kept reading is the first by
``(source_file, position, reading_id, store_count)`` in byte order, which is
the first-file-wins rule of the export pipeline made deterministic.

The choice is an ordinary aggregate: ``min`` of a struct whose fields are
the sort key.  Spark sorts the rows for it, since the struct holds text.  Rows
are therefore dealt out by key first: a task that scans files only passes its
rows on, however many a compressed file holds, and each key is sorted once, by
time before the metric's name, as names that begin alike are slow to compare.
A hot metric spreads over partitions because the key includes ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP_ORDER = ("source_file", "position", "reading_id", "store_count")


def dedupe_readings(readings: DataFrame, keys: tuple[str, ...] = ("metric",)) -> DataFrame:
    """Drop null counts, keep the first reading per ``(*keys, ts)``.

    Returns ``*keys, timestamp, store_count, source_file, position, reading_id``.
    """
    first = F.min(F.struct(*[F.col(c) for c in KEEP_ORDER])).alias("k")
    return (
        readings.where(F.col("store_count").isNotNull())
        .repartition(*keys, "ts")
        .groupBy("ts", *keys)
        .agg(first)
        .select(
            *keys,
            F.col("ts").alias("timestamp"),
            F.col("k.store_count").alias("store_count"),
            F.col("k.source_file").alias("source_file"),
            F.col("k.position").alias("position"),
            F.col("k.reading_id").alias("reading_id"),
        )
    )


def observations(readings: DataFrame, keys: tuple[str, ...] = ("metric",)) -> DataFrame:
    """Deduplicated ``(*keys, timestamp, store_count)``."""
    return dedupe_readings(readings, keys).select(*keys, "timestamp", "store_count")


def duplicate_conflicts(readings: DataFrame) -> DataFrame:
    """Keys whose readings disagree, with the value deduplication keeps."""
    return (
        readings.where(F.col("store_count").isNotNull())
        .groupBy("metric", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("store_count").alias("n_values"),
            F.min("store_count").alias("min_count"),
            F.max("store_count").alias("max_count"),
            F.min(F.struct(*[F.col(c) for c in KEEP_ORDER])).alias("k"),
        )
        .where(F.col("n_values") >= 2)
        .select(
            "metric",
            F.col("ts").alias("timestamp"),
            "n_rows",
            "n_values",
            "min_count",
            "max_count",
            F.col("k.store_count").alias("kept_count"),
        )
    )
