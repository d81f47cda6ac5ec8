"""The archive of hourly store counts and how readings extend it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.calendar import hour_start
from pulsegrid.functions.numeric import even


def archived_hours(history: DataFrame) -> DataFrame:
    """(metric, hour_start, store_count, source) of archive deliveries: the one loaded last counts, then the highest count."""
    last = F.max(F.struct("loaded_at", "store_count")).alias("last")
    hours = history.where("store_count is not null").groupBy("metric", "hour_start").agg(last)
    return hours.select("metric", "hour_start", F.col("last.store_count").alias("store_count"), F.lit("archive").alias("source"))


def observed_hours(obs: DataFrame) -> DataFrame:
    """(metric, hour_start, mean_count, readings) of deduplicated readings; the mean is rounded half to even."""
    mean = even(F.sum("store_count").cast("double") / F.count("*")).cast("long")
    return obs.groupBy("metric", hour_start(F.col("timestamp")).alias("hour_start")).agg(mean.alias("mean_count"), F.count("*").alias("readings"))


def extend_history(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """(metric, hour_start, store_count, source, readings) of the hours in ``stored`` or ``hours`` (see above).

    A stored hour keeps its count, because an hour of readings may be incomplete.
    """
    return stored.select("metric", "hour_start", "store_count", "source").join(hours, ["metric", "hour_start"], "full").select(
        "metric", "hour_start", F.coalesce("store_count", "mean_count").alias("store_count"),
        F.coalesce("source", F.lit("readings")).alias("source"), F.coalesce("readings", F.lit(0)).alias("readings"),
    )
