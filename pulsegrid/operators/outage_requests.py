"""Chat requests under way during outages: a join of overlapping intervals.

Both sides are cut into pieces of one hour, so that intervals that overlap share
an hour and meet by key. An interval that crosses hours or midnight has a piece in
each; every overlap is checked exactly, and requests are counted once for an outage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.calendar import WALL_CLOCK_UTC_OFFSET_HOURS, wall_seconds

HOUR_US = 3_600_000_000


def _hours(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.floor(start / HOUR_US), F.floor(end / HOUR_US))).alias("h")


def requests_during_outages(outages: DataFrame, traces: DataFrame) -> DataFrame:
    """``outages`` (metric, start_ts, duration_s) with the requests, conversations and failed requests that overlap each.

    An outage ends ``duration_s`` after its start, that instant excluded. A
    request lasts from ``started_at`` for ``latency_ms``, both ends included; a null, negative
    or non-finite latency counts as 0. ``failed`` requests have the status ``error``.
    """
    begin = (wall_seconds(F.col("start_ts")) + WALL_CLOCK_UTC_OFFSET_HOURS * 3600) * 1_000_000
    o = outages.select("metric", "start_ts", "duration_s", begin.alias("o_start"), (begin + F.col("duration_s") * 1_000_000 - 1).alias("o_last"))
    span = o.agg(F.min("o_start"), F.max("o_last")).first()
    ms = F.col("latency_ms")
    # Requests are cut to the time of all outages: a wrong latency of years makes no more pieces than that.
    length = F.when((ms > 0) & (ms < float("inf")), F.least(ms * 1000, F.lit(1e17))).otherwise(0.0)
    begun = F.unix_micros("started_at")
    t = traces.select("trace_id", "conv_id", (F.col("status") == "error").alias("failed"), begun.alias("t_start"), (begun + F.round(length).cast("long")).alias("t_last"))
    t = t.where((F.col("t_last") >= F.lit(span[0])) & (F.col("t_start") <= F.lit(span[1]))).distinct()
    cut = _hours(F.greatest("t_start", F.lit(span[0])), F.least("t_last", F.lit(span[1])))
    pairs = o.select("*", _hours(F.col("o_start"), F.col("o_last"))).join(t.select("*", cut), "h")
    pairs = pairs.where((F.col("t_start") <= F.col("o_last")) & (F.col("t_last") >= F.col("o_start")))
    # A request can have several rows and several hours in common with an outage.
    each = pairs.groupBy("metric", "start_ts", "trace_id", "conv_id").agg(F.coalesce(F.max("failed"), F.lit(False)).alias("failed"))
    counts = each.groupBy("metric", "start_ts").agg(
        F.count_distinct("trace_id").alias("requests"), F.count_distinct("conv_id").alias("conversations"),
        F.count_distinct(F.when(F.col("failed"), F.col("trace_id"))).alias("failed"),
    )
    return outages.select("metric", "start_ts", "duration_s").join(counts, ["metric", "start_ts"], "left").na.fill(0, ["requests", "conversations", "failed"])
