"""Live jobs over the chat and usage logs: guard verdicts per conversation,
hourly usage per model and hourly request outcomes.

The logs are delivered at least once.  A verdict is the same however often a
turn arrives, so that job keeps one small state for each conversation.  The
hourly jobs keep the distinct rows in a table by day and recompute the hours
that a micro-batch touched; their streams keep no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.guards import verdict
from pulsegrid.functions.pricing import PRICE_COLUMNS, TOKEN_COLUMNS, input_cost_dec, output_cost_dec, tokens
from pulsegrid.streaming import keyed_table as kt

CHAT_TURNS_DDL = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, sent_at TIMESTAMP"
GENERATIONS_DDL = (
    "trace_id STRING, iteration INT, model STRING, input_tokens BIGINT, output_tokens BIGINT, "
    "cache_write_tokens BIGINT, cache_read_tokens BIGINT, latency_ms DOUBLE, created_at TIMESTAMP"
)
TRACES_DDL = (
    "trace_id STRING, conv_id BIGINT, message STRING, status STRING, iterations INT, "
    "latency_ms DOUBLE, started_at TIMESTAMP"
)


def _source(spark: SparkSession, ddl: str, landing: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("update").foreachBatch(kt.stable_batch(sink)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _by_day(ts: str) -> dict[str, Column]:
    return {kt.PART_PREFIX + "date": F.to_date(ts)}


def _keep_hours(
    spark: SparkSession, batch: DataFrame, out: str, ts: str, aggregate: Callable[[DataFrame], DataFrame]
) -> None:
    """Add a batch's new rows to ``out/rows`` and replace the hours it touches
    in ``out/hours`` by ``aggregate`` over all their rows."""
    hour = F.window(ts, "1 hour").start.alias("window_start")
    batch = batch.where(F.col(ts).isNotNull())
    rows = kt.add_new_rows(spark, batch, f"{out}/rows", _by_day(ts)).select("*", hour)
    touched = batch.select(hour).distinct()
    hours = aggregate(rows.join(touched, "window_start", "left_semi"))
    kt.upsert_replace(spark, hours, f"{out}/hours", ("window_start",), _by_day("window_start"))


def start_chat_screening(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every conversation's guard verdict current as messages arrive.

    The state per conversation is its set of turn numbers and its last
    message so far (greatest turn, then latest send time, then text), so a
    late message with a greater turn still becomes the last one.
    """
    turns = _source(spark, CHAT_TURNS_DDL, landing, files_per_batch)
    last = F.max(
        F.struct("turn", "sent_at", F.coalesce(F.col("text"), F.lit("")).alias("text"), "role")
    ).alias("last")
    state = turns.groupBy("conv_id").agg(F.collect_set("turn").alias("turns"), last)

    def sink(batch: DataFrame, batch_id: int) -> None:
        n = F.size("turns").cast("long")
        verdicts = batch.select(
            "conv_id",
            n.alias("messages"),
            F.col("last.turn").alias("last_turn"),
            F.col("last.role").alias("last_role"),
            F.length("last.text").cast("int").alias("last_length"),
            verdict(F.col("last.text"), n).alias("verdict"),
        )
        kt.upsert_replace(spark, verdicts, out, ("conv_id",), kt.by_bucket(("conv_id",)))

    return _start(state, sink, checkpoint, available_now)


def start_usage_by_hour(
    spark: SparkSession, landing: str, prices: DataFrame, out: str, checkpoint: str,
    files_per_batch: int = 4, available_now: bool = True,
) -> StreamingQuery:
    """Hourly tokens and cost per model, at the prices of a static list."""
    p = prices.select(F.col("model").alias("_pm"), *[F.col(c).alias("p_" + c) for c in PRICE_COLUMNS])

    def hourly(calls: DataFrame) -> DataFrame:
        priced = calls.join(p, calls["model"] == p["_pm"], "left").select(
            "model", "window_start", *[tokens(c).alias(c) for c in TOKEN_COLUMNS], (input_cost_dec() + output_cost_dec()).alias("_cost")
        )
        return priced.groupBy("model", "window_start").agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("input_tokens").cast("long").alias("input_tokens"),
            F.sum("output_tokens").cast("long").alias("output_tokens"),
            F.sum(F.col("input_tokens") + F.col("output_tokens")).cast("long").alias("total_tokens"),
            F.sum("_cost").cast("double").alias("total_cost"),
        )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _keep_hours(spark, batch, out, "created_at", hourly)

    return _start(_source(spark, GENERATIONS_DDL, landing, files_per_batch), sink, checkpoint, available_now)


def start_request_status_by_hour(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly request counts by outcome (null status shown as ``unknown``)."""

    def hourly(requests: DataFrame) -> DataFrame:
        return requests.groupBy("window_start", F.coalesce(F.col("status"), F.lit("unknown")).alias("status")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("iterations").cast("long").alias("total_iterations"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Messages only tell requests apart, for which their digest is enough.
        _keep_hours(spark, batch.withColumn("message", F.sha2("message", 256)), out, "started_at", hourly)

    return _start(_source(spark, TRACES_DDL, landing, files_per_batch), sink, checkpoint, available_now)


def hours_table(spark: SparkSession, out: str) -> DataFrame:
    """Result of an hourly job."""
    return kt.read_table(spark, f"{out}/hours")


def table(spark: SparkSession, out: str) -> DataFrame:
    return kt.read_table(spark, out)
