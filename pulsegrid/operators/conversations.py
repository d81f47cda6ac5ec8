"""Conversation screening and conversation-level statistics.

A conversation's verdict depends only on its last message (greatest turn,
then latest ``sent_at``, then greatest text) and its number of distinct
turns; both are plain aggregates per ``conv_id``, so every conversation is
judged in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.calendar import utc_date
from pulsegrid.functions.guards import verdict


def last_messages(turns: DataFrame) -> DataFrame:
    """Per conversation: distinct turn count and the last message's fields."""
    t = turns.distinct()
    last = F.max(
        F.struct(
            F.col("turn"),
            F.col("sent_at"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
            F.col("role"),
        )
    ).alias("last")
    return t.groupBy("conv_id").agg(F.count_distinct("turn").alias("messages"), last)


def screen_conversations(turns: DataFrame) -> DataFrame:
    """One guard verdict per conversation."""
    lm = last_messages(turns)
    text = F.col("last.text")
    return lm.select(
        "conv_id",
        F.col("messages").cast("long").alias("messages"),
        F.col("last.turn").alias("last_turn"),
        F.col("last.role").alias("last_role"),
        F.length(text).cast("int").alias("last_length"),
        verdict(text, F.col("messages")).alias("verdict"),
        F.col("last.sent_at").alias("last_sent_at"),
    )


SCREEN_COLUMNS = ("conv_id", "messages", "last_turn", "last_role", "last_length", "verdict")


def conversation_stats(turns: DataFrame) -> DataFrame:
    """Message counts by role, time span, characters and whether the
    conversation ends with an unanswered user message."""
    t = turns.distinct()
    role = F.lower("role")
    last = F.max(F.struct("turn", "sent_at", F.col("text"), role.alias("r"))).alias("last")
    return t.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(role == "user", F.lit(1))).alias("user_rows"),
        F.count(F.when(role == "assistant", F.lit(1))).alias("assistant_rows"),
        F.max("turn").alias("max_turn"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.sum(F.length(F.coalesce(F.col("text"), F.lit("")))).cast("long").alias("total_chars"),
        last,
    ).select(
        "conv_id", "rows", "user_rows", "assistant_rows", "max_turn", "first_sent_at",
        "last_sent_at", "total_chars", (F.col("last.r") == "user").alias("ends_with_user"),
    )


def guard_verdicts_by_day(screened: DataFrame) -> DataFrame:
    """Conversations per UTC day of their last message and verdict."""
    counts = screened.groupBy(utc_date(F.col("last_sent_at")).alias("day"), "verdict").agg(
        F.count(F.lit(1)).alias("conversations")
    )
    w = Window.partitionBy("day")
    return counts.withColumn(
        "share_pct", F.lit(100.0) * F.col("conversations") / F.sum("conversations").over(w)
    )


def approx_active_conversations_by_day(turns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct conversations and exact messages per UTC day."""
    return turns.groupBy(utc_date(F.col("sent_at")).alias("day")).agg(
        F.approx_count_distinct("conv_id", rsd).alias("conversations"),
        F.count(F.lit(1)).alias("messages"),
    )


def usage_by_conversation(usage: DataFrame, screened: DataFrame) -> DataFrame:
    """Requests, calls, tokens and cost per conversation with its verdict."""
    per_conv = usage.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("generations").cast("long").alias("generations"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.sum("total_cost").alias("total_cost"),
    )
    return per_conv.join(screened.select("conv_id", "verdict"), "conv_id", "left")
