"""Model-usage and conversation reports over the chat logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import conversations as cv
from pulsegrid.operators import usage as us
from pulsegrid.operators.outage_requests import requests_during_outages as requests_in_outages
from pulsegrid.operators.runs import outage_episodes
from pulsegrid.plans.common import observed
from pulsegrid.session import materialize
from pulsegrid.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _usage(spark: SparkSession, root: str) -> DataFrame:
    return us.llm_usage_by_trace(
        _t(spark, root, "traces"),
        _t(spark, root, "generations"),
        _t(spark, root, "tool_spans"),
        _t(spark, root, "model_prices"),
    )


def price_generations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct model call priced."""
    return us.price_generations(_t(spark, root, "generations"), _t(spark, root, "model_prices")).select(
        *us.PRICED_COLUMNS
    )


def llm_usage_by_trace(spark: SparkSession, root: str) -> DataFrame:
    """Calls, tokens, cost and latency per chat request."""
    return _usage(spark, root)


def llm_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily tokens and cost per model."""
    return us.llm_usage_totals(_t(spark, root, "generations"), _t(spark, root, "model_prices"))


def expensive_traces_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The most expensive requests."""
    return us.expensive_traces_top(_usage(spark, root), k)


def cache_hit_ratio_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Prompt-cache effectiveness per model and day."""
    return us.cache_hit_ratio_by_day(_t(spark, root, "generations"))


def unknown_model_generations(spark: SparkSession, root: str) -> DataFrame:
    """Models in the usage logs that have no price."""
    return us.unknown_model_generations(_t(spark, root, "generations"), _t(spark, root, "model_prices"))


def tool_latency_by_tool(spark: SparkSession, root: str) -> DataFrame:
    """Latency profile and errors per tool."""
    return us.tool_latency_by_tool(_t(spark, root, "tool_spans"))


def trace_span_digest(spark: SparkSession, root: str) -> DataFrame:
    """Tool calls as tracing spans."""
    return us.trace_span_digest(_t(spark, root, "tool_spans"))


def orphan_usage_records(spark: SparkSession, root: str) -> DataFrame:
    """Usage records that do not line up with a request."""
    return us.orphan_usage_records(
        _t(spark, root, "traces"), _t(spark, root, "generations"), _t(spark, root, "tool_spans")
    )


def tool_calls_per_request(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of tool calls and model rounds per request."""
    return us.tool_calls_per_request(_usage(spark, root))


def trace_latency_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Request wall time split into model, tool and other time."""
    return us.trace_latency_breakdown(
        _t(spark, root, "traces"), _t(spark, root, "generations"), _t(spark, root, "tool_spans")
    )


def tool_output_fields(spark: SparkSession, root: str) -> DataFrame:
    """Errors, row counts and anomalies in the tools' JSON results."""
    return us.tool_output_fields(_t(spark, root, "tool_spans"))


def screen_conversations(spark: SparkSession, root: str) -> DataFrame:
    """One guard verdict per conversation."""
    return cv.screen_conversations(_t(spark, root, "chat_turns")).select(*cv.SCREEN_COLUMNS)


def conversation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shape of each conversation."""
    return cv.conversation_stats(_t(spark, root, "chat_turns"))


def guard_verdicts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Conversations per day and verdict."""
    return cv.guard_verdicts_by_day(cv.screen_conversations(_t(spark, root, "chat_turns")))


def approx_active_conversations_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate active conversations per day."""
    return cv.approx_active_conversations_by_day(_t(spark, root, "chat_turns"))


def usage_by_conversation(spark: SparkSession, root: str) -> DataFrame:
    """Cost and tokens per conversation with its guard verdict."""
    return cv.usage_by_conversation(_usage(spark, root), cv.screen_conversations(_t(spark, root, "chat_turns")))


def answer_cache_savings(spark: SparkSession, root: str) -> DataFrame:
    """What caching the answers to repeated opening questions would save a day."""
    return us.answer_cache_savings(_t(spark, root, "traces"), _usage(spark, root))


def requests_during_outages(spark: SparkSession, root: str) -> DataFrame:
    """Chat requests under way during each outage of any metric."""
    outages = materialize(outage_episodes(observed(spark, root, shared=True)))
    return requests_in_outages(outages, _t(spark, root, "traces"))
