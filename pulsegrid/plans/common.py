"""Shared inputs of the plans: deduplicated observations and the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators.dedupe import dedupe_readings, observations
from pulsegrid.operators.enrich import enrich
from pulsegrid.operators.sequence import DEFAULT_BLOCK_ROWS
from pulsegrid.session import materialize
from pulsegrid.sources.tables import read_table


def deduped(spark: SparkSession, root: str) -> DataFrame:
    """One reading per metric and timestamp, with its provenance."""
    return dedupe_readings(read_table(spark, root, "readings"))


def observed(spark: SparkSession, root: str, shared: bool = False) -> DataFrame:
    """``metric, timestamp, store_count`` after deduplication.

    ``shared=True`` materialises the result once in the shared checkpoint
    folder, for plans that read it from several branches.
    """
    obs = observations(read_table(spark, root, "readings"))
    return materialize(obs) if shared else obs


def enriched(
    spark: SparkSession,
    root: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_rn: bool = False,
    row_frames: bool = True,
) -> DataFrame:
    """The enriched availability table computed from the readings feed
    (``keep_rn`` adds each row's position in its metric's series;
    ``row_frames=False`` omits the order-dependent columns, see
    :func:`pulsegrid.operators.enrich.enrich`)."""
    return enrich(
        observed(spark, root, shared=True), block_rows=block_rows, keep_rn=keep_rn, row_frames=row_frames
    )
