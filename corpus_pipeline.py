"""Prepare a training corpus: drop toxic documents and near copies, redact secrets, mix sources, encode.

Each stage takes (spark, docs, root), docs being what the stage before it
returned, written as Parquet and read again; ``root`` holds the tables
``documents`` and ``labels``. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import jaccard, mixing, secret_scan, sentencepiece_scan, toxicity
from pulsegrid.session import materialize
from pulsegrid.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score under 0.7; the network learns from labelled ones outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = toxicity.fit_documents(docs, read_table(spark, root, "labels").where(~held_out))
    return docs.where(toxicity.toxicity_of("text", weights) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by a Jaccard similarity of 0.8 or more over 5-word shingles."""
    return jaccard.without_linked(docs, width=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, a mark in place of each secret."""
    return secret_scan.redact_secrets(docs, secret_scan.fit_ratios(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """What a mix of the sources, weighted 3, 1, 2 in turn, takes; a document may come once for each of two passes."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_scan.encoded_and_checked(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
