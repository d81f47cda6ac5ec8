"""Training-data jobs over the tables of one folder, each a function (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import jaccard, maxent, mixing, neighbours, packing, quality, secret_scan, sentencepiece_scan, token_files, toxicity, vector_codes, warc
from pulsegrid.session import run_dir
from pulsegrid.sources.tables import read_table


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the format rules' spans and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_ratios(docs))
    counts = [F.expr(f"size(filter(secret_spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in secret_scan.KINDS]
    base = found.withColumn("base", F.expr("filter(secret_spans, s -> s.kind != 'random')"))
    return base.select(
        "doc_id", *counts[:3], F.sha2(secret_scan.span_list("base"), 256).alias("base_sha256"),
        secret_scan.span_list("secret_spans").alias("spans"), counts[3],
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.taken_words(mixing.mix(mixing.sized_rows(docs).drop("text")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, copies as revisits, and list the records read back."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    rated = quality.apply_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum in them."""
    path = run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer)
    return token_files.read_token_index(spark, path)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their 4-word shingles."""
    return jaccard.linked_documents(read_table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_scan.encoded_and_checked(read_table(spark, root, "documents"), model)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = toxicity.fit_documents(docs, read_table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, weights)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a tenth of them, chosen by id, is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = maxent.score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def vector_codes_and_errors(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all vectors, with their errors and the codebooks' checksum."""
    return vector_codes.encode_vectors(read_table(spark, root, "embeddings"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
