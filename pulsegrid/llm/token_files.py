"""Token files: Parquet with one list of token ids for each document.

Ids are dictionary-encoded (delta-encoded where a dictionary doesn't pay),
row groups are small enough for one read, and column and page indexes let a
reader fetch the ids of some documents, or only the lengths of all. Files and
the rows in them follow doc_id, so a document's place in the whole token
stream is a running sum over the small length column.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.session import materialize

WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
CACHED_PIECES = 1_000_000
_LETTERS = "a-z\xdf-\xf6\xf8-\xff"
#: What the tokenizer's own pattern finds in lower-case text of ASCII and Western letters.
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")
#: Latin-1 bytes of such text before it is lower-cased.
PLAIN = bytes([*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)])
WORD_AS_IS = re.compile(r"[^ \t-\r]+")


#: The tokenizer's signs for the UTF-8 bytes that have no visible Latin-1 character.
BYTE_SIGNS = {128 + i: 290 + i for i in range(33)} | {173: 323}


def is_plain(text: str) -> bool:
    """Whether ``PIECE`` splits ``text``. Anything else, and the start of a special token, is left to the tokenizer."""
    try:
        return not text.encode("latin-1").translate(None, PLAIN) and "<|" not in text
    except UnicodeEncodeError:
        return False


class WordEncoder(dict):
    """Encodes texts whose tokenizer lower-cases, drops white space and never joins letters, digits and signs.

    Texts fall into pieces that the tokenizer encodes apart from one another. The
    ids of each distinct piece are looked up here, and made once while they stay cached.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if is_plain(piece):
            found = [x.id for x in self.merge(piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = ids = array("i", found).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text; none for a null text."""
        if len(self) > CACHED_PIECES:
            self.clear()
        if not text:
            return b""
        if is_plain(text):
            pieces = PIECE.findall(text.lower())
        else:
            words = WORD_AS_IS.findall(text)
            pieces = [x for w in words for x in (PIECE.findall(w.lower()) if is_plain(w) else [w])]
        return b"".join(map(self.__getitem__, pieces))


_encoders: dict[str, WordEncoder] = {}


def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, n_tokens, ids) of each row, in its order; ``end_id`` ends every document, also an empty one."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [encoder.encode(x) + end for x in part.column(1).to_pylist()]
                n = pa.array([len(x) // 4 for x in ids], pa.int32())
                ends = pa.array([0, *pa.compute.cumulative_sum(n).to_pylist()], pa.int32())
                flat = pa.Array.from_buffers(pa.int32(), len(data := b"".join(ids)) // 4, [None, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column(0), n, pa.ListArray.from_arrays(ends, flat)], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens int, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order, null first."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ordered, tokenizer, end_id).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, data = ids.offsets.to_pylist(), memoryview(ids.values.buffers()[1]).cast("B")
            at = ids.values.offset
            sums = [zlib.crc32(data[4 * (at + a) : 4 * (at + b)]) for a, b in zip(ends, ends[1:])]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    files = spark.read.parquet(path).select("doc_id", "n_tokens", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "ids")
    rows = materialize(files.mapInArrow(checksum, "doc_id long, n_tokens int, file string, row long, ids_crc32 long"))
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_file = rows.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    firsts = by_file.select("file", before(Window.orderBy("file")).alias("file_start"))
    within = rows.withColumn("start", before(Window.partitionBy("file").orderBy("row")))
    return within.join(firsts, "file").select(
        "doc_id", (F.col("start") + F.col("file_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"
    )


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """Ids of some documents; row groups and pages without them are skipped."""
    return spark.read.parquet(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")
