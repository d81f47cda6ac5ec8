"""SentencePiece encoding and decoding of texts of any length.

Ids are those that the SentencePiece library gives for the whole text. Giant
texts are cut into chunks that many tasks encode. A cut lies between two
characters that no piece of the vocabulary holds next to one another: no merge
can cross it, so the chunks' ids, joined, are the ids of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Texts whose ids are Python numbers at the same time, which take nine times the memory of an array's.
TEXTS_AT_ONCE = 64
#: Rows that a task returns together.
ROWS_AT_ONCE = 256


class Pieces:
    """A model file's encoder, and where its texts can be cut."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = sp = SentencePieceProcessor(model_file=path)
        special = (sp.is_control, sp.is_unknown, sp.is_byte)
        found = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not any(f(i) for f in special)]
        self.pairs = {x[i : i + 2] for x in found for i in range(len(x) - 1)}
        chars = set("".join(found))
        # The library puts a space before what it encodes; this character, part of no piece, keeps it off a chunk.
        self.mark = next(c for c in map(chr, range(1, 0x110000)) if c not in chars)
        self.before = len(sp.encode(self.mark))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        some = (texts[i : i + TEXTS_AT_ONCE] for i in range(0, len(texts), TEXTS_AT_ONCE))
        return [np.array(ids, np.int32) for x in some for ids in self.model.encode(x, num_threads=1)]

    def chunks(self, text: str, size: int) -> Iterator[str]:
        """``text`` with its leading space, all spaces visible, cut at the first possible place after every ``size`` characters."""
        text, start = (" " + text).replace(" ", SPACE), 0
        while start < len(text):
            end = start + size
            while text[end - 1 : end + 1] in self.pairs:
                end += 1
            yield text[start:end]
            start = end

    def encode_chunks(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of each chunk within its text."""
        return [x[self.before :] for x in self.encode([self.mark + x for x in chunks])]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``."""
        return self.model.decode(ids.tolist())


_pieces: dict[str, Pieces] = {}


def load(path: str) -> Pieces:
    """The vocabulary of a model file, loaded once in each Python process."""
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


def encoded_and_checked(docs: DataFrame, model: str, chunk_chars: int = 50_000) -> DataFrame:
    """(doc_id, n_pieces, ids, n_chunks, text_crc32) of each row of ``docs`` (doc_id, text); a null or empty text has no ids.

    The checksum is that of the text decoded from ``ids``. It equals
    ``crc32(text)`` of the source, which a reader can verify without it. Texts
    of over ``chunk_chars`` characters are encoded in chunks by many tasks; the
    result is that of the whole text.
    """

    def checksum(ids: np.ndarray) -> int:
        return crc32(load(model).decode(ids).encode("utf-8"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = load(model).encode([x or "" for x in part.column(1).to_pylist()])
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(map(checksum, ids), pa.int64())], ["doc_id", "ids", "text_crc32"])

    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([list(load(model).chunks(x, chunk_chars)) for x in batch], dtype=object)

    def part(chunks: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in chunks:
            yield pd.Series(load(model).encode_chunks(list(batch)), dtype=object)

    def checksums(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([checksum(x) for x in batch], dtype="int64")

    udf, each = F.pandas_udf, F.PandasUDFType.SCALAR_ITER
    docs = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    # Encoded and checked by one worker, a few rows at a time: what a task holds does not grow with its batches.
    short = docs.where(~giant).mapInArrow(whole, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, text_crc32 long")
    chunks = (
        docs.where(giant)
        .select("doc_id", F.monotonically_increasing_id().alias("row_id"), udf(cut, "array<string>", each)("text").alias("chunks"))
        .select("doc_id", "row_id", F.posexplode("chunks").alias("chunk", "text"))
        .repartition("row_id", "chunk")
    )
    encoded = chunks.select("doc_id", "row_id", "chunk", udf(part, "array<int>", each)("text").alias("ids"))
    parts = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    joined = encoded.groupBy("row_id", "doc_id").agg(parts.alias("parts"))
    joined = joined.select("doc_id", F.flatten(F.transform("parts", lambda p: p.ids)).alias("ids"), F.size("parts").alias("n_chunks"))
    every = short.select("doc_id", "ids", F.lit(1).alias("n_chunks"), "text_crc32").union(
        joined.select("doc_id", "ids", "n_chunks", udf(checksums, "long", each)("ids").alias("text_crc32"))
    )
    return every.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "n_chunks", "text_crc32")
