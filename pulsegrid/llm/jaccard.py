"""Jaccard self-join of documents on word shingles, returned as groups of linked documents.

1. Equal shingle sets collapse to one representative.
2. Similar documents fall into candidate groups: those that agree on a whole
   band of MinHash values. There are so many bands that two linked documents
   agree on none with a probability below ``MISSED``; documents that only share
   a passage rarely agree on one.
3. Within a group, linked documents form subgroups, each with the union of its
   members' shingles. A document's overlap with the union bounds its
   similarity to every member; only subgroups that could qualify are opened
   and compared member by member.

Groups of over ``BLOCK`` documents are worked on in blocks, whose subgroups
then meet by one member each; only groups that stay divided after that compare
block with block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.session import materialize

BLOCK = 1000
#: MinHash values in a band, and the most that a link's chance to be missed may be.
BAND = 7
MISSED = 1e-7
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte, A-Z as a-z, and for white space none.
_BYTES = np.random.default_rng(2).integers(1, 1 << 64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    odd = 0x2545F4914F6CDD1D
    both = np.full((2, n), [[odd], [pow(odd, -1, 1 << 64)]], np.uint64)
    both[:, 0] = 1
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word of ``text``, A-Z lower-cased.

    A word's hash is a polynomial of its bytes, taken from running sums over
    the whole text, so no word is handled on its own.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(12, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A text with fewer words than ``width`` has its whole word sequence as the
    only shingle; one without words has none.
    """
    h = word_hashes(text)
    if not len(h):
        return np.empty(0, np.uint64)
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(len(h), width), np.uint64)
    for i in range(min(len(h), width)):
        out = _mixed(out * _MIX + h[i : i + n])
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


@cache
def _permutations(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Constants of the hash functions whose minima make up the bands for a similarity of ``percent``."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND)) if percent < 100 else 1
    drawn = np.random.default_rng(1).integers(0, 1 << 32, (2, bands * BAND), np.uint64).astype(np.uint32)
    return drawn[0], drawn[1] | np.uint32(1)


def band_signatures(s: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each band of the set's MinHash values; none for an empty set."""
    if not len(s):
        return np.empty(0, np.int64)
    flips, factors = _permutations(percent)
    x, least = (s >> np.uint64(32)).astype(np.uint32)[:, None], np.full(len(flips), 0xFFFFFFFF, np.uint32)
    room = np.empty((min(len(x), 256), len(flips)), np.uint32)
    for i in range(0, len(x), 256):
        hashed = np.bitwise_xor(x[i : i + 256], flips, out=room[: len(x) - i])
        np.multiply(hashed, factors, out=hashed)
        np.minimum(least, hashed.min(axis=0), out=least)
    bands = least.astype(np.uint64).reshape(-1, BAND)
    out = np.arange(len(bands), dtype=np.uint64)
    for i in range(BAND):
        out = _mixed(out * _MIX + bands[:, i])
    return out.view(np.int64)


def shingled(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, signatures) of each row of ``docs`` (doc_id, text)."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sets = [shingle_set(x, width) for x in part.column(1).to_pylist()]
                found = [band_signatures(s, percent) for s in sets]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signatures"])

    return docs.select("doc_id", "text").mapInArrow(shingle, "doc_id long, n_shingles long, digest binary, signatures array<long>")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Elements that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) else 0


class _Subgroup:
    """Linked documents with the union of their shingles."""

    def __init__(self) -> None:
        self.labels: set[int] = set()
        self.sets: list[np.ndarray] = []
        self.union, self.new = np.empty(0, np.uint64), []

    def add(self, labels: set[int], sets: list[np.ndarray]) -> None:
        self.labels |= labels
        self.sets += sets
        self.new += sets

    def links(self, s: np.ndarray, percent: int) -> bool:
        """Whether ``s`` is linked with a member; members are compared only if the union's overlap allows a link."""
        if self.new:
            self.union, self.new = np.unique(np.concatenate([self.union, *self.new])), []
        if 100 * _common(s, self.union) < percent * len(s):
            return False
        near = (x for x in self.sets if percent * max(len(s), len(x)) <= 100 * min(len(s), len(x)))
        return any(100 * (c := _common(s, x)) >= percent * (len(s) + len(x) - c) for x in near)


def merged_labels(labels: list[int], sets: list[np.ndarray], percent: int) -> dict[int, int]:
    """Smallest label that links between ``sets`` connect each label with; equal labels are connected already."""
    holder: dict[int, _Subgroup] = {}
    subgroups: list[_Subgroup] = []
    for label, s in zip(labels, sets):
        mine = holder.get(label)
        hit = [g for g in subgroups if g is mine or g.links(s, percent)]
        if not hit:
            hit = [_Subgroup()]
            subgroups += hit
        into = hit[0]
        for g in hit[1:]:
            into.add(g.labels, g.sets)
            subgroups.remove(g)
            holder.update(dict.fromkeys(g.labels, into))
        into.add({label}, [s])
        holder[label] = into
    return {label: min(g.labels) for g in subgroups for label in g.labels}


def _verified(members: DataFrame, percent: int, *task: str) -> DataFrame:
    """(a, b) label pairs connected by links among the ``members`` (label, shingles) of each task."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for batch in batches for r in batch.itertuples(index=False))
        for _, group in groupby(rows, key=lambda r: r[2:]):
            labels, sets = zip(*((r[0], np.frombuffer(r[1], np.uint64)) for r in group))
            pairs = [(k, v) for k, v in merged_labels(labels, sets, percent).items() if k != v]
            if pairs:
                yield pd.DataFrame(pairs, columns=["a", "b"])

    dealt = members.select("label", "shingles", *task).repartition(*task).sortWithinPartitions(*task, "label")
    return dealt.mapInPandas(verify, "a long, b long")


def _relabelled(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``members`` with the labels that ``pairs`` connect made one."""
    found = connected_components(pairs).select(F.col("id").alias("old"), F.col("component").alias("new"))
    joined = members.join(found, F.col("label") == F.col("old"), "left")
    return joined.withColumn("label", F.coalesce("new", "label")).drop("old", "new")


def _candidate_sets(docs: DataFrame, groups: DataFrame, width: int) -> DataFrame:
    """(label, shingles, component, block) of the documents in candidate ``groups`` (id, component)."""

    def shingle(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shingle_set(x, width).tobytes() for x in batch])

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = docs.join(materialize(groups.join(sizes, "component")), F.col("doc_id") == F.col("id"))
    shingles = F.pandas_udf(shingle, "binary", F.PandasUDFType.SCALAR_ITER)("text")
    return members.select(F.col("id").alias("label"), shingles.alias("shingles"), "component", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "blocks")


def linked_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents are linked when ``100 * common >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest doc_id that links lead to.
    Null and empty texts have no shingles and no links. Rows that share a
    doc_id count as one document; a null doc_id is its own null component.
    """
    docs = docs.select("doc_id", "text")
    rows = materialize(shingled(docs, width, percent))
    alike = materialize(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    firsts = rows.join(alike.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    signed = firsts.select(F.col("doc_id").alias("a"), F.explode("signatures").alias("signature"))
    # Minima are aggregated before they are joined back, so a signature of very many documents is no hot group.
    shared = signed.groupBy("signature").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    candidates = signed.join(shared, "signature").where("a != b").select("a", "b")
    members = materialize(_candidate_sets(docs, connected_components(candidates), width))
    pairs = materialize(_verified(members, percent, "component", "block"))
    divided = members.where("blocks > 1")
    if not divided.isEmpty():
        pairs = materialize(pairs.union(_links_between_blocks(divided, pairs, percent)))
    linked = connected_components(pairs)
    return (
        rows.select("doc_id", "n_shingles", "digest")
        .join(alike.join(linked, F.col("first_id") == F.col("id"), "left"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def _links_between_blocks(members: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Label pairs connected by links between blocks of one candidate group."""
    members = materialize(_relabelled(members, pairs))
    one_each = members.groupBy("component", "label").agg(F.min_by("shingles", F.length("shingles")).alias("shingles"))
    tasks = F.ceil(F.count("*").over(Window.partitionBy("component")) / BLOCK)
    met = materialize(_verified(one_each.withColumn("part", F.pmod(F.xxhash64("label"), tasks)), percent, "component", "part"))
    members = materialize(_relabelled(members, met))
    open_still = members.groupBy("component").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    crossed = (
        members.join(open_still.select("component"), "component", "left_semi")
        .withColumn("other", others)
        .where("other != block")
        .withColumn("one", F.least("block", "other"))
        .withColumn("two", F.greatest("block", "other"))
    )
    return met.union(_verified(crossed, percent, "component", "one", "two"))


def without_linked(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, for each group of linked ones."""
    found = linked_documents(docs, width, percent)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
