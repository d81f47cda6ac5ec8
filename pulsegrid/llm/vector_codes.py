"""Short codes of vectors from small codebooks, in exact integer arithmetic.

A vector is cut into equal parts, and a part's code is the number of the
nearest entry in the codebook of its position. Codebooks are refined in rounds
that assign every part and move each entry to the mean of its parts.

Few entries are compared in full. Each part's distances to a few fixed pivots
are computed once and stored. In a round, the differences between them and an
entry's distances to the same pivots are lower bounds of the distance to that
entry: entries are tried in their order, until the next bound exceeds the
smallest distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import materialize

SCALE = 4096
#: Larger components have squared distances that a 64-bit integer can't hold.
LARGEST = 32768.0
PIVOTS = 4


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, v) of the vectors without null, non-finite or over-large components, ``v`` in steps of 1/4096."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size("embedding") > 0)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.where(F.coalesce(fine, F.lit(False))).select("vec_id", "label", steps.alias("v"))


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the last axes of two integer arrays."""
    return ((x.astype(np.int64) - y) ** 2).sum(-1)


def choose_pivots(books: np.ndarray) -> np.ndarray:
    """For each part position, up to ``PIVOTS`` entries of its codebook (part, entry, component), each far from those before it."""
    out = []
    for book in books:
        some = [0]
        while len(some) < min(PIVOTS, len(book)):
            some.append(int(np.argmax(distances(book[:, None], book[some]).min(1))))
        out.append(book[some])
    return np.array(out)


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry, the lower number if two are equally near."""
    between = np.sqrt(distances(book[:, None], pivots))
    bounds = np.abs(to_pivots[:, None] - between).max(2)
    # A little less than the computed difference, which floating point may round up.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-3, 0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best, at, left = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), len(book)), np.arange(len(x))
    for entry in order.T:
        left = left[bounds[left, entry[left]] <= best[left]]
        if not len(left):
            break
        e = entry[left]
        d = distances(x[left], book[e])
        nearer = (d < best[left]) | ((d == best[left]) & (e < at[left]))
        best[left[nearer]], at[left[nearer]] = d[nearer], e[nearer]
    return at, best


def _parts(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    """A binary column as an array (row, part, component)."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), parts, -1)


def _coded(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a batch, and the number and squared distance of each one's nearest entry (row, part)."""
    n = len(books)
    x, far = _parts(batch.column("v"), np.int32, n), _parts(batch.column("to_pivots"), np.float64, n)
    found = [nearest_entries(x[:, p], far[:, p], books[p], pivots[p]) for p in range(n)]
    return x, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _with_pivot_distances(rows: DataFrame, length: int, pivots: np.ndarray) -> DataFrame:
    """(vec_id, label, v, to_pivots) of vectors of ``length`` components, the last two as binary arrays."""
    parts, _, size = pivots.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((batch.num_rows, parts * size), np.int32)
            x[:, :length] = batch.column("v").flatten().to_numpy().reshape(-1, length)
            far = np.sqrt(distances(x.reshape(len(x), parts, 1, -1), pivots)).reshape(len(x), -1)
            both = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (x, far)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *both], ["vec_id", "label", "v", "to_pivots"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(measure, f"vec_id {kinds['vec_id']}, label {kinds['label']}, v binary, to_pivots binary")


def refine(rows: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks after one round: every entry at the rounded-down mean of the parts nearest to it, unused ones unchanged."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            x, at, _ = _coded(batch, books, pivots)
            for p in range(len(books)):
                np.add.at(sums[p], at[:, p], x[:, p])
                n[p] += np.bincount(at[:, p], minlength=books.shape[1])
        used = np.flatnonzero(np.repeat(n.ravel(), books.shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(n.ravel(), books.shape[2])[used])], ["place", "total", "n"]
        )

    new = books.copy().ravel()
    every = rows.mapInArrow(totals, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    for place, total, n in every.collect():
        new[place] = total // n
    return new.reshape(books.shape)


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable row of ``vectors`` (vec_id, embedding, label).

    Codebooks start as the parts of the rows with the smallest ids, fewer than
    ``entries`` if the table is smaller. ``code`` has two hex digits for each part, ``error`` is the
    squared distance between the vector and its entries, ``label_error`` the sum over
    rows of the same label, null labels together. The checksum is that of all
    final entries' components as decimal numbers.

    Vectors that are null or empty, hold a null or non-finite component or one
    of 32768 or more, or have another length than that of the smallest usable id
    are left out. A length that ``parts`` doesn't divide is filled up with
    zeros. Rows that repeat an id are coded each on its own; null ids come last.
    """
    usable = usable_vectors(vectors)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "v").select("v").limit(entries).collect()
    schema = f"vec_id {dict(usable.dtypes)['vec_id']}, code string, error long, label_error long, codebooks_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    length = len(first[0].v)
    if any(len(r.v) != length for r in first):
        usable = usable.where(F.size("v") == length)
        first = usable.orderBy(F.asc_nulls_last("vec_id"), "v").select("v").limit(entries).collect()
    start = np.zeros((len(first), -(-length // parts) * parts), np.int64)
    start[:, :length] = [r.v for r in first]
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2)
    pivots = choose_pivots(books)
    rows = materialize(_with_pivot_distances(usable.where(F.size("v") == length), length, pivots))
    for _ in range(rounds):
        books = refine(rows, books, pivots)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, at, d = _coded(batch, books, pivots)
            codes = pa.array([r.tobytes().hex() for r in at.astype(np.uint8)])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(d.sum(1))], ["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    coded = materialize(rows.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
