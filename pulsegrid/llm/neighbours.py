"""Nearest neighbours by NN-descent, greedy graph search and a last exact pass.

A neighbour graph starts from lists found inside buckets of random projections
and improves by NN-descent: each round compares the neighbours of every
vector with one another, in both directions, and keeps the nearest for each.
Searches then walk the graph greedily from the best of a few entry vectors.
Equal vectors are one vertex, whose smallest ids are kept.

How many true neighbours the walk finds depends on the vectors: few if they lie
far from the origin or have no low-dimensional structure. Hence a last pass
compares every query with all vectors, a block at a time, and adds those
nearer than what the walk found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.session import materialize

LISTS = "id long, ids array<long>, dists array<float>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, v) without null, zero or non-finite vectors and components."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select("vec_id", v.alias("v"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _nearest(ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    """Each vector's ``k`` nearest others among ``x``."""
    d = _distances(x, x)
    np.fill_diagonal(d, np.inf)
    k = min(k, len(ids) - 1)
    near = np.argpartition(d, k - 1, axis=1)[:, :k]
    return pd.DataFrame({"id": ids, "ids": list(ids[near]), "dists": list(np.take_along_axis(d, near, 1))})


def _kept(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest distinct neighbours of each vertex over all its lists."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for ids, dists in zip(batch["ids"], batch["dists"]):
                ids, first = np.unique(np.concatenate(list(ids)), return_index=True)
                dists = np.concatenate(list(dists))[first]
                near = np.argsort(dists, kind="stable")[:k]
                out.append((ids[near], dists[near]))
            yield pd.DataFrame({"id": batch["id"], "ids": [x for x, _ in out], "dists": [d for _, d in out]})

    # A vertex is in at most a bounded number of lists, so what is gathered here is too.
    gathered = lists.groupBy("id").agg(F.collect_list("ids").alias("ids"), F.collect_list("dists").alias("dists"))
    return gathered.mapInPandas(merge, LISTS)


def _in_buckets(points: DataFrame, k: int, seed: int, bucket: int) -> DataFrame:
    """Neighbour lists inside buckets of about ``bucket`` vectors that lie close along random directions."""

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            m = _matrix(x)
            lines = np.random.default_rng(seed).normal(size=(m.shape[1], 6)).astype(np.float32)
            p = m @ lines
            # Signs of some directions, then the place along one more.
            key = ((p[:, :5] > 0) @ (1 << np.arange(5))) + 1 / (1 + np.exp(-p[:, 5]))
            yield pd.Series(key.astype(float))

    placed = points.withColumn("place", F.pandas_udf(project, "double", F.PandasUDFType.SCALAR_ITER)("x"))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), bucket):
                some = batch.iloc[max(0, min(i, len(batch) - bucket)) : i + bucket]
                if len(some) > 1:
                    yield _nearest(some["id"].to_numpy(), _matrix(some["x"]), k)

    return placed.repartitionByRange("place").sortWithinPartitions("place", "id").select("id", "x").mapInPandas(nearest, LISTS)


def neighbour_graph(points: DataFrame, k: int = 24, rounds: int = 3, seeds: int = 4, bucket: int = 512, sample: int = 24) -> DataFrame:
    """(id, ids, dists): about the ``k`` nearest neighbours of every one of ``points`` (id, x), by NN-descent.

    In each round a vertex meets its neighbours and up to ``sample`` vertices
    that count it among theirs, the nearest first; all of them are compared
    with one another. Bounding the reverse side keeps a popular vertex from
    gathering the table: the links beyond it are met from the other end.
    """
    lists = _in_buckets(points, k, 1, bucket)
    for seed in range(2, seeds + 1):
        lists = lists.union(_in_buckets(points, k, seed, bucket))
    graph = materialize(_kept(lists, k))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, x in zip(batch["ids"], batch["xs"]):
                if len(ids) > 1:
                    yield _nearest(np.asarray(ids), _matrix(pd.Series(x)), min(k, 12))

    for _ in range(rounds):
        links = graph.select("id", F.explode(F.arrays_zip("ids", "dists")).alias("n")).select("id", F.col("n.ids").alias("to"), F.col("n.dists").alias("d"))
        back = links.select(F.col("to").alias("id"), F.col("id").alias("to"), "d")
        near = back.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("d", "to"))).where(F.col("r") <= sample)
        pairs = links.select("id", "to").union(near.select("id", "to")).union(graph.select("id", F.col("id").alias("to"))).distinct()
        met = pairs.join(points.select(F.col("id").alias("to"), "x"), "to").groupBy("id")
        around = met.agg(F.collect_list("to").alias("ids"), F.collect_list("x").alias("xs")).select("ids", "xs")
        graph = materialize(_kept(graph.union(around.mapInPandas(meet, LISTS)), k))
    return graph


def search(points: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = 64, hops: int = 6, entries: int = 1024) -> DataFrame:
    """(query_id, id, d): up to ``beam`` near vertices of every one of ``queries`` (query_id, q, own), by greedy graph search.

    Each query starts from the nearest of ``entries`` vertices and from the
    vertex ``own`` that equals it, if there is one. Every hop looks at the neighbours of
    its best vertices not yet looked at; a query is done when there are none.
    """
    sample = points.orderBy(F.xxhash64("id")).limit(entries).collect()
    ids, x = np.array([r.id for r in sample]), _matrix(pd.Series([bytes(r.x) for r in sample]))

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            d = _distances(_matrix(batch["q"]), x)
            near = np.argsort(d, axis=1)[:, :8]
            yield pd.DataFrame({"query_id": np.repeat(batch["query_id"], near.shape[1]), "id": ids[near].ravel(), "d": np.take_along_axis(d, near, 1).ravel()})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            d = ((_matrix(batch["q"]) - _matrix(batch["x"])) ** 2).sum(1)
            yield pd.DataFrame({"query_id": batch["query_id"], "id": batch["id"], "d": d})

    found_schema = "query_id long, id long, d float"
    found = queries.mapInPandas(enter, found_schema).withColumn("seen", F.lit(False))
    own = queries.where("own is not null").select("query_id", F.col("own").alias("id"), F.lit(0.0).cast("float"), F.lit(False))
    best = Window.partitionBy("query_id").orderBy("d", "id")
    # An own vertex that is also an entry can come with a rounded distance.
    found = materialize(found.union(own).groupBy("query_id", "id").agg(F.min("d").alias("d"), F.first("seen").alias("seen")))
    for _ in range(hops):
        step = found.where(~F.col("seen")).join(graph.select("id", F.explode("ids").alias("to")), "id")
        new = step.select("query_id", F.col("to").alias("id")).distinct().join(found, ["query_id", "id"], "left_anti")
        measured = new.join(queries, "query_id").join(points, "id").select("query_id", "id", "q", "x").mapInPandas(measure, found_schema)
        every = found.withColumn("seen", F.lit(True)).union(measured.withColumn("seen", F.lit(False)))
        found = materialize(every.withColumn("r", F.row_number().over(best)).where(F.col("r") <= beam).drop("r"))
        if found.where(~F.col("seen")).isEmpty():
            break
    return found.select("query_id", "id", "d")


def _blocks(rows: DataFrame, names: str, size: int = 1024) -> DataFrame:
    """``rows`` (id, v, bound) in blocks of up to ``size``, as columns of packed numbers called ``names``."""
    ids, x, bounds = names.split()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), size):
                some = batch.iloc[i : i + size]
                packed = some["id"].to_numpy(np.int64), np.stack(some["v"]).astype(float), some["bound"].to_numpy(float)
                yield pd.DataFrame({name: [a.tobytes()] for name, a in zip((ids, x, bounds), packed)})

    return rows.select("id", "v", "bound").mapInPandas(pack, f"{ids} binary, {x} binary, {bounds} binary")


def within_bounds(vertices: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, id): all ``vertices`` (id, v) that can be among the ``k`` nearest of ``queries`` (query_id, v, bound).

    Those are the ones no farther than ``bound`` and, in each block, than its
    ``k``-th nearest. Null bounds are infinite.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(r.query_ids, np.int64), np.frombuffer(r.ids, np.int64)
                q, x = np.frombuffer(r.q).reshape(len(query_ids), -1), np.frombuffer(r.x).reshape(len(ids), -1)
                norms = (q * q).sum(1)[:, None] + (x * x).sum(1)
                # Lower ends of the squared distances: rounding must not lose a neighbour.
                slack = 1e-12 * norms.max(axis=1, keepdims=True)
                d = norms - 2 * (q @ x.T) - slack
                limit = np.frombuffer(r.bounds)[:, None] ** 2
                many = np.flatnonzero((d <= limit).sum(axis=1) > k)
                if len(many):
                    limit[many] = np.minimum(limit[many], np.partition(d[many], k - 1, axis=1)[:, k - 1 : k] + 2 * slack[many])
                at, to = np.nonzero(~(d > limit))
                yield pd.DataFrame({"query_id": query_ids[at], "id": ids[to]})

    asked = queries.select(F.col("query_id").alias("id"), "v", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    blocks = _blocks(vertices.withColumn("bound", F.lit(0.0)), "ids x _").drop("_")
    return blocks.crossJoin(_blocks(asked, "query_ids q bounds")).mapInPandas(compare, "query_id long, id long")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest ``vectors`` (vec_id, embedding) of each of ``queries``.

    Queries are rows of the same form; a query's own row is no candidate. The
    score is the Euclidean distance in double precision, ties go to the
    smaller vec_id. Null, zero and non-finite vectors take no part, and neither
    do those of another length than most others have. Without any vector left, there are no rows.
    """

    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            yield pd.Series([np.asarray(x, np.float32).tobytes() for x in v])

    pack = F.pandas_udf(packed, "binary", F.PandasUDFType.SCALAR_ITER)
    rows, asking = usable_vectors(vectors), usable_vectors(queries)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asking = (x.where(F.size("v") == length.n) for x in (rows, asking))
    vertices = materialize(
        rows.groupBy("v").agg(F.min("vec_id").alias("id")).select("id", "v", pack("v").alias("x"))
    )
    points = vertices.select("id", "x")
    placed = asking.join(vertices.select("v", F.col("id").alias("own")), "v", "left")
    asked = materialize(placed.select(F.col("vec_id").alias("query_id"), "v", pack("v").alias("q"), "own"))
    found = search(points, neighbour_graph(points), asked.select("query_id", "q", "own"))
    # Of equal vectors, only the k + 1 smallest ids can be among the k nearest.
    copies = rows.join(vertices.select("id", "v"), "v").select("id", "vec_id")
    copies = copies.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))).where(F.col("r") <= k + 1).drop("r")
    total = F.aggregate(F.zip_with("a", "b", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))

    def ranked(found: DataFrame) -> DataFrame:
        near = (
            found.join(asked.select("query_id", F.col("v").alias("a")), "query_id")
            .join(vertices.select("id", F.col("v").alias("b")), "id")
            .select("query_id", "id", F.sqrt(total).alias("score"))
            .join(copies, "id")
            .where("vec_id != query_id")
        )
        return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    bounds = ranked(found).where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    # One more than k, as a query's own vector may be among them.
    missed = within_bounds(vertices, materialize(asked.join(bounds, "query_id", "left")), k + 1)
    return ranked(found.select("query_id", "id").union(missed).distinct())
