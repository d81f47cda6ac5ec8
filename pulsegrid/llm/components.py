"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex in ``edges`` (a, b); a component is named by its smallest id.

    Alternates the large-star and small-star steps, which link the neighbours
    of each vertex to their minimum and end in one star for each component
    after about log(n) rounds. Minima are aggregated before they are joined
    back, so a vertex with very many neighbours is no hot group.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    mark = None
    while mark != (mark := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower).where("a > b")
        stars = materialize(small.distinct())
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
