"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, key: str, value: str, points: dict[str, float], parts: int = 64) -> DataFrame:
    """``key`` with a column for each of ``points`` (name: share between 0 and 1), interpolated between neighbouring values.

    Equal values are counted first. Approximate percentiles cut each group's values into
    ``parts`` ranges; exact counts of these tell in which ones the wanted ranks
    lie, and only their values are put in order. Null keys and values are left out.
    """
    counted = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    cuts = counted.groupBy(key).agg(F.percentile_approx("v", F.array(*[F.lit(i / parts) for i in range(1, parts)]), F.lit(1000)).alias("cuts"))
    ranged = counted.join(cuts, key).withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("v")))).drop("cuts")
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy(key, "range").agg(F.sum("n").alias("n"))
    ranges = ranges.select(key, "range", before(Window.partitionBy(key).orderBy("range")).alias("first"), "n", F.sum("n").over(Window.partitionBy(key)).alias("total"))
    # The two ranks around each point, counted from 0.
    place = lambda q: (F.col("total") - 1) * F.lit(q)
    ranks = F.explode(F.array(*[F.struct(F.lit(name).alias("point"), f(place(q)).cast("long").alias("rank"), place(q).alias("place")) for name, q in points.items() for f in (F.floor, F.ceil)]))
    wanted = ranges.select("*", ranks.alias("w")).select(key, "range", "first", "n", "w.*").where(F.col("rank").between(F.col("first"), F.col("first") + F.col("n") - 1)).drop("n").distinct()
    ordered = ranged.join(wanted.select(key, "range", "first").distinct(), [key, "range"])
    ordered = ordered.withColumn("from", F.col("first") + before(Window.partitionBy(key, "range").orderBy("v"))).drop("first")
    found = ordered.join(wanted.drop("first"), [key, "range"]).where(F.col("rank").between(F.col("from"), F.col("from") + F.col("n") - 1))
    low, high = F.min("v"), F.max("v")
    share = F.first("place") - F.floor(F.first("place"))
    each = found.groupBy(key, "point").agg((low + (high - low) * share).alias("value"))
    return each.groupBy(key).agg(*[F.max(F.when(F.col("point") == name, F.col("value"))).alias(name) for name in points])
