"""Runs over time-ordered series: gaps, episodes and sessions.

A run is a maximal chain of candidate rows in which each row follows the
previous one within ``gap_seconds`` (and, optionally, at the very next
series position).  Runs are found per ``(metric, date)`` first - a bounded
window - and then the first and last run of each day are stitched to the
neighbouring days' runs over a small table holding at most two runs per
metric and day.  Runs inside a day cannot touch another day, so they are
final after the first step.  No step orders a whole metric in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.calendar import wall_seconds
from pulsegrid.operators.sequence import blocked_row_window, number_series


def find_runs(
    rows: DataFrame,
    keys: tuple[str, ...],
    gap_seconds: int,
    aggs: dict[str, tuple[str, str]],
    ts: str = "timestamp",
    rn: str | None = None,
) -> DataFrame:
    """Group candidate ``rows`` into runs.

    ``aggs`` maps an output name to ``(function, column)`` with function one
    of ``count``, ``min``, ``max``, ``sum`` (all mergeable).  The result has
    ``*keys, start_ts, end_ts`` and the aggregates.  When ``rn`` names a
    series position column, a run also breaks where positions skip.
    """
    x = rows.withColumn("_s", wall_seconds(F.col(ts))).withColumn("_day", F.to_date(ts))
    w = Window.partitionBy(*keys, "_day").orderBy("_s")
    brk = F.lag("_s").over(w).isNull() | ((F.col("_s") - F.lag("_s").over(w)) > F.lit(gap_seconds))
    if rn is not None:
        brk = brk | ((F.col(rn) - F.lag(rn).over(w)) != F.lit(1))
    x = x.withColumn("_new", brk.cast("int"))
    x = x.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    def agg_exprs(src_prefix: str) -> list[Column]:
        out = []
        for name, (fn, col) in aggs.items():
            c = F.col(col if src_prefix == "" else name)
            if fn == "count":
                out.append((F.count(F.lit(1)) if src_prefix == "" else F.sum(c)).cast("long").alias(name))
            elif fn == "sum":
                out.append(F.sum(c).alias(name))
            elif fn == "min":
                out.append(F.min(c).alias(name))
            elif fn == "max":
                out.append(F.max(c).alias(name))
            else:
                raise ValueError(fn)
        return out

    bounds = [F.min("_s").alias("_start_s"), F.max("_s").alias("_end_s"),
              F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts")]
    if rn is not None:
        bounds += [F.min(rn).alias("_start_rn"), F.max(rn).alias("_end_rn")]
    local = x.groupBy(*keys, "_day", "_local").agg(*bounds, *agg_exprs(""))

    wd = Window.partitionBy(*keys, "_day")
    local = local.withColumn("_n_local", F.max("_local").over(wd))
    edge = (F.col("_local") == 1) | (F.col("_local") == F.col("_n_local"))
    inner = local.where(~edge)
    outer = local.where(edge)

    ws = Window.partitionBy(*keys).orderBy("_start_s")
    join_prev = (F.col("_start_s") - F.lag("_end_s").over(ws)) <= F.lit(gap_seconds)
    if rn is not None:
        join_prev = join_prev & ((F.col("_start_rn") - F.lag("_end_rn").over(ws)) == F.lit(1))
    # Only a day's first run can join the run before it (the previous day's last).
    joins = F.coalesce(join_prev & (F.col("_local") == 1), F.lit(False))
    outer = outer.withColumn("_gid", F.sum((~joins).cast("int")).over(ws.rowsBetween(Window.unboundedPreceding, 0)))

    merged_aggs = []
    for name, (fn, _col) in aggs.items():
        c = F.col(name)
        merged_aggs.append(
            (F.sum(c).cast("long") if fn in ("count",) else F.sum(c) if fn == "sum" else F.min(c) if fn == "min" else F.max(c)).alias(name)
        )
    stitched = outer.groupBy(*keys, "_gid").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *merged_aggs
    )
    cols = [*keys, "start_ts", "end_ts", *aggs.keys()]
    return inner.select(*cols).unionByName(stitched.select(*cols))


def data_gaps(obs: DataFrame, keys: tuple[str, ...] = ("metric",), step_seconds: int = 10) -> DataFrame:
    """Neighbouring readings more than one sampling step apart."""
    numbered = number_series(obs.select(*keys, "timestamp"), keys)

    def cols(w):
        return {"prev_ts": F.lag("timestamp").over(w)}

    paired = blocked_row_window(numbered, keys, cols, before=1, after=0, block_rows=50_000)
    gap = wall_seconds(F.col("timestamp")) - wall_seconds(F.col("prev_ts"))
    return (
        paired.where(F.col("prev_ts").isNotNull())
        .withColumn("gap_seconds", gap)
        .where(F.col("gap_seconds") > F.lit(step_seconds))
        .select(
            *keys,
            "prev_ts",
            F.col("timestamp").alias("next_ts"),
            "gap_seconds",
            (F.floor(F.col("gap_seconds") / F.lit(step_seconds)) - F.lit(1)).cast("long").alias("missing_steps"),
        )
    )


def outage_episodes(obs: DataFrame, keys: tuple[str, ...] = ("metric",), gap_seconds: int = 60,
                    step_seconds: int = 10) -> DataFrame:
    """Maximal runs of consecutive zero readings, broken by a non-zero
    reading or by neighbouring zeros more than ``gap_seconds`` apart."""
    numbered = number_series(obs.select(*keys, "timestamp", "store_count"), keys)
    zeros = numbered.where(F.col("store_count") == 0)
    runs = find_runs(zeros, keys, gap_seconds, {"zero_rows": ("count", "store_count")}, rn="rn")
    return runs.select(
        *keys,
        "start_ts",
        "end_ts",
        "zero_rows",
        (wall_seconds(F.col("end_ts")) - wall_seconds(F.col("start_ts")) + F.lit(step_seconds)).alias("duration_s"),
    )


def anomaly_episodes(e: DataFrame, keys: tuple[str, ...] = ("metric",), gap_seconds: int = 60) -> DataFrame:
    """Flagged rows no more than ``gap_seconds`` apart grouped into episodes."""
    flagged = e.where(F.col("is_anomaly")).withColumn("_abs_z", F.abs("z_score"))
    runs = find_runs(
        flagged,
        keys,
        gap_seconds,
        {
            "rows": ("count", "store_count"),
            "max_abs_z": ("max", "_abs_z"),
            "min_count": ("min", "store_count"),
            "max_count": ("max", "store_count"),
        },
    )
    return runs.select(*keys, "start_ts", "end_ts", "rows", "max_abs_z", "min_count", "max_count")
