"""Row-ordered windows over long per-metric series without a global sort.

A window ``partitionBy(metric).orderBy(ts)`` puts a whole metric into one
task; a metric holding a third of the data would then be one enormous task.
Two bounded steps replace it:

1. **Numbering.**  Each row's position within its ``(metric, date)`` comes
   from a window over that day only; the day's offset comes from a running
   sum over the small table of per-day counts.  ``rn = day_offset +
   position``.  A day has at most 8,640 ten-second slots, so every window
   task is bounded whatever the history length or metric skew.
2. **Blocked frames.**  Rows are dealt into blocks of ``block_rows``
   consecutive ``rn`` and copied into the neighbouring block when they lie
   within a frame's reach of its edge.  A row frame such as ``lag`` or a
   centred moving average is evaluated per ``(metric, block)`` and only the
   block's own rows are kept, so frames cross day and block boundaries
   exactly as over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 50_000


def day_counts(obs: DataFrame, keys: tuple[str, ...], ts: str = "timestamp") -> DataFrame:
    """``(*keys, _day, _n, day_offset)``: rows per day and rows on earlier days.

    Counting ``store_count`` (never null in a series) rather than rows keeps
    this branch reading the same columns as the others, so Spark can reuse
    one shuffle of the input for all of them.
    """
    counted = F.count("store_count") if "store_count" in obs.columns else F.count(F.lit(1))
    by_day = obs.groupBy(*keys, F.to_date(ts).alias("_day")).agg(counted.alias("_n"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return by_day.withColumn("day_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long"))


def number_series(
    obs: DataFrame,
    keys: tuple[str, ...] = ("metric",),
    ts: str = "timestamp",
    day_columns: Callable[[WindowSpec], dict[str, Column]] | None = None,
    of_days: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``rn`` (1-based position in ``ts`` order per key) and
    ``day_offset`` (rows of the key on earlier dates).

    ``day_columns`` may add further window columns over the same
    ``(*keys, date)`` partition (for example the day's peak); they share the
    numbering's shuffle and sort.  ``of_days`` may add columns to the small
    table of days, ``(*keys, _day, day_offset)``; each row gets those of its
    day with the offset, without another shuffle.  The per-day counts are a partial
    aggregate of the input (a small shuffle); pass a materialised input when
    it is expensive to compute twice.
    """
    w_day = Window.partitionBy(*keys, "_day").orderBy(ts)
    whole_day = w_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = obs.withColumn("_day", F.to_date(ts)).withColumn("_pos", F.row_number().over(w_day))
    if day_columns is not None:
        x = x.withColumns(day_columns(whole_day))
    offsets = day_counts(obs, keys, ts).select(*keys, "_day", "day_offset")
    if of_days is not None:
        offsets = of_days(offsets)
    return (
        x.join(offsets, [*keys, "_day"])
        .withColumn("rn", (F.col("day_offset") + F.col("_pos")).cast("long"))
        .drop("_day", "_pos")
    )


def blocked_row_window(
    numbered: DataFrame,
    keys: tuple[str, ...],
    columns: Callable[[WindowSpec], dict[str, Column]] | Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    rn: str = "rn",
    staged: bool = False,
) -> DataFrame:
    """Evaluate row-frame window columns reaching ``before`` rows back and
    ``after`` rows ahead, per key, ordered by ``rn``.

    ``columns(w)`` receives a window ordered by ``rn`` within one key and
    block and returns the new columns; frames must stay within
    ``rowsBetween(-before, after)``.  With ``staged=True``, ``columns(df,
    w)`` instead adds its columns to the block rows itself (for columns
    built on other window columns).
    """
    if block_rows <= before + after:
        raise ValueError("block_rows must exceed the frame width")
    p = F.col(rn) - F.lit(1)
    b = F.lit(block_rows)
    lo = F.floor(F.greatest(p - F.lit(after), F.lit(0)) / b).cast("long")
    hi = F.floor((p + F.lit(before)) / b).cast("long")
    copies = numbered.withColumn("_blk", F.explode(F.sequence(lo, hi)))
    w = Window.partitionBy(*keys, "_blk").orderBy(rn)
    framed = columns(copies, w) if staged else copies.withColumns(columns(w))
    return framed.where(F.floor(p / b).cast("long") == F.col("_blk")).drop("_blk")
