"""Aggregate expressions with exact, order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.numeric import away


def mean_of_hundredths(x: Column) -> Column:
    """Mean of a column holding values with at most 2 decimals.

    Summing integer hundredths makes the mean independent of summation order,
    so a later rounding to 1 decimal cannot flip on a near-tie.  Infinite
    inputs fall back to the plain mean (which is then infinite).
    """
    finite = F.when(F.abs(x) != F.lit(float("inf")), x)
    hundredths = F.sum(F.rint(finite * F.lit(100.0)).cast("long"))
    n = F.count(finite)
    n_inf = F.count(F.when(F.abs(x) == F.lit(float("inf")), F.lit(1)))
    return F.when(n_inf > 0, F.avg(x)).otherwise(hundredths.cast("double") / n / F.lit(100.0))


def mean_pct_1dp(x: Column) -> Column:
    """Mean of a 2-decimal percent column, rounded half away from zero to 1 decimal."""
    finite = F.when(F.abs(x) != F.lit(float("inf")), x)
    hundredths = F.sum(F.rint(finite * F.lit(100.0)).cast("long"))
    n = F.count(finite)
    n_inf = F.count(F.when(F.abs(x) == F.lit(float("inf")), F.lit(1)))
    exact = F.round(hundredths.cast("double") / n / F.lit(10.0), 0) / F.lit(10.0)
    return F.when(n_inf > 0, away(F.avg(x), 1)).otherwise(exact)


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1))).cast("long")


def ratio_pct_1dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 1 decimal, null for 0."""
    w = whole.cast("double")
    return F.when(w == 0, F.lit(None).cast("double")).otherwise(
        away(F.lit(100.0) * part.cast("double") / w, 1)
    )
