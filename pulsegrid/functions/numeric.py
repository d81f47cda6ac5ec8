"""Rounding and division rules.

Two rounding modes are in use.  The enrichment step rounds half to even
(``even``), the reporting queries round half away from zero (``away``).
Both scale, round to an integer and scale back, which reproduces the usual
binary-floating-point behaviour of those modes exactly; Spark's
``round``/``bround`` with a scale argument work on the decimal expansion and
differ on near-ties.

Divisions follow IEEE semantics where the enriched table needs them: a
non-zero value over zero is a signed infinity and ``0 / 0`` is null (NaN is
never stored; it would compare greater than any threshold).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _scale(k: int) -> float:
    return float(10 ** k)


def even(x: Column, k: int = 0) -> Column:
    """Round half to even to ``k`` decimals (double in, double out)."""
    if k == 0:
        return F.rint(x)
    s = _scale(k)
    return F.rint(x * F.lit(s)) / F.lit(s)


def away(x: Column, k: int = 0) -> Column:
    """Round half away from zero to ``k`` decimals (double in, double out)."""
    s = _scale(k)
    return F.round(x.cast("double") * F.lit(s), 0) / F.lit(s)


def no_negative_zero(x: Column) -> Column:
    """Turn ``-0.0`` into ``0.0`` so equal values hash and compare alike."""
    return x + F.lit(0.0)


def ieee_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as doubles with IEEE results for a zero denominator.

    ``x / 0`` is ``+inf`` or ``-inf`` by the sign of ``x``; ``0 / 0`` and any
    null operand give null.
    """
    n = num.cast("double")
    d = den.cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)))
        .otherwise(n / d)
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as doubles, null when the denominator is null or 0."""
    d = den.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / d
    )


def percent_change(cur: Column, prev: Column) -> Column:
    """``(cur / prev - 1) * 100`` with IEEE handling of a zero ``prev``."""
    return (ieee_ratio(cur, prev) - F.lit(1.0)) * F.lit(100.0)


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, null for an empty whole."""
    w = whole.cast("double")
    return F.when(w.isNull() | (w == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * part.cast("double") / w
    )


def pct_of_positive(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, null unless ``whole`` is above 0."""
    return F.when(whole > 0, F.lit(100.0) * part / whole)
