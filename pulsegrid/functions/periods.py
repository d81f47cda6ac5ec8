"""Structured periods of the enriched table: weekday, hour range and date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """Optional weekday name (exact, case-sensitive), inclusive hour range
    (either end optional) and ISO date compared as text.

    Conditions are ANDed; an empty period keeps every row and a start hour
    after the end hour keeps none (no wrap past midnight).
    """

    day_of_week: str | None = None
    hour_start: int | None = None
    hour_end: int | None = None
    date: str | None = None

    def condition(self) -> Column:
        cond = F.lit(True)
        if self.day_of_week is not None:
            cond = cond & (F.col("day_of_week") == F.lit(self.day_of_week))
        if self.hour_start is not None:
            cond = cond & (F.col("hour") >= F.lit(int(self.hour_start)))
        if self.hour_end is not None:
            cond = cond & (F.col("hour") <= F.lit(int(self.hour_end)))
        if self.date is not None:
            cond = cond & date_text_equals(self.date)
        return cond


def date_text_equals(iso: str) -> Column:
    """``date`` equals an ISO date given as text; ``2026-2-1`` matches nothing."""
    return F.date_format(F.col("date"), "yyyy-MM-dd") == F.lit(iso)


def day_hour_filter(date: str | None, hour: int | None) -> Column:
    """Optional date (ISO text) and hour filters; hour 0 is a real filter."""
    cond = F.lit(True)
    if date is not None:
        cond = cond & date_text_equals(date)
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(int(hour)))
    return cond
