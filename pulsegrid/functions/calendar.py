"""Calendar fields and time-bound parsing for wall-clock series.

Series timestamps are local wall-clock times stored as ``TIMESTAMP_NTZ``, so
no time-zone conversion is ever applied when deriving dates or hours.
"""

from __future__ import annotations

import datetime as dt

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the series' wall clock (UTC-5) and UTC, used where a wall
# clock time has to be compared with an arrival instant.
WALL_CLOCK_UTC_OFFSET_HOURS = 5

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """``date``, ``hour``, ``minute``, ``day_of_week`` (e.g. ``Monday``) and
    ``day_num`` (Monday 0 .. Sunday 6) of a wall-clock timestamp."""
    return {
        "date": F.to_date(ts),
        "hour": F.hour(ts).cast("int"),
        "minute": F.minute(ts).cast("int"),
        "day_of_week": F.date_format(ts, "EEEE"),
        "day_num": F.weekday(F.to_date(ts)).cast("int"),
    }


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a wall-clock timestamp."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.extract(F.lit("SECOND"), ts))


def day_name(day_num: Column) -> Column:
    """English weekday name of a Monday-0 day number."""
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    return F.element_at(F.array(*[F.lit(n) for n in names]), day_num + F.lit(1))


def wall_clock_instant(ts: Column) -> Column:
    """The UTC instant of a UTC-5 wall-clock ``TIMESTAMP_NTZ`` as ``TIMESTAMP``."""
    return F.to_utc_timestamp(ts, "-05:00")


def parse_bound(value: str | None) -> _dt.datetime | None:
    """An optional ISO date or date-time bound; ``None`` or ``""`` is absent.

    A date-only value means midnight of that day.
    """
    if value is None or value == "":
        return None
    v = value.strip()
    if _ISO_DATE.match(v):
        return _dt.datetime.fromisoformat(v + "T00:00:00")
    return _dt.datetime.fromisoformat(v.replace(" ", "T"))


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def iso_day_list(days: str | None) -> list[str] | None:
    """Items of a comma-separated day list, trimmed; ``None`` keeps all dates.

    Items are compared as text with ISO dates, so only strict ``YYYY-MM-DD``
    items can match anything.
    """
    if days is None or days.strip() == "":
        return None
    return [d.strip() for d in days.split(",")]


def wall_seconds(ts: Column) -> Column:
    """Whole seconds of a wall-clock ``TIMESTAMP_NTZ`` since 1970-01-01 00:00,
    computed from its fields so no session time zone is involved."""
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * F.lit(86400)
        + F.hour(ts).cast("long") * F.lit(3600)
        + F.minute(ts).cast("long") * F.lit(60)
        + F.second(ts).cast("long")
    )


def utc_instant_of_wall_clock(ts: Column) -> Column:
    """The ``TIMESTAMP`` instant of a UTC-5 wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_seconds(wall_seconds(ts) + F.lit(WALL_CLOCK_UTC_OFFSET_HOURS * 3600))


def on_utc_date(instant: Column, day: dt.date) -> Column:
    """Whether an instant falls on ``day`` in UTC, as a range that a scan can use to skip data."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return (instant >= F.lit(start)) & (instant < F.lit(start + dt.timedelta(days=1)))


def utc_date(instant: Column) -> Column:
    """Calendar date of a ``TIMESTAMP`` instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
