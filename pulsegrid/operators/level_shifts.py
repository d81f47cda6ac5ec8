"""Lasting changes of a metric's level in its hourly history.

The weekly pattern is divided out first: each hour of the week has a typical
share of its week's median, and an hour's count over that share is the level it
speaks for. A day's level is the median over its hours, so outages and spikes of
some hours don't matter. The daily levels of a metric are then split where this
lowers their squared deviation by more than a penalty for each further segment.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = "metric"
SEGMENTS = "metric string, segment int, first_day date, last_day date, level double"


def daily_levels(hours: DataFrame, least_share: float = 0.2) -> DataFrame:
    """(metric, date, level) of ``hours`` (metric, hour_start, store_count), without their weekly pattern.

    Hours of the week with less than ``least_share`` of the usual count are left
    out: there, small differences would count many times over.
    """
    week, slot = F.date_trunc("week", "hour_start").alias("week"), (F.weekday(F.to_date("hour_start")) * 24 + F.hour("hour_start")).alias("slot")
    x = hours.select(K, week, slot, F.to_date("hour_start").alias("date"), F.col("store_count").cast("double").alias("v"))
    weeks = x.groupBy(K, "week").agg(F.median("v").alias("typical")).where("typical > 0")
    shares = x.join(weeks, [K, "week"]).groupBy(K, "slot").agg(F.median(F.col("v") / F.col("typical")).alias("share"))
    share = F.coalesce("share", F.lit(1.0))
    return x.join(shares, [K, "slot"], "left").where(share >= least_share).groupBy(K, "date").agg(F.median(F.col("v") / share).alias("level"))


def split_points(x: np.ndarray, penalty: float, least_days: int) -> list[int]:
    """Starts of the segments of ``x`` that have the least squared deviation from their means plus ``penalty`` each."""
    n = len(x)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    best, back = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(1, n + 1):
        # A series shorter than the least length is one segment.
        start = np.arange(0, end - least_days + 1) if end >= least_days else np.array([0])
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = best[start] + spread + penalty
        back[end] = start[np.argmin(cost)]
        best[end] = cost.min()
    starts, end = [], n
    while end:
        end = int(back[end])
        starts.append(end)
    return starts[::-1]


def level_segments(days: pd.DataFrame, least_days: int = 5, strictness: float = 20.0, least_noise: float = 0.02) -> pd.DataFrame:
    """Segments of one metric's daily levels.

    The penalty follows the series' own day-to-day noise, taken as at least ``least_noise`` of
    its level, so that changes of a few percent don't count. Excursions of up to two days are
    smoothed away before.
    """
    days = days.sort_values("date")
    x = days["level"].to_numpy(float)
    smooth = np.median(np.lib.stride_tricks.sliding_window_view(np.pad(x, 2, mode="edge"), 5), axis=1)
    noise = np.median(np.abs(np.diff(x))) / 0.95 if len(x) > 1 else 0.0
    noise = max(noise, least_noise * float(np.median(np.abs(x))), 1e-9)
    starts = split_points(smooth, strictness * noise**2 * max(1.0, np.log(len(x))), least_days)
    ends = [*starts[1:], len(x)]
    date = days["date"].to_numpy()
    return pd.DataFrame({
        K: days[K].iloc[0], "segment": range(1, len(starts) + 1), "first_day": date[starts],
        "last_day": [date[e - 1] for e in ends], "level": [float(np.median(x[a:b])) for a, b in zip(starts, ends)],
    })


def level_shift_segments(hours: DataFrame) -> DataFrame:
    """Segments of stable level per metric from ``hours`` (metric, hour_start, store_count).

    Returns ``metric, segment, start_ts, end_ts, hours, level, mean_count``: segments
    begin and end at midnight, end excluded, ``level`` is the typical count with the weekly pattern
    removed and ``mean_count`` the plain mean. One task holds one
    metric's days, a few hundred numbers for each year of history.
    """
    hours = hours.where("store_count is not null")
    segments = daily_levels(hours).groupBy(K).applyInPandas(lambda days: level_segments(days), SEGMENTS)
    of_day = segments.select(K, "segment", "level", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    joined = hours.withColumn("date", F.to_date("hour_start")).join(of_day, [K, "date"])
    midnight = lambda day: F.to_timestamp_ntz(day.cast("string"))
    return joined.groupBy(K, "segment", "level").agg(
        midnight(F.min("date")).alias("start_ts"), midnight(F.date_add(F.max("date"), 1)).alias("end_ts"),
        F.count("*").alias("hours"), F.avg("store_count").alias("mean_count"),
    ).select(K, "segment", "start_ts", "end_ts", "hours", "level", "mean_count")
