"""Small tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

OBS_DDL = "metric STRING, timestamp TIMESTAMP_NTZ, store_count BIGINT"


def golden_series(spark: SparkSession, metric: str = "m") -> DataFrame:
    """Ten readings over two days; 1 February 2026 is a Sunday. The mean of
    all values is 96.5, which separates the two rounding modes."""
    t = dt.datetime
    rows = [
        (t(2026, 2, 1, 8, 0, 0), 100),
        (t(2026, 2, 1, 8, 0, 10), 100),
        (t(2026, 2, 1, 8, 0, 20), 100),
        (t(2026, 2, 1, 8, 0, 30), 100),
        (t(2026, 2, 1, 8, 0, 40), 100),
        (t(2026, 2, 1, 8, 0, 50), 400),
        (t(2026, 2, 2, 9, 0, 0), 0),
        (t(2026, 2, 2, 9, 0, 10), 0),
        (t(2026, 2, 2, 9, 0, 20), 50),
        (t(2026, 2, 2, 23, 0, 0), 15),
    ]
    return spark.createDataFrame([(metric, a, b) for a, b in rows], OBS_DDL)


def long_series(spark: SparkSession, n: int = 1500, metrics: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Series with overnight and in-day gaps, an all-zero stretch, negative
    and repeated values, for frame and block edges."""
    rows = []
    for mi, m in enumerate(metrics):
        t = dt.datetime(2026, 2, 2, 0, 0, 0)
        for i in range(n + 37 * mi):
            step = 10
            if i % 97 == 0:
                step = 3600 * 7
            elif i % 13 == 0:
                step = 70
            t = t + dt.timedelta(seconds=step)
            v = (i * 7919 + mi * 31) % 500 - 20
            if 400 <= i < 460:
                v = 0
            rows.append((m, t, v))
    return spark.createDataFrame(rows, OBS_DDL)
