"""Day overlay: one column per chosen day, whatever form the list of days has."""

import datetime as dt
import tempfile

import pytest

from pulsegrid.plans import series

SCHEMA = "reading_id LONG, metric STRING, ts TIMESTAMP_NTZ, store_count LONG, source_file STRING, position INT, ingested_at TIMESTAMP"


@pytest.fixture(scope="module")
def root(spark):
    counts = {(4, 8): 50, (4, 9): 100, (5, 8): 30, (5, 9): 40}
    rows = [
        (i, "m", dt.datetime(2026, 2, day, hour), n, "f", i, dt.datetime(2026, 2, 6))
        for i, ((day, hour), n) in enumerate(counts.items())
    ]
    folder = tempfile.mkdtemp(prefix="root-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/readings.parquet")
    return folder


@pytest.mark.parametrize("days", [None, "2026-02-04,2026-02-05", "2026-2-4, 2026-02-04,2026-2-5,soon,2026-02-30"])
def test_days_stand_side_by_side(spark, root, days):
    out = series.day_overlay(spark, root, days)
    assert out.columns == ["metric", "m", "t", "Wed 02-04", "Thu 02-05"]
    assert [tuple(r) for r in out.collect()] == [("m", 480, "08:00", 50.0, 75.0), ("m", 540, "09:00", 100.0, 100.0)]


def test_no_valid_day_gives_no_rows(spark, root):
    assert series.day_overlay(spark, root, "soon").collect() == []
