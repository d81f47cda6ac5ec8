"""The hourly archive grows with the readings, keeps its counts, and survives a stop. All counts are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from pulsegrid.plans.availability import extend_hourly_history
from pulsegrid.streaming import keyed_table as kt

READINGS = "reading_id BIGINT, metric STRING, ts TIMESTAMP_NTZ, store_count BIGINT, source_file STRING, position INT, ingested_at TIMESTAMP"
HISTORY = "metric STRING, hour_start TIMESTAMP_NTZ, store_count BIGINT, loaded_at TIMESTAMP"
T = dt.datetime


def _tables(spark, folder, readings):
    rows = [(i, "m", ts, v, "f", i, T(2026, 3, 1)) for i, (ts, v) in enumerate(readings)]
    spark.createDataFrame(rows, READINGS).write.mode("overwrite").parquet(f"{folder}/readings.parquet")
    history = [
        ("m", T(2026, 1, 31, 5), 10, T(2026, 2, 1)), ("m", T(2026, 1, 31, 5), 12, T(2026, 2, 3)), ("m", T(2026, 1, 31, 5), 11, T(2026, 2, 3)),
        ("m", T(2026, 2, 1, 0), 7, T(2026, 2, 2)), ("m", T(2026, 2, 1, 1), None, T(2026, 2, 2)),
    ]
    spark.createDataFrame(history, HISTORY).write.mode("overwrite").parquet(f"{folder}/hourly_history.parquet")


def _rows(df):
    return {(r.hour_start.month, r.hour_start.day, r.hour_start.hour): (r.store_count, r.source, r.readings) for r in df.collect()}


FIRST = [(T(2026, 2, 1, 0, 0, 10), 99), (T(2026, 2, 1, 1, 59, 50), 4), (T(2026, 2, 1, 1, 0, 0), 5)]
AFTER_FIRST = {(1, 31, 5): (12, "archive", 0), (2, 1, 0): (7, "archive", 1), (2, 1, 1): (4, "readings", 2)}


def test_archived_hours_stay_and_new_ones_come(spark, tmp_path):
    root, archive = str(tmp_path / "in"), str(tmp_path / "archive")
    _tables(spark, root, FIRST)
    assert _rows(extend_hourly_history(spark, root, archive)) == AFTER_FIRST
    assert _rows(extend_hourly_history(spark, root, archive)) == AFTER_FIRST
    # The same hour with more readings keeps its stored count; a new month comes on top.
    _tables(spark, root, FIRST + [(T(2026, 2, 1, 1, 0, 10), 1000), (T(2026, 3, 1, 0, 0, 0), 1)])
    assert _rows(extend_hourly_history(spark, root, archive)) == AFTER_FIRST | {(2, 1, 1): (4, "readings", 3), (3, 1, 0): (1, "readings", 1)}


@pytest.mark.parametrize("stop", ["before", "during", "after"])
def test_a_stopped_run_loses_nothing(spark, tmp_path, monkeypatch, stop):
    root, archive = str(tmp_path / "in"), str(tmp_path / "archive")
    _tables(spark, root, FIRST)
    extend_hourly_history(spark, root, archive)
    more = FIRST + [(T(2026, 2, 1, 2, 0, 0), 6)]
    _tables(spark, root, more)
    put, mark = kt._put_in_place, kt._mark

    def halfway(rows, path):
        # One partition is overwritten by nothing, as when a job ends while it replaces files.
        put(rows.limit(0) if stop == "during" else rows, path)
        if stop == "during":
            for f in (tmp_path / "archive" / "_p_month=2026-02-01").iterdir():
                f.unlink()
        raise InterruptedError

    def unmarked(spark, path, name):
        raise InterruptedError

    monkeypatch.setattr(*((kt, "_mark", unmarked) if stop == "before" else (kt, "_put_in_place", halfway)))
    with pytest.raises(InterruptedError):
        extend_hourly_history(spark, root, archive)
    monkeypatch.setattr(kt, "_mark", mark)
    monkeypatch.setattr(kt, "_put_in_place", put)
    extended = AFTER_FIRST | {(2, 1, 2): (6, "readings", 1)}
    assert _rows(kt.read_table(spark, archive)) == (AFTER_FIRST if stop == "before" else extended)
    assert _rows(extend_hourly_history(spark, root, archive)) == extended
    assert _rows(kt.read_table(spark, archive)) == extended
