"""Logged questions answered anew, and JSON objects told from other text. All calls are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pulsegrid.functions.periods import Period
from pulsegrid.operators.enrich import enrich
from pulsegrid.operators.investigate import anomaly_context, compare_periods
from pulsegrid.operators.tool_calls import replay_calls
from tests.fixtures import long_series

SPANS = "trace_id STRING, tool_name STRING, input STRING, output STRING, latency_ms DOUBLE, started_at TIMESTAMP"
FIGURES = ("total_points", "anomaly_count", "avg_count", "min_count", "max_count", "std_dev")
T = dt.datetime(2026, 2, 2, 10, 0, 0)


def _spans(spark, calls):
    return spark.createDataFrame([(f"t{i}", *c, 1.0, T) for i, c in enumerate(calls)], SPANS)


@pytest.fixture(scope="module")
def series(spark):
    return enrich(long_series(spark, 900, ("a",)), block_rows=300).cache()


def test_answers_equal_a_scan_for_each_call(spark, series):
    asked = [
        {}, {"date": "2026-02-20"}, {"hour": 0}, {"hour": 14, "date": ""}, {"date": None, "hour": None}, {"date": "2026-2-20"},
        {"date": "2026-02-20", "hour": "7"}, {"hour": 25}, {"hour": "noon"},
    ]
    got = replay_calls(_spans(spark, [("analyze_anomaly", json.dumps(x), None) for x in asked]), series).collect()
    assert len(got) == len(asked)
    for r in got:
        x = json.loads(r.input)
        hour = {"noon": -1, None: None}.get(x.get("hour"), x.get("hour"))
        want = anomaly_context(series, x.get("date") or None, hour).first()
        assert [r[f] for f in FIGURES] == [want[f] for f in FIGURES] and r.side == "window" and r.agrees is None


def test_both_periods_of_a_comparison(spark, series):
    periods = [{"day_of_week": "Monday", "hour_start": 0, "hour_end": 12}, {"hour_start": 9}, {"hour_end": 3}, {"hour_start": 20, "hour_end": 4}, {}, None]
    calls = [{"period_a": a, "period_b": b} for a, b in zip(periods, periods[1:])]
    got = {(r.trace_id, r.side): r for r in replay_calls(_spans(spark, [("compare_periods", json.dumps(x), "no JSON") for x in calls]), series).collect()}
    assert len(got) == 2 * len(calls)
    for i, x in enumerate(calls):
        for want in compare_periods(series, *(Period(**(x[p] or {})) for p in ("period_a", "period_b"))).collect():
            r = got[f"t{i}", want.side]
            assert [r[f] for f in FIGURES] == [want[f] for f in FIGURES] and r.logged_points is None


def test_logged_figures_are_found_by_label(spark, series):
    n = series.count()
    points = lambda a, b: json.dumps({a: {"total_points": n}, b: {"total_points": 5}})
    calls = [
        ("analyze_anomaly", "{}", json.dumps({"context": {"total_points": n}})),
        ("analyze_anomaly", "[1]", "{}"),
        ("compare_periods", "{}", points("Period A", "Period B")),
        ("compare_periods", json.dumps({"label_a": "it's \"x.y\"", "label_b": "b"}), points("it's \"x.y\"", "b")),
        ("compare_periods", json.dumps({"label_a": "b", "label_b": "b"}), points("b", "b")),
        ("query_database", "{}", "{}"),
    ]
    spans = _spans(spark, calls)
    got = {(r.trace_id, r.side): (r.logged_points, r.agrees) for r in replay_calls(spans.union(spans), series).collect()}
    right, wrong, none = (n, True), (5, False), (None, None)
    assert got == {
        ("t0", "window"): right, ("t2", "a"): right, ("t2", "b"): wrong, ("t3", "a"): right, ("t3", "b"): wrong, ("t4", "a"): none, ("t4", "b"): none,
    }
