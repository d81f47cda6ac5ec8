"""Stored daily summaries, distributed percentiles and overlapping intervals against plain Python. All figures are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
from pulsegrid.operators.enrich import hourly_baseline
from pulsegrid.operators.outage_requests import requests_during_outages
from pulsegrid.operators.percentiles import exact_percentiles

READINGS = "reading_id BIGINT, metric STRING, ts TIMESTAMP_NTZ, store_count BIGINT, source_file STRING, position INT, ingested_at TIMESTAMP"


def test_percentiles_are_exact(spark):
    rng = random.Random(4)
    groups = {"one": [3.5], "two": [1.0, 2.0], "same": [7.0] * 500, "mixed": [rng.choice([1.0, 5.0, rng.random() * 100, -rng.random()]) for _ in range(3000)]}
    rows = [(k, v) for k, x in groups.items() for v in x] + [("none", None), (None, 1.0)]
    table = spark.createDataFrame(rows, "k STRING, x DOUBLE").repartition(5)
    points = {"least": 0.0, "low": 0.05, "mid": 0.5, "high": 0.95, "most": 1.0}
    for parts in (2, 64):
        got = {r.k: r for r in exact_percentiles(table, "k", "x", points, parts).collect()}
        assert got.keys() == groups.keys()
        for k, x in groups.items():
            assert all(math.isclose(got[k][name], np.quantile(x, q), abs_tol=1e-12) for name, q in points.items())


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(8)
    utc, night = dt.timezone.utc, dt.datetime(2026, 2, 2, 23)
    outages = [("m", night + dt.timedelta(minutes=17 * i), rng.choice([10, 600, 9000])) for i in range(12)] + [("n", night, 3600)]
    start = lambda t: (t + dt.timedelta(hours=5)).replace(tzinfo=utc)
    latency = [0.0, None, -5.0, float("nan"), float("inf"), 1.5, 1000.0, 5e6, 1e15]
    traces = [(f"t{i % 70}", i % 9, rng.choice(["ok", "error", None]), start(night) + dt.timedelta(seconds=rng.randrange(-4000, 16000)), rng.choice(latency)) for i in range(90)]
    traces += [("start", 1, "ok", start(night) - dt.timedelta(seconds=1), 1000.0), ("end", 1, "ok", start(night) + dt.timedelta(hours=1), 0.0)]
    got = requests_during_outages(
        spark.createDataFrame(outages, "metric STRING, start_ts TIMESTAMP_NTZ, duration_s BIGINT"),
        spark.createDataFrame(traces + traces[:9], "trace_id STRING, conv_id INT, status STRING, started_at TIMESTAMP, latency_ms DOUBLE"),
    ).collect()
    assert len(got) == len(outages)
    seconds = lambda t: t.timestamp()
    for r in got:
        a, b = seconds(start(r.start_ts)), seconds(start(r.start_ts)) + r.duration_s
        hit = [t for t in traces if seconds(t[3]) < b and seconds(t[3]) + (t[4] / 1000 if t[4] and 0 < t[4] < math.inf else 0) >= a]
        assert (r.requests, r.conversations, r.failed) == (len({t[0] for t in hit}), len({t[1] for t in hit}), len({t[0] for t in hit if t[2] == "error"}))
