"""Queries without reference SQL, checked against straightforward Python
versions over the shipped tables (sf0.01 and the copy with odd rows)."""

from __future__ import annotations

import collections
import json
import math
import os

import numpy as np
import pytest

from pulsegrid.plans import availability, series, usage
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_tool_output_fields(spark, folder):
    root = os.path.join(data_dir(), folder)
    spans = spark.read.parquet(f"{root}/tool_spans.parquet").distinct().collect()
    want = collections.Counter()
    for s in spans:
        try:
            doc = json.loads(s.output)
        except ValueError:
            doc = None
        obj = isinstance(doc, dict)
        get = (lambda k, t: doc.get(k) if obj and isinstance(doc.get(k), t) and not isinstance(doc.get(k), bool) else None)
        rows = get("rows", list)
        anomalies = get("anomalies", list)
        want[(s.trace_id, s.tool_name, s.started_at, obj, get("error", str), get("row_count", int),
              None if rows is None else len(rows), None if anomalies is None else len(anomalies))] += 1
    got = collections.Counter(tuple(r) for r in usage.tool_output_fields(spark, root).collect())
    assert got == want


def test_robust_hourly_baseline(spark):
    root = os.path.join(data_dir(), "sf0.01")
    obs = series.dedupe_timestamps(spark, root).toPandas()
    obs["hour"] = obs["timestamp"].dt.hour
    got = {(r.metric, r.hour): r for r in series.robust_hourly_baseline(spark, root).collect()}
    for (m, h), g in obs.groupby(["metric", "hour"]):
        v = g["store_count"].to_numpy(dtype=float)
        keep = np.ones(len(v), bool)
        rounds = 0
        while rounds < 10:
            k = v[keep]
            mean, sd = k.mean(), (k.std(ddof=1) if len(k) > 1 else math.nan)
            if not sd > 0:
                break
            out = keep & (np.abs(v - mean) > 3 * sd)
            if not out.any():
                break
            keep &= ~out
            rounds += 1
        r = got[(m, h)]
        k = v[keep]
        assert (r.rounds, r.kept_rows, r.dropped_rows) == (rounds, keep.sum(), (~keep).sum())
        assert abs(r.mean_count - k.mean()) <= 1e-9 * max(1, abs(k.mean()))
        if len(k) > 1:
            assert abs(r.std_count - k.std(ddof=1)) <= 1e-9 * max(1, k.std(ddof=1))


def test_approximate_queries_within_bounds(spark):
    root = os.path.join(data_dir(), "sf0.01")
    readings = spark.read.parquet(f"{root}/readings.parquet").toPandas()
    r = readings[readings["store_count"].notna()]
    exact = r.groupby(["metric", r["ts"].dt.date])["ts"].nunique()
    for row in series.approx_coverage_by_day(spark, root).collect():
        e = exact[(row.metric, row.date)]
        assert abs(row.distinct_ts - e) <= 0.05 * e
    obs = series.dedupe_timestamps(spark, root).toPandas()
    obs["hour"] = obs["timestamp"].dt.hour
    for row in series.approx_hourly_quantiles(spark, root).collect():
        vals = np.sort(obs[(obs.metric == row.metric) & (obs.hour == row.hour)]["store_count"].to_numpy())
        n = len(vals)
        assert row.n_rows == n and row.p05 <= row.p50 <= row.p95
        for q, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, got, "left") + 1
            hi = np.searchsorted(vals, got, "right")
            assert hi >= lo and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    turns = spark.read.parquet(f"{root}/chat_turns.parquet").toPandas()
    day = turns["sent_at"].dt.tz_convert("UTC").dt.date if turns["sent_at"].dt.tz is not None else turns["sent_at"].dt.date
    ex = turns.groupby(day)["conv_id"].nunique()
    for row in usage.approx_active_conversations_by_day(spark, root).collect():
        assert abs(row.conversations - ex[row.day]) <= 0.05 * ex[row.day]


@pytest.mark.parametrize("folder", FOLDERS)
def test_exports_vs_readings_reconciliation(spark, folder):
    root = os.path.join(data_dir(), folder)
    best = {}
    for c in availability.ingest_exports(spark, root).collect():
        cell, k = (c.file_path, c.position, c.store_count), (c.metric, c.timestamp)
        best[k] = min(cell, best.get(k, cell))
    x = {k: c[2] for k, c in best.items()}
    r = {(row.metric, row.timestamp): row.store_count for row in series.dedupe_timestamps(spark, root).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for k in set(x) | set(r):
        w = want[k[0]]
        if k not in r:
            w[0] += 1
        elif k not in x:
            w[1] += 1
        else:
            w[2] += 1
            w[3 if x[k] == r[k] else 4] += 1
    got = {row.metric: list(row)[1:] for row in availability.exports_vs_readings_reconciliation(spark, root).collect()}
    assert got == dict(want)
