"""Row-ordered frames computed in bounded blocks equal plain whole-series
computations, for any block size and partition count."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pulsegrid.operators import runs
from pulsegrid.operators.enrich import enrich
from pulsegrid.operators.sequence import number_series
from tests.fixtures import long_series

COLS = ["metric", "timestamp", "pct_change", "rolling_avg_30m", "daily_pct", "z_score", "is_anomaly"]


def _pandas_reference(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf.sort_values(["metric", "timestamp"]).groupby("metric"):
        g = g.copy()
        v = g["store_count"].astype(float)
        prev = v.shift(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            g["pct_change"] = (v / prev - 1) * 100
        g["rolling_avg_30m"] = np.rint(v.rolling(180, center=True, min_periods=1).mean()).astype("int64")
        g["date"] = g["timestamp"].dt.date
        peak = g.groupby("date")["store_count"].transform("max").astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            g["daily_pct"] = np.rint(v / peak * 100 * 100) / 100
        hour = g["timestamp"].dt.hour
        stats = v.groupby(hour).agg(["mean", "std"])
        mean, std = hour.map(stats["mean"]), hour.map(stats["std"])
        with np.errstate(divide="ignore", invalid="ignore"):
            z = np.rint((v - mean) / std * 1000) / 1000
        z[(std == 0) | std.isna()] = np.nan
        g["z_score"] = z
        g["is_anomaly"] = (z.abs() > 2).fillna(False)
        out.append(g)
    r = pd.concat(out)
    for c in ("pct_change", "daily_pct", "z_score"):
        r[c] = r[c].replace({np.nan: None})
    return r


def _rows(df):
    return sorted(tuple(x) for x in df.select(*COLS).collect())


def test_blocks_match_whole_series(spark):
    obs = long_series(spark)
    small = _rows(enrich(obs, block_rows=180))
    large = _rows(enrich(obs.repartition(3), block_rows=1_000_000))
    assert small == large
    ref = _pandas_reference(obs.toPandas())
    ref_rows = sorted(
        (r.metric, r.timestamp.to_pydatetime(), r.pct_change, int(r.rolling_avg_30m), r.daily_pct,
         r.z_score, bool(r.is_anomaly))
        for r in ref.itertuples()
    )
    assert len(ref_rows) == len(small)
    for a, b in zip(small, ref_rows):
        assert a[:2] == b[:2]
        for x, y in zip(a[2:], b[2:]):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= 1e-9 * max(abs(x), abs(y)), (a, b)
            else:
                assert x == y or (x is None and y is None), (a, b)


def test_numbering_is_dense(spark):
    obs = long_series(spark)
    rows = number_series(obs).select("metric", "timestamp", "rn").toPandas()
    for _, g in rows.groupby("metric"):
        assert list(g.sort_values("timestamp")["rn"]) == list(range(1, len(g) + 1))


def test_runs_cross_midnight(spark):
    obs = long_series(spark, n=300, metrics=("a",))
    pdf = obs.toPandas().sort_values("timestamp")
    zeros = runs.outage_episodes(obs).toPandas()
    # Brute force: consecutive zero rows, broken by a non-zero row or a gap over 60 s.
    expect = []
    cur = None
    prev_t = None
    for t, v in zip(pdf["timestamp"], pdf["store_count"]):
        if v == 0 and cur is not None and (t - prev_t).total_seconds() <= 60:
            cur[1] = t
            cur[2] += 1
        elif v == 0:
            if cur:
                expect.append(tuple(cur))
            cur = [t, t, 1]
        else:
            if cur:
                expect.append(tuple(cur))
            cur = None
        prev_t = t
    if cur:
        expect.append(tuple(cur))
    got = sorted((r.start_ts, r.end_ts, r.zero_rows) for r in zeros.itertuples())
    assert got == sorted(expect)
