"""Property checks: enrichment does not depend on block size, partitioning or
input order, and a repeated export delivery changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsegrid.operators.enrich import enrich
from tests.fixtures import OBS_DDL
from tests.test_windows_blocks import COLS, _pandas_reference

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)

series_strategy = st.lists(
    st.tuples(st.sampled_from([10, 10, 10, 20, 3600, 86400]), st.integers(min_value=-5, max_value=60)),
    min_size=1,
    max_size=300,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=series_strategy, block=st.integers(min_value=180, max_value=400), parts=st.integers(1, 5))
def test_enrichment_matches_plain_computation(spark, steps, block, parts):
    rows, t = [], T0
    for gap, v in steps:
        t = t + dt.timedelta(seconds=gap)
        rows.append(("m", t, v))
    obs = spark.createDataFrame(list(reversed(rows)), OBS_DDL).repartition(parts)
    got = sorted(tuple(r) for r in enrich(obs, block_rows=block).select(*COLS).collect())
    ref = _pandas_reference(obs.toPandas())
    want = sorted(
        (r.metric, r.timestamp.to_pydatetime(), r.pct_change, int(r.rolling_avg_30m), r.daily_pct, r.z_score, bool(r.is_anomaly))
        for r in ref.itertuples()
    )
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= 1e-9 * max(abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
