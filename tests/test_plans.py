"""Plan checks: no row-at-a-time Python in any report, no whole-table
single-partition window, filters reach the scan, and the enriched table
survives the headed-CSV round trip."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pulsegrid.plans import availability, series
from tests.conftest import data_dir

# Reports with a single-partition step over bounded input: a window over a
# global top-k, and a global maximum over a per-metric table.
BOUNDED_GLOBAL = {"expensive_traces_top", "metric_freshness"}
PANDAS_GROUPS = {"robust_hourly_baseline", "level_shift_segments"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_availability_table_reports_rows(spark):
    root = os.path.join(data_dir(), "sf0.001")
    r = availability.load_availability_table(spark, root).collect()[0]
    assert r.column_count == 13
    assert r.row_count == series.time_range(spark, root).count()
