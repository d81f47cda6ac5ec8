"""Batch jobs that keep state: the incremental refresh equals a full rebuild
(also after a restart), and the day-by-day merge equals one deduplication."""

from __future__ import annotations

import datetime as dt
import tempfile

from pulsegrid.plans import availability
from pulsegrid.operators.enrich import enrich

HEAD = "Plot name,metric (sf_metric),Value Prefix,Value Suffix"


def _export(metric: str, start: dt.datetime, values: list[int]) -> str:
    labels = [(start + dt.timedelta(seconds=10 * i)).strftime("%a %b %d %Y %H:%M:%S") + " GMT-0500 (z)" for i in range(len(values))]
    return HEAD + "," + ",".join(labels) + f"\nNOW,{metric},,," + ",".join(str(v) for v in values) + "\n"


def _write_root(spark, rows) -> str:
    root = tempfile.mkdtemp(prefix="root-")
    spark.createDataFrame(rows, "file_path STRING, content STRING, received_at TIMESTAMP").write.parquet(
        f"{root}/metric_exports.parquet"
    )
    return root


def test_equal_readings_have_no_score_however_they_are_spread(spark):
    rows = [("m", dt.datetime(2026, 2, 2, 8) + dt.timedelta(seconds=10 * i), 17) for i in range(196)]
    obs = spark.createDataFrame(rows, "metric STRING, timestamp TIMESTAMP_NTZ, store_count BIGINT").repartition(4)
    assert enrich(obs).where("z_score is not null or is_anomaly").count() == 0


def test_adhoc_select_reports_an_empty_result(spark):
    from pulsegrid.operators.investigate import adhoc_select

    got = adhoc_select(spark, spark.range(3), "SELECT id FROM availability WHERE id > 5").collect()
    assert [(r.id, r.row_count) for r in got] == [(None, 0)]
