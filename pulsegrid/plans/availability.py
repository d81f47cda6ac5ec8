"""Batch jobs that build, store, reload and incrementally maintain the
availability table, plus feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.calendar import on_utc_date, utc_date, wall_seconds
from pulsegrid.operators import series_reports as rep
from pulsegrid.operators.dedupe import dedupe_readings
from pulsegrid.operators.enrich import enrich
from pulsegrid.operators.hourly_history import archived_hours, extend_history, observed_hours
from pulsegrid.operators.upsert import merge_min_by_key
from pulsegrid.plans.common import deduped, enriched, observed
from pulsegrid.session import materialize, run_dir, table_dir, work_dir
from pulsegrid.sources import availability_table as store
from pulsegrid.sources import exports as ex
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming import keyed_table as kt

EVENT_OFFSET_S = 5 * 3600


def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations of every raw export row."""
    return ex.ingest_exports(read_table(spark, root, "metric_exports"))


def export_observations(files: DataFrame) -> DataFrame:
    """One observation per metric and timestamp from export files."""
    return ex.dedupe_export_cells(ex.ingest_exports(files))


def build_availability_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse all exports, keep one cell per metric and timestamp, enrich and
    write the table (replacing an earlier one); returns the written table."""
    out = out or table_dir(spark, "availability_from_exports")
    return _build(spark, read_table(spark, root, "metric_exports"), out)


def build_table_from_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the availability table from all ``.csv`` exports in a folder, at
    any depth, and write it (replacing an earlier one); returns the written table."""
    return _build(spark, ex.scan_export_files(spark, folder), out or table_dir(spark, "availability_from_folder"))


def _build(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    store.write_parquet(enrich(materialize(export_observations(files))), out)
    return store.read_parquet(spark, out)


def enrich_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, deduplicate and enrich the readings feed; write the table
    partitioned by metric and date (replacing an earlier one) and return it."""
    out = out or table_dir(spark, "availability")
    store.write_parquet(enriched(spark, root), out)
    return store.read_parquet(spark, out)


def load_availability_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the enriched table as headed CSV, load it back with the fixed
    schema as view ``availability`` and report the rows loaded."""
    out = out or table_dir(spark, "availability_csv")
    store.write_csv(enriched(spark, root), out)
    loaded = store.load_csv(spark, out)
    return loaded.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(loaded.columns)).cast("int")
    )


def export_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Validation report per distinct export file."""
    return ex.export_file_quality(read_table(spark, root, "metric_exports"))


def exports_vs_readings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Timestamps in exports only, readings only or both, and value agreement."""
    x = export_observations(read_table(spark, root, "metric_exports")).select(
        "metric", "timestamp", F.col("store_count").alias("x")
    )
    r = deduped(spark, root).select("metric", "timestamp", F.col("store_count").alias("r"))
    both = x.join(r, ["metric", "timestamp"], "full_outer")
    return both.groupBy("metric").agg(
        F.count(F.when(F.col("r").isNull(), F.lit(1))).alias("only_exports"),
        F.count(F.when(F.col("x").isNull(), F.lit(1))).alias("only_readings"),
        F.count(F.when(F.col("x").isNotNull() & F.col("r").isNotNull(), F.lit(1))).alias("both"),
        F.count(F.when(F.col("x") == F.col("r"), F.lit(1))).alias("equal_values"),
        F.count(F.when(F.col("x") != F.col("r"), F.lit(1))).alias("different_values"),
    )


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay of readings per metric and day, to size lateness limits."""
    readings = read_table(spark, root, "readings")
    repeated = (
        readings.groupBy("reading_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("reading_id", F.lit(True).alias("_repeated"))
    )
    delay = F.unix_seconds("ingested_at") - (wall_seconds(F.col("ts")) + F.lit(EVENT_OFFSET_S))
    return (
        readings.join(repeated, "reading_id", "left")
        .withColumn("_delay", delay)
        .groupBy("metric", F.to_date("ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("_delay") > 3600, F.lit(1))).alias("late_1h"),
            F.count(F.when(F.col("_delay") > 86400, F.lit(1))).alias("late_24h"),
            F.max("_delay").alias("max_delay_s"),
            F.count(F.when(F.col("store_count").isNull(), F.lit(1))).alias("null_counts"),
            F.count(F.when(F.col("_repeated"), F.lit(1))).alias("redelivered"),
        )
    )


def merge_readings_into_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the readings feed one UTC arrival day at a time into an
    observation table keyed by (metric, ts); returns the final table.

    Pass the same ``out`` again to re-run or resume: merging a day twice
    changes nothing.  Without ``out`` a fresh folder is used.
    """
    out = out or run_dir(spark, "observations")
    readings = read_table(spark, root, "readings").where(F.col("store_count").isNotNull())
    days = [
        r["d"]
        for r in readings.select(utc_date(F.col("ingested_at")).alias("d")).distinct().orderBy("d").collect()
    ]
    for day in days:
        batch = dedupe_readings(readings.where(on_utc_date(F.col("ingested_at"), day)))
        merge_min_by_key(spark, batch, out)
    return kt.read_table(spark, out).select(
        "metric", "timestamp", "store_count", "source_file", "position", "reading_id"
    )


def dashboard_load(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard page load for every metric: timeline at 120-second
    resolution, KPIs with uptime, weekly heatmap, daily curves, hourly
    distribution and anomaly density.

    The enriched table is computed once and checkpointed to the shared
    folder; each panel reads it.  Rows come back as ``panel, metric,
    payload`` with the panel's row as JSON.
    """
    work_dir(spark)
    e = materialize(enriched(spark, root, keep_rn=True))
    panels = {
        "timeline": rep.downsample_timeline(e, resolution=120),
        "kpis": rep.kpi_summary(e),
        "heatmap": rep.weekly_heatmap(e),
        "daily_curves": rep.daily_curves(e),
        "distribution": rep.hourly_distribution(e),
        "anomaly_density": rep.anomaly_density_by_hour(e),
    }
    out = None
    for name, df in panels.items():
        rows = df.select(
            F.lit(name).alias("panel"),
            F.col("metric"),
            F.to_json(F.struct(*[c for c in df.columns if c != "metric"])).alias("payload"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def refresh_availability_incremental(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Fold received export files into the enriched table one UTC day of
    ``received_at`` at a time, oldest first.

    State under ``state``: ``observations`` (first cell per metric and
    timestamp), ``enriched`` (the table, bucketed by metric) and
    ``processed`` (files folded in, by batch day).  A batch merges its new
    files' cells, recomputes the enriched rows of the metrics it touched and
    only then records its files, so a job stopped at any point and restarted
    repeats at most the unfinished batch, with the same result.  A file seen
    again with identical content is skipped; one that arrives late on a day
    already worked on is folded in by the next run.  Pass the same ``state`` to
    resume; without it a fresh folder is used.
    """
    state = state or run_dir(spark, "availability_incremental")
    obs_path, enr_path, log_path = f"{state}/observations", f"{state}/enriched", f"{state}/processed"
    files = read_table(spark, root, "metric_exports").withColumn(
        "content_sha256", F.sha2(F.col("content"), 256)
    ).withColumn("batch_day", utc_date(F.col("received_at")))
    if kt.table_exists(spark, log_path):
        spark.catalog.refreshByPath(log_path)
        pending = files.join(spark.read.parquet(log_path).select("file_path", "content_sha256"), ["file_path", "content_sha256"], "left_anti")
    else:
        pending = files
    days = [r[0] for r in pending.select("batch_day").distinct().orderBy("batch_day").collect()]
    for day in days:
        todays = files.where(on_utc_date(F.col("received_at"), day))
        if kt.table_exists(spark, log_path):
            spark.catalog.refreshByPath(log_path)
            seen = spark.read.parquet(log_path).select("file_path", "content_sha256")
            todays = todays.join(seen, ["file_path", "content_sha256"], "left_anti")
        new_files = todays.dropDuplicates(["file_path", "content_sha256"])
        cells = ex.dedupe_export_cells(ex.ingest_exports(new_files.select("file_path", "content")))
        cells = materialize(cells)
        merge_min_by_key(
            spark, cells, obs_path, key=("metric", "timestamp"), order=("file_path", "position", "store_count")
        )
        touched = cells.select("metric").distinct()
        obs = kt.read_table(spark, obs_path).join(touched, "metric", "left_semi").select(
            "metric", "timestamp", "store_count"
        )
        kt.upsert_replace(spark, enrich(materialize(obs)), enr_path, ("metric",), kt.by_bucket(("metric",)))
        (
            new_files.select("file_path", "content_sha256", "batch_day")
            .write.mode("append")
            .partitionBy("batch_day")
            .parquet(log_path)
        )
    return kt.read_table(spark, enr_path).select(
        "metric", "timestamp", "store_count", "date", "hour", "minute", "day_of_week", "day_num",
        "pct_change", "rolling_avg_30m", "daily_pct", "z_score", "is_anomaly",
    )


def extend_hourly_history(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Carry the hourly archive forward with the hours that so far exist only as readings; returns the whole archive.

    ``archive`` is the folder of the extended archive, which starts from the
    table ``hourly_history`` and is fresh by default. Later runs with the same
    folder keep every stored count, and rewrite only the months that the readings touch.
    A run stopped at any point leaves the archive as it was before or after it.
    """
    archive = archive or run_dir(spark, "hourly_history")
    hours = materialize(observed_hours(observed(spark, root)))
    month = {kt.PART_PREFIX + "month": F.trunc("hour_start", "month")}
    if kt.table_exists(spark, archive):
        stored = kt.stored_near(spark, archive, hours.withColumns(month).select(*month)).drop(*month)
    else:
        stored = archived_hours(read_table(spark, root, "hourly_history"))
    kt.replace_partitions(extend_history(stored, hours).withColumns(month), archive, list(month))
    return kt.read_table(spark, archive)
