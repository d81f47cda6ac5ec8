"""Keyed Parquet tables updated by micro-batches.

A table is partitioned by columns computed from each row - typically the
event date and ``pmod(xxhash64(metric), buckets)`` - so that a batch of
recent arrivals touches a few small partitions.  A batch rewrites only the
partitions it touches, with dynamic partition overwrite: their current rows
minus the groups the batch replaces, plus the batch rows.  Replaying a batch
writes the same rows again, which makes ``foreachBatch`` sinks exactly-once.

New partitions are first written as a whole to a folder beside the table and
then put into it.  A job stopped between the two loses nothing: readers take
these partitions from that folder, and the next writer puts them in place.  A
table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import materialize, work_dir

DEFAULT_BUCKETS = 32
PART_PREFIX = "_p_"


def stable_batch(sink):
    """Wrap a ``foreachBatch`` function so that it sees its micro-batch
    materialised once (in the shared checkpoint folder): the batch is used
    several times. Empty micro-batches are skipped."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        if not batch.isEmpty():
            sink(batch, batch_id)

    return run


def bucket_of(keys: tuple[str, ...], buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def by_bucket(keys: tuple[str, ...], buckets: int = DEFAULT_BUCKETS) -> dict[str, Column]:
    """Partitioning by a hash bucket of ``keys`` only."""
    return {PART_PREFIX + "bucket": bucket_of(keys, buckets)}


def by_day_and_bucket(ts: str, keys: tuple[str, ...], buckets: int = DEFAULT_BUCKETS) -> dict[str, Column]:
    """Partitioning by the date of ``ts`` and a hash bucket of ``keys``."""
    return {PART_PREFIX + "date": F.to_date(F.col(ts)), PART_PREFIX + "bucket": bucket_of(keys, buckets)}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _beside(path: str) -> str:
    """Folder of the partitions last written to the table at ``path``."""
    return path.rstrip("/") + ".next"


def _waiting(spark: SparkSession, path: str) -> bool:
    """Whether the partitions beside the table are complete and may not all be in it yet."""
    folder, fs = _fs(spark, _beside(path))
    marks = {st.getPath().getName() for st in fs.listStatus(folder)} if fs.exists(folder) else set()
    return "_READY" in marks and "_IN_PLACE" not in marks


def _mark(spark: SparkSession, path: str, name: str) -> None:
    folder, fs = _fs(spark, f"{_beside(path)}/{name}")
    fs.create(folder, True).close()


def _put_in_place(rows: DataFrame, path: str) -> None:
    names = [c for c in rows.columns if c.startswith(PART_PREFIX)]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path)


def finish_write(spark: SparkSession, path: str) -> None:
    """Put partitions in place that a stopped job left beside the table. A job that writes
    what it derives from the table's own rows calls this before it reads them."""
    if _waiting(spark, path):
        _put_in_place(spark.read.parquet(_beside(path)), path)
        _mark(spark, path, "_IN_PLACE")


def _has_partitions(spark: SparkSession, path: str) -> bool:
    """Dynamic partition overwrite writes no ``_SUCCESS`` marker at the table root."""
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and any("=" in st.getPath().getName() for st in fs.listStatus(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to the table at ``path``."""
    return _has_partitions(spark, path) or _waiting(spark, path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table with its partitioning columns."""
    # The table was rewritten by an earlier batch: drop any cached listing.
    spark.catalog.refreshByPath(path)
    if not _waiting(spark, path):
        return spark.read.parquet(path)
    new = spark.read.parquet(_beside(path))
    if not _has_partitions(spark, path):
        return new
    names = [c for c in new.columns if c.startswith(PART_PREFIX)]
    return spark.read.parquet(path).join(new.select(*names).distinct(), names, "left_anti").select(*new.columns).union(new)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows without its partitioning columns."""
    df = _stored(spark, path)
    return df.drop(*[c for c in df.columns if c.startswith(PART_PREFIX)])


def stored_near(spark: SparkSession, path: str, touched: DataFrame) -> DataFrame:
    """Rows of the table at ``path`` in the partitions that ``touched`` lists,
    one column for each partitioning column.

    The first and last value of each column reach the scan as literals, so
    that it skips the folders of all other days.  For writers only.
    """
    finish_write(spark, path)
    touched = touched.distinct()
    names = touched.columns
    ends = touched.agg(*[f(c) for c in names for f in (F.min, F.max)]).first()
    stored = _stored(spark, path)
    for i, c in enumerate(names):
        stored = stored.where(F.col(c).between(F.lit(ends[2 * i]), F.lit(ends[2 * i + 1])))
    return stored.join(touched, names, "left_semi")


def replace_partitions(rows: DataFrame, path: str, names: list[str]) -> DataFrame:
    """Overwrite the partitions that ``rows`` fall into; returns the rows as they were written, until the next call.

    ``names`` are the table's partitioning columns, which begin with ``PART_PREFIX``.
    """
    spark = rows.sparkSession
    finish_write(spark, path)
    # Few files for each partition, and several tasks for a large one.
    rows.hint("rebalance", *names).write.mode("overwrite").parquet(_beside(path))
    _mark(spark, path, "_READY")
    written = spark.read.schema(rows.schema).parquet(_beside(path))
    _put_in_place(written, path)
    _mark(spark, path, "_IN_PLACE")
    return written


def add_new_rows(spark: SparkSession, batch: DataFrame, path: str, parts: dict[str, Column]) -> DataFrame:
    """Add the batch's rows to the table at ``path``, exact repeats once;
    returns all rows of the partitions touched."""
    work_dir(spark)
    rows = batch.withColumns(parts)
    if table_exists(spark, path):
        rows = stored_near(spark, path, rows.select(*parts)).unionByName(rows)
    return replace_partitions(rows.distinct(), path, list(parts)).drop(*parts)


def upsert_replace(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    replace_on: tuple[str, ...],
    parts: dict[str, Column],
) -> None:
    """Replace, in the table at ``path``, every group of rows sharing
    ``replace_on`` values with the batch's rows for those values.

    ``parts`` gives the partitioning columns as expressions of a row; they
    must be functions of ``replace_on`` so that a group lives in one
    partition.
    """
    work_dir(spark)
    names = list(parts)
    b = batch.withColumns(parts)
    if table_exists(spark, path):
        current = stored_near(spark, path, b.select(*names))
        kept = current.join(b.select(*replace_on).distinct(), list(replace_on), "left_anti")
        combined = kept.unionByName(b.select(*kept.columns))
    else:
        combined = b
    replace_partitions(combined, path, names)
