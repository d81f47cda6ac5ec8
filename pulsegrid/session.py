"""Where the library writes tables, checkpoints and stream state.

Everything this library persists goes under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster).  Only
when a local session has no such folder does the library create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own (and
    the SparkContext's checkpoint folder is pointed there), so tests run
    anywhere.  A cluster session without the setting is an error: a
    machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key in _LOCAL_DIRS:
        return _LOCAL_DIRS[key]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job's tables"
        )
    d = tempfile.mkdtemp(prefix="pulsegrid-")
    sc.setCheckpointDir(d)
    _LOCAL_DIRS[key] = d
    return d


def table_dir(spark: SparkSession, name: str) -> str:
    """Stable folder for a named output table (rewritten by reruns)."""
    return f"{work_dir(spark)}/pulsegrid/tables/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """Fresh folder for one run of a job (stream sinks, checkpoints, staging)."""
    return f"{work_dir(spark)}/pulsegrid/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once as a Parquet table in a fresh folder under the shared
    checkpoint folder and return it read back.

    Used where several branches of one plan read the same expensive
    intermediate (for example the deduplicated observations): they then
    share one computation, read it with the vectorized columnar reader, and
    the lineage is cut so that a lost executor does not trigger
    recomputation from the raw feed.  The folder goes when the application
    ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
