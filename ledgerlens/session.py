"""Spark session settings the plans are tuned for."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every plan relies on: AQE re-plans joins and coalesces shuffle partitions at run time,
# skew-join splitting protects the joins keyed by product or customer (one placeholder mobile holds
# about a tenth of all sale rows), and the UI server stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Local runs only: the driver JVM is the executor, so give it room (ignored when a cluster sets it).
LOCAL_CONF = {"spark.driver.memory": "12g"}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "ledgerlens") -> SparkSession:
    """Return the active session or build one with DEFAULT_CONF.

    On a cluster pass no master and let spark-submit decide. ``spark.checkpoint.dir`` is taken
    from the cluster configuration; only when it is unset (local runs, tests) a fresh folder
    under the system temp dir is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            for key, value in LOCAL_CONF.items():
                builder = builder.config(key, value)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session: the configured one, else a new local folder (tests only)."""
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    if sc is not None:
        sc.setCheckpointDir(path)
    return path


def session_id(spark: SparkSession) -> str:
    """Identifier of the running application (keys the per-session written views)."""
    sc = _context(spark)
    if sc is not None:
        return sc.applicationId
    return spark.conf.get("spark.app.id", None) or str(id(spark))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder for a job's own intermediate output, under the shared checkpoint folder.

    The folder is created by whatever writes to it, through the file system that the path names.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


OPEN_FILES = 100        # partitions that one task writes at a time; a ledger of eight years has about as many months


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def unsorted_partitions(spark: SparkSession):
    """While this holds, partitioned writes keep a file open for each partition, up to OPEN_FILES in a task.

    Spark otherwise sorts all rows of a task by partition first. Register lines take many times their size on disk in such a
    sort, so its memory grew with the registers.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def materialize(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    This cuts the lineage (lost executors re-read the files instead of recomputing) and gives later plans a
    plain Parquet scan with column pruning and filter pushdown instead of a deep plan tree.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(spark):
        writer.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
