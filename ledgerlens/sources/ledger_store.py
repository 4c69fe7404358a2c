"""Ledger rows that outlive a session: months that have not changed are kept, and readers never see half a ledger.

Layout of a store folder:
rows/run=<id>/upload_month=<yyyy-MM>/month=<yyyy-MM>/   ledger rows, written once and never changed
snapshots/                                               one file per snapshot: which run holds each upload month

Writing the file of a snapshot is the last step. A run that stops before it leaves the old snapshot in force. Files of older
snapshots stay, as somebody may still be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import unsorted_partitions

SNAPSHOT = "number bigint, token string, upload_month string, source_file string, landed_at string, rows bigint, version string, run string"


def current_snapshot(spark: SparkSession, folder: str) -> tuple[int, dict[str, tuple]]:
    """Number of the latest snapshot and {upload month: (source_file, landed_at, rows, version, run)}; 0 and {} before the first."""
    try:
        snapshots = spark.read.schema(SNAPSHOT).parquet(f"{folder}/snapshots")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    latest = snapshots.agg(F.max(F.struct("number", "token")).alias("s")).first().s
    if latest is None:
        return 0, {}
    months = snapshots.where((F.col("number") == latest.number) & (F.col("token") == latest.token)).collect()      # one row per month
    return latest.number, {m.upload_month: tuple(m)[3:] for m in months if m.upload_month}


def stored_rows(spark: SparkSession, folder: str, active: DataFrame, version: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ledger rows of the ``active`` uploads (one per upload month), of which only new or changed months are built and written.

    build: gives the ledger rows of such a table of uploads. version: changes when anything else that the rows depend on does.
    """
    folder = folder.rstrip("/")
    number, kept = current_snapshot(spark, folder)
    uploads = active.select("upload_month", "source_file", F.col("landed_at").cast("string"), "rows").collect()      # one row per month
    run = uuid.uuid4().hex
    months = {}
    for u in uploads:
        before = kept.get(u.upload_month)
        unchanged = before is not None and before[:-1] == (*tuple(u)[1:], version)
        months[u.upload_month] = before if unchanged else (*tuple(u)[1:], version, run)
    changed = [m for m, entry in months.items() if entry[-1] == run]
    rows = build(active.where(F.col("upload_month").isin(changed)))
    if changed:
        with unsorted_partitions(spark):
            rows.write.partitionBy("upload_month", "month").parquet(f"{folder}/rows/run={run}")
    if months != kept:
        token = uuid.uuid4().hex
        entries = [(number + 1, token, month, *entry) for month, entry in months.items()] or [(number + 1, token, *[None] * 6)]
        spark.createDataFrame(entries, SNAPSHOT).coalesce(1).write.mode("append").parquet(f"{folder}/snapshots")
    if not months:
        return rows
    paths = [f"{folder}/rows/run={entry[-1]}/upload_month={month}" for month, entry in months.items()]
    return spark.read.schema(rows.schema).option("basePath", f"{folder}/rows").parquet(*paths).select(*rows.columns)
