"""Readers of the landed tables. Parquet scans; Catalyst prunes columns and pushes filters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "bill_lines", "purchase_lines", "product_master", "branch_codes", "staff", "attendance",
    "pay_alerts", "holidays", "leave_days", "incidents", "party_ledger", "rack_items",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of the data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, names=TABLES) -> tuple:
    """Modification stamps of the table files, used to key cached views.

    Files in a store that only Spark reaches are listed by Spark, without reading them.
    """
    if "://" in data_dir:
        found = spark.read.format("binaryFile").load(table_path(data_dir, "{" + ",".join(names) + "}"))
        return tuple(found.agg(F.count(F.lit(1)), F.max("modificationTime"), F.sum("length")).first())
    stamps = []
    for name in names:
        path = table_path(data_dir, name)
        try:
            if os.path.isdir(path):
                stamps.append(max((os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path)), default=0))
            else:
                stamps.append(os.path.getmtime(path))
        except OSError:
            stamps.append(None)
    return tuple(stamps)
