"""Lookup lists: shop holidays and the product master of regulatory tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table


def current_holidays(holidays: DataFrame) -> DataFrame:
    """One name per date: the latest save wins (ties: the larger name); unparsable dates dropped."""
    d = F.to_date(F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd")))
    h = holidays.withColumn("_d", d).where(F.col("_d").isNotNull())
    return (h.groupBy("_d").agg(F.max_by("name", F.struct("saved_at", "name")).alias("name"))
            .select(F.col("_d").alias("day"), "name"))


def holiday_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shop holiday list after edits, sorted by date."""
    return current_holidays(read_table(spark, data_dir, "holidays")).orderBy("day")


def upsert_holiday(holidays: DataFrame, day: str, name: str, saved_at: str) -> DataFrame:
    """Add or rename a holiday: the new row is appended with its save time; the list view keeps the latest."""
    spark = holidays.sparkSession
    row = spark.createDataFrame([(day, name, saved_at)], "day string, name string, saved_at string").select(
        "day", "name", F.to_timestamp_ntz(F.col("saved_at")).alias("saved_at"))
    return holidays.select("day", "name", "saved_at").unionByName(row)


def product_master_frame(master: DataFrame) -> DataFrame:
    key = F.upper(F.trim("product"))
    m = master.withColumn("key", key).where(F.col("key").isNotNull() & (F.col("key") != ""))
    cols = ["product", "category", "active_ingredients", "schedule_h1", "h1_drug", "h1_check"]
    first = m.groupBy("key").agg(F.min_by(F.struct(*cols), "row_no").alias("_f"))
    return first.select("key", *[F.col(f"_f.{c}").alias(c) for c in cols])


def product_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master keyed by upper(trim(product)), first row per key (file order)."""
    return product_master_frame(read_table(spark, data_dir, "product_master"))


# DuckDB SQL of holiday_upsert.
HOLIDAY_UPSERT_SQL = """
SELECT d AS day, arg_max(name, (saved_at, name)) AS name
FROM (SELECT try_strptime(day, '%Y-%m-%d')::DATE AS d, name, saved_at FROM holidays) WHERE d IS NOT NULL
GROUP BY d ORDER BY d
"""

# DuckDB SQL of product_master_load.
PRODUCT_MASTER_LOAD_SQL = """
SELECT key, f.p AS product, f.c AS category, f.a AS active_ingredients, f.s AS schedule_h1, f.d AS h1_drug,
       f.k AS h1_check
FROM (SELECT upper(trim(product)) AS key,
             arg_min({'p': product, 'c': category, 'a': active_ingredients, 's': schedule_h1, 'd': h1_drug,
                      'k': h1_check}, row_no) AS f
      FROM product_master WHERE upper(trim(product)) <> '' GROUP BY 1)
"""
