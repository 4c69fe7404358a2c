"""Register ingest: landed uploads -> current month-partitioned ledgers, the upload manifest and the
cross-month warnings.

The ledger rules live in ``ledgerlens.sources.ledger``. Each run writes whole ledgers to
a folder of its own and derives units from the landed quantities, so running again on the same uploads gives the same
ledgers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_of
from ledgerlens.session import unsorted_partitions
from ledgerlens.sources.ledger import PURCHASE, SALE, UPLOAD_KEY, build_ledger, ledger, repaired_date
from ledgerlens.sources.tables import read_table

# A file's rows dated outside its month are reported when there are at least 10 of them and 2% of its rows.
CROSS_MONTH_MIN_ROWS = 10
CROSS_MONTH_MIN_SHARE = 0.02
# A month is first reported with what has landed before this day of the next month.
REPORT_DAY = 11
# Sums of an entry closer than this are equal.
SAME_VALUE = 0.005


def register_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed upload of both registers with its month, coverage, rows and fate."""
    return ledger(spark, data_dir).manifest


def cross_month_frame(led) -> DataFrame:
    rows = (led.sales.select(F.lit("sale").alias("register"), "source_file", "upload_month", "month", "item_total")
            .unionByName(led.purchases.select(F.lit("purchase").alias("register"), "source_file", "upload_month",
                                              "month", "item_total")))
    outside = rows.where(F.col("month").isNotNull() & (F.col("month") != F.col("upload_month")))
    groups = outside.groupBy("register", "source_file", "upload_month", F.col("month").alias("row_month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("item_total").alias("value"))
    per_file = groups.groupBy("register", "source_file").agg(F.sum("n_rows").alias("_out"))
    sizes = led.manifest.where(F.col("status") == "active").select("register", "source_file", "rows")
    flagged = (per_file.join(sizes, ["register", "source_file"])
               .where((F.col("_out") >= CROSS_MONTH_MIN_ROWS) & (F.col("_out") >= CROSS_MONTH_MIN_SHARE * F.col("rows")))
               .select("register", "source_file"))
    return groups.join(flagged, ["register", "source_file"]).select(
        "register", "source_file", "upload_month", "row_month", "n_rows", "value")


def cross_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active uploads carrying many rows dated outside their month, per upload and row month."""
    return cross_month_frame(ledger(spark, data_dir))


def restated_frame(raw: DataFrame, uploads: DataFrame, register: str, date_col: str, entry: list[str]) -> DataFrame:
    """Value and entries of each month as first reported and as they are now, for one register.

    uploads: its part of the upload manifest. What an upload says about itself never changes; only which upload counts depends on
    what has landed. So the choice is made again for each month in the small table of uploads, and the rows are read once.
    """
    uploads = uploads.where(F.col("register") == register).withColumn(
        "next_landed", F.lead("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at")))
    rows = (raw.join(uploads.select(*UPLOAD_KEY, "upload_month", (F.col("status") == "active").alias("current")), UPLOAD_KEY)
            .withColumn("month", month_of(repaired_date(date_col))).where("month is not null"))
    limit = F.date_add(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), REPORT_DAY - 1)
    known = (rows.select("month", "upload_month").distinct().join(uploads, "upload_month")
             .where((F.to_date("landed_at") < limit) & F.coalesce(F.to_date("next_landed") >= limit, F.lit(True))))
    best = Window.partitionBy("month", "upload_month").orderBy(*map(F.desc, ["unique_days", "rows", "landed_at", "source_file"]))
    chosen = known.withColumn("_n", F.row_number().over(best)).where("_n = 1").select("month", *UPLOAD_KEY, F.lit(True).alias("reported"))
    in_reported = F.coalesce("reported", F.lit(False))
    counted = rows.join(chosen, ["month", *UPLOAD_KEY], "left").withColumn("reported", in_reported).where("reported or current")
    value = lambda side: F.coalesce(F.sum(F.when(F.col(side), F.col("item_total"))), F.lit(0.0))
    entries = counted.groupBy("month", *entry).agg(F.max("reported").alias("was"), F.max("current").alias("is"),
                                                   value("reported").alias("old"), value("current").alias("new"))
    moved = F.abs(F.col("new") - F.col("old")) >= SAME_VALUE
    return entries.groupBy("month").agg(
        F.sum("old").alias("reported_value"), F.sum("new").alias("current_value"), F.count_if(~F.col("was")).alias("added"),
        F.count_if(~F.col("is")).alias("removed"), F.count_if(F.col("was") & F.col("is") & moved).alias("corrected")).select(
        F.lit(register).alias("register"), "month", "reported_value", "current_value",
        F.round(F.col("current_value") - F.col("reported_value"), 2).alias("change"), "added", "removed", "corrected")


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sales and purchases of each month have moved since it was first reported, by late and corrected uploads."""
    uploads = ledger(spark, data_dir).manifest
    sales = restated_frame(read_table(spark, data_dir, "bill_lines"), uploads, SALE, "bill_date", ["inv_no", "product"])
    return sales.union(restated_frame(read_table(spark, data_dir, "purchase_lines"), uploads, PURCHASE, "inv_date",
                                      ["inv_no", "supplier", "product"]))


def write_ledgers(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Run the ingest and write ``sales``, ``purchases`` (Parquet, partitioned by month), ``manifest``, ``rejected``
    (uploads that count nowhere) and ``cross_month`` to a new folder under out_dir; returns their paths.

    Every run has a folder of its own, so rows of an upload that no longer counts can't stay behind, and readers of an
    earlier run aren't disturbed."""
    led = build_ledger(spark, data_dir)
    manifest = led.manifest
    run = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    paths = {name: f"{run}/{name}" for name in
             ("sales", "purchases", "manifest", "rejected", "cross_month")}
    with unsorted_partitions(spark):
        led.sales.write.partitionBy("month").parquet(paths["sales"])
        led.purchases.write.partitionBy("month").parquet(paths["purchases"])
    manifest.write.parquet(paths["manifest"])
    manifest.where(F.col("status") != "active").write.parquet(paths["rejected"])
    cross_month_frame(led).write.parquet(paths["cross_month"])
    return paths


# DuckDB SQL of cross_month_rows.
CROSS_MONTH_ROWS_SQL = """
WITH r AS (SELECT 'sale' AS register, r.source_file, r.upload_month, strftime(r.rdate, '%Y-%m') AS month, r.item_total
           FROM sale_rows r
           UNION ALL
           SELECT 'purchase', r.source_file, r.upload_month, strftime(r.rdate, '%Y-%m'), r.item_total FROM purchase_rows r),
g AS (SELECT register, source_file, upload_month, month AS row_month, count(*) AS n_rows, sum(item_total) AS value
      FROM r WHERE month IS NOT NULL AND month <> upload_month GROUP BY ALL),
f AS (SELECT g.register, g.source_file FROM g JOIN manifest m ON m.register = g.register AND m.source_file = g.source_file
        AND m.status = 'active'
      GROUP BY g.register, g.source_file, m.rows HAVING sum(n_rows) >= 10 AND sum(n_rows) >= 0.02 * m.rows)
SELECT g.* FROM g JOIN f USING (register, source_file)
"""


def _restated_sql(register: str, entry: str) -> str:
    """One register of restated_months: the choice of uploads is worked out anew for every month."""
    return f"""
  SELECT '{register}' AS register, month, sum(old) AS reported_value, sum(new) AS current_value, round(sum(new) - sum(old), 2) AS change,
         count(*) FILTER (WHERE NOT was) AS added, count(*) FILTER (WHERE NOT now) AS removed,
         count(*) FILTER (WHERE was AND now AND abs(new - old) >= 0.005) AS corrected
  FROM (
    WITH r AS (SELECT *, strftime(rdate, '%Y-%m') AS month FROM {register}_rep WHERE rdate IS NOT NULL),
    m AS (SELECT DISTINCT month, strptime(month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH + INTERVAL 10 DAY AS until FROM r),
    landed AS (SELECT m.month, u.source_file, u.landed_at, u.upload_month, u.unique_days, u.rows,
                      u.landed_at = max(u.landed_at) OVER (PARTITION BY m.month, u.source_file) AS latest
               FROM m JOIN {register}_m u ON u.landed_at < m.until),
    chosen AS (SELECT * FROM landed WHERE latest AND upload_month IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY month, upload_month
                                          ORDER BY unique_days DESC, rows DESC, landed_at DESC, source_file DESC) = 1),
    x AS (SELECT r.*, c.month IS NOT NULL AS was, a.a_file IS NOT NULL AS now FROM r
          LEFT JOIN chosen c ON c.month = r.month AND c.source_file = r.source_file AND c.landed_at = r.landed_at
          LEFT JOIN {register}_active a ON a.a_file = r.source_file AND a.a_at = r.landed_at)
    SELECT month, {entry}, bool_or(was) AS was, bool_or(now) AS now, coalesce(sum(item_total) FILTER (WHERE was), 0) AS old,
           coalesce(sum(item_total) FILTER (WHERE now), 0) AS new
    FROM x WHERE was OR now GROUP BY ALL)
  GROUP BY month"""


# DuckDB SQL of restated_months, over the ledger view.
RESTATED_MONTHS_SQL = "SELECT * FROM (" + _restated_sql("sale", "inv_no, product") + "\n  UNION ALL" + _restated_sql(
    "purchase", "inv_no, supplier, product") + ")"
