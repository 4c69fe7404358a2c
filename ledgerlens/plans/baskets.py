"""What customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.ledger import ledger

WHOLESALE = "B2B"


def pairs_on_bills(lines: DataFrame) -> DataFrame:
    """Pairs of products on the same bill (columns inv_no, product, qty), however rare, and their lift.

    A lift of 1 means that the two meet no more often than by chance. Returned goods aren't on a bill.
    """
    items = materialize(lines.where((F.col("qty") > 0) & F.col("inv_no").isNotNull() & F.col("product").isNotNull())
                        .select("inv_no", "product").distinct(), "bill-products")
    other = items.select("inv_no", F.col("product").alias("product_b"))
    pairs = (items.withColumnRenamed("product", "product_a").join(other, "inv_no").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("bills")))
    sold = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    all_bills = items.agg(F.countDistinct("inv_no").alias("_all"))
    found = (pairs.join(sold.select(F.col("product").alias("product_a"), F.col("n").alias("bills_a")), "product_a")
             .join(sold.select(F.col("product").alias("product_b"), F.col("n").alias("bills_b")), "product_b")
             .crossJoin(F.broadcast(all_bills)))      # one row
    lift = F.col("bills") * F.col("_all").cast("double") / (F.col("bills_a") * F.col("bills_b").cast("double"))
    return found.select("product_a", "product_b", "bills", "bills_a", "bills_b", lift.alias("lift"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers of the shops buy on one bill, for advice at the counter and for the shelves."""
    return pairs_on_bills(ledger(spark, data_dir).sales.where(F.col("channel") != WHOLESALE))


# DuckDB SQL of bought_together, over the ledger view.
BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT inv_no, product FROM sales WHERE channel <> 'B2B' AND qty > 0 AND inv_no IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM i GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS bills, any_value(na.n) AS bills_a, any_value(nb.n) AS bills_b,
       count(*) * (SELECT count(DISTINCT inv_no) FROM i)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.inv_no = b.inv_no AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product GROUP BY ALL
"""
