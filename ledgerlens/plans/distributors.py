"""Supplier (distributor) economics from purchase lines with a valid MRP: embedded profit = the most the
goods can sell for before tax minus what was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import margin_pct
from ledgerlens.sources.ledger import ledger

TOP_PRODUCTS = 15

LINE_COLUMNS = ["source_file", "row_no", "supplier", "product", "month", "valid", "units_received", "max_sell",
                "net_cost", "embedded_profit"]


def distributor_lines_frame(purchases: DataFrame) -> DataFrame:
    """Every purchase line with valid = mrp > 0 and, for valid lines, units received, pre-tax sale value
    at MRP, net cost and embedded profit (null for the excluded lines)."""
    valid = F.coalesce(F.col("mrp") > 0, F.lit(False))
    free = F.coalesce("free_qty", F.lit(0.0))
    tax = F.coalesce("tax_rate", F.lit(0.0))
    units = F.col("qty") + free
    max_sell = F.col("mrp") / (1 + tax / 100) * units
    net_cost = F.col("qty") * F.col("sale_rate") - F.coalesce("disc_amt", F.lit(0.0))
    return (purchases.withColumn("valid", valid)
            .withColumn("units_received", F.when(valid, units))
            .withColumn("max_sell", F.when(valid, max_sell))
            .withColumn("net_cost", F.when(valid, net_cost))
            .withColumn("embedded_profit", F.when(valid, max_sell - net_cost)))


def split_distributor_lines(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, excluded lines with no usable MRP)."""
    lines = distributor_lines_frame(purchases)
    return lines.where(F.col("valid")), lines.where(~F.col("valid"))


def distributor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with units received, maximum pre-tax sale value, net cost and embedded profit."""
    return distributor_lines_frame(ledger(spark, data_dir).purchases).select(*LINE_COLUMNS)


def excluded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase lines set aside by distributor_lines (MRP null or not positive)."""
    return split_distributor_lines(ledger(spark, data_dir).purchases)[1].select(*LINE_COLUMNS)


def _valid(spark, data_dir) -> DataFrame:
    return split_distributor_lines(ledger(spark, data_dir).purchases)[0]


def _money():
    return [F.sum("item_total").alias("invoice_value"), F.sum("max_sell").alias("max_sell"),
            F.sum("net_cost").alias("net_cost"), F.sum("embedded_profit").alias("embedded_profit")]


def distributor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: invoices, lines, value, maximum sale value, cost, embedded profit, margin, months."""
    v = _valid(spark, data_dir)
    return (v.groupBy("supplier").agg(F.countDistinct("inv_no").alias("invoices"), F.count(F.lit(1)).alias("lines"),
                                      *_money(), F.countDistinct("month").alias("months_active"))
            .withColumn("margin_pct", margin_pct(F.col("embedded_profit"), F.col("max_sell")))
            .select("supplier", "invoices", "lines", "invoice_value", "max_sell", "net_cost", "embedded_profit",
                    "margin_pct", "months_active"))


def supplier_rank(valid: DataFrame) -> DataFrame:
    """supplier -> rank by all-history embedded profit (1 = largest, ties by name). One row per supplier."""
    tot = valid.groupBy("supplier").agg(F.sum("embedded_profit").alias("_p"))
    w = Window.orderBy(F.desc("_p"), F.asc("supplier"))
    return tot.select("supplier", F.row_number().over(w).cast("int").alias("supplier_rank"))


def distributor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier x month totals with suppliers ranked by all-history profit and the month total."""
    v = _valid(spark, data_dir)
    g = (v.groupBy("supplier", "month").agg(*_money())
         .withColumn("margin_pct", margin_pct(F.col("embedded_profit"), F.col("max_sell")))
         .withColumn("month_total", F.sum("invoice_value").over(Window.partitionBy("month"))))
    return g.join(supplier_rank(v), "supplier").select(
        "supplier", "month", "supplier_rank", "invoice_value", "max_sell", "net_cost", "embedded_profit",
        "margin_pct", "month_total")


def distributor_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase invoice: first date in file order, lines, value, sale value, cost, profit, margin."""
    v = _valid(spark, data_dir)
    first = F.min_by(F.to_date("inv_date"), F.struct("source_file", "row_no"))
    return (v.groupBy("inv_no", "supplier", "month")
            .agg(first.alias("first_date"), F.count(F.lit(1)).alias("lines"), *_money())
            .withColumn("margin_pct", margin_pct(F.col("embedded_profit"), F.col("max_sell"))))


def distributor_top_products(spark: SparkSession, data_dir: str, top: int = TOP_PRODUCTS) -> DataFrame:
    """Top products of each supplier by embedded profit."""
    v = _valid(spark, data_dir)
    g = (v.groupBy("supplier", "product").agg(
        F.sum("units_received").alias("units_received"), F.sum("max_sell").alias("max_sell"),
        F.sum("net_cost").alias("net_cost"), F.sum("embedded_profit").alias("embedded_profit"))
        .withColumn("margin_pct", margin_pct(F.col("embedded_profit"), F.col("max_sell"))))
    w = Window.partitionBy("supplier").orderBy(F.desc("embedded_profit"), F.asc("product"))
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.join(supplier_rank(v), "supplier").select(
        "supplier", "supplier_rank", "rank", "product", "units_received", "max_sell", "net_cost",
        "embedded_profit", "margin_pct")


def supplier_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each supplier of a product charges with free goods and discounts counted in, and what was overpaid against the
    cheapest one.

    Prices are shares of the MRP value, so other pack sizes and later price rises can be compared. Product and supplier names
    count as written; products that were received without any MRP value are left out.
    """
    lines = _valid(spark, data_dir).where(F.col("qty") > 0)
    charged = lines.groupBy("product", "supplier").agg(
        F.countDistinct("inv_no").alias("invoices"), F.max("day").alias("last_day"), F.sum("net_cost").alias("spent"),
        F.sum("max_sell").alias("_value")).where(F.col("_value") > 0)
    rivals = Window.partitionBy("product")
    priced = charged.withColumn("cost_pct", 100 * F.col("spent") / F.col("_value")).withColumns({
        "suppliers": F.count(F.lit(1)).over(rivals), "cheapest_pct": F.min("cost_pct").over(rivals)})
    extra = F.when(F.col("cost_pct") > F.col("cheapest_pct"), F.col("spent") - F.col("cheapest_pct") / 100 * F.col("_value"))
    return priced.withColumn("overpaid", F.round(F.coalesce(extra, F.lit(0.0)), 2)).drop("_value")


def entry_staff_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase-entry employee: invoices, lines, value, rate-above-MRP errors, embedded profit, margin."""
    lines = distributor_lines_frame(ledger(spark, data_dir).purchases).where(F.col("entered_by").isNotNull())
    ptr = (F.col("sale_rate") > F.col("mrp")) & (F.col("mrp") > 0)
    g = lines.groupBy(F.col("entered_by").alias("employee")).agg(
        F.countDistinct("inv_no").alias("entries"), F.count(F.lit(1)).alias("lines"),
        F.sum("item_total").alias("value"), F.count_if(ptr).alias("ptr_errors"),
        F.coalesce(F.sum("embedded_profit"), F.lit(0.0)).alias("embedded_profit"),
        F.coalesce(F.sum("max_sell"), F.lit(0.0)).alias("_ms"))
    return g.select("employee", "entries", "lines", "value", "ptr_errors", "embedded_profit",
                    margin_pct(F.col("embedded_profit"), F.col("_ms")).alias("margin_pct"))


_VALID_SQL = """
v AS (
  SELECT *, qty + coalesce(free_qty, 0) AS units_received,
         mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0)) AS max_sell,
         qty * sale_rate - coalesce(disc_amt, 0) AS net_cost,
         mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0)) - (qty * sale_rate - coalesce(disc_amt, 0))
           AS embedded_profit
  FROM purchases WHERE mrp > 0)"""

# DuckDB SQL of distributor_summary.
DISTRIBUTOR_SUMMARY_SQL = "WITH " + _VALID_SQL + """
SELECT supplier, count(DISTINCT inv_no) AS invoices, count(*) AS lines, sum(item_total) AS invoice_value,
       sum(max_sell) AS max_sell, sum(net_cost) AS net_cost, sum(embedded_profit) AS embedded_profit,
       CASE WHEN sum(max_sell) > 0 THEN round(sum(embedded_profit) / sum(max_sell) * 100, 1) ELSE 0 END AS margin_pct,
       count(DISTINCT month) AS months_active
FROM v GROUP BY supplier
"""

# DuckDB SQL of distributor_month.
DISTRIBUTOR_MONTH_SQL = "WITH " + _VALID_SQL + """,
r AS (SELECT supplier, row_number() OVER (ORDER BY sum(embedded_profit) DESC, supplier) AS supplier_rank
      FROM v GROUP BY supplier),
g AS (SELECT supplier, month, sum(item_total) AS invoice_value, sum(max_sell) AS max_sell, sum(net_cost) AS net_cost,
             sum(embedded_profit) AS embedded_profit FROM v GROUP BY ALL)
SELECT supplier, month, supplier_rank, invoice_value, max_sell, net_cost, embedded_profit,
       CASE WHEN max_sell > 0 THEN round(embedded_profit / max_sell * 100, 1) ELSE 0 END AS margin_pct,
       sum(invoice_value) OVER (PARTITION BY month) AS month_total
FROM g JOIN r USING (supplier)
"""

# DuckDB SQL of distributor_invoice.
DISTRIBUTOR_INVOICE_SQL = "WITH " + _VALID_SQL + """
SELECT inv_no, supplier, month, arg_min(inv_date::DATE, (source_file, row_no)) AS first_date, count(*) AS lines,
       sum(item_total) AS invoice_value, sum(max_sell) AS max_sell, sum(net_cost) AS net_cost,
       sum(embedded_profit) AS embedded_profit,
       CASE WHEN sum(max_sell) > 0 THEN round(sum(embedded_profit) / sum(max_sell) * 100, 1) ELSE 0 END AS margin_pct
FROM v GROUP BY inv_no, supplier, month
"""

# DuckDB SQL of distributor_top_products.
DISTRIBUTOR_TOP_PRODUCTS_SQL = "WITH " + _VALID_SQL + """,
r AS (SELECT supplier, row_number() OVER (ORDER BY sum(embedded_profit) DESC, supplier) AS supplier_rank
      FROM v GROUP BY supplier),
g AS (SELECT supplier, product, sum(units_received) AS units_received, sum(max_sell) AS max_sell,
             sum(net_cost) AS net_cost, sum(embedded_profit) AS embedded_profit FROM v GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY supplier ORDER BY embedded_profit DESC, product) AS rank FROM g)
SELECT supplier, supplier_rank, rank, product, units_received, max_sell, net_cost, embedded_profit,
       CASE WHEN max_sell > 0 THEN round(embedded_profit / max_sell * 100, 1) ELSE 0 END AS margin_pct
FROM k JOIN r USING (supplier) WHERE rank <= 15
"""

# DuckDB SQL of entry_staff_stats.
ENTRY_STAFF_STATS_SQL = """
WITH l AS (
  SELECT *, CASE WHEN mrp > 0 THEN mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0)) END AS ms,
         CASE WHEN mrp > 0 THEN mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0))
              - (qty * sale_rate - coalesce(disc_amt, 0)) END AS ep
  FROM purchases WHERE entered_by IS NOT NULL)
SELECT entered_by AS employee, count(DISTINCT inv_no) AS entries, count(*) AS lines, sum(item_total) AS value,
       count(*) FILTER (WHERE sale_rate > mrp AND mrp > 0) AS ptr_errors, coalesce(sum(ep), 0) AS embedded_profit,
       CASE WHEN coalesce(sum(ms), 0) > 0 THEN round(coalesce(sum(ep), 0) / sum(ms) * 100, 1) ELSE 0 END AS margin_pct
FROM l GROUP BY entered_by
"""

# DuckDB SQL of distributor_lines.
DISTRIBUTOR_LINES_SQL = """
SELECT source_file, row_no, supplier, product, month, coalesce(mrp > 0, false) AS valid,
       CASE WHEN mrp > 0 THEN qty + coalesce(free_qty, 0) END AS units_received,
       CASE WHEN mrp > 0 THEN mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0)) END AS max_sell,
       CASE WHEN mrp > 0 THEN qty * sale_rate - coalesce(disc_amt, 0) END AS net_cost,
       CASE WHEN mrp > 0 THEN mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0))
            - (qty * sale_rate - coalesce(disc_amt, 0)) END AS embedded_profit
FROM purchases
"""

# DuckDB SQL of supplier_prices.
SUPPLIER_PRICES_SQL = """
WITH l AS (SELECT *, mrp / (1 + coalesce(tax_rate, 0) / 100) * (qty + coalesce(free_qty, 0)) AS sell,
                  qty * sale_rate - coalesce(disc_amt, 0) AS cost FROM purchases WHERE mrp > 0 AND qty > 0),
g AS (SELECT product, supplier, count(DISTINCT inv_no) AS invoices, max(day) AS last_day, sum(cost) AS spent, sum(sell) AS sell
      FROM l GROUP BY ALL HAVING sum(sell) > 0),
b AS (SELECT product, count(*) AS suppliers, min(100 * spent / sell) AS cheapest_pct FROM g GROUP BY product)
SELECT g.product, supplier, invoices, last_day, spent, 100 * spent / sell AS cost_pct, suppliers, cheapest_pct,
       round(spent - cheapest_pct / 100 * sell, 2) AS overpaid
FROM g JOIN b ON g.product IS NOT DISTINCT FROM b.product
"""
