"""Stock balance, unit cost and margins: sold vs bought, profit per product and per branch.

Every plan aggregates to product grain first (a partial aggregate, map-side combined) and joins at that
grain, so the only shuffles carry one row per product per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import margin_pct, pretax
from ledgerlens.sources.ledger import Ledger, ledger

# Stock status thresholds on bought/sold: at least 1.5 is over-purchased, at most 0.5 under-purchased.
OVER_RATIO = 1.5
UNDER_RATIO = 0.5

STATUS_RETURNS = "Returns exceed sales"
STATUS_SOLD_ONLY = "Sold, never purchased (old stock)"
STATUS_DEAD = "Purchased, never sold (dead stock)"
STATUS_NONE = "No activity"
STATUS_OVER = "Over-purchased"
STATUS_UNDER = "Under-purchased"
STATUS_BALANCED = "Balanced"

NOTE_NET_ZERO = "Purchase records exist, but net qty is zero/negative (return or correction?)"
NOTE_NO_PURCHASE = "No purchase record found"


def unit_cost(purchases: DataFrame, rounded: bool = False) -> DataFrame:
    """Pre-tax cost per unit of each product: sum(qty*sale_rate - disc_amt) / sum(qty*f), when that is > 0."""
    agg = purchases.groupBy("product").agg(
        F.sum(F.col("qty") * F.col("sale_rate") - F.coalesce("disc_amt", F.lit(0.0))).alias("_num"),
        F.sum(F.col("qty") * F.col("f")).alias("_den"))
    cost = F.col("_num") / F.col("_den")
    if rounded:
        cost = F.round(cost, 4)
    return agg.where(F.col("_den") > 0).select("product", cost.alias("cost"))


def pack_factor(led: Ledger) -> DataFrame:
    """Units per pack per product: most common non-null sale factor (smallest on tie), else the purchase one, else 1."""
    s = (led.sales.where(F.col("factor").isNotNull()).groupBy("product")
         .agg(F.mode("factor", True).alias("s_pack")))
    p = (led.purchases.where(F.col("factor").isNotNull()).groupBy("product")
         .agg(F.mode("factor", True).alias("p_pack")))
    names = led.sales.select("product").unionByName(led.purchases.select("product")).distinct()
    j = names.join(s, "product", "left").join(p, "product", "left")
    raw = F.coalesce("s_pack", "p_pack")
    return j.select(
        "product",
        F.when(raw.isNull() | (raw == 0), F.lit(1.0)).otherwise(raw).alias("pack"),
        F.when(F.col("s_pack").isNotNull(), "sales").when(F.col("p_pack").isNotNull(), "purchases")
        .otherwise("default").alias("source"))


def product_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per pack of each product in either ledger, with where it came from."""
    return pack_factor(ledger(spark, data_dir))


def _status(sold, bought):
    ratio = bought / sold
    return (F.when(sold < 0, STATUS_RETURNS)
            .when((bought == 0) & (sold > 0), STATUS_SOLD_ONLY)
            .when((sold == 0) & (bought > 0), STATUS_DEAD)
            .when((sold == 0) & (bought == 0), STATUS_NONE)
            .when(ratio >= OVER_RATIO, STATUS_OVER)
            .when(ratio <= UNDER_RATIO, STATUS_UNDER)
            .otherwise(STATUS_BALANCED))


def sold_bought(sales: DataFrame, purchases: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of sold and bought units and values per key (missing side 0) with status and rate."""
    s = sales.groupBy(*keys).agg(F.sum("units").alias("sold"), F.sum("item_total").alias("sold_value"))
    p = purchases.groupBy(*keys).agg(F.sum(F.col("qty") * F.col("f")).alias("bought"),
                                     F.sum("item_total").alias("bought_value"))
    j = s.join(p, keys, "full").na.fill(0.0, ["sold", "sold_value", "bought", "bought_value"])
    rate = F.when(F.col("bought") > 0, F.col("bought_value") / F.col("bought")).otherwise(F.lit(0.0))
    return (j.withColumn("net_qty", F.col("bought") - F.col("sold"))
            .withColumn("rate", rate)
            .withColumn("status", _status(F.col("sold"), F.col("bought"))))


def over_under_frame(led: Ledger) -> DataFrame:
    base = sold_bought(led.sales, led.purchases, ["product"])
    packs = pack_factor(led).select("product", "pack")
    j = base.join(packs, "product", "left")
    def strips(c):
        return F.round(F.col(c) / F.col("pack"), 1)

    return j.select("product", "sold", "sold_value", "bought", "bought_value", "net_qty", "rate",
                    F.round(F.col("net_qty") * F.col("rate"), 2).alias("net_value"), "status",
                    strips("sold").alias("sold_strips"), strips("bought").alias("bought_strips"),
                    strips("net_qty").alias("net_strips"))


def over_under(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: units sold vs bought over all history, net quantity and value, and a stock status."""
    return over_under_frame(ledger(spark, data_dir))


def profit_margin_frame(led: Ledger) -> DataFrame:
    cost = unit_cost(led.purchases, rounded=True)
    s = led.sales.groupBy("product").agg(
        F.sum("units").alias("qty_sold"), F.sum("item_total").alias("revenue"),
        F.sum(pretax("item_total", "tax_rate")).alias("pretax_revenue"))
    j = s.join(cost, "product")
    cogs = F.round(F.col("qty_sold") * F.col("cost"), 2)
    return (j.select("product", "qty_sold", "revenue", "pretax_revenue", F.col("cost").alias("cost_per_unit"),
                     cogs.alias("cogs"))
            .withColumn("gross_profit", F.round(F.col("pretax_revenue") - F.col("cogs"), 2))
            .withColumn("margin_pct", margin_pct(F.col("gross_profit"), F.col("pretax_revenue"))))


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product with a known cost: units, revenue, pre-tax revenue, cost of goods, profit, margin."""
    return profit_margin_frame(ledger(spark, data_dir))


def cost_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products without a usable unit cost, with the reason."""
    led = ledger(spark, data_dir)
    bought = led.purchases.groupBy("product").agg(F.sum(F.col("qty") * F.col("f")).alias("_den"))
    s = led.sales.groupBy("product").agg(F.sum("units").alias("qty_sold"), F.sum("item_total").alias("revenue"))
    j = s.join(bought, "product", "left").where(F.col("_den").isNull() | (F.col("_den") <= 0))
    note = F.when(F.col("_den").isNotNull(), NOTE_NET_ZERO).otherwise(NOTE_NO_PURCHASE)
    return j.select("product", "qty_sold", "revenue", note.alias("note"))


def channel_profit_frame(sales: DataFrame, purchases: DataFrame, keys=("branch",)) -> DataFrame:
    """Known-cost revenue, cost and profit per key; unknown-cost revenue apart. Cost is not rounded."""
    cost = unit_cost(purchases)
    j = sales.join(cost, "product", "left")
    known = F.col("cost").isNotNull()
    pt = pretax("item_total", "tax_rate")
    # A bill number carries its series code, so it belongs to one branch and one channel: grouping by
    # (keys, channel) keeps the aggregate hash-based, and the small second step folds channels per key.
    per_channel = j.groupBy(*keys, "channel").agg(
        F.countDistinct("inv_no").alias("invoices"),
        F.coalesce(F.sum(F.when(known, pt)), F.lit(0.0)).alias("_rev"),
        F.coalesce(F.sum(F.when(known, F.col("units") * F.col("cost"))), F.lit(0.0)).alias("_cogs"),
        F.coalesce(F.sum(F.when(~known, pt)), F.lit(0.0)).alias("_unk"))
    agg = per_channel.groupBy(*keys).agg(
        F.max("channel").alias("type"), F.sum("invoices").alias("invoices"), F.sum("_rev").alias("_rev"),
        F.sum("_cogs").alias("_cogs"), F.sum("_unk").alias("_unk"))
    gp = F.col("_rev") - F.col("_cogs")
    return agg.select(*keys, "type", "invoices",
                      F.round("_rev", 2).alias("revenue"), F.round("_cogs", 2).alias("cogs"),
                      F.round(gp, 2).alias("gross_profit"),
                      F.when(F.col("_rev") > 0, F.round(gp / F.col("_rev") * 100, 1)).otherwise(F.lit(0.0))
                      .alias("margin_pct"),
                      F.round("_unk", 2).alias("revenue_cost_unknown"))


def channel_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: channel, bills, pre-tax revenue, cost, profit and margin over known-cost lines."""
    led = ledger(spark, data_dir)
    return channel_profit_frame(led.sales, led.purchases)


def status_top(spark: SparkSession, data_dir: str, kind: str = "dead_stock", n: int = 10) -> DataFrame:
    """Ranked lists: dead, over- and under-purchased stock by value; best, worst and top-profit products."""
    led = ledger(spark, data_dir)
    by_status = {"dead_stock": STATUS_DEAD, "over_purchased": STATUS_OVER, "under_purchased": STATUS_UNDER}
    if kind in by_status:
        base = (over_under_frame(led).where(F.col("status") == by_status[kind])
                .select("product", F.abs("net_value").alias("value")))
        order = [F.desc("value"), F.asc("product")]
    elif kind in ("best_margin", "worst_margin", "top_profit"):
        pm = profit_margin_frame(led)
        col = "gross_profit" if kind == "top_profit" else "margin_pct"
        base = pm.select("product", F.col(col).alias("value"))
        order = [F.asc("value") if kind == "worst_margin" else F.desc("value"), F.asc("product")]
    else:
        raise ValueError(f"unknown list kind: {kind}")
    ranked = base.orderBy(*order).limit(int(n))
    w = Window.orderBy(*order)
    return ranked.select(F.lit(kind).alias("kind"), F.row_number().over(w).cast("int").alias("rank"),
                         "product", "value")


def strip_priced_lines_frame(sales: DataFrame) -> DataFrame:
    checkable = sales.where((F.col("units") > 0) & (F.col("mrp") > 0) & (F.col("factor") > 1)
                            & (F.col("item_total") > 0))
    unit_price = pretax("item_total", "tax_rate") / F.col("units")
    ratio = F.round(unit_price / (F.col("mrp") / F.col("factor")), 1)
    return checkable.withColumn("price_vs_mrp", ratio)


def strip_priced_lines(spark: SparkSession, data_dir: str, multiple: float = 3.0) -> DataFrame:
    """Sale lines priced far above the per-unit MRP (quantity keyed in packs)."""
    led = ledger(spark, data_dir)
    return (strip_priced_lines_frame(led.sales).where(F.col("price_vs_mrp") > multiple)
            .select("source_file", "row_no", "product", "branch", "units", "item_total", "price_vs_mrp"))


def strip_priced_products(spark: SparkSession, data_dir: str, multiple: float = 3.0, share: float = 0.8,
                          min_lines: int = 5, top: int = 15) -> DataFrame:
    """Products whose sale lines are systematically priced per pack, largest flagged value first."""
    led = ledger(spark, data_dir)
    lines = strip_priced_lines_frame(led.sales).withColumn("_flag", F.col("price_vs_mrp") > multiple)
    per = lines.groupBy("product").agg(
        F.count_if("_flag").alias("flag_lines"), F.count(F.lit(1)).alias("total_lines"),
        F.sum(F.when(F.col("_flag"), F.col("item_total"))).alias("value"))
    total = led.sales.agg(F.sum("item_total").alias("_all"))
    out = (per.where(F.col("flag_lines") > 0)
           .withColumn("share", F.col("flag_lines") / F.col("total_lines"))
           .where((F.col("share") >= share) & (F.col("total_lines") >= min_lines))
           .crossJoin(total)
           .withColumn("revenue_share", F.col("value") / F.col("_all") * 100))
    return (out.orderBy(F.desc("value"), F.asc("product")).limit(int(top))
            .select("product", "flag_lines", "total_lines", "share", "value", "revenue_share"))


def product_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month sold and bought quantities of every product with totals, price, cost and margin."""
    led = ledger(spark, data_dir)
    s = led.sales.groupBy("product", "month").agg(F.sum("units").alias("sold_units"),
                                                  F.sum("item_total").alias("sold_value"))
    p = led.purchases.groupBy("product", "month").agg(
        F.sum("qty").alias("bought_packs"), F.sum(F.col("qty") * F.col("f")).alias("bought_units"),
        F.sum("item_total").alias("bought_value"))
    j = s.join(p, ["product", "month"], "full").na.fill(
        0.0, ["sold_units", "sold_value", "bought_packs", "bought_units", "bought_value"])
    per = Window.partitionBy("product")
    tot_units = F.sum("sold_units").over(per)
    avg_price = F.when(tot_units > 0, F.sum("sold_value").over(per) / tot_units)
    cost = unit_cost(led.purchases).withColumnRenamed("cost", "cost_per_unit")
    margin = profit_margin_frame(led).select("product", "margin_pct")
    return (j.withColumn("avg_price", avg_price)
            .join(cost, "product", "left").join(margin, "product", "left")
            .select("product", "month", "sold_units", "sold_value", "bought_packs", "bought_units",
                    "bought_value", "avg_price", "cost_per_unit", "margin_pct"))


# DuckDB SQL of channel_profit over the ledger view.
CHANNEL_PROFIT_SQL = """
WITH cost AS (
  SELECT product, sum(qty * sale_rate - coalesce(disc_amt, 0)) / sum(qty * f) AS cost
  FROM purchases GROUP BY product HAVING sum(qty * f) > 0),
j AS (
  SELECT s.*, c.cost, s.item_total / (1 + coalesce(s.tax_rate, 0) / 100) AS pt
  FROM sales s LEFT JOIN cost c USING (product)),
a AS (
  SELECT branch, max(channel) AS type, count(DISTINCT inv_no) AS invoices,
         coalesce(sum(pt) FILTER (WHERE cost IS NOT NULL), 0) AS rev,
         coalesce(sum(units * cost) FILTER (WHERE cost IS NOT NULL), 0) AS cogs,
         coalesce(sum(pt) FILTER (WHERE cost IS NULL), 0) AS unk
  FROM j GROUP BY branch)
SELECT branch, type, invoices, round(rev, 2) AS revenue, round(cogs, 2) AS cogs,
       round(rev - cogs, 2) AS gross_profit,
       CASE WHEN rev > 0 THEN round((rev - cogs) / rev * 100, 1) ELSE 0 END AS margin_pct,
       round(unk, 2) AS revenue_cost_unknown
FROM a
"""

# DuckDB SQL of over_under.
OVER_UNDER_SQL = """
WITH s AS (SELECT product, sum(units) AS sold, sum(item_total) AS sold_value FROM sales GROUP BY product),
p AS (SELECT product, sum(qty * f) AS bought, sum(item_total) AS bought_value FROM purchases GROUP BY product),
sp AS (SELECT product, arg_min(factor, (-n, factor)) AS v FROM (
  SELECT product, factor, count(*) AS n FROM sales WHERE factor IS NOT NULL GROUP BY ALL) GROUP BY product),
pp AS (SELECT product, arg_min(factor, (-n, factor)) AS v FROM (
  SELECT product, factor, count(*) AS n FROM purchases WHERE factor IS NOT NULL GROUP BY ALL) GROUP BY product),
j AS (
  SELECT coalesce(s.product, p.product) AS product, coalesce(sold, 0) AS sold, coalesce(sold_value, 0) AS sold_value,
         coalesce(bought, 0) AS bought, coalesce(bought_value, 0) AS bought_value
  FROM s FULL JOIN p USING (product)),
k AS (
  SELECT j.*, bought - sold AS net_qty,
         CASE WHEN bought > 0 THEN bought_value / bought ELSE 0 END AS rate,
         CASE WHEN coalesce(sp.v, pp.v) IS NULL OR coalesce(sp.v, pp.v) = 0 THEN 1 ELSE coalesce(sp.v, pp.v) END AS pack
  FROM j LEFT JOIN sp USING (product) LEFT JOIN pp USING (product))
SELECT product, sold, sold_value, bought, bought_value, net_qty, rate, round(net_qty * rate, 2) AS net_value,
  CASE WHEN sold < 0 THEN 'Returns exceed sales'
       WHEN bought = 0 AND sold > 0 THEN 'Sold, never purchased (old stock)'
       WHEN sold = 0 AND bought > 0 THEN 'Purchased, never sold (dead stock)'
       WHEN sold = 0 AND bought = 0 THEN 'No activity'
       WHEN bought / sold >= 1.5 THEN 'Over-purchased'
       WHEN bought / sold <= 0.5 THEN 'Under-purchased'
       ELSE 'Balanced' END AS status,
  round(sold / pack, 1) AS sold_strips, round(bought / pack, 1) AS bought_strips, round(net_qty / pack, 1) AS net_strips
FROM k
"""

# DuckDB SQL of profit_margin.
PROFIT_MARGIN_SQL = """
WITH cost AS (
  SELECT product, round(sum(qty * sale_rate - coalesce(disc_amt, 0)) / sum(qty * f), 4) AS cost
  FROM purchases GROUP BY product HAVING sum(qty * f) > 0),
s AS (SELECT product, sum(units) AS qty_sold, sum(item_total) AS revenue,
             sum(item_total / (1 + coalesce(tax_rate, 0) / 100)) AS pretax_revenue FROM sales GROUP BY product),
j AS (SELECT s.*, cost AS cost_per_unit, round(qty_sold * cost, 2) AS cogs FROM s JOIN cost USING (product))
SELECT product, qty_sold, revenue, pretax_revenue, cost_per_unit, cogs, round(pretax_revenue - cogs, 2) AS gross_profit,
       CASE WHEN pretax_revenue > 0 THEN round(round(pretax_revenue - cogs, 2) / pretax_revenue * 100, 1) ELSE 0 END
         AS margin_pct
FROM j
"""

# DuckDB SQL of cost_unknown.
COST_UNKNOWN_SQL = """
WITH p AS (SELECT product, sum(qty * f) AS den FROM purchases GROUP BY product),
s AS (SELECT product, sum(units) AS qty_sold, sum(item_total) AS revenue FROM sales GROUP BY product)
SELECT s.product, qty_sold, revenue,
  CASE WHEN p.den IS NOT NULL THEN 'Purchase records exist, but net qty is zero/negative (return or correction?)'
       ELSE 'No purchase record found' END AS note
FROM s LEFT JOIN p USING (product) WHERE p.den IS NULL OR p.den <= 0
"""

# DuckDB SQL of product_factor.
PRODUCT_FACTOR_SQL = """
WITH names AS (SELECT product FROM sales UNION SELECT product FROM purchases),
sp AS (SELECT product, arg_min(factor, (-n, factor)) AS v FROM (
  SELECT product, factor, count(*) AS n FROM sales WHERE factor IS NOT NULL GROUP BY ALL) GROUP BY product),
pp AS (SELECT product, arg_min(factor, (-n, factor)) AS v FROM (
  SELECT product, factor, count(*) AS n FROM purchases WHERE factor IS NOT NULL GROUP BY ALL) GROUP BY product)
SELECT product,
  CASE WHEN coalesce(sp.v, pp.v) IS NULL OR coalesce(sp.v, pp.v) = 0 THEN 1.0 ELSE coalesce(sp.v, pp.v) END AS pack,
  CASE WHEN sp.v IS NOT NULL THEN 'sales' WHEN pp.v IS NOT NULL THEN 'purchases' ELSE 'default' END AS source
FROM names LEFT JOIN sp USING (product) LEFT JOIN pp USING (product)
"""

# DuckDB SQL of strip_priced_lines.
STRIP_PRICED_LINES_SQL = """
SELECT source_file, row_no, product, branch, units, item_total,
       round(item_total / (1 + coalesce(tax_rate, 0) / 100) / units / (mrp / factor), 1) AS price_vs_mrp
FROM sales
WHERE units > 0 AND mrp > 0 AND factor > 1 AND item_total > 0
  AND round(item_total / (1 + coalesce(tax_rate, 0) / 100) / units / (mrp / factor), 1) > 3.0
"""

# DuckDB SQL of strip_priced_products.
STRIP_PRICED_PRODUCTS_SQL = """
WITH c AS (SELECT product, item_total,
                  round(item_total / (1 + coalesce(tax_rate, 0) / 100) / units / (mrp / factor), 1) > 3.0 AS flag
           FROM sales WHERE units > 0 AND mrp > 0 AND factor > 1 AND item_total > 0),
g AS (SELECT product, count(*) FILTER (WHERE flag) AS flag_lines, count(*) AS total_lines,
             sum(item_total) FILTER (WHERE flag) AS value FROM c GROUP BY product)
SELECT product, flag_lines, total_lines, flag_lines / total_lines AS share, value,
       value / (SELECT sum(item_total) FROM sales) * 100 AS revenue_share
FROM g WHERE flag_lines > 0 AND flag_lines / total_lines >= 0.8 AND total_lines >= 5
ORDER BY value DESC, product LIMIT 15
"""

# DuckDB SQL of status_top (dead stock, n = 10), over the over_under statement.
STATUS_TOP_SQL = "WITH ou AS (" + OVER_UNDER_SQL + """)
SELECT 'dead_stock' AS kind, row_number() OVER (ORDER BY abs(net_value) DESC, product)::INT AS rank, product,
       abs(net_value) AS value
FROM ou WHERE status = 'Purchased, never sold (dead stock)' ORDER BY abs(net_value) DESC, product LIMIT 10
"""

# DuckDB SQL of product_card.
PRODUCT_CARD_SQL = """
WITH s AS (SELECT product, month, sum(units) AS sold_units, sum(item_total) AS sold_value FROM sales GROUP BY ALL),
p AS (SELECT product, month, sum(qty) AS bought_packs, sum(qty * f) AS bought_units, sum(item_total) AS bought_value
      FROM purchases GROUP BY ALL),
j AS (SELECT coalesce(s.product, p.product) AS product, coalesce(s.month, p.month) AS month,
             coalesce(sold_units, 0) AS sold_units, coalesce(sold_value, 0) AS sold_value,
             coalesce(bought_packs, 0) AS bought_packs, coalesce(bought_units, 0) AS bought_units,
             coalesce(bought_value, 0) AS bought_value
      FROM s FULL JOIN p ON s.product = p.product AND s.month IS NOT DISTINCT FROM p.month),
cost AS (SELECT product, sum(qty * sale_rate - coalesce(disc_amt, 0)) / sum(qty * f) AS cost_per_unit
         FROM purchases GROUP BY product HAVING sum(qty * f) > 0),
pm AS (""" + PROFIT_MARGIN_SQL + """)
SELECT j.*, CASE WHEN sum(sold_units) OVER (PARTITION BY j.product) > 0
                 THEN sum(sold_value) OVER (PARTITION BY j.product) / sum(sold_units) OVER (PARTITION BY j.product)
            END AS avg_price,
       cost.cost_per_unit, pm.margin_pct
FROM j LEFT JOIN cost USING (product) LEFT JOIN pm USING (product)
"""
