"""How good the demand forecast would have been in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import days_in_month, month_index
from ledgerlens.plans.demand import forecast_rule
from ledgerlens.sources.ledger import ledger

NO_HISTORY = "No history"


def past_forecasts(sales: DataFrame) -> DataFrame:
    """Per product and month: the forecast from earlier months only, the naive one (the month before goes on) and what was sold.

    A month is forecast if the month before it has sales. Each product has a row for every ledger month from its first one on, so
    everything that a forecast knows is a running sum over the rows before.
    """
    sold = sales.where("month is not null").groupBy("product", "month").agg(F.sum("units").alias("units"), F.sum("item_total").alias("value"))
    covered = sales.where("month is not null").groupBy("month").agg(F.countDistinct("day").alias("days"))
    calendar = covered.agg(F.array_sort(F.collect_list(F.struct("month", "days"))).alias("calendar"))      # one entry per month
    firsts = sold.groupBy("product").agg(F.min("month").alias("first"))
    grid = firsts.crossJoin(F.broadcast(calendar)).select("product", "first", F.posexplode("calendar").alias("n_months", "c"),
                                                          F.get("calendar", F.col("n_months") - 1)["month"].alias("previous"))
    months = grid.where(F.col("c.month") >= F.col("first")).select("product", "first", "n_months", "previous", "c.month", "c.days")
    rows = months.join(sold, ["product", "month"], "left").fillna(0.0, ["units", "value"]).withColumn("rate", F.col("units") / F.col("days"))
    order = Window.partitionBy("product").orderBy("month")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = rows.select("*", F.lag("rate", 2, 0.0).over(order).alias("a"), F.lag("rate", 1, 0.0).over(order).alias("b"),
                        *(F.sum(c).over(before).alias(f"{c}_before") for c in ["units", "value", "rate"]))
    known = known.where(month_index("month") == month_index("previous") + 1)
    method, rate = forecast_rule(*map(F.col, ["a", "b", "n_months", "units_before", "rate_before"]))
    new = F.col("month") == F.col("first")
    price = lambda value, units: F.when(F.col(units) > 0, F.col(value) / F.col(units)).otherwise(F.lit(0.0))
    monthly = lambda daily: F.when(new, F.lit(0.0)).otherwise(F.greatest(daily, F.lit(0.0)) * days_in_month("month"))
    return known.select("product", "month", F.when(new, NO_HISTORY).otherwise(method).alias("method"), monthly(rate).alias("forecast"),
                        monthly(F.col("b")).alias("naive"), F.col("units").alias("actual"),
                        F.when(new, price("value", "units")).otherwise(price("value_before", "units_before")).alias("price"))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the monthly demand forecast in value, per past month and forecast method, next to that of the naive forecast."""
    worth = lambda quantity: F.sum(quantity * F.col("price"))
    scored = past_forecasts(ledger(spark, data_dir).sales).groupBy("month", "method").agg(
        F.count(F.lit(1)).alias("products"), worth(F.col("forecast")).alias("forecast_value"), worth(F.col("actual")).alias("actual_value"),
        worth(F.abs(F.col("forecast") - F.col("actual"))).alias("error_value"),
        worth(F.abs(F.col("naive") - F.col("actual"))).alias("naive_error"))
    return scored.withColumn("error_pct", F.when(F.col("actual_value") > 0, 100 * F.col("error_value") / F.col("actual_value")))


# DuckDB SQL of forecast_accuracy, over the ledger view: for every month all earlier months are read again.
FORECAST_ACCURACY_SQL = """
WITH md AS (SELECT month, count(DISTINCT day) AS days FROM sales WHERE month IS NOT NULL GROUP BY month),
t AS (SELECT a.month AS m, b.month AS m1, (SELECT max(month) FROM md WHERE month < b.month) AS m2,
             (SELECT count(*) FROM md WHERE month < a.month) AS n, day(last_day(strptime(a.month || '-01', '%Y-%m-%d'))) AS dm
      FROM md a JOIN md b ON strptime(b.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH = strptime(a.month || '-01', '%Y-%m-%d')),
r AS (SELECT product, month, sum(units) / any_value(days) AS rate, sum(units) AS u, sum(item_total) AS v
      FROM sales JOIN md USING (month) GROUP BY product, month),
h AS (SELECT product, m, any_value(n) AS n, any_value(dm) AS dm, coalesce(sum(rate) FILTER (WHERE month = m2), 0) AS a,
             coalesce(sum(rate) FILTER (WHERE month = m1), 0) AS b, sum(rate) AS sr, sum(u) AS units, sum(v) AS value
      FROM t JOIN r ON r.month < t.m GROUP BY product, m),
g AS (SELECT *, CASE WHEN a <> 0 THEN least(greatest((b - a) / a, -0.3), 0.5) ELSE 0 END AS g FROM h),
f AS (SELECT product, m, dm, b, CASE WHEN units > 0 THEN value / units ELSE 0 END AS price,
        CASE WHEN n = 1 THEN 'Only 1 month history' WHEN a = 0 AND b > 0 THEN 'New (no sales until latest month)'
             WHEN a > 0 AND b = 0 THEN 'Stopped in latest month (check stock)' WHEN units < 10 THEN 'Low volume'
             WHEN g > 0.05 THEN 'Growing' WHEN g < -0.05 THEN 'Declining' ELSE 'Stable' END AS method,
        CASE WHEN n = 1 THEN b WHEN a = 0 AND b > 0 THEN b WHEN a > 0 AND b = 0 THEN 0 WHEN units < 10 THEN sr / n ELSE b * (1 + g) END AS rate
      FROM g),
x AS (SELECT f.m, method, greatest(f.rate, 0) * dm AS forecast, greatest(f.b, 0) * dm AS naive, coalesce(r.u, 0) AS actual, price
      FROM f LEFT JOIN r ON r.product IS NOT DISTINCT FROM f.product AND r.month = f.m
      UNION ALL
      SELECT t.m, 'No history', 0, 0, r.u, CASE WHEN r.u > 0 THEN r.v / r.u ELSE 0 END FROM t JOIN r ON r.month = t.m
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.m = t.m AND f.product IS NOT DISTINCT FROM r.product))
SELECT m AS month, method, count(*) AS products, sum(forecast * price) AS forecast_value, sum(actual * price) AS actual_value,
       sum(abs(forecast - actual) * price) AS error_value, sum(abs(naive - actual) * price) AS naive_error,
       CASE WHEN sum(actual * price) > 0 THEN 100 * sum(abs(forecast - actual) * price) / sum(actual * price) END AS error_pct
FROM x GROUP BY ALL
"""
