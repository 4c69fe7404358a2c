"""The monthly run: every report table written once, plus the owner's headline KPI row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import customers, demand, distributors, purchases, staff, stock
from ledgerlens.plans.stock import STATUS_DEAD, STATUS_OVER
from ledgerlens.session import scratch_dir
from ledgerlens.sources.ledger import ledger

# Report tables of the monthly run: name -> query of (spark, data_dir).
REPORT_TABLES = {
    "demand_forecast": demand.demand_forecast,
    "branch_summary": demand.branch_summary,
    "branch_forecast": demand.branch_forecast,
    "optimum_stock": demand.optimum_stock,
    "footfall_daily": demand.footfall_daily,
    "footfall_forecast": demand.footfall_forecast,
    "daywise_forecast": demand.daywise_forecast,
    "weekday_index": demand.weekday_index,
    "monthly_trend": demand.monthly_trend,
    "trend_prediction": demand.trend_prediction,
    "over_under": stock.over_under,
    "profit_margin": stock.profit_margin,
    "cost_unknown": stock.cost_unknown,
    "channel_profit": stock.channel_profit,
    "strip_priced_products": stock.strip_priced_products,
    "ptr_above_mrp": purchases.ptr_above_mrp,
    "mrp_missing_gifts": purchases.mrp_missing_gifts,
    "mrp_variance": purchases.mrp_variance,
    "thin_margin": purchases.thin_margin,
    "thin_margin_suppliers": purchases.thin_margin_suppliers,
    "scheme_shortfall": purchases.scheme_shortfall,
    "discount_shortfall": purchases.discount_shortfall,
    "distributor_summary": distributors.distributor_summary,
    "distributor_month": distributors.distributor_month,
    "distributor_invoice": distributors.distributor_invoice,
    "distributor_top_products": distributors.distributor_top_products,
    "customer_loyalty": customers.customer_loyalty,
    "refill_due": customers.refill_due,
    "employee_monthly": staff.employee_monthly,
}


def _one(df: DataFrame, expr, name: str) -> DataFrame:
    return df.agg(expr.alias(name))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures: history, forecast, branches, stock status, profit, purchase checks and
    suppliers."""
    led = ledger(spark, data_dir)
    fc = demand.forecast_frame(led.sales, [])
    ou = stock.over_under_frame(led)
    pm = stock.profit_margin_frame(led)
    thin = purchases.thin_margin(spark, data_dir)
    ds = distributors.distributor_summary(spark, data_dir)
    parts = [
        led.sales.agg(F.countDistinct("month").alias("months_of_history"),
                      F.array_join(F.sort_array(F.collect_set("branch")), ", ").alias("branches")),
        fc.agg(F.first("target_month").alias("forecast_month"), F.count(F.lit(1)).alias("forecast_products"),
               F.round(F.sum("predicted_value"), 2).alias("predicted_value")),
        _one(demand.footfall_forecast(spark, data_dir), F.sum("forecast_total").cast("long"), "predicted_footfall"),
        ou.agg(F.count_if(F.col("status") == STATUS_OVER).alias("over_purchased"),
               F.count_if(F.col("status") == STATUS_DEAD).alias("dead_stock")),
        pm.agg(F.round(F.sum("gross_profit"), 2).alias("gross_profit"),
               F.round(F.try_divide(F.sum("gross_profit") * 100, F.sum("pretax_revenue")), 1).alias("margin_pct")),
        _one(stock.cost_unknown(spark, data_dir), F.round(F.coalesce(F.sum("revenue"), F.lit(0.0)), 2),
             "revenue_cost_unknown"),
        _one(purchases.ptr_above_mrp(spark, data_dir), F.count(F.lit(1)), "ptr_above_mrp"),
        _one(thin, F.count(F.lit(1)), "thin_margin_lines"),
        _one(purchases.thin_margin_suppliers(spark, data_dir).orderBy(F.desc("lines"), "supplier").limit(1),
             F.first("supplier"), "worst_thin_margin_supplier"),
        _one(purchases.mrp_missing_gifts(spark, data_dir).where(F.col("kind") == "mrp_missing"), F.count(F.lit(1)),
             "mrp_missing"),
        _one(purchases.mrp_variance(spark, data_dir), F.count(F.lit(1)), "mrp_variance_products"),
        _one(purchases.scheme_shortfall(spark, data_dir), F.count(F.lit(1)), "scheme_shortfalls"),
        _one(purchases.discount_shortfall(spark, data_dir), F.count(F.lit(1)), "discount_shortfalls"),
        ds.agg(F.count(F.lit(1)).alias("distributors"),
               F.max_by("supplier", F.struct("embedded_profit", "supplier")).alias("top_distributor")),
        _one(distributors.excluded_lines(spark, data_dir), F.count(F.lit(1)), "purchase_lines_without_mrp"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def monthly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly run: write every report table and the headline row under ``out_dir`` (by default a new folder under the
    checkpoint folder), and return the headline row."""
    return spark.read.parquet(write_monthly_report(spark, data_dir, out_dir or scratch_dir(spark, "monthly-report"))["kpis"])


def write_monthly_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the tables of the monthly run as Parquet folders and return their paths."""
    paths = {}
    for name, table in {**REPORT_TABLES, "kpis": report_kpis}.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        table(spark, data_dir).write.mode("overwrite").parquet(paths[name])
    return paths
