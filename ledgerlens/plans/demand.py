"""Demand, footfall and calendar: monthly sale rates with capped growth, day-of-week and special-day
indices, and the next month's day-wise forecast.

Rates divide by days COVERED (distinct sale dates of the month), never by days in the month. All plans
aggregate to (scope, product, month) or (branch, day) first; the per-scope month facts (last two months,
days covered) are tiny tables joined back, so no plan shuffles raw lines more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    capped_growth, clip, days_in_month, month_of, next_month, weekday0)
from ledgerlens.plans.stock import (
    STATUS_BALANCED, STATUS_DEAD, STATUS_OVER, STATUS_UNDER, over_under_frame, pack_factor, profit_margin_frame,
    sold_bought)
from ledgerlens.sources.ledger import Ledger, ledger
from ledgerlens.sources.tables import read_table

# Growth of the last two months is clipped to [-30%, +50%]; below 10 units in total the mean rate is used.
GROWTH_LOW, GROWTH_HIGH = -0.3, 0.5
LOW_VOLUME_UNITS = 10
TREND_FLAG = 0.05
OPTIMUM_DAYS = 30

METHOD_ONE_MONTH = "Only 1 month history"
METHOD_NEW = "New (no sales until latest month)"
METHOD_STOPPED = "Stopped in latest month (check stock)"
METHOD_LOW = "Low volume"

HOLIDAY, PRE_HOLIDAY, POST_HOLIDAY, SECOND_SATURDAY = "holiday", "pre_holiday", "post_holiday", "second_saturday"
SPECIAL_TYPES = [HOLIDAY, PRE_HOLIDAY, POST_HOLIDAY, SECOND_SATURDAY]
ALL_BRANCHES = "All Branches"


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    return left.join(right, keys, how) if keys else left.crossJoin(right)


def month_facts(sales: DataFrame, scope: list[str]) -> tuple[DataFrame, DataFrame]:
    """(days covered per scope-month, per scope: last month m1, second-last m2 and number of months)."""
    md = sales.groupBy(*scope, "month").agg(F.countDistinct("day").alias("days"))
    w = Window.partitionBy(*scope).orderBy(F.desc("month")) if scope else Window.orderBy(F.desc("month"))
    ranked = md.withColumn("_rn", F.row_number().over(w))
    facts = (ranked.groupBy(*scope).agg(F.max(F.when(F.col("_rn") == 1, F.col("month"))).alias("m1"),
                                        F.max(F.when(F.col("_rn") == 2, F.col("month"))).alias("m2"),
                                        F.count(F.lit(1)).alias("n_months")))
    return md, facts


def forecast_rule(a, b, n_months, units, sum_rate):
    """(method, daily rate) of a product from its rates a, b in the last two months, the number of months, the units sold in all
    of them and the sum of their rates."""
    g = F.when(a != 0, clip((b - a) / F.when(a != 0, a), GROWTH_LOW, GROWTH_HIGH)).otherwise(F.lit(0.0))
    method = (F.when(n_months == 1, METHOD_ONE_MONTH)
              .when((a == 0) & (b > 0), METHOD_NEW)
              .when((a > 0) & (b == 0), METHOD_STOPPED)
              .when(units < LOW_VOLUME_UNITS, METHOD_LOW)
              .when(g > TREND_FLAG, "Growing").when(g < -TREND_FLAG, "Declining").otherwise("Stable"))
    rate = (F.when(n_months == 1, b)
            .when((a == 0) & (b > 0), b)
            .when((a > 0) & (b == 0), F.lit(0.0))
            .when(units < LOW_VOLUME_UNITS, sum_rate / n_months)
            .otherwise(b * (1 + g)))
    return method, rate


def forecast_frame(sales: DataFrame, scope: list[str]) -> DataFrame:
    """Next-month unit and value forecast per (scope..., product) from the scope's own months."""
    md, facts = month_facts(sales, scope)
    pm = (sales.groupBy(*scope, "product", "month")
          .agg(F.sum("units").alias("u"), F.sum("item_total").alias("v"))
          .join(md, scope + ["month"])
          .withColumn("rate", F.col("u") / F.greatest(F.col("days"), F.lit(1))))
    pm = _join(pm, facts, scope)
    per = pm.groupBy(*scope, "product", "m1", "n_months").agg(
        F.coalesce(F.sum(F.when(F.col("month") == F.col("m2"), F.col("rate"))), F.lit(0.0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("month") == F.col("m1"), F.col("rate"))), F.lit(0.0)).alias("b"),
        F.sum("rate").alias("sum_rate"), F.sum("u").alias("units"), F.sum("v").alias("value"))
    method, rate = forecast_rule(*map(F.col, ["a", "b", "n_months", "units", "sum_rate"]))
    target = next_month(F.col("m1"))
    avg_price = F.when(F.col("units") > 0, F.col("value") / F.col("units")).otherwise(F.lit(0.0))
    out = (per.withColumn("method", method).withColumn("daily_rate", rate)
           .withColumn("target_month", target)
           .withColumn("predicted_qty",
                       F.greatest(F.round(F.col("daily_rate") * days_in_month(F.col("target_month"))),
                                  F.lit(0)).cast("long"))
           .withColumn("avg_price", avg_price)
           .withColumn("predicted_value", F.round(F.col("predicted_qty") * F.col("avg_price"), 2)))
    return out.select(*scope, "product", "target_month", "method", "daily_rate", "predicted_qty", "avg_price",
                      "predicted_value")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month unit and value forecast per product from monthly sale rates with capped growth."""
    return forecast_frame(ledger(spark, data_dir).sales, [])


def branch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product forecast computed per branch with that branch's own months and days covered."""
    return forecast_frame(ledger(spark, data_dir).sales, ["branch"])


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and month: revenue; per branch: total revenue, bills, customers, first-to-last growth."""
    sales = ledger(spark, data_dir).sales
    bm = sales.groupBy("branch", "month").agg(F.sum("item_total").alias("revenue"))
    per_branch = sales.groupBy("branch").agg(F.countDistinct("inv_no").alias("invoices"),
                                             F.countDistinct("patient").alias("patients"))
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last"),
                     F.countDistinct("month").alias("n_months"))
    ends = (bm.crossJoin(span).groupBy("branch", "n_months").agg(
        F.coalesce(F.sum(F.when(F.col("month") == F.col("first"), F.col("revenue"))), F.lit(0.0)).alias("r0"),
        F.coalesce(F.sum(F.when(F.col("month") == F.col("last"), F.col("revenue"))), F.lit(0.0)).alias("r1")))
    growth = (F.when((F.col("n_months") >= 2) & (F.col("r0") > 0),
                     F.round((F.col("r1") - F.col("r0")) / F.col("r0") * 100, 1)).otherwise(F.lit(0.0)))
    return (bm.withColumn("branch_revenue", F.sum("revenue").over(Window.partitionBy("branch")))
            .join(per_branch, "branch").join(ends.select("branch", growth.alias("growth_pct")), "branch")
            .select("branch", "month", "revenue", "branch_revenue", "invoices", "patients", "growth_pct"))


def optimum_stock(spark: SparkSession, data_dir: str, days: int = OPTIMUM_DAYS) -> DataFrame:
    """Per branch and product: stock to hold for 30 days from the mean daily rate over months it sold."""
    led = ledger(spark, data_dir)
    md = led.sales.groupBy("branch", "month").agg(F.countDistinct("day").alias("days"))
    bpm = (led.sales.groupBy("branch", "product", "month").agg(F.sum("units").alias("u"))
           .join(md, ["branch", "month"]).withColumn("rate", F.col("u") / F.col("days")))
    g = bpm.groupBy("branch", "product").agg(F.avg("rate").alias("mean_rate"),
                                             F.count(F.lit(1)).alias("months_seen"))
    return (g.join(pack_factor(led).select("product", "pack"), "product", "left")
            .withColumn("optimum_units", F.round(F.col("mean_rate") * days, 1))
            .withColumn("optimum_packs", F.round(F.col("optimum_units") / F.col("pack"), 1))
            .select("branch", "product", "mean_rate", "optimum_units", "optimum_packs", "months_seen"))


def footfall_daily_frame(sales: DataFrame) -> DataFrame:
    return sales.groupBy("branch", "day").agg(F.countDistinct("inv_no").alias("bills"),
                                              F.sum("item_total").alias("revenue"))


def footfall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills and revenue per branch per day."""
    return footfall_daily_frame(ledger(spark, data_dir).sales)


def _branch_month_rates(sales: DataFrame) -> DataFrame:
    """Per branch and month with sales: bills per covered day (rounded 2) and revenue per covered day."""
    bm = sales.groupBy("branch", "month").agg(F.countDistinct("inv_no").alias("bills"),
                                              F.countDistinct("day").alias("days"),
                                              F.sum("item_total").alias("revenue"))
    return bm.select("branch", "month", F.round(F.col("bills") / F.col("days"), 2).alias("avg_daily"),
                     (F.col("revenue") / F.col("days")).alias("rev_daily"))


def footfall_forecast_frame(sales: DataFrame) -> DataFrame:
    """Per branch: the last two ledger months' rates (0 when the branch had no sales in one) with capped growth.
    The last two months are read by conditional sums, so no branch x month grid is built."""
    rates = _branch_month_rates(sales)
    _, facts = month_facts(sales, [])
    m1 = facts.select(F.first("m1")).scalar()
    m2 = facts.select(F.first("m2")).scalar()
    n_months = facts.select(F.first("n_months")).scalar()
    per = rates.groupBy("branch").agg(
        F.coalesce(F.sum(F.when(F.col("month") == m2, F.col("avg_daily"))), F.lit(0.0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("month") == m1, F.col("avg_daily"))), F.lit(0.0)).alias("b"),
        F.coalesce(F.sum(F.when(F.col("month") == m2, F.col("rev_daily"))), F.lit(0.0)).alias("ra"),
        F.coalesce(F.sum(F.when(F.col("month") == m1, F.col("rev_daily"))), F.lit(0.0)).alias("rb"))
    per = per.withColumn("m1", m1).withColumn("n_months", n_months)

    def growth(a, b):
        return F.when((F.col("n_months") > 1) & (a != 0),
                      clip((b - a) / F.when(a != 0, a), GROWTH_LOW, GROWTH_HIGH)).otherwise(F.lit(0.0))

    g = growth(F.col("a"), F.col("b"))
    rg = growth(F.col("ra"), F.col("rb"))
    nxt_days = days_in_month(next_month(F.col("m1")))
    return per.select(
        "branch", F.col("m1").alias("last_month"), F.col("b").alias("last_avg_daily"),
        F.round(g * 100, 1).alias("growth"),
        F.round(F.col("b") * (1 + g), 1).alias("forecast_daily"),
        F.greatest(F.round(F.col("b") * (1 + g) * nxt_days), F.lit(0.0)).cast("double").alias("forecast_total"),
        (F.col("rb") * (1 + rg) * nxt_days).alias("revenue_total"),
        next_month(F.col("m1")).alias("target_month"))


def footfall_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month bills per branch from the last two months' bills per covered day with capped growth."""
    return footfall_forecast_frame(ledger(spark, data_dir).sales).drop("revenue_total", "target_month")


def holiday_list(holidays: DataFrame) -> DataFrame:
    """Current holiday per date (latest saved_at, ties to the larger name); unparsable dates dropped."""
    d = F.to_date(F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd")))
    h = holidays.withColumn("_d", d).where(F.col("_d").isNotNull())
    return h.groupBy("_d").agg(F.max_by("name", F.struct("saved_at", "name")).alias("name")).withColumnRenamed("_d", "day")


def classify_days(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add day_type and label (holiday > pre_holiday > post_holiday > second_saturday) to a table of ``day``."""
    h = holiday_list(holidays)
    hol = h.select(F.col("day").alias("_h"), F.col("name").alias("_hn"))
    pre = h.select(F.date_sub("day", 1).alias("_p"), F.col("name").alias("_pn"))
    post = h.select(F.date_add("day", 1).alias("_q"), F.col("name").alias("_qn"))
    j = (days.join(hol, F.col("day") == F.col("_h"), "left")
         .join(pre, F.col("day") == F.col("_p"), "left")
         .join(post, F.col("day") == F.col("_q"), "left"))
    second_sat = (weekday0("day") == 5) & (F.floor((F.dayofmonth("day") - 1) / 7) == 1)
    day_type = (F.when(F.col("_h").isNotNull(), HOLIDAY).when(F.col("_p").isNotNull(), PRE_HOLIDAY)
                .when(F.col("_q").isNotNull(), POST_HOLIDAY).when(second_sat, SECOND_SATURDAY))
    label = (F.when(F.col("_h").isNotNull(), F.col("_hn"))
             .when(F.col("_p").isNotNull(), F.concat(F.lit("Day before "), F.col("_pn")))
             .when(F.col("_q").isNotNull(), F.concat(F.lit("Day after "), F.col("_qn")))
             .when(second_sat, F.lit("2nd Saturday")).otherwise(F.lit("")))
    return j.withColumn("day_type", day_type).withColumn("label", label).drop("_h", "_hn", "_p", "_pn", "_q", "_qn")


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last sale date with weekday, special-day type and label."""
    led = ledger(spark, data_dir)
    span = led.sales.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    out = classify_days(days, read_table(spark, data_dir, "holidays"))
    return out.select("day", weekday0("day").cast("int").alias("weekday"), "day_type", "label")


def _daily_typed(led: Ledger, spark: SparkSession) -> DataFrame:
    daily = footfall_daily_frame(led.sales)
    typed = classify_days(daily.select("day").distinct(), read_table(spark, led.data_dir, "holidays"))
    return daily.join(typed.select("day", "day_type"), "day").withColumn("weekday", weekday0("day").cast("int"))


def weekday_index_frame(daily_typed: DataFrame) -> DataFrame:
    """bills_index, revenue_index and the branch's ordinary-day means per (branch, weekday 0..6)."""
    ordinary = daily_typed.where(F.col("day_type").isNull())
    bmean = ordinary.groupBy("branch").agg(F.avg("bills").alias("mb"), F.avg("revenue").alias("mr"))
    wmean = ordinary.groupBy("branch", "weekday").agg(F.avg("bills").alias("wb"), F.avg("revenue").alias("wr"))
    grid = (daily_typed.select("branch").distinct()
            .select("branch", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")))
    j = grid.join(bmean, "branch", "left").join(wmean, ["branch", "weekday"], "left")
    return j.select("branch", "weekday",
                    F.coalesce(F.try_divide("wb", "mb"), F.lit(1.0)).alias("bills_index"),
                    F.coalesce(F.try_divide("wr", "mr"), F.lit(1.0)).alias("revenue_index"),
                    "mb", "mr")


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall and revenue index per branch and weekday relative to the branch mean, ordinary days only."""
    led = ledger(spark, data_dir)
    return weekday_index_frame(_daily_typed(led, spark)).drop("mb", "mr")


def special_factor_frame(daily_typed: DataFrame, index: DataFrame) -> DataFrame:
    """factor per (branch, day_type, metric): mean actual/expected, else the pooled mean, else 1.0."""
    special = daily_typed.where(F.col("day_type").isNotNull()).join(index, ["branch", "weekday"])
    ratios = special.select(
        "branch", "day_type",
        F.explode(F.array(
            F.struct(F.lit("bills").alias("metric"), F.try_divide(F.col("bills"), F.col("mb") * F.col("bills_index"))
                     .alias("r"), (F.col("mb") * F.col("bills_index")).alias("e")),
            F.struct(F.lit("revenue").alias("metric"),
                     F.try_divide(F.col("revenue"), F.col("mr") * F.col("revenue_index")).alias("r"),
                     (F.col("mr") * F.col("revenue_index")).alias("e")))).alias("x"))
    ratios = ratios.select("branch", "day_type", "x.metric", "x.r", "x.e").where(
        F.col("e").isNotNull() & (F.col("e") != 0))
    per = ratios.groupBy("branch", "day_type", "metric").agg(F.avg("r").alias("f"))
    pooled = ratios.groupBy("day_type", "metric").agg(F.avg("r").alias("pf"))
    grid = (daily_typed.select("branch").distinct()
            .select("branch", F.explode(F.array(*[F.lit(t) for t in SPECIAL_TYPES])).alias("day_type"))
            .select("branch", "day_type", F.explode(F.array(F.lit("bills"), F.lit("revenue"))).alias("metric")))
    return (grid.join(per, ["branch", "day_type", "metric"], "left")
            .join(pooled, ["day_type", "metric"], "left")
            .select("branch", "day_type", "metric", F.coalesce("f", "pf", F.lit(1.0)).alias("factor")))


def special_day_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How holidays, their eves, days after and 2nd Saturdays change bills and revenue."""
    led = ledger(spark, data_dir)
    dt = _daily_typed(led, spark)
    return special_factor_frame(dt, weekday_index_frame(dt))


def daywise_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's bills and revenue per branch and day, spread by weekday index and special-day factors."""
    led = ledger(spark, data_dir)
    dt = _daily_typed(led, spark)
    index = weekday_index_frame(dt)
    factors = (special_factor_frame(dt, index).groupBy("branch", "day_type")
               .pivot("metric", ["bills", "revenue"]).agg(F.first("factor"))
               .withColumnRenamed("bills", "fb").withColumnRenamed("revenue", "fr"))
    ff = footfall_forecast_frame(led.sales)
    first = F.to_date(F.concat("target_month", F.lit("-01")))
    per_day = ff.select("branch", "forecast_total", "revenue_total",
                        F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    typed = (classify_days(per_day.select("day").distinct(), read_table(spark, data_dir, "holidays"))
             .withColumn("weekday", weekday0("day").cast("int")))
    j = (per_day.join(typed, "day")
         .join(index.select("branch", "weekday", "bills_index", "revenue_index"), ["branch", "weekday"], "left")
         .join(factors, ["branch", "day_type"], "left"))
    special = F.col("day_type").isNotNull()
    wb = F.col("bills_index") * F.when(special, F.col("fb")).otherwise(F.lit(1.0))
    wr = F.col("revenue_index") * F.when(special, F.col("fr")).otherwise(F.lit(1.0))
    per_branch = Window.partitionBy("branch")
    j = j.withColumn("wb", wb).withColumn("wr", wr).withColumn("sb", F.sum("wb").over(per_branch)).withColumn(
        "sr", F.sum("wr").over(per_branch))
    rows = j.select(
        "day", "branch", "day_type",
        F.when(F.col("sb") > 0, F.round(F.col("forecast_total") * F.col("wb") / F.col("sb"))).otherwise(F.lit(0))
        .cast("long").alias("bills"),
        F.when(F.col("sr") > 0, F.round(F.col("revenue_total") * F.col("wr") / F.col("sr"), 2))
        .otherwise(F.lit(0.0)).alias("revenue"))
    total = rows.groupBy("day", "day_type").agg(F.sum("bills").alias("bills"), F.sum("revenue").alias("revenue"))
    return rows.unionByName(total.withColumn("branch", F.lit(ALL_BRANCHES)))


def monthly_trend_frame(led: Ledger) -> DataFrame:
    sb = sold_bought(led.sales, led.purchases, ["product", "month"])
    counts = sb.groupBy("month").agg(
        F.count_if(F.col("status") == STATUS_OVER).alias("over_purchased"),
        F.count_if(F.col("status") == STATUS_UNDER).alias("under_purchased"),
        F.count_if(F.col("status") == STATUS_BALANCED).alias("balanced"),
        F.count_if(F.col("status") == STATUS_DEAD).alias("dead_stock"))
    bills = led.sales.groupBy("month").agg(F.countDistinct("inv_no").alias("bills"),
                                           F.countDistinct("day").alias("_days"))
    return (bills.join(counts, "month", "left").na.fill(0, ["over_purchased", "under_purchased", "balanced",
                                                             "dead_stock"])
            .select("month", "over_purchased", "under_purchased", "balanced", "dead_stock", "bills",
                    F.round(F.col("bills") / F.col("_days"), 1).alias("bills_per_day")))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales month: over/under/balanced/dead-stock counts on that month alone, bills and bills per day."""
    return monthly_trend_frame(ledger(spark, data_dir))


def trend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest, previous, projection and on-track flag for each trend metric."""
    led = ledger(spark, data_dir)
    mt = monthly_trend_frame(led)
    w = Window.orderBy(F.desc("month"))
    last2 = mt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    metrics = [("Over_Purchased", "over_purchased", "down"), ("Under_Purchased", "under_purchased", "down"),
               ("Dead_Stock", "dead_stock", "down"), ("Balanced", "balanced", "up"), ("Footfall", "bills", "up")]
    stacked = last2.select("_rn", "bills_per_day", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.lit(goal).alias("goal"), F.col(col).cast("double").alias("v"))
        for name, col, goal in metrics])).alias("x")).select("_rn", "bills_per_day", "x.*")
    per = stacked.groupBy("metric", "goal").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("v"))).alias("latest"),
        F.max(F.when(F.col("_rn") == 2, F.col("v"))).alias("previous"),
        F.max(F.when(F.col("_rn") == 1, F.col("bills_per_day"))).alias("bpd1"),
        F.max(F.when(F.col("_rn") == 2, F.col("bills_per_day"))).alias("bpd2"))
    ff_total = footfall_forecast_frame(led.sales).agg(F.sum("forecast_total").alias("ff_total"))
    g = capped_growth(F.col("latest"), F.col("previous"), GROWTH_LOW, GROWTH_HIGH)
    generic = F.greatest(F.round(F.col("latest") * (1 + g)), F.lit(0.0))
    predicted = F.when(F.col("metric") == "Footfall", F.col("ff_total")).otherwise(generic)
    on_track = (F.when(F.col("previous").isNull(), F.lit(None).cast("boolean"))
                .when(F.col("metric") == "Footfall", F.col("bpd1") >= F.col("bpd2"))
                .when(F.col("goal") == "down", F.col("latest") <= F.col("previous"))
                .otherwise(F.col("latest") >= F.col("previous")))
    return per.crossJoin(ff_total).select("metric", "goal", "latest", "previous",
                                          F.round(predicted).cast("long").alias("predicted"),
                                          on_track.alias("on_track"))


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale day and month, days with sales in the last month, number of months."""
    s = ledger(spark, data_dir).sales
    span = s.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.countDistinct("month").alias("months"))
    last = span.select(month_of("last_day").alias("_lm"))
    days = (s.join(last, F.col("month") == F.col("_lm")).agg(F.countDistinct("day").alias("days_in_last_month")))
    return span.crossJoin(days).select("first_day", "last_day", month_of("first_day").alias("first_month"),
                                       month_of("last_day").alias("last_month"), "days_in_last_month", "months")


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures for the dashboard."""
    led = ledger(spark, data_dir)
    months = led.sales.agg(F.sort_array(F.collect_set("month")).alias("months_of_history"),
                           next_month(F.max("month")).alias("forecasting_month"))
    pm = profit_margin_frame(led).agg(F.sum("gross_profit").alias("_gp"), F.sum("pretax_revenue").alias("_pr"))
    ou = over_under_frame(led).agg(F.count_if(F.col("status") == STATUS_OVER).alias("over_purchased"),
                                   F.count_if(F.col("status") == STATUS_DEAD).alias("dead_stock"))
    fc = forecast_frame(led.sales, []).agg(F.sum("predicted_value").alias("_pv"))
    return (months.crossJoin(pm).crossJoin(ou).crossJoin(fc)
            .select("months_of_history", "forecasting_month",
                    F.round(F.coalesce("_gp", F.lit(0.0)), 2).alias("gross_profit"),
                    F.when(F.col("_pr") != 0, F.round(F.col("_gp") / F.col("_pr") * 100, 1)).otherwise(F.lit(0.0))
                    .alias("margin_pct"),
                    "over_purchased", "dead_stock", F.round(F.coalesce("_pv", F.lit(0.0)), 2).alias("predicted_value")))


_NEXT = "strftime(strptime({m} || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m')"
_DAYS_NEXT = "day(last_day(strptime({m} || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH))"

# DuckDB SQL of demand_forecast.
DEMAND_FORECAST_SQL = f"""
WITH md AS (SELECT month, count(DISTINCT day) AS days FROM sales GROUP BY month),
f AS (SELECT max(month) AS m1, max(month) FILTER (WHERE month < (SELECT max(month) FROM md)) AS m2, count(*) AS n
      FROM md),
r AS (SELECT product, month, sum(units) / greatest(any_value(days), 1) AS rate, sum(units) AS u, sum(item_total) AS v
      FROM sales JOIN md USING (month) GROUP BY product, month),
per AS (SELECT product, coalesce(sum(rate) FILTER (WHERE month = f.m2), 0) AS a,
               coalesce(sum(rate) FILTER (WHERE month = f.m1), 0) AS b, sum(rate) AS sr, sum(u) AS units,
               sum(v) AS value, any_value(f.m1) AS m1, any_value(f.n) AS n
        FROM r, f GROUP BY product),
g AS (SELECT *, CASE WHEN a <> 0 THEN least(greatest((b - a) / a, -0.3), 0.5) ELSE 0 END AS g FROM per),
k AS (SELECT product, m1,
        CASE WHEN n = 1 THEN 'Only 1 month history' WHEN a = 0 AND b > 0 THEN 'New (no sales until latest month)'
             WHEN a > 0 AND b = 0 THEN 'Stopped in latest month (check stock)' WHEN units < 10 THEN 'Low volume'
             WHEN g > 0.05 THEN 'Growing' WHEN g < -0.05 THEN 'Declining' ELSE 'Stable' END AS method,
        CASE WHEN n = 1 THEN b WHEN a = 0 AND b > 0 THEN b WHEN a > 0 AND b = 0 THEN 0
             WHEN units < 10 THEN sr / n ELSE b * (1 + g) END AS daily_rate,
        CASE WHEN units > 0 THEN value / units ELSE 0 END AS avg_price
      FROM g)
SELECT product, {_NEXT.format(m='m1')} AS target_month, method, daily_rate,
       greatest(round(daily_rate * {_DAYS_NEXT.format(m='m1')}), 0)::BIGINT AS predicted_qty, avg_price,
       round(greatest(round(daily_rate * {_DAYS_NEXT.format(m='m1')}), 0) * avg_price, 2) AS predicted_value
FROM k
"""

# DuckDB SQL of footfall_daily.
FOOTFALL_DAILY_SQL = """
SELECT branch, day, count(DISTINCT inv_no) AS bills, sum(item_total) AS revenue FROM sales GROUP BY branch, day
"""

# DuckDB SQL of footfall_forecast.
FOOTFALL_FORECAST_SQL = f"""
WITH months AS (SELECT DISTINCT month FROM sales),
f AS (SELECT max(month) AS m1, max(month) FILTER (WHERE month < (SELECT max(month) FROM months)) AS m2,
             count(*) AS n FROM months),
bm AS (SELECT branch, month, round(count(DISTINCT inv_no) / count(DISTINCT day), 2) AS avg_daily
       FROM sales GROUP BY ALL),
per AS (SELECT b.branch, coalesce(max(avg_daily) FILTER (WHERE month = f.m2), 0) AS a,
               coalesce(max(avg_daily) FILTER (WHERE month = f.m1), 0) AS b, any_value(f.m1) AS m1,
               any_value(f.n) AS n
        FROM (SELECT DISTINCT branch FROM sales) b CROSS JOIN f LEFT JOIN bm ON bm.branch = b.branch
        GROUP BY b.branch),
g AS (SELECT *, CASE WHEN n > 1 AND a <> 0 THEN least(greatest((b - a) / a, -0.3), 0.5) ELSE 0 END AS g FROM per)
SELECT branch, m1 AS last_month, b AS last_avg_daily, round(g * 100, 1) AS growth, round(b * (1 + g), 1) AS forecast_daily,
       greatest(round(b * (1 + g) * {_DAYS_NEXT.format(m='m1')}), 0)::DOUBLE AS forecast_total
FROM g
"""

# DuckDB SQL of data_coverage.
DATA_COVERAGE_SQL = """
SELECT min(day) AS first_day, max(day) AS last_day, strftime(min(day), '%Y-%m') AS first_month,
       strftime(max(day), '%Y-%m') AS last_month,
       count(DISTINCT day) FILTER (WHERE month = (SELECT max(month) FROM sales)) AS days_in_last_month,
       count(DISTINCT month) AS months
FROM sales
"""

# DuckDB SQL of optimum_stock.
OPTIMUM_STOCK_SQL = """
WITH md AS (SELECT branch, month, count(DISTINCT day) AS days FROM sales GROUP BY ALL),
bpm AS (SELECT branch, product, month, sum(units) / any_value(days) AS rate FROM sales JOIN md USING (branch, month)
        GROUP BY ALL),
sp AS (SELECT product, arg_min(factor, (-n, factor)) AS v FROM (
  SELECT product, factor, count(*) AS n FROM sales WHERE factor IS NOT NULL GROUP BY ALL) GROUP BY product),
pp AS (SELECT product, arg_min(factor, (-n, factor)) AS v FROM (
  SELECT product, factor, count(*) AS n FROM purchases WHERE factor IS NOT NULL GROUP BY ALL) GROUP BY product),
g AS (SELECT branch, product, avg(rate) AS mean_rate, count(*) AS months_seen FROM bpm GROUP BY ALL)
SELECT branch, product, mean_rate, round(mean_rate * 30, 1) AS optimum_units,
       round(round(mean_rate * 30, 1) / CASE WHEN coalesce(sp.v, pp.v) IS NULL OR coalesce(sp.v, pp.v) = 0 THEN 1
             ELSE coalesce(sp.v, pp.v) END, 1) AS optimum_packs, months_seen
FROM g LEFT JOIN sp USING (product) LEFT JOIN pp USING (product)
"""

# DuckDB SQL of branch_summary.
BRANCH_SUMMARY_SQL = """
WITH bm AS (SELECT branch, month, sum(item_total) AS revenue FROM sales GROUP BY ALL),
b AS (SELECT branch, count(DISTINCT inv_no) AS invoices, count(DISTINCT patient) AS patients FROM sales GROUP BY branch),
s AS (SELECT min(month) AS first, max(month) AS last, count(DISTINCT month) AS n FROM sales),
e AS (SELECT branch, coalesce(sum(revenue) FILTER (WHERE month = s.first), 0) AS r0,
             coalesce(sum(revenue) FILTER (WHERE month = s.last), 0) AS r1, any_value(s.n) AS n FROM bm, s GROUP BY branch)
SELECT branch, month, revenue, sum(revenue) OVER (PARTITION BY branch) AS branch_revenue, invoices, patients,
       CASE WHEN n >= 2 AND r0 > 0 THEN round((r1 - r0) / r0 * 100, 1) ELSE 0 END AS growth_pct
FROM bm JOIN b USING (branch) JOIN e USING (branch)
"""

# DuckDB SQL of monthly_trend.
MONTHLY_TREND_SQL = """
WITH s AS (SELECT product, month, sum(units) AS sold FROM sales GROUP BY ALL),
p AS (SELECT product, month, sum(qty * f) AS bought FROM purchases GROUP BY ALL),
j AS (SELECT month, coalesce(sold, 0) AS sold, coalesce(bought, 0) AS bought FROM s FULL JOIN p USING (product, month)),
st AS (SELECT month, CASE WHEN sold < 0 THEN 'r' WHEN bought = 0 AND sold > 0 THEN 'o'
              WHEN sold = 0 AND bought > 0 THEN 'dead' WHEN sold = 0 AND bought = 0 THEN 'n'
              WHEN bought / sold >= 1.5 THEN 'over' WHEN bought / sold <= 0.5 THEN 'under' ELSE 'bal' END AS status
       FROM j),
c AS (SELECT month, count(*) FILTER (WHERE status = 'over') AS over_purchased,
             count(*) FILTER (WHERE status = 'under') AS under_purchased,
             count(*) FILTER (WHERE status = 'bal') AS balanced, count(*) FILTER (WHERE status = 'dead') AS dead_stock
      FROM st GROUP BY month),
b AS (SELECT month, count(DISTINCT inv_no) AS bills, count(DISTINCT day) AS days FROM sales GROUP BY month)
SELECT month, coalesce(over_purchased, 0) AS over_purchased, coalesce(under_purchased, 0) AS under_purchased,
       coalesce(balanced, 0) AS balanced, coalesce(dead_stock, 0) AS dead_stock, bills,
       round(bills / days, 1) AS bills_per_day
FROM b LEFT JOIN c USING (month)
"""

# DuckDB SQL of calendar_days.
CALENDAR_DAYS_SQL = """
WITH h AS (SELECT d AS day, arg_max(name, (saved_at, name)) AS name FROM (
             SELECT try_strptime(day, '%Y-%m-%d')::DATE AS d, name, saved_at FROM holidays) WHERE d IS NOT NULL
           GROUP BY d),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sales),
t AS (SELECT d.day, h0.name AS hn, h1.name AS pn, h2.name AS qn,
             isodow(d.day) = 6 AND (day(d.day) - 1) // 7 = 1 AS sat
      FROM days d LEFT JOIN h h0 ON h0.day = d.day LEFT JOIN h h1 ON h1.day = d.day + 1
      LEFT JOIN h h2 ON h2.day = d.day - 1)
SELECT day, (isodow(day) - 1)::INT AS weekday,
       CASE WHEN hn IS NOT NULL THEN 'holiday' WHEN pn IS NOT NULL THEN 'pre_holiday'
            WHEN qn IS NOT NULL THEN 'post_holiday' WHEN sat THEN 'second_saturday' END AS day_type,
       CASE WHEN hn IS NOT NULL THEN hn WHEN pn IS NOT NULL THEN 'Day before ' || pn
            WHEN qn IS NOT NULL THEN 'Day after ' || qn WHEN sat THEN '2nd Saturday' ELSE '' END AS label
FROM t
"""

# DuckDB SQL of weekday_index.
WEEKDAY_INDEX_SQL = """
WITH h AS (SELECT DISTINCT try_strptime(day, '%Y-%m-%d')::DATE AS day FROM holidays
           WHERE try_strptime(day, '%Y-%m-%d') IS NOT NULL),
daily AS (SELECT branch, day, count(DISTINCT inv_no) AS bills, sum(item_total) AS revenue FROM sales GROUP BY ALL),
o AS (SELECT * FROM daily d WHERE d.day NOT IN (SELECT day FROM h) AND d.day + 1 NOT IN (SELECT day FROM h)
        AND d.day - 1 NOT IN (SELECT day FROM h) AND NOT (isodow(d.day) = 6 AND (day(d.day) - 1) // 7 = 1)),
bm AS (SELECT branch, avg(bills) AS mb, avg(revenue) AS mr FROM o GROUP BY branch),
wm AS (SELECT branch, isodow(day) - 1 AS weekday, avg(bills) AS wb, avg(revenue) AS wr FROM o GROUP BY ALL),
grid AS (SELECT branch, unnest(range(7)) AS weekday FROM (SELECT DISTINCT branch FROM daily))
SELECT branch, weekday::INT AS weekday, coalesce(wb / nullif(mb, 0), 1.0) AS bills_index,
       coalesce(wr / nullif(mr, 0), 1.0) AS revenue_index
FROM grid LEFT JOIN bm USING (branch) LEFT JOIN wm USING (branch, weekday)
"""

# DuckDB SQL of branch_forecast.
BRANCH_FORECAST_SQL = f"""
WITH md AS (SELECT branch, month, count(DISTINCT day) AS days FROM sales GROUP BY ALL),
f AS (SELECT branch, max(month) AS m1, count(*) AS n FROM md GROUP BY branch),
f2 AS (SELECT f.*, (SELECT max(month) FROM md WHERE md.branch = f.branch AND md.month < f.m1) AS m2 FROM f),
r AS (SELECT branch, product, month, sum(units) / greatest(any_value(days), 1) AS rate, sum(units) AS u,
             sum(item_total) AS v
      FROM sales JOIN md USING (branch, month) GROUP BY branch, product, month),
per AS (SELECT r.branch, product, coalesce(sum(rate) FILTER (WHERE month = f2.m2), 0) AS a,
               coalesce(sum(rate) FILTER (WHERE month = f2.m1), 0) AS b, sum(rate) AS sr, sum(u) AS units,
               sum(v) AS value, any_value(f2.m1) AS m1, any_value(f2.n) AS n
        FROM r JOIN f2 USING (branch) GROUP BY r.branch, product),
g AS (SELECT *, CASE WHEN a <> 0 THEN least(greatest((b - a) / a, -0.3), 0.5) ELSE 0 END AS g FROM per),
k AS (SELECT branch, product, m1,
        CASE WHEN n = 1 THEN 'Only 1 month history' WHEN a = 0 AND b > 0 THEN 'New (no sales until latest month)'
             WHEN a > 0 AND b = 0 THEN 'Stopped in latest month (check stock)' WHEN units < 10 THEN 'Low volume'
             WHEN g > 0.05 THEN 'Growing' WHEN g < -0.05 THEN 'Declining' ELSE 'Stable' END AS method,
        CASE WHEN n = 1 THEN b WHEN a = 0 AND b > 0 THEN b WHEN a > 0 AND b = 0 THEN 0
             WHEN units < 10 THEN sr / n ELSE b * (1 + g) END AS daily_rate,
        CASE WHEN units > 0 THEN value / units ELSE 0 END AS avg_price
      FROM g)
SELECT branch, product, {_NEXT.format(m='m1')} AS target_month, method, daily_rate,
       greatest(round(daily_rate * {_DAYS_NEXT.format(m='m1')}), 0)::BIGINT AS predicted_qty, avg_price,
       round(greatest(round(daily_rate * {_DAYS_NEXT.format(m='m1')}), 0) * avg_price, 2) AS predicted_value
FROM k
"""

# DuckDB SQL of dashboard_overview.
DASHBOARD_OVERVIEW_SQL = "WITH fc AS (" + DEMAND_FORECAST_SQL + """), pm AS (""" + """
WITH cost AS (
  SELECT product, round(sum(qty * sale_rate - coalesce(disc_amt, 0)) / sum(qty * f), 4) AS cost
  FROM purchases GROUP BY product HAVING sum(qty * f) > 0),
s AS (SELECT product, sum(units) AS qty_sold, sum(item_total / (1 + coalesce(tax_rate, 0) / 100)) AS pretax_revenue
      FROM sales GROUP BY product)
SELECT pretax_revenue, round(pretax_revenue - round(qty_sold * cost, 2), 2) AS gross_profit FROM s JOIN cost USING (product)
""" + """), st AS (
  SELECT coalesce(s.product, p.product) AS product, coalesce(sold, 0) AS sold, coalesce(bought, 0) AS bought
  FROM (SELECT product, sum(units) AS sold FROM sales GROUP BY product) s
  FULL JOIN (SELECT product, sum(qty * f) AS bought FROM purchases GROUP BY product) p USING (product)),
stc AS (SELECT count(*) FILTER (WHERE NOT sold < 0 AND NOT (bought = 0 AND sold > 0) AND sold <> 0
                                AND bought / sold >= 1.5) AS over_purchased,
               count(*) FILTER (WHERE sold = 0 AND bought > 0) AS dead_stock FROM st)
SELECT (SELECT list_sort(list_distinct(list(month))) FROM sales) AS months_of_history,
       """ + _NEXT.format(m="(SELECT max(month) FROM sales)") + """ AS forecasting_month,
       round((SELECT coalesce(sum(gross_profit), 0) FROM pm), 2) AS gross_profit,
       CASE WHEN (SELECT sum(pretax_revenue) FROM pm) <> 0
            THEN round((SELECT sum(gross_profit) FROM pm) / (SELECT sum(pretax_revenue) FROM pm) * 100, 1)
            ELSE 0 END AS margin_pct,
       (SELECT over_purchased FROM stc) AS over_purchased, (SELECT dead_stock FROM stc) AS dead_stock,
       round((SELECT coalesce(sum(predicted_value), 0) FROM fc), 2) AS predicted_value
"""

# DuckDB SQL of trend_prediction.
TREND_PREDICTION_SQL = "WITH mt AS (" + MONTHLY_TREND_SQL + "), ff AS (" + FOOTFALL_FORECAST_SQL + """),
r AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM mt),
m AS (SELECT unnest([
        {'metric': 'Over_Purchased', 'goal': 'down', 'l': (SELECT over_purchased FROM r WHERE rn = 1)::DOUBLE,
         'p': (SELECT over_purchased FROM r WHERE rn = 2)::DOUBLE},
        {'metric': 'Under_Purchased', 'goal': 'down', 'l': (SELECT under_purchased FROM r WHERE rn = 1)::DOUBLE,
         'p': (SELECT under_purchased FROM r WHERE rn = 2)::DOUBLE},
        {'metric': 'Dead_Stock', 'goal': 'down', 'l': (SELECT dead_stock FROM r WHERE rn = 1)::DOUBLE,
         'p': (SELECT dead_stock FROM r WHERE rn = 2)::DOUBLE},
        {'metric': 'Balanced', 'goal': 'up', 'l': (SELECT balanced FROM r WHERE rn = 1)::DOUBLE,
         'p': (SELECT balanced FROM r WHERE rn = 2)::DOUBLE},
        {'metric': 'Footfall', 'goal': 'up', 'l': (SELECT bills FROM r WHERE rn = 1)::DOUBLE,
         'p': (SELECT bills FROM r WHERE rn = 2)::DOUBLE}]) AS x)
SELECT x.metric, x.goal, x.l AS latest, x.p AS previous,
       CASE WHEN x.metric = 'Footfall' THEN round((SELECT sum(forecast_total) FROM ff))
            WHEN x.p IS NULL OR x.p <= 0 THEN greatest(round(x.l), 0)
            ELSE greatest(round(x.l * (1 + least(greatest((x.l - x.p) / x.p, -0.3), 0.5))), 0) END::BIGINT AS predicted,
       CASE WHEN x.p IS NULL THEN NULL
            WHEN x.metric = 'Footfall' THEN (SELECT bills_per_day FROM r WHERE rn = 1) >= (SELECT bills_per_day FROM r WHERE rn = 2)
            WHEN x.goal = 'down' THEN x.l <= x.p ELSE x.l >= x.p END AS on_track
FROM m
"""

# DuckDB SQL of special_day_factor.
SPECIAL_DAY_FACTOR_SQL = """
WITH h AS (SELECT DISTINCT try_strptime(day, '%Y-%m-%d')::DATE AS day FROM holidays
           WHERE try_strptime(day, '%Y-%m-%d') IS NOT NULL),
daily AS (SELECT branch, day, count(DISTINCT inv_no) AS bills, sum(item_total) AS revenue FROM sales GROUP BY ALL),
t AS (SELECT d.*, isodow(d.day) - 1 AS weekday,
             CASE WHEN d.day IN (SELECT day FROM h) THEN 'holiday' WHEN d.day + 1 IN (SELECT day FROM h) THEN 'pre_holiday'
                  WHEN d.day - 1 IN (SELECT day FROM h) THEN 'post_holiday'
                  WHEN isodow(d.day) = 6 AND (day(d.day) - 1) // 7 = 1 THEN 'second_saturday' END AS day_type
      FROM daily d),
o AS (SELECT * FROM t WHERE day_type IS NULL),
bm AS (SELECT branch, avg(bills) AS mb, avg(revenue) AS mr FROM o GROUP BY branch),
wm AS (SELECT branch, weekday, avg(bills) AS wb, avg(revenue) AS wr FROM o GROUP BY ALL),
idx AS (SELECT b.branch, w.weekday, coalesce(wm.wb / nullif(bm.mb, 0), 1.0) AS bi, coalesce(wm.wr / nullif(bm.mr, 0), 1.0) AS ri,
               bm.mb, bm.mr
        FROM (SELECT DISTINCT branch FROM daily) b CROSS JOIN (SELECT unnest(range(7)) AS weekday) w
        LEFT JOIN bm ON bm.branch = b.branch LEFT JOIN wm ON wm.branch = b.branch AND wm.weekday = w.weekday),
r AS (SELECT t.branch, t.day_type, 'bills' AS metric, t.bills / (idx.mb * idx.bi) AS ratio, idx.mb * idx.bi AS e
      FROM t JOIN idx USING (branch, weekday) WHERE t.day_type IS NOT NULL
      UNION ALL
      SELECT t.branch, t.day_type, 'revenue', t.revenue / (idx.mr * idx.ri), idx.mr * idx.ri
      FROM t JOIN idx USING (branch, weekday) WHERE t.day_type IS NOT NULL),
rr AS (SELECT * FROM r WHERE e IS NOT NULL AND e <> 0),
per AS (SELECT branch, day_type, metric, avg(ratio) AS f FROM rr GROUP BY ALL),
pooled AS (SELECT day_type, metric, avg(ratio) AS pf FROM rr GROUP BY ALL),
grid AS (SELECT b.branch, ty.day_type, m.metric FROM (SELECT DISTINCT branch FROM daily) b
         CROSS JOIN (SELECT unnest(['holiday', 'pre_holiday', 'post_holiday', 'second_saturday']) AS day_type) ty
         CROSS JOIN (SELECT unnest(['bills', 'revenue']) AS metric) m)
SELECT grid.branch, grid.day_type, grid.metric, coalesce(per.f, pooled.pf, 1.0) AS factor
FROM grid LEFT JOIN per USING (branch, day_type, metric) LEFT JOIN pooled USING (day_type, metric)
"""

# DuckDB SQL of daywise_forecast.
DAYWISE_FORECAST_SQL = "WITH sf AS (" + SPECIAL_DAY_FACTOR_SQL + "), ff AS (" + FOOTFALL_FORECAST_SQL + """),
idx AS (""" + WEEKDAY_INDEX_SQL + """),
months AS (SELECT DISTINCT month FROM sales),
f AS (SELECT max(month) AS m1, max(month) FILTER (WHERE month < (SELECT max(month) FROM months)) AS m2,
             count(*) AS n FROM months),
br AS (SELECT branch, month, sum(item_total) / count(DISTINCT day) AS rd FROM sales GROUP BY ALL),
rv AS (SELECT b.branch, coalesce(max(rd) FILTER (WHERE month = f.m2), 0) AS a,
              coalesce(max(rd) FILTER (WHERE month = f.m1), 0) AS b, any_value(f.n) AS n, any_value(f.m1) AS m1
       FROM (SELECT DISTINCT branch FROM sales) b CROSS JOIN f LEFT JOIN br ON br.branch = b.branch GROUP BY b.branch),
rt AS (SELECT branch, b * (1 + CASE WHEN n > 1 AND a <> 0 THEN least(greatest((b - a) / a, -0.3), 0.5) ELSE 0 END)
                  * """ + _DAYS_NEXT.format(m="m1") + """ AS rtotal,
              strptime(m1 || '-01', '%Y-%m-%d')::DATE + INTERVAL 1 MONTH AS first FROM rv),
h AS (SELECT DISTINCT try_strptime(day, '%Y-%m-%d')::DATE AS day FROM holidays
      WHERE try_strptime(day, '%Y-%m-%d') IS NOT NULL),
days AS (SELECT rt.branch, rt.rtotal, unnest(generate_series(rt.first::DATE, (rt.first + INTERVAL 1 MONTH
           - INTERVAL 1 DAY)::DATE, INTERVAL 1 DAY))::DATE AS day FROM rt),
ty AS (SELECT d.*, isodow(d.day) - 1 AS weekday,
              CASE WHEN d.day IN (SELECT day FROM h) THEN 'holiday' WHEN d.day + 1 IN (SELECT day FROM h) THEN 'pre_holiday'
                   WHEN d.day - 1 IN (SELECT day FROM h) THEN 'post_holiday'
                   WHEN isodow(d.day) = 6 AND (day(d.day) - 1) // 7 = 1 THEN 'second_saturday' END AS day_type
       FROM days d),
w AS (SELECT ty.*, ff.forecast_total,
             idx.bills_index * CASE WHEN ty.day_type IS NOT NULL THEN fb.factor ELSE 1 END AS wb,
             idx.revenue_index * CASE WHEN ty.day_type IS NOT NULL THEN fr.factor ELSE 1 END AS wr
      FROM ty JOIN ff USING (branch) LEFT JOIN idx ON idx.branch = ty.branch AND idx.weekday = ty.weekday
      LEFT JOIN sf fb ON fb.branch = ty.branch AND fb.day_type = ty.day_type AND fb.metric = 'bills'
      LEFT JOIN sf fr ON fr.branch = ty.branch AND fr.day_type = ty.day_type AND fr.metric = 'revenue'),
x AS (SELECT *, sum(wb) OVER (PARTITION BY branch) AS sb, sum(wr) OVER (PARTITION BY branch) AS sr FROM w),
rows AS (SELECT day, branch, day_type,
                CASE WHEN sb > 0 THEN round(forecast_total * wb / sb) ELSE 0 END::BIGINT AS bills,
                CASE WHEN sr > 0 THEN round(rtotal * wr / sr, 2) ELSE 0 END AS revenue FROM x)
SELECT * FROM rows
UNION ALL
SELECT day, 'All Branches', day_type, sum(bills), sum(revenue) FROM rows GROUP BY day, day_type
"""
