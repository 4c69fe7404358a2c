"""Work measures of each employee and month, their targets, and scores against the employee's own best month so far.

People are compared with themselves, never with colleagues: how many bills someone writes depends on the counter they sit at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.attendance import performance_charts
from ledgerlens.plans.staff import (
    CUSTOMERS_SERVED_SQL, EMPLOYEE_MONTHLY_SQL, RARE_PRODUCTS_SQL, SALES_CREDIT_SQL, SHIFT_DAYS_SQL, customers_served,
    employee_monthly_frame, home_branch, incident_counts, rare_products_frame, sales_credit, shift_days_of)
from ledgerlens.plans.terms import current_terms
from ledgerlens.sources.ledger import ledger
from ledgerlens.sources.tables import read_table

LEAST_DAYS = 10                                 # active days from which a month can be judged
CREDIT = {"B": 0.8, "G": 0.2, "BG": 1.0}        # share of a sale that goes to who billed it, handed it out, or did both
MET = 0.995                                     # of a target counts as reached
FULL_AT, CAP = 90.0, 120.0                      # percent of the own best that scores 100, and the highest score
LEAST_LINES = 100                               # a month with fewer lines says nothing about a role

ROLE_TARGETS = {
    "Biller": ["sales_per_day", "bills_per_day"],
    "Fetcher": ["fetch_per_day", "products_fetched"],
    "Both": ["sales_per_day", "bills_per_day", "fetch_per_day", "products_fetched"],
    "Back-office": ["entry_per_day"],
}
GROUPS = {
    "sales": ["sales_per_day", "bills_per_day", "customers_per_day", "bill_value", "margin_pct", "discount_pct"],
    "fetching": ["fetch_per_day", "fetch_per_hour", "products_fetched", "rare_pct", "lines_per_bill"],
    "entry": ["entry_per_day"],
    "accuracy": ["errors_per_100"],
}
LOWER_IS_BETTER = ["discount_pct", "errors_per_100"]
# Weight of each group in the performance score, by role.
WEIGHTS = {
    "Biller": {"sales": 33, "fetching": 7, "entry": 0, "accuracy": 20, "customers": 13, "team": 13},
    "Fetcher": {"sales": 38, "fetching": 31, "entry": 0, "accuracy": 12, "customers": 4, "team": 8},
    "Back-office": {"sales": 21, "fetching": 0, "entry": 46, "accuracy": 13, "customers": 0, "team": 8},
    "Both": {"sales": 19, "fetching": 19, "entry": 33, "accuracy": 11, "customers": 4, "team": 7},
}
PER_COMPLAINT, PER_COMPLIMENT = 10, 5           # marks


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def _fetching(sales: DataFrame) -> DataFrame:
    """Range of each employee's month, from lines summed by product before they meet the list of rare products."""
    person = [F.col("fetcher").alias("employee"), "month"]
    handed = sales.where("fetcher is not null")
    products = handed.groupBy(*person, "product").agg(F.count("*").alias("lines"))
    rare = rare_products_frame(sales).where("rare").select("product", F.lit(1).alias("is_rare"))
    range_ = products.join(rare, "product", "left").groupBy("employee", "month").agg(
        F.count("product").alias("products_fetched"), F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("is_rare") == 1, F.col("lines")).otherwise(0)).alias("rare_lines"))
    bills = handed.groupBy(*person).agg(F.countDistinct("inv_no").alias("handed_bills"))
    return range_.join(bills, ["employee", "month"]).select(
        "employee", "month", "products_fetched", F.round(100 * F.col("rare_lines") / F.col("lines"), 1).alias("rare_pct"),
        F.round(_share(F.col("lines"), F.col("handed_bills")), 2).alias("lines_per_bill"))


def pay_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve measures of each employee's month. A sale counts mostly for who billed it and partly for who handed it out.

    Measures per day need LEAST_DAYS active days. Measures of work that the employee didn't do that month are null.
    """
    led = ledger(spark, data_dir)
    return led.derived("pay_measures", lambda: _pay_measures(spark, data_dir))


def _pay_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    led, person = ledger(spark, data_dir), ["employee", "month"]
    part = F.element_at(F.create_map(*(F.lit(x) for pair in CREDIT.items() for x in pair)), F.col("side"))
    credit = sales_credit(spark, data_dir).groupBy(*person).agg(
        *(F.sum(F.col(c) * part).alias(c) for c in ("revenue", "discount", "gp", "pretax_known", "bills")))
    lunch = shift_days_of(led).groupBy(*person).agg(F.percentile("lunch_len", 0.5).alias("lunch"))
    work = employee_monthly_frame(led).drop("bills")
    for more in (credit, lunch, customers_served(spark, data_dir).drop("lines"), _fetching(led.sales)):
        work = work.join(more, person, "left")
    days = F.when(F.col("active_days") >= LEAST_DAYS, F.col("active_days"))
    hours = (F.col("median_exit") - F.col("median_arrive") - F.coalesce("lunch", F.lit(0.0))) / 60
    fetched = F.col("fetch_lines") / days
    return work.select(
        *person, "active_days", (F.col("revenue") / days).alias("sales_per_day"), (F.col("bills") / days).alias("bills_per_day"),
        (F.col("customers") / days).alias("customers_per_day"), _share(F.col("revenue"), F.col("bills")).alias("bill_value"),
        _share(100 * F.col("gp"), F.col("pretax_known")).alias("margin_pct"),
        _share(100 * F.col("discount"), F.col("revenue") + F.col("discount")).alias("discount_pct"), fetched.alias("fetch_per_day"),
        F.when(hours >= 2, fetched / hours).alias("fetch_per_hour"), "products_fetched", "rare_pct", "lines_per_bill",
        (F.col("entry_lines") / days).alias("entry_per_day"))


def _long(measures: DataFrame, names: list[str]) -> DataFrame:
    """One row for each measure."""
    pairs = F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names))
    return measures.select("employee", "month", "active_days", F.explode(pairs).alias("m")).select("employee", "month", "active_days", "m.*")


def targets_frame(measures: DataFrame, terms: DataFrame) -> DataFrame:
    """The targets of ``measures`` under the current ``terms`` (employee, pay_role, targets)."""
    names = F.create_map(*(x for role, some in ROLE_TARGETS.items() for x in (F.lit(role), F.array(*map(F.lit, some)))))
    rows = _long(measures, ROLE_TARGETS["Both"] + ROLE_TARGETS["Back-office"]).join(terms.select("employee", "pay_role", "targets"), "employee")
    rows = rows.where(F.array_contains(F.element_at(names, F.col("pay_role")), F.col("measure")))
    agreed = F.array_max(F.transform(F.filter("targets", lambda t: (t["measure"] == F.col("measure")) & (t["target"] > 0)), lambda t: t["target"]))
    before = Window.partitionBy("employee", "measure").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max("value").over(before)
    own = F.when(best > 0, F.when(F.col("measure") == "sales_per_day", F.bround(best, -2)).otherwise(F.bround(best, 0)))
    rows = rows.select("*", agreed.alias("agreed"), own.alias("own")).withColumn("target", F.coalesce("agreed", "own"))
    rows = rows.where("target is not null").withColumn("actual", F.coalesce("value", F.lit(0.0))).withColumn(
        "met", F.col("actual") >= MET * F.col("target"))
    reached = F.avg(F.col("met").cast("double")).over(Window.partitionBy("employee", "month"))
    return rows.select("employee", "month", "measure", "target", F.when(F.col("agreed").isNotNull(), "set").otherwise("own best").alias("source"),
                       "actual", "met", F.when(F.col("active_days") >= LEAST_DAYS, reached).otherwise(0.0).alias("bonus_share"))


def staff_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each employee reached the targets of their role: the agreed ones, else their own best of earlier months.

    bonus_share: how much of the target bonus the month earns; nothing in a month with too few active days.
    """
    return targets_frame(pay_measures(spark, data_dir), current_terms(spark, data_dir))


def against_own_best(items: DataFrame) -> DataFrame:
    """Score of each value (employee, month, item, value, lower_better) against the employee's best month so far."""
    so_far = Window.partitionBy("employee", "item").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # A month without any error is no measure for later ones.
    best = F.when(F.col("lower_better"), F.min(F.when(F.col("value") > 0, F.col("value"))).over(so_far)).otherwise(F.max("value").over(so_far))
    items = items.withColumn("best_so_far", best)
    ratio = F.when(F.col("lower_better"), F.when(F.col("value") > 0, F.col("best_so_far") / F.col("value")).otherwise(CAP)).otherwise(
        _share(F.col("value"), F.col("best_so_far")))
    return items.withColumn("score", F.round(F.least(ratio * 100 * 100 / FULL_AT, F.lit(CAP)), 1))


def item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure of an employee's month against their own best month so far: FULL_AT percent of it scores 100."""
    led = ledger(spark, data_dir)
    return led.derived("item_scores", lambda: _item_scores(spark, data_dir))


def _item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    person = ["employee", "month"]
    errors = incident_counts(spark, data_dir).select(*person, "errors_per_100")
    done = employee_monthly_frame(ledger(spark, data_dir)).select(*person, "fetch_lines", "entry_lines")
    rows = _long(pay_measures(spark, data_dir).join(errors, person, "left"), [m for some in GROUPS.values() for m in some])
    group = F.create_map(*(F.lit(x) for g, some in GROUPS.items() for m in some for x in (m, g)))
    rows = rows.withColumn("group", F.element_at(group, F.col("measure"))).join(done, person)
    little = ((F.col("group") == "fetching") & (F.col("fetch_lines") < LEAST_LINES)) | (
        (F.col("group") == "entry") & (F.col("entry_lines") < LEAST_LINES))
    rows = rows.where(F.col("value").isNotNull() & ~F.coalesce(little, F.lit(False)) & (F.col("active_days") >= LEAST_DAYS))
    items = rows.select(*person, "group", F.col("measure").alias("item"), "value", F.col("measure").isin(LOWER_IS_BETTER).alias("lower_better"))
    return against_own_best(items).select(*person, "group", "item", "value", "best_so_far", "lower_better", "score")


def weigh_groups(scores: DataFrame, roles: DataFrame) -> DataFrame:
    """Group scores (employee, month, group, score) with the role's weights, shared out anew over the groups that a month has.

    Adds weight (of 1) and performance, the weighted score. Employees without a role in ``roles`` count as 'Both'.
    """
    weights = F.create_map(*(x for role, some in WEIGHTS.items() for x in (F.lit(role), F.create_map(*(F.lit(y) for p in some.items() for y in p)))))
    of_role = F.element_at(F.coalesce(F.element_at(weights, F.col("pay_role")), F.element_at(weights, F.lit("Both"))), F.col("group"))
    rows = scores.join(roles.select("employee", "pay_role"), "employee", "left").withColumn("points", of_role).where("points > 0 and score is not null")
    month = Window.partitionBy("employee", "month")
    return rows.select("employee", "month", "group", "score", (F.col("points") / F.sum("points").over(month)).alias("weight"),
                       (F.sum(F.col("points") * F.col("score")).over(month) / F.sum("points").over(month)).alias("performance"))


def group_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of each group of measures, and the performance score that the employee's role makes of them.

    customers: complaints cost marks and compliments bring some. team: sales a day of the employee's home branch against the
    branch's own best month so far.
    """
    person = ["employee", "month"]
    items = item_scores(spark, data_dir).groupBy(*person, "group").agg(F.avg("score").alias("score"))
    judged = pay_measures(spark, data_dir).where(F.col("active_days") >= LEAST_DAYS).select(*person)
    voiced = judged.join(incident_counts(spark, data_dir), person, "left").fillna(0, ["complaints", "compliments"])
    marks = 100 - PER_COMPLAINT * F.col("complaints") + PER_COMPLIMENT * F.col("compliments")
    customers = voiced.select(*person, F.lit("customers").alias("group"), F.greatest(F.least(marks, F.lit(CAP)), F.lit(0.0)).alias("score"))
    days = ledger(spark, data_dir).sales.groupBy("branch", "month").agg((F.sum("item_total") / F.countDistinct("day")).alias("value"))
    branches = against_own_best(days.select(F.col("branch").alias("employee"), "month", F.lit("sales").alias("item"), "value", F.lit(False).alias("lower_better")))
    homes = home_branch(spark, data_dir).select("employee", "home_branch")
    team = judged.join(homes, "employee").join(branches.select(F.col("employee").alias("home_branch"), "month", "score"), ["home_branch", "month"])
    scores = items.union(customers).union(team.select(*person, F.lit("team"), "score"))
    return weigh_groups(scores, current_terms(spark, data_dir))


RETURNED, SOLD = "sales-return", "sales"        # categories of the charts


def chart_scores_frame(charts: DataFrame) -> DataFrame:
    """Scores of performance charts with a row for each (employee, month, category), by quantity, which every category has."""
    items = charts.select("employee", "month", F.col("category").alias("item"), F.col("achieved_qty").alias("value"),
                          (F.col("category") == RETURNED).alias("lower_better"), F.col("target_qty").alias("target"), "achieved_amount")
    scored = against_own_best(items)
    one = F.struct(F.col("item").alias("category"), "target", F.col("value").alias("achieved"), "best_so_far", "score")
    amount = lambda category: F.sum(F.when(F.col("item") == category, F.col("achieved_amount")))
    return scored.groupBy("employee", "month").agg(
        F.array_sort(F.collect_list(one)).alias("categories"), F.count_if(~F.col("lower_better") & (F.col("value") >= F.col("target"))).alias("targets_met"),
        F.round(F.avg(F.when(~F.col("lower_better"), F.col("score"))), 1).alias("score"),
        _share(100 * amount(RETURNED), amount(SOLD)).alias("returns_pct"))


def chart_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the performance charts say of each employee's month: every category against its target and the employee's own
    best chart month so far, and whether returns are beyond the limit of their terms, which stops performance pay."""
    names = read_table(spark, data_dir, "staff").groupBy("emp_code").agg(F.min("name").alias("employee"))
    scored = chart_scores_frame(performance_charts(spark, data_dir).join(names, "emp_code"))
    limit = F.element_at(F.map_from_entries("rules"), "returns_limit_pct")
    limits = current_terms(spark, data_dir).select("employee", limit.alias("returns_limit_pct"))
    return scored.join(limits, "employee", "left").withColumn(
        "too_many_returns", F.coalesce(F.col("returns_pct") > F.col("returns_limit_pct"), F.lit(False)))


# DuckDB SQL of pay_measures, over the ledger view.
PAY_MEASURES_SQL = f"""
WITH credit AS (
  SELECT employee, month, sum(revenue * w) AS rev, sum(discount * w) AS disc, sum(gp * w) AS gp, sum(pretax_known * w) AS known, sum(bills * w) AS bills
  FROM (SELECT *, CASE side WHEN 'B' THEN 0.8 WHEN 'G' THEN 0.2 ELSE 1 END AS w FROM ({SALES_CREDIT_SQL})) GROUP BY ALL),
em AS (SELECT * EXCLUDE (bills) FROM ({EMPLOYEE_MONTHLY_SQL})),
lunch AS (SELECT employee, strftime(day, '%Y-%m') AS month, median(lunch_len) AS lunch FROM ({SHIFT_DAYS_SQL}) GROUP BY ALL),
served AS (SELECT employee, month, customers FROM ({CUSTOMERS_SERVED_SQL})),
rare AS (SELECT product, rare FROM ({RARE_PRODUCTS_SQL})),
fetching AS (
  SELECT fetcher AS employee, month, count(DISTINCT product) AS products_fetched,
         round(100.0 * count(*) FILTER (WHERE rare) / count(*), 1) AS rare_pct, round(count(*) / count(DISTINCT inv_no), 2) AS lines_per_bill
  FROM sales LEFT JOIN rare USING (product) WHERE fetcher IS NOT NULL GROUP BY ALL),
j AS (SELECT *, CASE WHEN active_days >= 10 THEN active_days END AS days,
             (median_exit - median_arrive - coalesce(lunch, 0)) / 60 AS hours
      FROM em LEFT JOIN credit USING (employee, month) LEFT JOIN lunch USING (employee, month)
      LEFT JOIN served USING (employee, month) LEFT JOIN fetching USING (employee, month))
SELECT employee, month, active_days, rev / days AS sales_per_day, bills / days AS bills_per_day, customers / days AS customers_per_day,
       CASE WHEN bills > 0 THEN rev / bills END AS bill_value, CASE WHEN known > 0 THEN 100 * gp / known END AS margin_pct,
       CASE WHEN rev + disc > 0 THEN 100 * disc / (rev + disc) END AS discount_pct, fetch_lines / days AS fetch_per_day,
       CASE WHEN hours >= 2 THEN fetch_lines / days / hours END AS fetch_per_hour, products_fetched, rare_pct, lines_per_bill,
       entry_lines / days AS entry_per_day
FROM j
"""
