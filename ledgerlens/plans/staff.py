"""Staff activity: billing and fetching statistics, hours and shift timing, monthly work per person.

Names are staff keys (typed names matched to the staff list, else title-cased); blank names are left
out. A stamp at exactly 00:00 carries no time. Timing plans work on activity stamps reduced to one row
per (employee, timestamp) and then to one row per (employee, day), partitioned by employee and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clock_text, is_timed, minute_of_day, month_index, pretax
from ledgerlens.plans.stock import profit_margin_frame
from ledgerlens.operators.running import running_sums
from ledgerlens.sources.ledger import Ledger, ledger, staff_lookup, with_staff_key
from ledgerlens.sources.tables import read_table

# Rare products lie beyond 80% of cumulative sale lines.
RARE_CUT = 0.80
SELF_SERVE_MIN_LINES = 30
MIN_HOURS_PER_DAY = 0.25

# Shift timing rules: a day needs 10 stamps; lunch = the largest gap of 30+ minutes starting 11:00-16:59 on
# days with 40+ stamps; a last day whose latest stamp is before 20:00 is incomplete. Targets are the 15th
# (arrival, lunch) and 85th (exit) percentiles over the month and the two before; 15 minutes are free and
# the grade reaches zero 45 minutes later.
SHIFT = {
    "min_stamps": 10, "lunch_min_stamps": 40, "lunch_gap": 30, "lunch_from_hour": 11, "lunch_to_hour": 16,
    "complete_after_hour": 20, "q_low": 0.15, "q_high": 0.85, "months_back": 2, "free_minutes": 15,
    "zero_after": 45,
}


def _sales(spark, data_dir) -> DataFrame:
    return ledger(spark, data_dir).sales


def biller_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing employee: bills, revenue, distinct patients and average bill over all history."""
    s = _sales(spark, data_dir).where(F.col("biller").isNotNull())
    g = s.groupBy(F.col("biller").alias("employee")).agg(
        F.countDistinct("inv_no").alias("bills"), F.sum("item_total").alias("revenue"),
        F.countDistinct("patient").alias("patients"))
    return g.withColumn("avg_bill", F.round(F.col("revenue") / F.col("bills"), 2))


def rare_products_frame(sales: DataFrame, cut: float = RARE_CUT) -> DataFrame:
    """Products ranked by sale lines; beyond ``cut`` of the cumulative share they are rare.

    Each task sums a range of the products, so none sees them all.
    """
    g = sales.groupBy("product").agg(F.count(F.lit(1)).alias("lines")).withColumn("_fewer", -F.col("lines"))
    summed = running_sums(g, [], ["_fewer", "product"], {"_upto": "lines"})
    total = summed.agg(F.sum("lines").alias("_t"))
    return (summed.crossJoin(total).withColumn("cum_share", F.col("_upto") / F.col("_t"))
            .select("product", "lines", "cum_share", (F.col("cum_share") > cut).alias("rare")))


def rare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products beyond the 80% cumulative share of sale lines are rare."""
    return rare_products_frame(_sales(spark, data_dir))


def fetcher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee who hands out items: lines, bills, days, hours, lines per hour, range, rare share,
    value and branches."""
    sales = _sales(spark, data_dir)
    rare = rare_products_frame(sales).select("product", "rare")
    s = (sales.where(F.col("fetcher").isNotNull()).join(rare, "product", "left")
         .withColumn("_timed", is_timed("bill_date")))
    g = s.groupBy(F.col("fetcher").alias("employee")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("inv_no").alias("bills"),
        F.countDistinct("day").alias("days"), F.countDistinct("product").alias("products"),
        F.round(F.avg(F.coalesce(F.col("rare"), F.lit(False)).cast("double")) * 100, 1).alias("rare_pct"),
        F.sum("units").alias("qty"), F.sum("item_total").alias("value"),
        F.array_join(F.sort_array(F.collect_set("branch")), ", ").alias("branches"),
        F.count_if("_timed").alias("_timed_lines"))
    daily = (s.where(F.col("_timed")).groupBy("fetcher", "day")
             .agg(((F.unix_micros(F.max("bill_date").cast("timestamp"))
                    - F.unix_micros(F.min("bill_date").cast("timestamp"))) / 3.6e9).alias("_span")))
    hours = (daily.groupBy(F.col("fetcher").alias("employee"))
             .agg(F.sum(F.greatest(F.col("_span"), F.lit(MIN_HOURS_PER_DAY))).alias("_h")))
    j = g.join(hours, "employee", "left")
    return j.select("employee", "lines", "bills", "days", F.round("_h", 1).alias("hours"),
                    F.when(F.col("_h") > 0, F.round(F.col("_timed_lines") / F.col("_h"), 1)).alias("lines_per_hour"),
                    "products", "rare_pct", F.round(F.col("lines") / F.col("bills"), 2).alias("lines_per_bill"),
                    "qty", "value", "branches")


def _self_flag():
    return F.col("biller").isNotNull() & (F.lower("biller") == F.lower("fetcher"))


def self_serve_hourly(spark: SparkSession, data_dir: str, min_lines: int = SELF_SERVE_MIN_LINES) -> DataFrame:
    """Per retail branch and hour: share of timed lines where the biller also fetched the item."""
    s = _sales(spark, data_dir).where(F.col("fetcher").isNotNull() & is_timed("bill_date")
                                      & (F.col("channel") != "B2B"))
    g = s.groupBy("branch", F.hour("bill_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.round(F.avg(_self_flag().cast("double")) * 100, 1).alias("self_pct"))
    return g.where(F.col("lines") >= min_lines)


def fetch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biller-fetcher pairs of different people with lines and share of the biller's lines."""
    s = _sales(spark, data_dir).where(F.col("biller").isNotNull() & F.col("fetcher").isNotNull())
    totals = s.groupBy("biller").agg(F.count(F.lit(1)).alias("_all"))
    pairs = s.where(~_self_flag()).groupBy("biller", "fetcher").agg(F.count(F.lit(1)).alias("lines"))
    return (pairs.join(totals, "biller")
            .select("biller", "fetcher", "lines", F.round(F.col("lines") / F.col("_all") * 100, 1).alias("share_pct")))


def timed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: whether any bill time was recorded and how many lines carry one."""
    s = _sales(spark, data_dir).withColumn("_t", is_timed("bill_date"))
    return s.groupBy("month").agg(F.count_if("_t").alias("timed_lines")).select(
        "month", (F.col("timed_lines") > 0).alias("timed"), "timed_lines")


def first_lines_of_bills(sales: DataFrame) -> DataFrame:
    """One row per bill (inv_no): the values of its first line in file order (smallest source_file, row_no)."""
    order = F.struct("source_file", "row_no")
    return sales.groupBy("inv_no").agg(F.min_by(F.struct("bill_date", "branch", "biller", "day"), order).alias("f")
                                       ).select("inv_no", "f.*")


def hourly_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and hour: average bills, billers and bills per biller over days with a bill that hour."""
    bills = first_lines_of_bills(_sales(spark, data_dir)).where(is_timed("bill_date"))
    per_day = bills.groupBy("branch", "day", F.hour("bill_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("bills"), F.countDistinct("biller").alias("billers"))
    per_day = per_day.withColumn("per_biller", F.round(F.col("bills") / F.greatest("billers", F.lit(1)), 2))
    return per_day.groupBy("branch", "hour").agg(
        F.round(F.avg("bills"), 1).alias("avg_bills"), F.round(F.avg("billers"), 1).alias("avg_billers"),
        F.round(F.avg("per_biller"), 1).alias("avg_per_biller"), F.count(F.lit(1)).alias("days"))


def employee_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per biller: usual daily start and end time, span and bills per day from timed bills."""
    bills = (first_lines_of_bills(_sales(spark, data_dir))
             .where(is_timed("bill_date") & F.col("biller").isNotNull())
             .withColumn("_h", F.hour("bill_date") + F.minute("bill_date") / 60.0))
    daily = bills.groupBy("biller", "day").agg(F.min("_h").alias("first"), F.max("_h").alias("last"),
                                               F.count(F.lit(1)).alias("bills"))
    g = daily.groupBy(F.col("biller").alias("employee")).agg(
        F.count(F.lit(1)).alias("days"), F.percentile("first", 0.5).alias("start_h"),
        F.percentile("last", 0.5).alias("end_h"),
        F.round(F.percentile(F.col("last") - F.col("first"), 0.5), 1).alias("span_h"),
        F.percentile("bills", 0.5).alias("bills_per_day"), F.sum("bills").alias("total_bills"))
    return g.withColumn("start_time", clock_text(F.col("start_h"))).withColumn("end_time", clock_text(F.col("end_h")))


def activity_stamps(sales: DataFrame) -> DataFrame:
    """One row per distinct (employee, timed bill_date) where the employee billed or fetched a line."""
    stamps = (sales.select(F.col("biller").alias("employee"), "bill_date")
              .unionByName(sales.select(F.col("fetcher").alias("employee"), "bill_date")))
    return stamps.where(F.col("employee").isNotNull() & is_timed("bill_date")).distinct()


def shift_day_rows(stamps: DataFrame, rules: dict = SHIFT) -> DataFrame:
    """Per (employee, day) with enough stamps: arrive, exit, stamps and the lunch break (before targets).

    A last stamped day whose latest stamp is before the completeness hour is dropped for everyone.
    """
    s = stamps.withColumn("day", F.to_date("bill_date")).withColumn("minute", minute_of_day("bill_date"))
    last = s.agg(F.max("bill_date").alias("_last"))
    complete = last.select(F.when(F.hour("_last") < rules["complete_after_hour"], F.to_date("_last")).alias("_drop"))
    s = s.crossJoin(complete).where(F.col("_drop").isNull() | (F.col("day") != F.col("_drop"))).drop("_drop")
    w = Window.partitionBy("employee", "day").orderBy("bill_date")
    s = (s.withColumn("_next", F.lead("minute").over(w))
         .withColumn("_gap", F.col("_next") - F.col("minute")))
    lunch_ok = ((F.col("_gap") >= rules["lunch_gap"]) & F.hour("bill_date").between(rules["lunch_from_hour"],
                                                                                    rules["lunch_to_hour"]))
    g = s.groupBy("employee", "day").agg(
        F.count(F.lit(1)).alias("stamps"), F.min("minute").alias("arrive"), F.max("minute").alias("exit"),
        F.max(F.when(lunch_ok, F.col("_gap"))).alias("_lunch"))
    return (g.where(F.col("stamps") >= rules["min_stamps"])
            .withColumn("lunch_len", F.when(F.col("stamps") >= rules["lunch_min_stamps"], F.col("_lunch"))
                        .cast("double"))
            .withColumn("month", F.date_format("day", "yyyy-MM"))
            .drop("_lunch"))


def shift_targets_frame(days: DataFrame, rules: dict = SHIFT) -> DataFrame:
    """Per (employee, month) with day rows: targets over that month and the ``months_back`` before."""
    d = days.withColumn("_mi", month_index("month"))
    w = Window.partitionBy("employee").orderBy("_mi").rangeBetween(-rules["months_back"], 0)
    t = d.select(
        "employee", "month",
        F.count(F.lit(1)).over(w).alias("days_used"),
        F.percentile("arrive", rules["q_low"]).over(w).alias("target_arrive"),
        F.percentile("exit", rules["q_high"]).over(w).alias("target_exit"),
        F.percentile("lunch_len", rules["q_low"]).over(w).alias("target_lunch"))
    return t.dropDuplicates(["employee", "month"])


def shift_day_rows_of(led: Ledger) -> DataFrame:
    """Shift day rows (before targets) of a ledger, written once and shared."""
    return led.derived("shift_day_rows", lambda: shift_day_rows(activity_stamps(led.sales)))


def shift_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month: arrival, exit and lunch targets from that month and the two before."""
    return shift_targets_frame(shift_day_rows_of(ledger(spark, data_dir)))


def grade(off, rules: dict = SHIFT):
    """0-100 punctuality grade of minutes off target: full within the free minutes, zero some minutes later."""
    over = F.greatest(off - rules["free_minutes"], F.lit(0.0))
    return F.greatest(F.lit(100.0) - over / rules["zero_after"] * 100, F.lit(0.0))


def shift_days_frame(sales: DataFrame, rules: dict = SHIFT) -> DataFrame:
    days = shift_day_rows(activity_stamps(sales), rules)
    return _shift_days_from(days, rules)


def _shift_days_from(days: DataFrame, rules: dict = SHIFT) -> DataFrame:
    t = shift_targets_frame(days, rules)
    j = days.join(t, ["employee", "month"], "left")
    late = F.greatest(F.col("arrive") - F.col("target_arrive"), F.lit(0.0))
    early = F.greatest(F.col("target_exit") - F.col("exit"), F.lit(0.0))
    long_ = F.greatest(F.col("lunch_len") - F.col("target_lunch"), F.lit(0.0))
    return (j.withColumn("late", late).withColumn("early", early).withColumn("long", long_)
            .withColumn("arrive_score", grade(F.col("late"), rules))
            .withColumn("exit_score", grade(F.col("early"), rules))
            .withColumn("lunch_score", grade(F.col("long"), rules))
            .select("employee", "day", "month", "stamps", F.col("arrive").cast("int").alias("arrive"),
                    F.col("exit").cast("int").alias("exit"), "lunch_len", "late", "early", "long",
                    "arrive_score", "exit_score", "lunch_score"))


def shift_days_of(led: Ledger) -> DataFrame:
    """Shift day rows with targets and grades of a ledger (written once and shared by the staff reports)."""
    return led.derived("shift_days", lambda: _shift_days_from(shift_day_rows_of(led)))


def shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and day from activity stamps: arrival, exit, lunch, minutes off target and grades."""
    return shift_days_of(ledger(spark, data_dir)).drop("month")


def employee_monthly_frame(led: Ledger) -> DataFrame:
    s, p = led.sales, led.purchases
    months = s.select("month").distinct()
    billing = s.where(F.col("biller").isNotNull()).groupBy(F.col("biller").alias("employee"), "month").agg(
        F.countDistinct("inv_no").alias("bills"), F.sum("item_total").alias("bill_revenue"))
    fetching = s.where(F.col("fetcher").isNotNull()).groupBy(F.col("fetcher").alias("employee"), "month").agg(
        F.count(F.lit(1)).alias("fetch_lines"))
    entry = p.where(F.col("entered_by").isNotNull()).groupBy(F.col("entered_by").alias("employee"), "month").agg(
        F.count(F.lit(1)).alias("entry_lines"), F.countDistinct("inv_no").alias("entries"))
    active = (s.select(F.col("biller").alias("employee"), "month", "day")
              .unionByName(s.select(F.col("fetcher").alias("employee"), "month", "day"))
              .unionByName(p.select(F.col("entered_by").alias("employee"), "month", "day"))
              .where(F.col("employee").isNotNull() & F.col("day").isNotNull())
              .groupBy("employee", "month").agg(F.countDistinct("day").alias("active_days")))
    timing = shift_days_of(led).groupBy("employee", "month").agg(
        F.count(F.lit(1)).alias("timed_days"), F.percentile("arrive", 0.5).alias("median_arrive"),
        F.percentile("exit", 0.5).alias("median_exit"), F.count_if(F.col("late") > 15).alias("late_days"),
        F.count_if(F.col("early") > 15).alias("early_days"), F.count_if(F.col("long") > 15).alias("long_lunch_days"))
    keys = ["employee", "month"]
    j = (billing.join(fetching, keys, "full").join(entry, keys, "full").join(active, keys, "full")
         .join(months, "month").join(timing, keys, "left"))
    return j.select("employee", "month", "bills", "bill_revenue", "fetch_lines", "entry_lines", "entries",
                    "active_days", "timed_days", "median_arrive", "median_exit", "late_days", "early_days",
                    "long_lunch_days").where(
        F.col("bills").isNotNull() | F.col("fetch_lines").isNotNull() | F.col("entry_lines").isNotNull())


def employee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and sale month: billing, fetching and entry work, active days and timing medians."""
    return employee_monthly_frame(ledger(spark, data_dir))


def _person_lines(sales: DataFrame) -> DataFrame:
    """A line once for each distinct employee who billed or fetched it."""
    # Filtering the array itself would run a lambda function for every line, outside the generated code.
    other = F.when(~F.col("fetcher").eqNullSafe(F.col("biller")), F.col("fetcher"))
    return (sales.select("source_file", "row_no", "branch", "month", "patient",
                         F.explode(F.array("biller", other)).alias("employee"))
            .where(F.col("employee").isNotNull()))


def home_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, the branch where they handled the most sale lines (ties to the first name)."""
    pl = _person_lines(_sales(spark, data_dir))
    per = pl.groupBy("employee", "branch").agg(F.count(F.lit(1)).alias("lines"))
    g = per.groupBy("employee").agg(
        F.min_by(F.struct("branch", "lines"), F.struct(-F.col("lines"), F.col("branch"))).alias("h"),
        F.sum("lines").alias("_all"))
    return g.select("employee", F.col("h.branch").alias("home_branch"), F.col("h.lines").alias("lines"),
                    (F.col("h.lines") / F.col("_all")).alias("share"))


def customers_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month: distinct patients on the lines they billed or handed out."""
    pl = _person_lines(_sales(spark, data_dir))
    return pl.groupBy("employee", "month").agg(F.countDistinct("patient").alias("customers"),
                                               F.count(F.lit(1)).alias("lines"))


INCIDENT_KINDS = ["mistake", "stock_error", "complaint", "compliment", "late_entry"]


def incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month: logged incidents by kind and errors per 100 bills."""
    inc = read_table(spark, data_dir, "incidents").dropDuplicates(["incident_id"])
    lookup = staff_lookup(read_table(spark, data_dir, "staff"))
    inc = with_staff_key(inc, lookup, "employee", "emp_key").where(F.col("emp_key").isNotNull())
    g = (inc.groupBy(F.col("emp_key").alias("employee"), F.date_format("inc_date", "yyyy-MM").alias("month"))
         .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in INCIDENT_KINDS]))
    bills = (_sales(spark, data_dir).where(F.col("biller").isNotNull())
             .groupBy(F.col("biller").alias("employee"), "month").agg(F.countDistinct("inv_no").alias("bills")))
    j = g.join(bills, ["employee", "month"], "left").withColumn("bills", F.coalesce("bills", F.lit(0)))
    return j.select("employee", "month", F.col("mistake").alias("mistakes"), F.col("stock_error").alias("stock_errors"),
                    F.col("complaint").alias("complaints"), F.col("compliment").alias("compliments"),
                    F.col("late_entry").alias("late_entries"), F.col("bills").cast("long").alias("bills"),
                    F.when(F.col("bills") > 0, (F.col("mistake") + F.col("stock_error")) / F.col("bills") * 100)
                    .alias("errors_per_100"))


def sales_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, month and role side (B billed only, G fetched only, BG both): revenue, discount, gross
    profit, known pre-tax revenue, bills and lines."""
    led = ledger(spark, data_dir)
    margin = profit_margin_frame(led).select("product", "margin_pct")
    s = led.sales.join(margin, "product", "left").withColumn("_pt", pretax("item_total", "tax_rate"))
    b, g = F.col("biller"), F.col("fetcher")
    sides = F.array(
        F.when(b.isNotNull() & (g.isNull() | (b != g)), F.struct(b.alias("employee"), F.lit("B").alias("side"))),
        F.when(g.isNotNull() & (b.isNull() | (b != g)), F.struct(g.alias("employee"), F.lit("G").alias("side"))),
        F.when(b.isNotNull() & (b == g), F.struct(b.alias("employee"), F.lit("BG").alias("side"))))
    x = (s.withColumn("_s", F.explode(F.filter(sides, lambda e: e.isNotNull())))
         .withColumn("_gp", F.col("_pt") * F.col("margin_pct") / 100))
    return x.groupBy(F.col("_s.employee").alias("employee"), "month", F.col("_s.side").alias("side")).agg(
        F.sum("item_total").alias("revenue"), F.sum(F.coalesce("disc_amt", F.lit(0.0))).alias("discount"),
        F.coalesce(F.sum("_gp"), F.lit(0.0)).alias("gp"),
        F.coalesce(F.sum(F.when(F.col("_gp").isNotNull(), F.col("_pt"))), F.lit(0.0)).alias("pretax_known"),
        F.countDistinct("inv_no").alias("bills"), F.count(F.lit(1)).alias("lines"))


PAYABLE_COVERAGE = 0.8


def payable_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale months in which pay can be computed: biller column filled on 80%+ of lines and someone active."""
    led = ledger(spark, data_dir)
    filled = F.coalesce(F.trim("billed_by") != "", F.lit(False))
    cov = led.sales.groupBy("month").agg(F.avg(filled.cast("double")).alias("coverage"))
    act = (employee_monthly_frame(led).where(F.col("active_days") > 0).groupBy("month")
           .agg(F.countDistinct("employee").alias("active_people")))
    j = cov.join(act, "month", "left").withColumn("active_people", F.coalesce("active_people", F.lit(0)).cast("long"))
    return j.withColumn("payable", (F.col("coverage") >= PAYABLE_COVERAGE) & (F.col("active_people") > 0))


# DuckDB SQL of biller_stats.
BILLER_STATS_SQL = """
SELECT biller AS employee, count(DISTINCT inv_no) AS bills, sum(item_total) AS revenue,
       count(DISTINCT patient) AS patients, round(sum(item_total) / count(DISTINCT inv_no), 2) AS avg_bill
FROM sales WHERE biller IS NOT NULL GROUP BY biller
"""

# DuckDB SQL of rare_products.
RARE_PRODUCTS_SQL = """
WITH g AS (SELECT product, count(*) AS lines FROM sales GROUP BY product)
SELECT product, lines, sum(lines) OVER (ORDER BY lines DESC, product ROWS UNBOUNDED PRECEDING)
         / (SELECT sum(lines) FROM g) AS cum_share,
       sum(lines) OVER (ORDER BY lines DESC, product ROWS UNBOUNDED PRECEDING) / (SELECT sum(lines) FROM g) > 0.8 AS rare
FROM g
"""

# DuckDB SQL of fetch_pairs.
FETCH_PAIRS_SQL = """
WITH s AS (SELECT * FROM sales WHERE biller IS NOT NULL AND fetcher IS NOT NULL),
t AS (SELECT biller, count(*) AS n FROM s GROUP BY biller)
SELECT biller, fetcher, count(*) AS lines, round(count(*) / any_value(t.n) * 100, 1) AS share_pct
FROM s JOIN t USING (biller) WHERE lower(biller) <> lower(fetcher) GROUP BY biller, fetcher
"""

# DuckDB SQL of timed_months.
TIMED_MONTHS_SQL = """
SELECT month, count(*) FILTER (WHERE hour(bill_date) <> 0 OR minute(bill_date) <> 0) > 0 AS timed,
       count(*) FILTER (WHERE hour(bill_date) <> 0 OR minute(bill_date) <> 0) AS timed_lines
FROM sales GROUP BY month
"""

# DuckDB SQL of self_serve_hourly.
SELF_SERVE_HOURLY_SQL = """
SELECT branch, hour(bill_date) AS hour, count(*) AS lines,
       round(avg(CASE WHEN biller IS NOT NULL AND lower(biller) = lower(fetcher) THEN 1.0 ELSE 0.0 END) * 100, 1)
         AS self_pct
FROM sales WHERE fetcher IS NOT NULL AND (hour(bill_date) <> 0 OR minute(bill_date) <> 0) AND channel <> 'B2B'
GROUP BY ALL HAVING count(*) >= 30
"""

# DuckDB SQL of hourly_branch.
HOURLY_BRANCH_SQL = """
WITH b AS (SELECT inv_no, arg_min({'d': bill_date, 'b': branch, 'e': biller}, (source_file, row_no)) AS f
           FROM sales GROUP BY inv_no),
t AS (SELECT f.d AS bill_date, f.b AS branch, f.e AS biller FROM b WHERE hour(f.d) <> 0 OR minute(f.d) <> 0),
d AS (SELECT branch, bill_date::DATE AS day, hour(bill_date) AS hour, count(*) AS bills,
             count(DISTINCT biller) AS billers FROM t GROUP BY ALL)
SELECT branch, hour, round(avg(bills), 1) AS avg_bills, round(avg(billers), 1) AS avg_billers,
       round(avg(round(bills / greatest(billers, 1), 2)), 1) AS avg_per_biller, count(*) AS days
FROM d GROUP BY branch, hour
"""

# DuckDB SQL of home_branch.
HOME_BRANCH_SQL = """
WITH pl AS (SELECT DISTINCT source_file, row_no, branch, e AS employee
            FROM (SELECT *, unnest([biller, fetcher]) AS e FROM sales) WHERE e IS NOT NULL),
per AS (SELECT employee, branch, count(*) AS lines FROM pl GROUP BY ALL)
SELECT employee, arg_min(branch, (-lines, branch)) AS home_branch, max(lines) AS lines,
       max(lines) / sum(lines) AS share
FROM per GROUP BY employee
"""

# DuckDB SQL of customers_served.
CUSTOMERS_SERVED_SQL = """
WITH pl AS (SELECT DISTINCT source_file, row_no, month, patient, e AS employee
            FROM (SELECT *, unnest([biller, fetcher]) AS e FROM sales) WHERE e IS NOT NULL)
SELECT employee, month, count(DISTINCT patient) AS customers, count(*) AS lines FROM pl GROUP BY ALL
"""

# DuckDB SQL of timing-free employee_monthly columns is not given; sales_credit:
SALES_CREDIT_SQL = """
WITH cost AS (
  SELECT product, round(sum(qty * sale_rate - coalesce(disc_amt, 0)) / sum(qty * f), 4) AS cost
  FROM purchases GROUP BY product HAVING sum(qty * f) > 0),
pm AS (
  SELECT product, CASE WHEN pr > 0 THEN round(round(pr - round(q * cost, 2), 2) / pr * 100, 1) ELSE 0 END AS margin_pct
  FROM (SELECT product, sum(units) AS q, sum(item_total / (1 + coalesce(tax_rate, 0) / 100)) AS pr FROM sales
        GROUP BY product) JOIN cost USING (product)),
s AS (SELECT sales.*, item_total / (1 + coalesce(tax_rate, 0) / 100) AS pt,
             item_total / (1 + coalesce(tax_rate, 0) / 100) * margin_pct / 100 AS gp
      FROM sales LEFT JOIN pm USING (product)),
x AS (
  SELECT biller AS employee, 'B' AS side, * FROM s WHERE biller IS NOT NULL AND (fetcher IS NULL OR biller <> fetcher)
  UNION ALL
  SELECT fetcher AS employee, 'G' AS side, * FROM s WHERE fetcher IS NOT NULL AND (biller IS NULL OR biller <> fetcher)
  UNION ALL
  SELECT biller AS employee, 'BG' AS side, * FROM s WHERE biller IS NOT NULL AND biller = fetcher)
SELECT employee, month, side, sum(item_total) AS revenue, sum(coalesce(disc_amt, 0)) AS discount,
       coalesce(sum(gp), 0) AS gp, coalesce(sum(pt) FILTER (WHERE gp IS NOT NULL), 0) AS pretax_known,
       count(DISTINCT inv_no) AS bills, count(*) AS lines
FROM x GROUP BY employee, month, side
"""

_MI = "(substr({m}, 1, 4)::INT * 12 + substr({m}, 6, 2)::INT)"

# DuckDB SQL of shift_days.
SHIFT_DAYS_SQL = f"""
WITH st AS (SELECT DISTINCT e AS employee, bill_date FROM (SELECT bill_date, unnest([biller, fetcher]) AS e FROM sales)
            WHERE e IS NOT NULL AND (hour(bill_date) <> 0 OR minute(bill_date) <> 0)),
lastd AS (SELECT CASE WHEN hour(max(bill_date)) < 20 THEN max(bill_date)::DATE END AS dd FROM st),
s AS (SELECT st.*, bill_date::DATE AS day, hour(bill_date) * 60 + minute(bill_date) AS minute FROM st
      WHERE bill_date::DATE IS DISTINCT FROM (SELECT dd FROM lastd)),
g AS (SELECT *, lead(minute) OVER (PARTITION BY employee, day ORDER BY bill_date) - minute AS gap FROM s),
d AS (SELECT employee, day, strftime(day, '%Y-%m') AS month, count(*) AS stamps, min(minute) AS arrive,
             max(minute) AS exit,
             CASE WHEN count(*) >= 40 THEN max(gap) FILTER (WHERE gap >= 30 AND hour(bill_date) BETWEEN 11 AND 16)
             END::DOUBLE AS lunch_len
      FROM g GROUP BY ALL HAVING count(*) >= 10),
t AS (SELECT a.employee, a.month, quantile_cont(b.arrive, 0.15) AS ta, quantile_cont(b.exit, 0.85) AS te,
             quantile_cont(b.lunch_len, 0.15) AS tl
      FROM (SELECT DISTINCT employee, month FROM d) a JOIN d b ON a.employee = b.employee
        AND {_MI.format(m='b.month')} BETWEEN {_MI.format(m='a.month')} - 2 AND {_MI.format(m='a.month')}
      GROUP BY ALL),
k AS (SELECT d.*, greatest(arrive - ta, 0) AS late, greatest(te - exit, 0) AS early,
             greatest(lunch_len - tl, 0) AS long FROM d JOIN t USING (employee, month))
SELECT employee, day, stamps, arrive::INT AS arrive, exit::INT AS exit, lunch_len, late, early, long,
       greatest(100 - greatest(late - 15, 0) / 45 * 100, 0) AS arrive_score,
       greatest(100 - greatest(early - 15, 0) / 45 * 100, 0) AS exit_score,
       greatest(100 - greatest(long - 15, 0) / 45 * 100, 0) AS lunch_score
FROM k
"""

# DuckDB SQL of employee_monthly (timing columns from the shift_days statement above).
EMPLOYEE_MONTHLY_SQL = SHIFT_DAYS_SQL.replace("""SELECT employee, day, stamps, arrive::INT""", """,
sd AS (SELECT employee, day, month, stamps, arrive::INT""", 1).rstrip() + """),
b AS (SELECT biller AS employee, month, count(DISTINCT inv_no) AS bills, sum(item_total) AS bill_revenue
      FROM sales WHERE biller IS NOT NULL GROUP BY ALL),
f AS (SELECT fetcher AS employee, month, count(*) AS fetch_lines FROM sales WHERE fetcher IS NOT NULL GROUP BY ALL),
e AS (SELECT entered_by AS employee, month, count(*) AS entry_lines, count(DISTINCT inv_no) AS entries
      FROM purchases WHERE entered_by IS NOT NULL GROUP BY ALL),
a AS (SELECT employee, month, count(DISTINCT day) AS active_days FROM (
        SELECT biller AS employee, month, day FROM sales UNION ALL SELECT fetcher, month, day FROM sales
        UNION ALL SELECT entered_by, month, day FROM purchases) WHERE employee IS NOT NULL AND day IS NOT NULL
      GROUP BY ALL),
tm AS (SELECT employee, month, count(*) AS timed_days, median(arrive) AS median_arrive, median(exit) AS median_exit,
              count(*) FILTER (WHERE late > 15) AS late_days, count(*) FILTER (WHERE early > 15) AS early_days,
              count(*) FILTER (WHERE long > 15) AS long_lunch_days FROM sd GROUP BY ALL),
keys AS (SELECT employee, month FROM b UNION SELECT employee, month FROM f UNION SELECT employee, month FROM e)
SELECT employee, month, bills, bill_revenue, fetch_lines, entry_lines, entries, active_days, timed_days,
       median_arrive, median_exit, late_days, early_days, long_lunch_days
FROM keys LEFT JOIN b USING (employee, month) LEFT JOIN f USING (employee, month)
LEFT JOIN e USING (employee, month) LEFT JOIN a USING (employee, month) LEFT JOIN tm USING (employee, month)
WHERE month IN (SELECT month FROM sales)
"""

# DuckDB SQL of incident_counts.
INCIDENT_COUNTS_SQL = """
WITH i AS (SELECT DISTINCT ON (incident_id) * FROM incidents ORDER BY incident_id),
n AS (SELECT i.*, nullif(trim(regexp_replace(employee, '\\s+', ' ', 'g')), '') AS e_norm FROM i),
k AS (SELECT n.*, CASE WHEN e_norm IS NULL THEN NULL ELSE coalesce(sk.emp, array_to_string(list_transform(
          range(1, length(e_norm) + 1), lambda j: CASE WHEN j = 1 OR NOT regexp_matches(e_norm[j - 1], '\\p{L}')
          THEN upper(e_norm[j]) ELSE lower(e_norm[j]) END), '')) END AS emp_key
      FROM n LEFT JOIN staff_keys sk ON sk.k = lower(e_norm)),
g AS (SELECT emp_key AS employee, strftime(inc_date, '%Y-%m') AS month,
             count(*) FILTER (WHERE kind = 'mistake') AS mistakes,
             count(*) FILTER (WHERE kind = 'stock_error') AS stock_errors,
             count(*) FILTER (WHERE kind = 'complaint') AS complaints,
             count(*) FILTER (WHERE kind = 'compliment') AS compliments,
             count(*) FILTER (WHERE kind = 'late_entry') AS late_entries
      FROM k WHERE emp_key IS NOT NULL GROUP BY ALL),
b AS (SELECT biller AS employee, month, count(DISTINCT inv_no) AS bills FROM sales WHERE biller IS NOT NULL GROUP BY ALL)
SELECT g.*, coalesce(b.bills, 0) AS bills,
       CASE WHEN coalesce(b.bills, 0) > 0 THEN (mistakes + stock_errors) / b.bills * 100 END AS errors_per_100
FROM g LEFT JOIN b USING (employee, month)
"""

# DuckDB SQL of employee_windows.
EMPLOYEE_WINDOWS_SQL = """
WITH b AS (SELECT inv_no, arg_min({'d': bill_date, 'e': biller}, (source_file, row_no)) AS f FROM sales GROUP BY inv_no),
t AS (SELECT f.e AS biller, f.d AS bill_date FROM b
      WHERE (hour(f.d) <> 0 OR minute(f.d) <> 0) AND f.e IS NOT NULL),
d AS (SELECT biller, bill_date::DATE AS day, min(hour(bill_date) + minute(bill_date) / 60.0) AS first,
             max(hour(bill_date) + minute(bill_date) / 60.0) AS last, count(*) AS bills FROM t GROUP BY ALL),
g AS (SELECT biller AS employee, count(*) AS days, median(first) AS start_h, median(last) AS end_h,
             round(median(last - first), 1) AS span_h, median(bills) AS bills_per_day, sum(bills) AS total_bills
      FROM d GROUP BY biller)
SELECT *, printf('%02d:%02d', (round(start_h * 60)::BIGINT // 60) % 24, round(start_h * 60)::BIGINT % 60) AS start_time,
       printf('%02d:%02d', (round(end_h * 60)::BIGINT // 60) % 24, round(end_h * 60)::BIGINT % 60) AS end_time
FROM g
"""

# DuckDB SQL of fetcher_stats.
FETCHER_STATS_SQL = """
WITH r AS (""" + RARE_PRODUCTS_SQL + """),
s AS (SELECT sales.*, coalesce(r.rare, false) AS rare, hour(bill_date) <> 0 OR minute(bill_date) <> 0 AS timed
      FROM sales LEFT JOIN r USING (product) WHERE fetcher IS NOT NULL),
h AS (SELECT fetcher, greatest((epoch(max(bill_date)) - epoch(min(bill_date))) / 3600.0, 0.25) AS hrs
      FROM s WHERE timed GROUP BY fetcher, day),
hh AS (SELECT fetcher, sum(hrs) AS hrs FROM h GROUP BY fetcher),
g AS (SELECT fetcher, count(*) AS lines, count(DISTINCT inv_no) AS bills, count(DISTINCT day) AS days,
             count(DISTINCT product) AS products, round(avg(rare::INT) * 100, 1) AS rare_pct,
             sum(units) AS qty, sum(item_total) AS value,
             array_to_string(list_sort(list_distinct(list(branch))), ', ') AS branches,
             count(*) FILTER (WHERE timed) AS timed_lines
      FROM s GROUP BY fetcher)
SELECT g.fetcher AS employee, lines, bills, days, round(hh.hrs, 1) AS hours,
       CASE WHEN hh.hrs > 0 THEN round(timed_lines / hh.hrs, 1) END AS lines_per_hour, products, rare_pct,
       round(lines / bills, 2) AS lines_per_bill, qty, value, branches
FROM g LEFT JOIN hh USING (fetcher)
"""

# DuckDB SQL of shift_targets.
SHIFT_TARGETS_SQL = SHIFT_DAYS_SQL.split("k AS (SELECT d.*")[0].replace(
    "quantile_cont(b.lunch_len, 0.15) AS tl",
    "quantile_cont(b.lunch_len, 0.15) AS tl, count(DISTINCT b.day) AS days_used").rstrip().rstrip(",") + """
SELECT employee, month, days_used, ta AS target_arrive, te AS target_exit, tl AS target_lunch FROM t
"""

# DuckDB SQL of payable_months.
PAYABLE_MONTHS_SQL = "WITH em AS (" + EMPLOYEE_MONTHLY_SQL + """),
c AS (SELECT month, avg(CASE WHEN coalesce(trim(billed_by) <> '', false) THEN 1.0 ELSE 0.0 END) AS coverage
      FROM sales GROUP BY month),
a AS (SELECT month, count(DISTINCT employee) AS active_people FROM em WHERE active_days > 0 GROUP BY month)
SELECT month, coverage, coalesce(active_people, 0) AS active_people,
       coverage >= 0.8 AND coalesce(active_people, 0) > 0 AS payable
FROM c LEFT JOIN a USING (month)
"""
