"""Totals of the monthly tax reports, read from the text of their pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import branch_code
from ledgerlens.operators.running import last_seen
from ledgerlens.sources.ledger import ledger
from ledgerlens.sources.tables import read_table

NET = "net gst payable"
# Amounts behind the rate of a line; lines of the net payable only have the last three.
AMOUNTS = ["trade_value", "discount", "taxable", "tax", "igst", "cgst", "sgst"]


def _number(text: Column) -> Column:
    return F.regexp_replace(F.trim(text), ",", "").try_cast("double")


def report_lines(pages: DataFrame) -> DataFrame:
    """(report_id, section, label, net_payable, amounts) for each line of the reports.

    A section goes on over the end of a page until the next header. Of several fetches of a report the latest that holds
    its last section counts; without it the page was still loading.
    """
    whole = pages.groupBy("report_id", "fetched_at").agg(F.bool_or(F.lower("page_text").contains(NET)).alias("whole")).where("whole")
    latest = whole.groupBy("report_id").agg(F.max("fetched_at").alias("fetched_at"))
    lines = pages.join(latest, ["report_id", "fetched_at"]).dropDuplicates(["report_id", "page_no"]).select(
        "report_id", "page_no", F.posexplode(F.split("page_text", r"\r?\n")).alias("line", "text"))
    header = F.lower(F.regexp_extract("text", r"(?i)^\s*([a-z][a-z ]*) details\b", 1))
    kind = F.lower(F.regexp_extract("text", r"\(([A-Za-z ]+)\)", 1))
    name = F.when(header != "", F.when(kind != "", F.concat(header, F.lit(" "), kind)).otherwise(header))
    order = Window.partitionBy("report_id").orderBy("page_no", "line")
    cells = F.split("text", "\t")
    found = lines.select("report_id", F.last(name, True).over(order).alias("section"), F.trim(F.get(cells, F.lit(1))).alias("label"),
                         _number(F.regexp_extract("text", r"(?i)details\s+rs:\s*(-?[\d,.]+)", 1)).alias("net_payable"),
                         F.transform(F.slice(cells, 3, len(AMOUNTS)), _number).alias("amounts"))
    return found.where("section is not null and (net_payable is not null or label is not null)")


def gst_totals_frame(pages: DataFrame) -> DataFrame:
    lines = report_lines(pages)
    net = F.col("section") == NET
    names = [F.when(net, F.get("amounts", F.lit(i - 4)) if i >= 4 else F.lit(None)).otherwise(F.get("amounts", F.lit(i))).alias(a)
             for i, a in enumerate(AMOUNTS)]
    rows = lines.select("report_id", "section", "label", "net_payable", *names)
    is_rate, is_total = F.upper("label").startswith("GST@"), F.lower("label") == "total"
    rate = _number(F.regexp_extract("label", r"(?i)gst@\s*([\d.]+)", 1))
    one = F.when(is_rate, F.struct(rate.alias("rate"), *AMOUNTS))
    summed = lambda a: F.round(F.sum(F.when(is_rate, F.col(a))), 2)
    printed = lambda a: F.max(F.when(is_total, F.col(a)))
    sections = rows.groupBy("report_id", "section").agg(
        *(F.coalesce(printed(a), F.when(F.first("section") == NET, summed(a))).alias(a) for a in AMOUNTS), F.max("net_payable").alias("net_payable"),
        F.array_sort(F.collect_list(one)).alias("by_rate"), (F.abs(printed("tax") - summed("tax")) < 0.05).alias("adds_up"))
    return sections.where(F.coalesce(*AMOUNTS, "net_payable").isNotNull())


def gst_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals that each tax report prints for its sections, with the lines by rate, and the net amount payable.

    adds_up: whether the lines of a section give its total. The net section prints no total; its amounts are summed.
    """
    return gst_totals_frame(read_table(spark, data_dir, "tax_reports"))


def _numbered(bills: DataFrame) -> DataFrame:
    """Bills with their series (the branch code) and number; the number is null unless it is all that follows the code."""
    series = branch_code("inv_no")
    rest = F.col("inv_no").substr(F.length(series) + 1, F.length("inv_no"))
    return bills.withColumn("series", series).withColumn("no", F.when(rest.rlike(r"^[0-9]{1,18}\z"), rest.cast("long")))


def bill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill numbers issued per series and month for the tax return, with how many are missing from the books.

    A missing number belongs to the month of the next bill. dropped: the missing numbers that an upload had which no longer
    counts, so the bill was taken out and not skipped.
    """
    booked = _numbered(ledger(spark, data_dir).sales).select("series", "no", "branch", "month", F.lit(True).alias("booked"))
    landed = _numbered(read_table(spark, data_dir, "bill_lines").select("inv_no")).select("series", "no")
    numbers = booked.unionByName(landed, allowMissingColumns=True).where("no is not null").groupBy("series", "no").agg(
        F.max("branch").alias("branch"), F.min("month").alias("month"), F.coalesce(F.max("booked"), F.lit(False)).alias("booked"))
    numbers = numbers.withColumn("_booked_no", F.when(F.col("booked"), F.col("no")))
    gaps = last_seen(numbers, ["series"], ["no"], "_booked_no", "previous", own_row=False)
    # Each gap ends at one booked number; numbers behind the last one have none.
    bills = gaps.groupBy("series", "previous").agg(
        F.max("_booked_no").alias("no"), F.max(F.when(F.col("booked"), F.col("month"))).alias("month"),
        F.max(F.when(F.col("booked"), F.col("branch"))).alias("branch"), F.count_if(~F.col("booked")).alias("dropped")).where("no is not null")
    inner = F.col("previous").isNotNull()
    return bills.groupBy("series", "month").agg(
        F.max("branch").alias("branch"), F.min("no").alias("first_no"), F.max("no").alias("last_no"), F.count(F.lit(1)).alias("bills"),
        F.coalesce(F.sum(F.when(inner, F.col("no") - F.col("previous") - 1)), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(inner, F.col("dropped"))), F.lit(0)).alias("dropped"))


def unnumbered_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bills that bill_series can't place, as they have no series or no plain number behind it: branch, month, lines, value."""
    return _numbered(ledger(spark, data_dir).sales).where("no is null").groupBy("inv_no", "branch", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("item_total").alias("value"))


# DuckDB SQL of bill_series, over the ledger view.
BILL_SERIES_SQL = r"""
WITH v AS (SELECT branch_code AS series, regexp_extract(inv_no, '^\d+[A-Za-z]+([0-9]{1,18})$', 1) AS n, branch, month FROM sales),
k AS (SELECT series, n::BIGINT AS no, max(branch) AS branch, min(month) AS month FROM v WHERE n <> '' GROUP BY ALL),
g AS (SELECT *, lag(no) OVER (PARTITION BY series ORDER BY no) AS previous FROM k),
l AS (SELECT DISTINCT upper(regexp_extract(inv_no, '^(\d+[A-Za-z]+)', 1)) AS series,
             TRY_CAST(nullif(regexp_extract(inv_no, '^\d+[A-Za-z]+([0-9]{1,18})$', 1), '') AS BIGINT) AS no FROM bill_lines),
d AS (SELECT g.series, g.no, count(*) AS dropped FROM g JOIN l ON l.series = g.series AND l.no > g.previous AND l.no < g.no GROUP BY ALL)
SELECT g.series, month, max(branch) AS branch, min(g.no) AS first_no, max(g.no) AS last_no, count(*) AS bills,
       coalesce(sum(g.no - previous - 1), 0) AS missing, coalesce(sum(dropped), 0) AS dropped
FROM g LEFT JOIN d ON d.series = g.series AND d.no = g.no GROUP BY g.series, month
"""
