"""Supplier accounts as read from the accounts site: closing balances, payments made, what is owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.running import last_seen, running_sums
from ledgerlens.sources.ledger import ledger
from ledgerlens.sources.tables import read_table

TOP_PAYABLES = 10
SETTLED_WITHIN = 0.005      # an invoice counts as settled when less than this is missing


def _dated(lines: DataFrame) -> DataFrame:
    d = F.to_date(F.try_to_timestamp(F.col("line_date"), F.lit("dd/MM/yyyy")))
    return lines.withColumn("d", d).where(F.col("d").isNotNull())


def party_summary_frame(lines: DataFrame, today: str) -> DataFrame:
    k = _dated(lines)
    vt = F.lower(F.trim("vtype"))
    k = k.withColumn("_pay", vt.startswith("payment")).withColumn("_buy", vt == "purchase")
    g = k.groupBy("party").agg(
        F.count(F.lit(1)).alias("lines"), F.max_by("balance_text", "line_no").alias("closing_text"),
        F.count_if("_pay").alias("payments"),
        F.round(F.coalesce(F.sum(F.when(F.col("_pay"), F.col("debit"))), F.lit(0.0)), 2).alias("paid"),
        F.max_by(F.when(F.col("_pay"), F.col("d")), F.when(F.col("_pay"), F.col("line_no"))).alias("last_payment"))
    after = (k.join(g.select("party", "last_payment"), "party")
             .where(F.col("_buy") & F.col("last_payment").isNotNull())
             .groupBy("party").agg(
                 F.count_if(F.col("d") > F.col("last_payment")).alias("bills_after"),
                 F.round(F.coalesce(F.sum(F.when(F.col("d") > F.col("last_payment"), F.col("credit"))), F.lit(0.0)), 2)
                 .alias("bought_after"),
                 F.sum(F.when(F.col("d") == F.col("last_payment"), F.col("credit"))).alias("same_day_bought")))
    j = g.join(after, "party", "left")
    has = F.col("last_payment").isNotNull()
    return j.select(
        "party", "lines", "closing_text", "payments", "paid", "last_payment",
        F.when(has, F.datediff(F.to_date(F.lit(today)), F.col("last_payment"))).cast("int").alias("days_since"),
        F.when(has, F.coalesce("bills_after", F.lit(0))).cast("long").alias("bills_after"),
        F.when(has, F.coalesce("bought_after", F.lit(0.0))).alias("bought_after"),
        F.when(has, F.col("same_day_bought")).alias("same_day_bought"))


def party_ledger_summary(spark: SparkSession, data_dir: str, today: str = "2026-03-31") -> DataFrame:
    """Per supplier account: closing balance text, payments made, days since the last payment and the
    purchases booked after it. Lines with a date that does not parse are left out."""
    return party_summary_frame(read_table(spark, data_dir, "party_ledger"), today)


def owed_amount(text):
    """'12,345.00 Cr' -> 12345.0 (owed to the party); 'Dr' -> negative (advance)."""
    t = F.trim(text)
    num = F.regexp_replace(F.regexp_extract(t, r"^([-\d,\.]+)", 1), ",", "").try_cast("double")
    return F.when(F.upper(t).endswith("CR"), num).when(F.upper(t).endswith("DR"), -num)


def top_payables(spark: SparkSession, data_dir: str, top: int = TOP_PAYABLES, today: str = "2026-03-31") -> DataFrame:
    """Suppliers the chain owes most by closing balance, with a check that the account lines add up."""
    lines = read_table(spark, data_dir, "party_ledger")
    s = party_summary_frame(lines, today).withColumn("owed", owed_amount(F.col("closing_text")))
    net = lines.groupBy("party").agg((F.sum("credit") - F.sum("debit")).alias("_net"))
    pos = s.where(F.col("owed") > 0).join(net, "party", "left")
    stats = pos.agg(F.count(F.lit(1)).alias("count"), F.round(F.sum("owed"), 2).alias("total"))
    ranked = pos.orderBy(F.desc("owed"), F.asc("party")).limit(int(top))
    return ranked.crossJoin(stats).select("party", "owed", "count", "total",
                                          (F.abs(F.col("owed") - F.col("_net")) < 1).alias("adds_up"))


def account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's account against the purchase register, invoice by invoice, before it is paid.

    booked: what the account charges; received: what the register has under that invoice number. Lines that the account lists
    twice, equal in every column, count once. Suppliers without an account are left out.
    """
    account = read_table(spark, data_dir, "party_ledger").distinct()
    name = lambda c: F.upper(F.trim(F.col(c)))
    booked = account.where(F.lower(F.trim("vtype")) == "purchase").select(
        name("party").alias("supplier"), name("voucher_no").alias("invoice"), F.col("credit").alias("booked"),
        F.lit(None).cast("double").alias("received"), F.lit(1).alias("in_account"), F.lit(0).alias("in_register"))
    received = ledger(spark, data_dir).purchases.select(
        name("supplier").alias("supplier"), name("inv_no").alias("invoice"), F.lit(None).cast("double").alias("booked"),
        F.col("item_total").alias("received"), F.lit(0).alias("in_account"), F.lit(1).alias("in_register"))
    received = received.join(account.select(name("party").alias("supplier")).distinct(), "supplier", "left_semi")
    sides = booked.union(received).groupBy("supplier", "invoice").agg(
        F.when(F.max("in_account") == 1, F.coalesce(F.sum("booked"), F.lit(0.0))).alias("booked"),
        F.when(F.max("in_register") == 1, F.coalesce(F.sum("received"), F.lit(0.0))).alias("received"))
    difference = F.coalesce("booked", F.lit(0.0)) - F.coalesce("received", F.lit(0.0))
    status = (F.when(F.col("booked").isNull(), "not in account").when(F.col("received").isNull(), "not in register")
              .when(F.abs("difference") >= 1, "differs").otherwise("agrees"))
    return sides.withColumn("difference", difference).withColumn("status", status)


def settlement_frame(lines: DataFrame) -> DataFrame:
    """Invoices of an account with the part that is paid and the day on which they were settled.

    Payments settle the oldest invoices first, whatever they were meant for, and an advance pays later invoices. So an invoice is
    settled by the first payment at which the sum of payments reaches the sum of invoices up to it.
    """
    day = F.to_date(F.try_to_timestamp("line_date", F.lit("dd/MM/yyyy")))
    change = F.coalesce("credit", F.lit(0.0)) - F.coalesce("debit", F.lit(0.0))
    entries = lines.distinct().groupBy("party", "line_no", "voucher_no").agg(
        F.round(F.sum(change), 6).alias("amount"), F.min(day).alias("day")).where(F.col("amount") != 0)
    is_invoice = F.col("amount") > 0
    sides = entries.withColumn("_invoice", F.when(is_invoice, F.col("amount"))).withColumn("_payment", F.when(~is_invoice, -F.col("amount")))
    summed = running_sums(sides, ["party"], ["line_no", "voucher_no"], {"_billed": "_invoice", "_settled": "_payment"})
    # Read from the largest sum down, the last payment seen before an invoice is the first that covers it.
    reached = F.when(is_invoice, F.col("_billed") - SETTLED_WITHIN).otherwise(F.col("_settled"))
    events = summed.withColumn("_down", -reached).withColumn("_after", is_invoice).withColumn(
        "_paid_on", F.when(~is_invoice, F.struct("day")))
    matched = last_seen(events, ["party"], ["_down", "_after", "line_no", "voucher_no"], "_paid_on", "_settling").where(is_invoice)
    payments = sides.groupBy(F.col("party").alias("_party")).agg(F.coalesce(F.sum("_payment"), F.lit(0.0)).alias("_all_paid"))
    left_over = F.col("_all_paid") - (F.col("_billed") - F.col("amount"))
    paid = F.least(F.greatest(left_over, F.lit(0.0)), F.col("amount"))
    found = matched.join(payments, F.col("party").eqNullSafe(F.col("_party"))).withColumn("open", F.round(F.col("amount") - paid, 2))
    settled_on = F.when(F.col("open") <= 0, F.col("_settling.day"))
    return found.select("party", "line_no", "voucher_no", "day", F.round("amount", 2).alias("amount"), F.round(paid, 2).alias("paid"),
                        "open", settled_on.alias("settled_on"), F.datediff(settled_on, "day").alias("days_taken"))


def invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payment settled each supplier invoice, how many days that took, and what is still open."""
    return settlement_frame(read_table(spark, data_dir, "party_ledger"))


# DuckDB SQL of invoice_settlement: every invoice looks through all payments of its party.
INVOICE_SETTLEMENT_SQL = """
WITH e AS (SELECT party, line_no, voucher_no, round(sum(coalesce(credit, 0) - coalesce(debit, 0)), 6) AS amount,
                  min(try_strptime(line_date, '%d/%m/%Y')::DATE) AS day
           FROM (SELECT DISTINCT * FROM party_ledger) GROUP BY ALL),
i AS (SELECT *, sum(amount) OVER (PARTITION BY party ORDER BY line_no NULLS FIRST, voucher_no NULLS FIRST ROWS UNBOUNDED PRECEDING) AS upto
      FROM e WHERE amount > 0),
s AS (SELECT *, sum(-amount) OVER (PARTITION BY party ORDER BY line_no NULLS FIRST, voucher_no NULLS FIRST ROWS UNBOUNDED PRECEDING) AS upto
      FROM e WHERE amount < 0),
t AS (SELECT party, sum(-amount) AS total FROM e WHERE amount < 0 GROUP BY party),
f AS (SELECT i.party, i.line_no, i.voucher_no, first(s.day ORDER BY s.upto) AS paid_on
      FROM i JOIN s ON s.party IS NOT DISTINCT FROM i.party AND s.upto >= i.upto - 0.005 GROUP BY ALL),
p AS (SELECT i.*, least(greatest(coalesce(total, 0) - (upto - amount), 0), amount) AS paid, f.paid_on
      FROM i LEFT JOIN t ON t.party IS NOT DISTINCT FROM i.party
      LEFT JOIN f ON f.party IS NOT DISTINCT FROM i.party AND f.line_no IS NOT DISTINCT FROM i.line_no
                 AND f.voucher_no IS NOT DISTINCT FROM i.voucher_no),
o AS (SELECT *, CASE WHEN round(amount - paid, 2) <= 0 THEN paid_on END AS settled_on FROM p)
SELECT party, line_no, voucher_no, day, round(amount, 2) AS amount, round(paid, 2) AS paid, round(amount - paid, 2) AS open, settled_on,
       (settled_on - day)::INT AS days_taken FROM o
"""

# DuckDB SQL of account_check, over the ledger view.
ACCOUNT_CHECK_SQL = """
WITH account AS (SELECT DISTINCT * FROM party_ledger),
b AS (SELECT upper(trim(party)) AS supplier, upper(trim(voucher_no)) AS invoice, sum(coalesce(credit, 0)) AS booked
      FROM account WHERE lower(trim(vtype)) = 'purchase' GROUP BY ALL),
r AS (SELECT upper(trim(supplier)) AS supplier, upper(trim(inv_no)) AS invoice, sum(coalesce(item_total, 0)) AS received
      FROM purchases WHERE upper(trim(supplier)) IN (SELECT upper(trim(party)) FROM account WHERE party IS NOT NULL) GROUP BY ALL),
j AS (SELECT coalesce(b.supplier, r.supplier) AS supplier, coalesce(b.invoice, r.invoice) AS invoice, booked, received,
             coalesce(booked, 0) - coalesce(received, 0) AS difference
      FROM b FULL JOIN r ON b.supplier IS NOT DISTINCT FROM r.supplier AND b.invoice IS NOT DISTINCT FROM r.invoice)
SELECT *, CASE WHEN booked IS NULL THEN 'not in account' WHEN received IS NULL THEN 'not in register'
               WHEN abs(difference) >= 1 THEN 'differs' ELSE 'agrees' END AS status FROM j
"""


# DuckDB SQL of party_ledger_summary (today = 2026-03-31).
PARTY_LEDGER_SUMMARY_SQL = """
WITH k AS (SELECT *, try_strptime(line_date, '%d/%m/%Y')::DATE AS d, lower(trim(vtype)) AS vt FROM party_ledger
           WHERE try_strptime(line_date, '%d/%m/%Y') IS NOT NULL),
g AS (SELECT party, count(*) AS lines, arg_max(balance_text, line_no) AS closing_text,
             count(*) FILTER (WHERE starts_with(vt, 'payment')) AS payments,
             round(coalesce(sum(debit) FILTER (WHERE starts_with(vt, 'payment')), 0), 2) AS paid,
             arg_max(d, line_no) FILTER (WHERE starts_with(vt, 'payment')) AS last_payment
      FROM k GROUP BY party),
a AS (SELECT k.party, count(*) FILTER (WHERE d > g.last_payment) AS bills_after,
             round(coalesce(sum(credit) FILTER (WHERE d > g.last_payment), 0), 2) AS bought_after,
             sum(credit) FILTER (WHERE d = g.last_payment) AS same_day_bought
      FROM k JOIN g USING (party) WHERE vt = 'purchase' AND g.last_payment IS NOT NULL GROUP BY k.party)
SELECT party, lines, closing_text, payments, paid, last_payment,
       CASE WHEN last_payment IS NOT NULL THEN (DATE '2026-03-31' - last_payment)::INT END AS days_since,
       CASE WHEN last_payment IS NOT NULL THEN coalesce(bills_after, 0) END AS bills_after,
       CASE WHEN last_payment IS NOT NULL THEN coalesce(bought_after, 0) END AS bought_after,
       CASE WHEN last_payment IS NOT NULL THEN same_day_bought END AS same_day_bought
FROM g LEFT JOIN a USING (party)
"""

# DuckDB SQL of top_payables (top 10).
TOP_PAYABLES_SQL = "WITH s AS (" + PARTY_LEDGER_SUMMARY_SQL + """),
o AS (SELECT party, CASE WHEN upper(trim(closing_text)) LIKE '%CR'
                         THEN TRY_CAST(replace(regexp_extract(trim(closing_text), '^([-\\d,\\.]+)', 1), ',', '') AS DOUBLE)
                         WHEN upper(trim(closing_text)) LIKE '%DR'
                         THEN -TRY_CAST(replace(regexp_extract(trim(closing_text), '^([-\\d,\\.]+)', 1), ',', '') AS DOUBLE)
                         END AS owed FROM s),
n AS (SELECT party, sum(credit) - sum(debit) AS net FROM party_ledger GROUP BY party),
pos AS (SELECT o.*, n.net FROM o LEFT JOIN n USING (party) WHERE owed > 0)
SELECT party, owed, (SELECT count(*) FROM pos) AS count, (SELECT round(sum(owed), 2) FROM pos) AS total,
       abs(owed - net) < 1 AS adds_up
FROM pos ORDER BY owed DESC, party LIMIT 10
"""
