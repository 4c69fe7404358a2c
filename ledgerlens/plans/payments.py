"""Payments received: bank alert mails -> payments and unread alerts, summaries, largest, payer search,
per-account ledger facts.

Transaction times are India local time: the bank's own date ('d-M-yy') and clock when they parse, else
the mail header time converted from UTC (+05:30). Resent mails stay separate rows, as in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_dir
from ledgerlens.sources.tables import read_table

IST_OFFSET = "INTERVAL '05:30' HOUR TO MINUTE"
KEEP_GROUPS = 100
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
PAYMENT, UNREAD = "payment", "unread"


def _mail_local():
    return F.col("mail_at") + F.expr(IST_OFFSET)


def payments_frame(alerts: DataFrame) -> DataFrame:
    """One row per processed alert with an amount (kind payment) and per unread alert (kind unread)."""
    d = F.to_date(F.try_to_timestamp(F.col("txn_date"), F.lit("d-M-yy")))
    t = F.coalesce(F.try_to_timestamp(F.col("txn_time"), F.lit("H:mm:ss")),
                   F.try_to_timestamp(F.col("txn_time"), F.lit("H:mm")))
    bank_time = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                     F.coalesce(F.hour(t), F.lit(0)), F.coalesce(F.minute(t), F.lit(0)),
                                     F.coalesce(F.second(t), F.lit(0)).cast("decimal(8,6)"))
    kind = (F.when((F.col("status") == "trashed") & F.col("amount").isNotNull(), PAYMENT)
            .when(F.col("status") == "flagged", UNREAD))
    paid_at = F.when((F.col("kind") == PAYMENT) & d.isNotNull(), bank_time).otherwise(_mail_local())
    return (alerts.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .withColumn("paid_at", paid_at)
            .select("message_id", "kind", "paid_at", "account", "bank_name", "amount",
                    F.col("counterparty_name").alias("payer"), "direction", "upi_ref",
                    "balance_after", "counterparty_vpa"))


def payments_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the bank alert mails: write the payments and the alerts nobody has dealt with as two tables under ``out_dir`` (by
    default a new folder under the checkpoint folder), and return the rows of both."""
    out_dir = (out_dir or scratch_dir(spark, "payments")).rstrip("/")
    paths = write_payments(payments_frame(read_table(spark, data_dir, "pay_alerts")), out_dir)
    return spark.read.parquet(*paths).drop("balance_after", "counterparty_vpa")


def write_payments(loaded: DataFrame, out_dir: str) -> list[str]:
    """Write the tables `payments` and `unread_alerts` (Parquet) and return their paths."""
    paths = [f"{out_dir}/payments", f"{out_dir}/unread_alerts"]
    for path, kind in zip(paths, (PAYMENT, UNREAD)):
        loaded.where(F.col("kind") == kind).write.mode("overwrite").parquet(path)
    return paths


def _window(df: DataFrame, date_from, date_to, account, bank) -> DataFrame:
    if date_from and date_to and date_from > date_to:
        date_from, date_to = date_to, date_from
    day = F.to_date("paid_at")
    if date_from:
        df = df.where(day >= F.to_date(F.lit(date_from)))
    if date_to:
        df = df.where(day <= F.to_date(F.lit(date_to)))
    if account:
        df = df.where(F.lower(F.trim("account")).contains(account.strip().lower()))
    if bank:
        df = df.where(F.lower(F.trim("bank_name")).contains(bank.strip().lower()))
    return df


def _group_key(group_by: str):
    ts = F.col("paid_at")
    keys = {
        "day": (F.date_format(ts, "yyyy-MM-dd"), F.date_format(ts, "yyyy-MM-dd")),
        "week": (F.date_format(F.date_trunc("week", ts), "yyyy-MM-dd"),
                 F.date_format(F.date_trunc("week", ts), "yyyy-MM-dd")),
        "month": (F.date_format(ts, "yyyy-MM"), F.date_format(ts, "yyyy-MM")),
        "hour": (F.format_string("%02d:00", F.hour(ts)), F.format_string("%02d:00", F.hour(ts))),
        "weekday": (F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday(ts) + 1),
                    F.weekday(ts).cast("string")),
        "account": (F.concat(F.col("account"), F.lit(" ("), F.col("bank_name"), F.lit(")")),
                    F.concat(F.col("account"), F.lit(" ("), F.col("bank_name"), F.lit(")"))),
    }
    if group_by not in keys:
        raise ValueError(f"group_by must be one of {sorted(keys)}")
    return keys[group_by]


def payments_summary(spark: SparkSession, data_dir: str, group_by: str = "day", date_from: str | None = None,
                     date_to: str | None = None, account: str | None = None, bank: str | None = None,
                     keep: int | None = KEEP_GROUPS) -> DataFrame:
    """Money received per day, ISO week, month, hour, weekday or account, with period totals.

    keep: how many of the latest groups are listed; None lists all."""
    loaded = payments_frame(read_table(spark, data_dir, "pay_alerts"))
    pays = _window(loaded.where(F.col("kind") == PAYMENT), date_from, date_to, account, bank)
    unread = _window(loaded.where(F.col("kind") == UNREAD), date_from, date_to, None, None)
    key, order = _group_key(group_by)
    g = pays.groupBy(key.alias("group_key"), order.alias("_o")).agg(
        F.count(F.lit(1)).alias("payments"), F.round(F.sum("amount"), 2).alias("total"))
    latest = g if keep is None else g.orderBy(F.desc("_o")).limit(keep)
    totals = pays.agg(F.count(F.lit(1)).alias("all_payments"), F.round(F.sum("amount"), 2).alias("all_total"),
                      F.max("amount").alias("largest"))
    totals = totals.withColumn("average", F.try_divide(F.col("all_total"), F.col("all_payments")))
    u = unread.agg(F.count(F.lit(1)).alias("unread_in_period"))
    return (latest.crossJoin(totals).crossJoin(u)
            .select("group_key", "payments", "total", "all_payments", "all_total", "average", "largest",
                    "unread_in_period"))


def payments_largest(spark: SparkSession, data_dir: str, n: int = 10, min_amount: float | None = None,
                     date_from: str | None = None, date_to: str | None = None, account: str | None = None,
                     bank: str | None = None, most: int | None = 50) -> DataFrame:
    """The ``n`` largest single payments in a period (no payer names), but no more than ``most``; None lifts that limit."""
    n = max(1, int(n) if most is None else min(most, int(n)))
    pays = _window(payments_frame(read_table(spark, data_dir, "pay_alerts")).where(F.col("kind") == PAYMENT),
                   date_from, date_to, account, bank)
    if min_amount is not None:
        pays = pays.where(F.col("amount") >= float(min_amount))
    count = pays.agg(F.count(F.lit(1)).alias("count_matching"))
    top = pays.orderBy(F.desc("amount"), F.asc("paid_at"), F.asc("message_id")).limit(n)
    return top.crossJoin(count).select("message_id", "paid_at", F.round("amount", 2).alias("amount"), "account",
                                       "bank_name", "count_matching")


def _tokens(col):
    """Words with their case folded: upper and then lower case makes 'ß' and 'SS' alike."""
    return F.transform(F.filter(F.split(F.upper(col), r"[^\p{L}\p{M}\p{N}_]+"), lambda t: t != ""), F.lower)


def find_payer(spark: SparkSession, data_dir: str, name: str = "sudha", date_from: str | None = None,
               date_to: str | None = None) -> DataFrame:
    """Payers whose UPI name has a word starting with each query word; totals, first and last day."""
    pays = _window(payments_frame(read_table(spark, data_dir, "pay_alerts")).where(F.col("kind") == PAYMENT),
                   date_from, date_to, None, None)
    p = pays.withColumn("_payer", F.trim("payer")).where(F.col("_payer").isNotNull() & (F.col("_payer") != ""))
    toks = _tokens(F.col("_payer"))
    match = F.forall(_tokens(F.lit(name)), lambda w: F.exists(toks, lambda t: t.startswith(w)))
    g = p.where(match).groupBy(F.col("_payer").alias("payer")).agg(
        F.count(F.lit(1)).alias("payments"), F.round(F.sum("amount"), 2).alias("total"),
        F.min(F.to_date("paid_at")).alias("first_day"), F.max(F.to_date("paid_at")).alias("last_day"))
    return g.orderBy(F.desc("total"), F.asc("payer"))


def ledger_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bank account: payments, total, last printed balance and when it was printed."""
    loaded = payments_frame(read_table(spark, data_dir, "pay_alerts"))
    acct = F.when(F.trim(F.coalesce("account", F.lit(""))) == "", F.lit("(unknown)")).otherwise(F.col("account"))
    pays = loaded.where(F.col("kind") == PAYMENT).withColumn("account", acct)
    order = F.struct("paid_at", "message_id")
    g = pays.groupBy("account").agg(
        F.min_by("bank_name", order).alias("bank"), F.count(F.lit(1)).alias("payments"),
        F.round(F.sum("amount"), 2).alias("total"),
        F.max_by(F.struct(F.col("balance_after").alias("balance_shown"), F.col("paid_at").alias("balance_as_of")),
                 F.when(F.col("balance_after").isNotNull(), order)).alias("_b"))
    span = pays.agg(F.min("paid_at").alias("first_payment"), F.max("paid_at").alias("latest_payment"))
    unread = loaded.where(F.col("kind") == UNREAD).agg(F.count(F.lit(1)).alias("unread"))
    return (g.crossJoin(span).crossJoin(unread)
            .select("account", "bank", "payments", "total", F.col("_b.balance_shown").alias("balance_shown"),
                    F.col("_b.balance_as_of").alias("balance_as_of"), "first_payment", "latest_payment", "unread"))


_LOAD = """
WITH a AS (
  SELECT *, try_strptime(txn_date, '%d-%m-%y')::DATE AS d,
         coalesce(try_strptime(txn_time, '%H:%M:%S'), try_strptime(txn_time, '%H:%M')) AS t
  FROM pay_alerts),
loaded AS (
  SELECT message_id, CASE WHEN status = 'trashed' AND amount IS NOT NULL THEN 'payment' ELSE 'unread' END AS kind,
         CASE WHEN status = 'trashed' AND d IS NOT NULL
              THEN d + make_time(coalesce(hour(t), 0), coalesce(minute(t), 0), coalesce(second(t), 0))
              ELSE mail_at + INTERVAL 330 MINUTE END AS paid_at,
         account, bank_name, amount, counterparty_name AS payer, direction, upi_ref, balance_after
  FROM a WHERE (status = 'trashed' AND amount IS NOT NULL) OR status = 'flagged')"""

# DuckDB SQL of payments_load.
PAYMENTS_LOAD_SQL = _LOAD + """
SELECT message_id, kind, paid_at, account, bank_name, amount, payer, direction, upi_ref FROM loaded
"""

# DuckDB SQL of ledger_info.
LEDGER_INFO_SQL = _LOAD + """,
p AS (SELECT * REPLACE (CASE WHEN trim(coalesce(account, '')) = '' THEN '(unknown)' ELSE account END AS account)
      FROM loaded WHERE kind = 'payment')
SELECT account, arg_min(bank_name, (paid_at, message_id)) AS bank, count(*) AS payments,
       round(sum(amount), 2) AS total,
       arg_max(balance_after, (paid_at, message_id)) FILTER (WHERE balance_after IS NOT NULL) AS balance_shown,
       max(paid_at) FILTER (WHERE balance_after IS NOT NULL) AS balance_as_of,
       (SELECT min(paid_at) FROM p) AS first_payment, (SELECT max(paid_at) FROM p) AS latest_payment,
       (SELECT count(*) FROM loaded WHERE kind = 'unread') AS unread
FROM p GROUP BY account
"""

# DuckDB SQL of payments_summary by day over all dates.
PAYMENTS_SUMMARY_SQL = _LOAD + """,
p AS (SELECT * FROM loaded WHERE kind = 'payment'),
g AS (SELECT strftime(paid_at, '%Y-%m-%d') AS group_key, count(*) AS payments, round(sum(amount), 2) AS total
      FROM p GROUP BY 1)
SELECT group_key, payments, total, (SELECT count(*) FROM p) AS all_payments,
       (SELECT round(sum(amount), 2) FROM p) AS all_total,
       (SELECT round(sum(amount), 2) FROM p) / (SELECT count(*) FROM p) AS average,
       (SELECT max(amount) FROM p) AS largest, (SELECT count(*) FROM loaded WHERE kind = 'unread') AS unread_in_period
FROM g ORDER BY group_key DESC LIMIT 100
"""

# DuckDB SQL of payments_largest (n = 10).
PAYMENTS_LARGEST_SQL = _LOAD + """,
p AS (SELECT * FROM loaded WHERE kind = 'payment')
SELECT message_id, paid_at, round(amount, 2) AS amount, account, bank_name, (SELECT count(*) FROM p) AS count_matching
FROM p ORDER BY amount DESC, paid_at, message_id LIMIT 10
"""

# DuckDB SQL of find_payer (name = 'sudha').
FIND_PAYER_SQL = _LOAD + """,
p AS (SELECT trim(payer) AS payer, amount, paid_at FROM loaded WHERE kind = 'payment' AND trim(payer) <> ''),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(payer), '[^\\p{L}\\p{N}_]+'), lambda x: x <> '') AS toks FROM p)
SELECT payer, count(*) AS payments, round(sum(amount), 2) AS total, min(paid_at::DATE) AS first_day,
       max(paid_at::DATE) AS last_day
FROM t WHERE len(list_filter(toks, lambda x: starts_with(x, 'sudha'))) > 0 GROUP BY payer
"""
