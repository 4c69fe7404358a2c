"""Structured Streaming jobs for the feeds that arrive continuously.

Every job reads a landing folder of Parquet files (one file per upload or mail batch, processed oldest
first), keeps its progress in a checkpoint folder and writes each micro-batch with ``foreachBatch`` to
``<out>/batch_id=<n>`` in overwrite mode. A micro-batch replayed after a failure rewrites exactly its own
folder, so a stop and restart at any point neither loses nor repeats rows. De-duplication state (bills,
activity stamps) and the activity of payers live in the state store and are checkpointed with the query.

The final views are aggregates over the written batches. Branches and employees are named there: a lookup table
joined to the stream would be sent to every executor again for each batch. Batch tables stay the truth for any
lateness; the streaming jobs never drop late rows (a mail can arrive days after the payment), they only count them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.columns import branch_code, branch_label, collapse_spaces, is_timed
from ledgerlens.plans.payments import PAYMENT, UNREAD, payments_frame
from ledgerlens.session import setting, unsorted_partitions
from ledgerlens.sources.ledger import (
    PURCHASE, SALE, UPLOAD_KEY, ledger_rows, manifest_of_days, purchase_view, sale_view, staff_lookup, upload_days,
    with_staff_keys)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SESSION_GAP_SECONDS = 12 * 3600
LATE_BOUND_DAYS = 7
GRAINS = ("hour", "day", "week", "month")
BATCH_SIZE = 128 * 1024 * 1024      # bytes


def _source(spark: SparkSession, landing: str, schema: StructType | None, max_files: int | None) -> DataFrame:
    """The landing folder in batches of ``max_files`` files, or of BATCH_SIZE: a batch has a cost of its own, whatever it reads."""
    schema = schema or spark.read.parquet(landing).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)


def _batch_writer(out_dir: str, extra=None):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")
        if extra is not None:
            extra(df, batch_id)
    return write


def _run(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append") -> None:
    spark = stream.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (stream.writeStream.foreachBatch(writer).outputMode(output_mode).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _written(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(out_dir).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------------------------------------ footfall
def footfall_stream(spark: SparkSession, landing: str, branch_codes: DataFrame, out_dir: str, checkpoint: str,
                    schema: StructType | None = None, max_files: int | None = None) -> DataFrame:
    """Bills per branch and day as sale rows arrive; a bill counts once per day however often it is
    re-uploaded. The day is the stored bill date (no repair), late rows count under their own date."""
    bills = _source(spark, landing, schema, max_files).select(F.to_date("bill_date").alias("day"), "inv_no").dropDuplicates()
    _run(bills, _batch_writer(out_dir), checkpoint)
    return footfall_view(spark, out_dir, branch_codes)


def footfall_view(spark: SparkSession, out_dir: str, branch_codes: DataFrame) -> DataFrame:
    bills = _written(spark, out_dir, "day date, inv_no string").withColumn("branch_code", branch_code("inv_no"))
    counts = bills.groupBy("branch_code", "day").agg(F.countDistinct("inv_no").alias("bills"))
    codes = branch_codes.select(F.upper("code").alias("branch_code"), F.col("branch").alias("_b"))
    named = (counts.join(codes, "branch_code", "left").withColumn("branch", branch_label(F.col("branch_code"), F.col("_b")))
             .dropDuplicates(["branch_code", "branch", "day"]))     # a code can be listed twice
    return named.groupBy("branch", "day").agg(F.sum("bills").alias("bills"))


# ------------------------------------------------------------------------------------------ shift days
def shift_days_stream(spark: SparkSession, landing: str, staff: DataFrame, out_dir: str, checkpoint: str,
                      schema: StructType | None = None, max_files: int | None = None) -> DataFrame:
    """Running first and last activity stamp and stamp count per employee and day as sale rows arrive.
    A stamp is a distinct (employee, timed bill_date); repeats from re-uploads count once."""
    names = F.explode(F.array(collapse_spaces("billed_by"), collapse_spaces("given_by")))
    stamps = (_source(spark, landing, schema, max_files).where(is_timed("bill_date")).select(names.alias("name"), "bill_date")
              .where(F.col("name").isNotNull())
              .dropDuplicates())
    _run(stamps, _batch_writer(out_dir), checkpoint)
    return shift_days_view(spark, out_dir, staff)


def shift_days_view(spark: SparkSession, out_dir: str, staff: DataFrame) -> DataFrame:
    stamps = _written(spark, out_dir, "name string, bill_date timestamp_ntz")
    s = with_staff_keys(stamps, staff_lookup(staff), [("name", "employee")]).select("employee", "bill_date").distinct()
    return s.groupBy("employee", F.to_date("bill_date").alias("day")).agg(
        F.min("bill_date").alias("first_stamp"), F.max("bill_date").alias("last_stamp"),
        F.count(F.lit(1)).alias("stamps"))


# ------------------------------------------------------------------------------------------ payments
def payments_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                    schema: StructType | None = None, max_files: int = 1,
                    late_bound_days: int = LATE_BOUND_DAYS) -> DataFrame:
    """Payments and unread alerts as alert mails arrive. Each batch also records in ``<out>/_late`` the rows
    whose payment time lies more than ``late_bound_days`` before the latest payment time of earlier batches;
    they are kept (the windows stay exact) and only counted."""
    rows = payments_frame(_source(spark, landing, schema, max_files))
    base = out_dir.rstrip("/")

    def side(df: DataFrame, batch_id: int) -> None:
        progress = _written(spark, f"{base}/_progress", "batch bigint, max_paid timestamp_ntz")
        before = progress.where(F.col("batch") < batch_id).agg(F.max("max_paid").alias("_wm"))
        late = (df.crossJoin(before)
                .where(F.col("_wm").isNotNull()
                       & (F.col("paid_at") < F.col("_wm") - F.expr(f"INTERVAL {late_bound_days} DAYS")))
                .select("message_id", "kind", "paid_at", "account"))
        late.write.mode("overwrite").parquet(f"{base}/_late/batch_id={batch_id}")
        (df.agg(F.max("paid_at").alias("max_paid")).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{base}/_progress/batch_id={batch_id}"))

    _run(rows, _batch_writer(f"{base}/rows", side), checkpoint)
    return payment_windows(spark, out_dir)


def payment_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per account, grain (hour, day, week from Monday, month) and window start: payments, total, unread."""
    rows = _written(spark, f"{out_dir.rstrip('/')}/rows",
                    "message_id string, kind string, paid_at timestamp_ntz, account string, amount double")
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "paid_at").alias("window_start"))
                                 for g in GRAINS]))
    w = rows.select("account", "kind", "amount", grains.alias("g")).select("account", "kind", "amount", "g.*")
    return w.groupBy("account", "grain", F.col("window_start").cast("timestamp_ntz").alias("window_start")).agg(
        F.count_if(F.col("kind") == PAYMENT).alias("payments"),
        F.round(F.coalesce(F.sum(F.when(F.col("kind") == PAYMENT, F.col("amount"))), F.lit(0.0)), 2).alias("total"),
        F.count_if(F.col("kind") == UNREAD).alias("unread"))


def late_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts that arrived beyond the lateness bound (kept in the windows, listed here)."""
    return _written(spark, f"{out_dir.rstrip('/')}/_late",
                    "message_id string, kind string, paid_at timestamp_ntz, account string")


# ------------------------------------------------------------------------------------------ sessions
SESSION_PARTS = "vpa string, slot_us bigint, start_us bigint, end_us bigint, payments bigint, total double"


def join_sessions(sessions, gap: int) -> list[tuple]:
    """Sessions (start, end, payments, total) with those no further apart than ``gap`` made one.

    This is the rule of ``sessions_view`` for the sessions of one payer held in memory.
    """
    joined = []
    for start, end, payments, total in sorted(sessions):
        if joined and start - joined[-1][1] <= gap:
            first, last, n, amount = joined[-1]
            joined[-1] = (first, max(last, end), n + payments, amount + total)
        else:
            joined.append((start, end, payments, total))
    return joined


def sessions_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, schema: StructType | None = None,
                    max_files: int | None = None, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Payments per payer address as alert mails arrive; sessions close after twelve idle hours (exactly twelve stay in the session).

    Time is cut into slots as long as the idle time, so a payer's payments in one slot always belong to one session. The state of the
    stream is the first and last payment, count and total of each payer and slot: no batch reads earlier payments, and a late one
    changes its own slot only. A mail that arrives twice counts once.
    """
    paid_us = F.unix_micros(F.col("paid_at").cast("timestamp"))
    rows = (payments_frame(_source(spark, landing, schema, max_files)).where(F.col("kind") == PAYMENT)
            .dropDuplicates(["message_id"])
            .select(F.lower(F.trim("counterparty_vpa")).alias("vpa"), paid_us.alias("paid_us"), "amount"))
    slot = F.col("paid_us") - F.pmod("paid_us", F.lit(gap_seconds * 1_000_000))
    parts = rows.groupBy("vpa", slot.alias("slot_us")).agg(
        F.min("paid_us").alias("start_us"), F.max("paid_us").alias("end_us"), F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"))
    _run(parts, _batch_writer(out_dir), checkpoint, output_mode="update")
    return sessions_view(spark, out_dir, gap_seconds)


def sessions_view(spark: SparkSession, out_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every session: the latest state of a payer's slots, joined where the next payment came in time."""
    written = spark.read.schema(SESSION_PARTS + ", batch_id bigint").parquet(out_dir)
    parts = written.groupBy("vpa", "slot_us").agg(      # payments are only ever added to a slot
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.max("payments").alias("payments"),
        F.max_by("total", "batch_id").alias("total"))
    by_time = Window.partitionBy("vpa").orderBy("slot_us")
    idle = F.col("start_us") - F.lag("end_us").over(by_time)
    parts = parts.withColumn("opens", F.when(idle <= gap_seconds * 1_000_000, 0).otherwise(1))
    stamp = lambda us: F.timestamp_micros(us).cast("timestamp_ntz")
    return parts.withColumn("session", F.sum("opens").over(by_time)).groupBy("vpa", "session").agg(
        stamp(F.min("start_us")).alias("session_start"), stamp(F.max("end_us")).alias("session_end"),
        F.sum("payments").alias("payments"), F.round(F.sum("total"), 2).alias("total")).drop("session")


# ------------------------------------------------------------------------------------------ ingest
def register_ingest_stream(spark: SparkSession, landing: str, register: str, out_dir: str, checkpoint: str,
                           branch_codes: DataFrame, staff: DataFrame, schema: StructType | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Register ingest as uploads land. Each batch appends the landed rows (``<out>/landed``) and their count per upload and day
    (``<out>/days``), makes the manifest over all uploads seen so far from these counts, writes the ledger months whose current
    upload changed (dynamic partition overwrite under ``<out>/ledger``) and rewrites ``<out>/manifest`` and ``<out>/rejected``.
    Of earlier batches it reads only the rows of an upload that has become current since."""
    if register not in (SALE, PURCHASE):
        raise ValueError("register must be 'sale' or 'purchase'")
    date_col = "bill_date" if register == SALE else "inv_date"
    base = out_dir.rstrip("/")
    lookup = staff_lookup(staff)

    def process(df: DataFrame, batch_id: int) -> None:
        batch = f"batch_id={batch_id}"
        df.write.mode("overwrite").parquet(f"{base}/landed/{batch}")
        landed = spark.read.schema(df.schema).parquet(f"{base}/landed/{batch}")
        upload_days(landed, date_col).write.mode("overwrite").parquet(f"{base}/days/{batch}")
        days = spark.read.parquet(f"{base}/days")
        manifest = manifest_of_days(days, register).cache()
        previous = _written(spark, f"{base}/manifest", "source_file string, landed_at timestamp_ntz, "
                                                      "upload_month string, status string")
        was_active = previous.where(F.col("status") == "active").select(*UPLOAD_KEY, "upload_month")
        changed = manifest.where(F.col("status") == "active").join(was_active, [*UPLOAD_KEY, "upload_month"], "left_anti")
        batches = [r.batch_id for r in days.join(changed, UPLOAD_KEY, "left_semi").select("batch_id").distinct().collect()]
        if batches:
            write_months(df.schema, changed, batches)
        manifest.write.mode("overwrite").parquet(f"{base}/manifest")
        manifest.where(F.col("status") != "active").write.mode("overwrite").parquet(f"{base}/rejected")
        manifest.unpersist()

    def write_months(columns: StructType, uploads: DataFrame, batches: list[int]) -> None:
        landed = spark.read.schema(columns).parquet(*(f"{base}/landed/batch_id={b}" for b in batches))
        rows = ledger_rows(landed, uploads, date_col)
        view = (sale_view(rows, branch_codes, lookup, names_from=landed) if register == SALE
                else purchase_view(rows, lookup, names_from=landed))
        view = view.withColumn("ledger_month", F.col("upload_month"))
        with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), unsorted_partitions(spark):
            view.write.mode("overwrite").partitionBy("ledger_month").parquet(f"{base}/ledger")

    _run(_source(spark, landing, schema, max_files), process, checkpoint)
    return _written(spark, f"{base}/manifest",
                    "register string, source_file string, landed_at timestamp_ntz, upload_month string, "
                    "unique_days bigint, rows bigint, status string")


def ledger_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ledger rows written by register_ingest_stream (only months whose active upload exists)."""
    base = out_dir.rstrip("/")
    ledger_df = spark.read.parquet(f"{base}/ledger")
    active = spark.read.parquet(f"{base}/manifest").where(F.col("status") == "active").select(*UPLOAD_KEY)
    return ledger_df.join(active, UPLOAD_KEY, "left_semi").drop("ledger_month")


def landing_files(path: str) -> list[str]:
    """Parquet files of a local landing folder, oldest first (the order the file source reads them)."""
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    return sorted(files, key=os.path.getmtime)


# ------------------------------------------------------------------------------------------ rate flags
# A brake on requests per user: at most 20 accepted in any rolling ten minutes and 200 accepted per calendar
# day; refused events do not count. 0 switches a limit off.
RATE_PER_WINDOW = 20
RATE_WINDOW_SECONDS = 600
RATE_DAILY_CAP = 200
RATE_OUTPUT = "event_id long, user_id long, ts timestamp_ntz, accepted boolean, reason string"
RATE_STATE = "recent array<long>, day string, day_count long"


def rate_limiter(per_window: int, daily_cap: int, window_seconds: int = RATE_WINDOW_SECONDS):
    """Per-user state function: replays the user's events in time order against the accepted-only state
    (times accepted in the rolling window, accepted count of the current day)."""
    window_us = window_seconds * 1_000_000

    def step(key, frames, state):
        import pandas as pd
        recent, day, count = (list(state.get[0]), state.get[1], state.get[2]) if state.exists else ([], None, 0)
        batch = pd.concat(list(frames), ignore_index=True).sort_values(["ts", "event_id"], kind="stable")
        accepted, reasons = [], []
        for ts in batch["ts"]:
            us = ts.value // 1000
            d = ts.strftime("%Y-%m-%d")
            if d != day:
                day, count = d, 0
            recent = [r for r in recent if us - r < window_us]
            if per_window > 0 and len(recent) >= per_window:
                accepted.append(False)
                reasons.append("rolling window")
            elif daily_cap > 0 and count >= daily_cap:
                accepted.append(False)
                reasons.append("daily cap")
            else:
                accepted.append(True)
                reasons.append("")
                recent.append(us)
                count += 1
        state.update((recent, day, count))
        yield batch.assign(accepted=accepted, reason=reasons)[["event_id", "user_id", "ts", "accepted", "reason"]]

    return step


def rate_flags_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      per_window: int = RATE_PER_WINDOW, daily_cap: int = RATE_DAILY_CAP,
                      schema: StructType | None = None, max_files: int = 1) -> DataFrame:
    """Accept or refuse each event per user (events arrive in time order). State is accepted-only, kept per
    user in the state store and checkpointed; every event appears once in the output."""
    from pyspark.sql.streaming.state import GroupStateTimeout
    src = _source(spark, landing, schema, max_files).select("event_id", "user_id", "ts")
    flagged = src.groupBy("user_id").applyInPandasWithState(
        rate_limiter(per_window, daily_cap), RATE_OUTPUT, RATE_STATE, "append", GroupStateTimeout.NoTimeout)
    _run(flagged, _batch_writer(out_dir), checkpoint)
    return _written(spark, out_dir, RATE_OUTPUT)
