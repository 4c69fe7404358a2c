"""Stream jobs: final results equal the batch rules over the same rows, also across a stop and restart."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import REGISTER_MANIFEST_SQL
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import jobs
from tests.oracle import assert_matches, duck


def _land(data_dir, table, keys, order, landing, start=0, stop=None, by_day=False):
    t = pq.read_table(table_path(data_dir, table))
    if by_day:
        t = t.append_column("_g", pc.strftime(t[order], format="%Y-%m-%d"))
        keys = ["_g"]
    groups = t.group_by(keys).aggregate([(order, "min")]).sort_by(
        [(f"{order}_min", "ascending")] + [(k, "ascending") for k in keys]).to_pylist()
    os.makedirs(landing, exist_ok=True)
    for idx, g in list(enumerate(groups))[start:stop]:
        mask = None
        for k in keys:
            cond = pc.equal(t[k], g[k])
            mask = cond if mask is None else pc.and_(mask, cond)
        part = t.filter(mask)
        if "_g" in part.column_names:
            part = part.drop_columns(["_g"])
        path = os.path.join(landing, f"{idx:06d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + idx, 1_000_000 + idx))
    return len(groups)


FOOTFALL_SQL = """
SELECT CASE WHEN bc.branch IS NOT NULL THEN bc.branch
            WHEN nullif(upper(regexp_extract(inv_no, '^(\\d+[A-Za-z]+)', 1)), '') IS NULL THEN 'Unknown branch'
            ELSE 'Unknown branch (' || upper(regexp_extract(inv_no, '^(\\d+[A-Za-z]+)', 1)) || ')' END AS branch,
       bill_date::DATE AS day, count(DISTINCT inv_no) AS bills
FROM bill_lines b LEFT JOIN branch_codes bc ON upper(bc.code) = upper(regexp_extract(b.inv_no, '^(\\d+[A-Za-z]+)', 1))
GROUP BY ALL
"""


def test_footfall_stream_with_restart(spark, sf001, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    codes = read_table(spark, sf001, "branch_codes")
    schema = read_table(spark, sf001, "bill_lines").schema
    n = _land(sf001, "bill_lines", ["source_file", "landed_at"], "landed_at", landing, 0, 20)
    jobs.footfall_stream(spark, landing, codes, out, ckpt, schema, max_files=3)
    _land(sf001, "bill_lines", ["source_file", "landed_at"], "landed_at", landing, 20, n)
    got = jobs.footfall_stream(spark, landing, codes, out, ckpt, schema, max_files=3)
    assert_matches(got, duck(sf001, FOOTFALL_SQL), ["branch", "day"])


def test_small_uploads_share_a_batch(spark, sf001, tmp_path):
    landing, n = str(tmp_path / "in"), 5
    schema = read_table(spark, sf001, "bill_lines").schema
    _land(sf001, "bill_lines", ["source_file", "landed_at"], "landed_at", landing, 0, n)
    jobs.footfall_stream(spark, landing, read_table(spark, sf001, "branch_codes"), str(tmp_path / "f"), str(tmp_path / "fc"), schema)
    jobs.shift_days_stream(spark, landing, read_table(spark, sf001, "staff"), str(tmp_path / "s"), str(tmp_path / "sc"), schema)
    for out in ("f", "s"):
        assert [d for d in os.listdir(tmp_path / out) if d.startswith("batch_id=")] == ["batch_id=0"]


def test_batches_join_no_lookup_tables(spark, sf001, tmp_path, monkeypatch, capsys):
    """A lookup table joined to the stream would be sent out again for each batch."""
    monkeypatch.setattr(jobs, "_run", lambda stream, *args, **kwargs: stream.explain())
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ck"))
    schema = read_table(spark, sf001, "bill_lines").schema
    os.makedirs(landing)
    jobs.footfall_stream(spark, landing, read_table(spark, sf001, "branch_codes"), out, ckpt, schema)
    jobs.shift_days_stream(spark, landing, read_table(spark, sf001, "staff"), out, ckpt, schema)
    plans = capsys.readouterr().out
    assert plans.count("StreamingDeduplicate") == 2 and "Join" not in plans


def test_bills_count_once_for_a_branch_with_several_codes(spark, tmp_path):
    """Codes in any case, one of them listed twice; the bills are made up for the test."""
    out = str(tmp_path / "out")
    bills = [("24A1",), ("24a2",), ("25A1",), ("99Z1",), ("no code",)]
    (spark.createDataFrame(bills, "inv_no string").select(F.to_date(F.lit("2024-05-01")).alias("day"), "inv_no")
     .write.parquet(f"{out}/batch_id=0"))
    codes = spark.createDataFrame([("24a", "Centre"), ("24A", "Centre"), ("25A", "Centre")], "code string, branch string")
    got = {r.branch: r.bills for r in jobs.footfall_view(spark, out, codes).collect()}
    assert got == {"Centre": 3, "Unknown branch (99Z)": 1, "Unknown branch": 1}


SESSIONS_SQL = """
WITH p AS (SELECT message_id, lower(trim(counterparty_vpa)) AS vpa, amount,
             CASE WHEN try_strptime(txn_date, '%d-%m-%y') IS NOT NULL
                  THEN try_strptime(txn_date, '%d-%m-%y')::DATE + make_time(
                       coalesce(hour(coalesce(try_strptime(txn_time, '%H:%M:%S'), try_strptime(txn_time, '%H:%M'))), 0),
                       coalesce(minute(coalesce(try_strptime(txn_time, '%H:%M:%S'), try_strptime(txn_time, '%H:%M'))), 0),
                       coalesce(second(coalesce(try_strptime(txn_time, '%H:%M:%S'), try_strptime(txn_time, '%H:%M'))), 0))
                  ELSE mail_at + INTERVAL 330 MINUTE END AS paid_at
           FROM pay_alerts WHERE status = 'trashed' AND amount IS NOT NULL),
g AS (SELECT *, epoch(paid_at) - lag(epoch(paid_at)) OVER (PARTITION BY vpa ORDER BY paid_at, message_id) AS gap FROM p),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 43200 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vpa ORDER BY paid_at, message_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT vpa, min(paid_at) AS session_start, max(paid_at) AS session_end, count(*) AS payments,
       round(sum(amount), 2) AS total
FROM s GROUP BY vpa, sid
"""


def test_sessions_stream(spark, sf001, tmp_path):
    landing = str(tmp_path / "in")
    _land(sf001, "pay_alerts", [], "mail_at", landing, by_day=True)
    got = jobs.sessions_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"),
                               read_table(spark, sf001, "pay_alerts").schema, max_files=50)
    assert_matches(got, duck(sf001, SESSIONS_SQL), ["vpa", "session_start"], atol=1e-6)


def test_sessions_go_on_after_a_restart(spark, sf001, tmp_path):
    """The second run starts from the state; mails arrive in reverse, so late ones join sessions."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ck"))
    alerts = read_table(spark, sf001, "pay_alerts")
    parts = alerts.withColumn("_part", F.pmod(F.hash("message_id"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("_part") == 3 - i).drop("_part").coalesce(1).write.mode("append").parquet(landing)
        got = jobs.sessions_stream(spark, landing, out, ckpt, alerts.schema)
    assert_matches(got, duck(sf001, SESSIONS_SQL), ["vpa", "session_start"], atol=1e-6)


def test_a_late_payment_joins_two_sessions():
    assert jobs.join_sessions([(0, 10, 2, 5.0), (30, 40, 1, 1.0), (20, 20, 1, 2.0)], 10) == [(0, 40, 4, 8.0)]
    assert jobs.join_sessions([(0, 10, 2, 5.0), (21, 40, 1, 1.0)], 10) == [(0, 10, 2, 5.0), (21, 40, 1, 1.0)]


def test_sessions_are_kept_without_a_call_for_each_payer(spark, sf001, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(jobs, "_run", lambda stream, *args, **kwargs: stream.explain())
    monkeypatch.setattr(jobs, "sessions_view", lambda *args: None)
    landing = str(tmp_path / "in")
    os.makedirs(landing)
    jobs.sessions_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), read_table(spark, sf001, "pay_alerts").schema)
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_late_payments_join_sessions_across_slots(spark, sf001, tmp_path):
    """Three batches of made-up payments, the latest ones first: a chain over days, gaps of exactly the idle time and one second more."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ck"))
    schema = read_table(spark, sf001, "pay_alerts").schema
    hour, first = 3600, 1_717_200_000
    seconds = {"chain@upi": [n * 11 * hour for n in range(9)], "exact@upi": [5, 5 + 12 * hour, 6 + 24 * hour], "old@upi": [-first - 7 * hour, -first + 4 * hour]}
    payments = [(f"{vpa}-{i}", vpa, first + s, float(i + 1)) for vpa, all_s in seconds.items() for i, s in enumerate(all_s)]
    for batch in (2, 1, 0):
        rows = spark.createDataFrame([p for i, p in enumerate(payments) if i % 3 == batch], "message_id string, counterparty_vpa string, s long, amount double")
        rows = rows.withColumn("status", F.lit("trashed")).withColumn("mail_at", F.timestamp_seconds("s").cast("timestamp_ntz"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in rows.columns]
        rows.select("*", *missing).select(schema.names).coalesce(1).write.mode("append").parquet(landing)
        got = jobs.sessions_stream(spark, landing, out, ckpt, schema)
    india = 5 * hour + hour // 2
    expected = {(vpa, start + india, end + india, n, total) for vpa in seconds
                for start, end, n, total in jobs.join_sessions([(s, s, 1, a) for _, v, s, a in payments if v == vpa], 12 * hour)}
    epoch = lambda c: F.unix_seconds(F.col(c).cast("timestamp"))
    assert {tuple(r) for r in got.select("vpa", epoch("session_start"), epoch("session_end"), "payments", "total").collect()} == expected
    assert len(expected) == 4


def test_payment_windows_total(spark, sf001, tmp_path):
    landing = str(tmp_path / "in")
    _land(sf001, "pay_alerts", [], "mail_at", landing, by_day=True)
    w = jobs.payments_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"),
                             read_table(spark, sf001, "pay_alerts").schema, max_files=50)
    from ledgerlens.plans.payments import payments_load
    pays = payments_load(spark, sf001).where("kind = 'payment'")
    expect = pays.count()
    for grain in ("hour", "day", "week", "month"):
        assert w.where(F.col("grain") == grain).agg(F.sum("payments")).collect()[0][0] == expect


def test_register_ingest_stream_equals_batch(spark, sf001, tmp_path):
    codes = read_table(spark, sf001, "branch_codes")
    staff = read_table(spark, sf001, "staff")
    out = []
    for register, table in (("sale", "bill_lines"), ("purchase", "purchase_lines")):
        landing = str(tmp_path / f"in-{register}")
        _land(sf001, table, ["source_file", "landed_at"], "landed_at", landing)
        out.append(jobs.register_ingest_stream(spark, landing, register, str(tmp_path / f"o-{register}"),
                                               str(tmp_path / f"c-{register}"), codes, staff,
                                               read_table(spark, sf001, table).schema, max_files=6))
    got = out[0].unionByName(out[1])
    assert_matches(got, duck(sf001, REGISTER_MANIFEST_SQL), ["register", "source_file", "landed_at"])
    led = jobs.ledger_written(spark, str(tmp_path / "o-sale"))
    from ledgerlens.sources.ledger import build_ledger
    assert led.count() == build_ledger(spark, sf001).sales.count()


def test_ingest_reads_no_rows_of_earlier_batches(spark, tmp_path):
    """Small uploads come in one batch. A later batch needs earlier rows only if their upload becomes current."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ck"))
    schema = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "bill_lines").schema
    codes = spark.createDataFrame([("24A", "Centre", "retail", "unit")], "code string, branch string, channel string, qty_unit string")
    staff = spark.createDataFrame([("Asha", ["asha k"])], "name string, aliases array<string>")

    def upload(month, days, landed):
        rows = spark.range(1, days + 1).select(
            F.lit(f"{month}-{days}.xlsx").alias("source_file"), F.col("id").alias("row_no"), F.lit(landed).cast("timestamp_ntz").alias("landed_at"),
            F.to_timestamp_ntz(F.format_string(f"{month}-%02d", "id")).alias("bill_date"), F.lit("24A1").alias("inv_no"), F.lit("ASHA K").alias("billed_by"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in rows.columns]
        rows.select("*", *missing).select(schema.names).coalesce(1).write.mode("append").parquet(landing)

    def ingest():
        jobs.register_ingest_stream(spark, landing, "sale", out, ckpt, codes, staff, schema)
        rows = jobs.ledger_written(spark, out).groupBy("source_file", "biller").count().collect()
        return {(r.source_file, r.biller, r["count"]) for r in rows}

    april, may, wider = (("2024-04-20.xlsx", "Asha", 20), ("2024-05-10.xlsx", "Asha", 10), ("2024-05-25.xlsx", "Asha", 25))
    upload("2024-04", 20, "2024-05-01")
    upload("2024-05", 10, "2024-05-11")
    assert ingest() == {april, may}
    assert os.listdir(f"{out}/landed") == ["batch_id=0"]
    os.rename(f"{out}/landed/batch_id=0", tmp_path / "away")
    upload("2024-05", 25, "2024-06-01")
    assert ingest() == {april, wider}


def _replay(events, per_window, cap):
    """Ordered replay of the limiter rules, one user at a time."""
    out = {}
    for user, g in events.sort_values(["ts", "event_id"], kind="stable").groupby("user_id", sort=False):
        recent, day, count = [], None, 0
        for eid, ts in zip(g["event_id"], g["ts"]):
            if ts.date() != day:
                day, count = ts.date(), 0
            recent = [r for r in recent if (ts - r).total_seconds() < 600]
            if len(recent) >= per_window or count >= cap:
                out[eid] = False
            else:
                out[eid] = True
                recent.append(ts)
                count += 1
    return out


def test_rate_flags_equal_replay(spark, sf001, tmp_path):
    landing = str(tmp_path / "in")
    _land(sf001, "events", [], "ts", landing, by_day=True)
    got = jobs.rate_flags_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), per_window=1,
                                 daily_cap=2, schema=read_table(spark, sf001, "events").schema, max_files=40)
    rows = {r["event_id"]: r["accepted"] for r in got.collect()}
    events = read_table(spark, sf001, "events").select("event_id", "user_id", "ts").toPandas()
    expected = _replay(events.dropna(subset=["ts", "user_id"]), 1, 2)
    assert rows == expected
    assert not all(rows.values())
