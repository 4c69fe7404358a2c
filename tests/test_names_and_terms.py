"""Names found by close spelling, form answers and supplier accounts: brute force, DuckDB and hand-worked cases."""

import datetime as dt
import random

from ledgerlens.operators import close_names
from ledgerlens.plans import accounts, terms
from ledgerlens.sources.ledger import with_ledger
from tests.oracle import assert_matches, duck


def matched_by_hand(request, names):
    wanted = close_names.plain(request)
    if not wanted:
        return set()
    inside = {(n, "contains", None) for n in names if wanted in close_names.plain(n)}
    ratios = sorted(((close_names.likeness(wanted, close_names.plain(n)), n) for n in names), reverse=True)
    close = {(n, "close", r) for r, n in ratios if r >= 0.8}
    return inside or close or {(n, "nearest", r) for r, n in ratios[:5]}


def test_names_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(close_names, "BLOCK", 40)
    rng = random.Random(7)
    parts = ["Shree", "Medi", "Pharma", "Care", "Agency", "Traders", "Om", "Life", "Sai", "Surgical", "& Co.", "Distri", "24x7"]
    names = sorted({" ".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(150)} | {"---", "Om  ", "om"})
    requests = [n[:rng.randint(1, 9)] for n in names[::4]] + ["hsree medi", "zzz qqq", "pharmcaare", "", " ! ", "Tradres om"]
    requests += ["".join(rng.sample(n, len(n))) for n in names[::5]]
    got = {}
    for r in close_names.match_names(spark.createDataFrame([(r,) for r in requests + [None]], "request string"),
                                     spark.createDataFrame([(n,) for n in names + [None, names[0]]], "name string")).collect():
        got.setdefault(r.request, []).append((r.candidate, r.kind, r.ratio))
    assert {kind for rows in got.values() for _, kind, _ in rows} == set(close_names.KINDS)
    for request in set(requests):
        assert len(got.get(request, [])) == len(set(got.get(request, [])))
        assert set(got.get(request, [])) == matched_by_hand(request, names), request


def test_likeness_of_matching_blocks():
    # "bcd" is the longest block; nothing to its left, "f" to its right: 2 * 4 / (6 + 5)
    assert close_names.likeness("abcdef", "bcdxf") == 8 / 11
    assert close_names.likeness("abc", "abcdefgh") == 6 / 8       # five letters of the longer name count


def test_clock_times(spark):
    texts = ["9:30", " 09:30:00 ", "0.395833", "as usual", "25:10", "10:75", "", None, "0.999999", "12"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", terms.clock_time(df.t).alias("c")).collect()}
    assert [got[i] for i in range(len(texts))] == ["09:30"] * 3 + [None] * 5 + ["00:00", None]


def test_latest_answers_that_wait_for_approval(spark, tmp_path):
    # Form answers made up for the test.
    at = lambda day, hour=10: dt.datetime(2026, 1, day, hour)
    staff = [("Asha Rao", ["A. Rao"]), ("Asha Nair", []), ("Binu Das", ["Binu D"]), ("Chand Roy", [])]
    spark.createDataFrame(staff, "name string, aliases array<string>").write.parquet(f"{tmp_path}/staff.parquet")
    rows = [(1, at(1), "asha.rao", "9:00", 5000.0, "a, b,"), (2, at(3), "AshaRao", "9:30", 0.0, None), (3, at(2), "A Rao", "8:00", None, None),
            (4, at(1), "Asha", "10:00", None, None), (5, at(1), "Binu", "0.5", None, "x"), (6, at(4), "Chand Roy", "8:00", None, None),
            (7, at(5), "chand", "9:00", None, None), (8, at(1), None, "8:00", None, None), (9, at(1), "Someone Else", "soon", None, None)]
    answers = [(i, t, n, "Half day" if i == 5 else "Full day", s, None, None, "18:00", None, v, None, None, None, None, p, n) for i, t, n, s, v, p in rows]
    spark.createDataFrame(answers, "answer_id long, submitted_at timestamp_ntz, name string, shift string, start_time string, break_out string, "
                          "break_in string, end_time string, off_day string, sales_per_day double, bills_per_day double, fetch_per_day double, "
                          "products_fetched double, entry_per_day double, promises string, signed string").write.parquet(f"{tmp_path}/commitment_answers.parquet")
    agreed = [("chand roy", at(6), at(5)), ("Chand Roy", at(2), at(4)), ("Asha Rao", at(6), at(1)), ("nobody", at(1), None)]
    spark.createDataFrame(agreed, "employee string, saved_at timestamp_ntz, approved_answer timestamp_ntz").write.parquet(f"{tmp_path}/pay_terms.parquet")
    got = {r.name: r for r in terms.commitments_import(spark, str(tmp_path)).collect()}
    assert {(n, r.employee, r.answers, r.start_time) for n, r in got.items()} == {
        ("AshaRao", "Asha Rao", 3, "09:30"),        # the latest of three spellings; an older one was approved
        ("Asha", None, 1, "10:00"),                 # two people have this first name
        ("Binu", "Binu Das", 1, "12:00"), ("Someone Else", None, 1, None)}      # the latest of Chand Roy is approved
    assert got["Binu"].half_day and got["Binu"].promises == 1 and got["AshaRao"].targets == []


def test_account_check(spark, sf001, odd):
    for folder in (sf001, odd):
        got = assert_matches(accounts.account_check(spark, folder), duck(folder, with_ledger(accounts.ACCOUNT_CHECK_SQL)), ["supplier", "invoice"])
        assert {"differs", "agrees"} & set(got.status)
