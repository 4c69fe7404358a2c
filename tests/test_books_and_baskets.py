"""Reports on the books against DuckDB statements that work them out the long way, and worked-out cases."""

import datetime

import pytest

from ledgerlens.operators.running import last_seen, running_sums
from ledgerlens.plans import accounts, baskets, tax


@pytest.fixture
def many_ranges(spark):
    """Small tables stay cut into several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_running_values_over_ranges(spark, many_ranges):
    """One group holds most rows, one has no key, and values are missing."""
    rows = [("big", i, float(i % 7) if i % 3 else None) for i in range(400)] + [(None, i, 1.0) for i in range(5)] + [("none", 1, None)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    got = running_sums(df, ["k"], ["i"], {"total": "v"})
    before = last_seen(got, ["k"], ["i"], "v", "earlier", own_row=False)
    found = {(r.k, r.i): (r.total, r.earlier, r.latest) for r in last_seen(before, ["k"], ["i"], "v", "latest").collect()}
    sums, seen = {}, {}
    for k, i, v in rows:
        earlier = seen.get(k)
        sums[k] = sums.get(k, 0.0) + (v or 0.0)
        seen[k] = earlier if v is None else v
        assert found.pop((k, i)) == (sums[k], earlier, seen[k])
    assert not found
    whole = running_sums(df.where("k = 'big'"), [], ["i"], {"total": "v"})
    assert whole.agg({"total": "max"}).first()[0] == sums["big"]


def test_payments_settle_the_oldest_invoices(spark, many_ranges):
    """An advance of 50, two invoices of 100 and 80, then 100: the first is settled, 30 of the second stay open."""
    lines = spark.createDataFrame([
        ("A", "01/04/2025", "P1", 50.0, 0.0, 1), ("A", "03/04/2025", "I1", 0.0, 100.0, 2), ("A", "03/04/2025", "I1", 0.0, 100.0, 2),
        ("A", "05/04/2025", "I2", 0.0, 80.0, 3), ("A", "10/04/2025", "P2", 100.0, None, 4),
        ("B", "bad", "I1", 0.0, 20.0, 1), ("B", "02/04/2025", "P1", 20.0, 0.0, 2), (None, "02/04/2025", "I9", None, 5.0, 1)],
        "party string, line_date string, voucher_no string, debit double, credit double, line_no long")
    got = {(r.party, r.voucher_no): (r.paid, r.open, r.settled_on, r.days_taken) for r in accounts.settlement_frame(lines).collect()}
    assert got == {("A", "I1"): (100.0, 0.0, datetime.date(2025, 4, 10), 7), ("A", "I2"): (50.0, 30.0, None, None),
                   ("B", "I1"): (20.0, 0.0, datetime.date(2025, 4, 2), None), (None, "I9"): (0.0, 5.0, None, None)}


def test_pairs_count_bills_not_lines(spark):
    lines = spark.createDataFrame([("1", "a", 1.0), ("1", "a", 2.0), ("1", "b", 1.0), ("2", "a", 1.0), ("2", "b", -1.0), ("3", "b", 1.0),
                                   (None, "a", 1.0), (None, "b", 1.0)], "inv_no string, product string, qty double")
    assert [tuple(r) for r in baskets.pairs_on_bills(lines).collect()] == [("a", "b", 1, 2, 2, 0.75)]
    assert baskets.pairs_on_bills(lines.limit(0)).count() == 0


def test_bills_without_a_number_are_listed(spark, sf01):
    listed = tax.unnumbered_bills(spark, sf01)
    assert listed.where(r"inv_no rlike '^[0-9]+[A-Za-z]+[0-9]{1,18}$'").count() == 0
