"""Payments, supplier accounts, storage plan, holidays and product master against DuckDB statements."""

import pytest

from ledgerlens.plans import accounts, payments, places
from ledgerlens.sources import catalog
from tests.oracle import assert_matches, duck

CASES = [
    (payments.payments_load, payments.PAYMENTS_LOAD_SQL, ["message_id"]),
    (payments.ledger_info, payments.LEDGER_INFO_SQL, ["account"]),
    (payments.payments_summary, payments.PAYMENTS_SUMMARY_SQL, ["group_key"]),
    (accounts.party_ledger_summary, accounts.PARTY_LEDGER_SUMMARY_SQL, ["party"]),
    (places.place_counts, places.PLACE_COUNTS_SQL, ["branch_code", "section"]),
    (catalog.holiday_upsert, catalog.HOLIDAY_UPSERT_SQL, ["day"]),
    (catalog.product_master_load, catalog.PRODUCT_MASTER_LOAD_SQL, ["key"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, fn, sql, key):
    assert_matches(fn(spark, sf01), duck(sf01, sql), key, atol=0.011)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, fn, sql, key):
    assert_matches(fn(spark, odd), duck(odd, sql), key, atol=0.011)


def test_largest_and_payer(spark, sf01):
    top = payments.payments_largest(spark, sf01, n=500).collect()
    assert len(top) == 50
    amounts = [r["amount"] for r in top]
    assert amounts == sorted(amounts, reverse=True)
    assert "payer" not in payments.payments_largest(spark, sf01).columns
    rows = payments.find_payer(spark, sf01, "sud kad").collect()
    assert rows and all("sud" in r["payer"].lower() and "kad" in r["payer"].lower() for r in rows)


def test_week_groups_start_on_monday(spark, sf01):
    import datetime as dt
    for r in payments.payments_summary(spark, sf01, "week").collect():
        assert dt.date.fromisoformat(r["group_key"]).weekday() == 0


def test_top_payables(spark, sf01):
    rows = accounts.top_payables(spark, sf01, 5).collect()
    assert len(rows) <= 5 and all(r["owed"] > 0 for r in rows)
    assert [r["owed"] for r in rows] == sorted((r["owed"] for r in rows), reverse=True)


def test_find_product_ranks(spark, sf01):
    rows = places.find_product(spark, sf01, "tab", limit=3).collect()
    assert rows and all(r["pos"] <= 3 for r in rows)
    st = places.place_status(spark, sf01)
    assert st.where("state IS NULL").count() == 0
