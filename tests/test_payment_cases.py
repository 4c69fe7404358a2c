"""Payments from a few bank alerts, with totals worked out by hand. Names, accounts and amounts are made up for the test."""

import datetime as dt

import pytest

from ledgerlens.plans import payments

SCHEMA = ("message_id string, mail_at timestamp_ntz, status string, bank_name string, account string, amount double, "
          "counterparty_name string, counterparty_vpa string, balance_after double, txn_date string, txn_time string, "
          "direction string, narration_raw string, upi_ref string, error string")


def alert(number, local, amount, payer, **other):
    """An alert whose mail was sent at the local time, five and a half hours ahead of UTC."""
    row = {"message_id": f"mail-{number}", "mail_at": local - dt.timedelta(hours=5, minutes=30), "status": "trashed",
           "bank_name": "Harbour", "account": "..77", "amount": amount, "counterparty_name": payer, "counterparty_vpa": f"{payer}@pay",
           "balance_after": None, "txn_date": None, "txn_time": None, "direction": "credit", "narration_raw": "credit",
           "upi_ref": f"ref-{number}", "error": None} | other
    return tuple(row.values())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("alerts")
    march = lambda day, hour: dt.datetime(2025, 3, day, hour, 15)
    rows = [alert(1, march(3, 9), 120.0, "Ines"), alert(2, march(3, 18), 80.0, "Tomas", balance_after=700.0),
            alert(3, march(4, 1), 45.0, "Ines"), alert(4, march(4, 12), 600.0, "Odile", txn_date="03-03-25", txn_time="23:40"),
            alert(5, march(12, 9), 5.0, "Ines", account="..88"), alert(6, march(12, 10), None, None, status="flagged")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/pay_alerts.parquet")
    return str(path)


def test_times_come_from_the_transaction_or_the_mail(spark, folder):
    paid = {r.message_id: r.paid_at for r in payments.payments_load(spark, folder).collect() if r.kind == "payment"}
    assert len(paid) == 5
    assert paid["mail-3"] == dt.datetime(2025, 3, 4, 1, 15)        # still 3 March in UTC
    assert paid["mail-4"] == dt.datetime(2025, 3, 3, 23, 40)


@pytest.mark.parametrize("by, expected", [
    ("day", {"2025-03-03": 800.0, "2025-03-04": 45.0, "2025-03-12": 5.0}),
    ("week", {"2025-03-03": 845.0, "2025-03-10": 5.0}),
    ("month", {"2025-03": 850.0}),
])
def test_totals(spark, folder, by, expected):
    assert {r.group_key: r.total for r in payments.payments_summary(spark, folder, by).collect()} == expected


def test_largest_and_payers(spark, folder):
    assert [r.amount for r in payments.payments_largest(spark, folder, n=3).collect()] == [600.0, 120.0, 80.0]
    found = payments.find_payer(spark, folder, "ines").collect()
    assert [(r.payments, r.total) for r in found] == [(3, 170.0)]


def test_payer_names_are_compared_with_case_folded(spark, tmp_path):
    # Payments made up for the test.
    alerts = [(str(i), "trashed", 10.0, payer) for i, payer in enumerate(["Anna Strauß", "ANNA STRAUSS", "Stra Uss"])] + [("9", "flagged", None, "Unread")]
    spark.createDataFrame([(m, dt.datetime(2025, 1, 1), s, "Bank", "x1", a, p, None, None, None, None, "credit", None, None, None) for m, s, a, p in alerts],
                          "message_id string, mail_at timestamp_ntz, status string, bank_name string, account string, amount double, counterparty_name string, "
                          "counterparty_vpa string, balance_after double, txn_date string, txn_time string, direction string, narration_raw string, upi_ref string, "
                          "error string").write.parquet(f"{tmp_path}/in/pay_alerts.parquet")
    for name in ("strauß", "Strauss", "STRAUSS anna"):
        assert {r.payer for r in payments.find_payer(spark, f"{tmp_path}/in", name).collect()} == {"Anna Strauß", "ANNA STRAUSS"}
    loaded = payments.payments_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert loaded.count() == 4
    assert [spark.read.parquet(f"{tmp_path}/out/{t}").count() for t in ("payments", "unread_alerts")] == [3, 1]
