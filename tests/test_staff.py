"""Staff plans against DuckDB statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import staff
from ledgerlens.sources.ledger import with_ledger
from tests.oracle import assert_matches, duck

CASES = [
    (staff.biller_stats, staff.BILLER_STATS_SQL, ["employee"]),
    (staff.rare_products, staff.RARE_PRODUCTS_SQL, ["product"]),
    (staff.fetch_pairs, staff.FETCH_PAIRS_SQL, ["biller", "fetcher"]),
    (staff.timed_months, staff.TIMED_MONTHS_SQL, ["month"]),
    (staff.self_serve_hourly, staff.SELF_SERVE_HOURLY_SQL, ["branch", "hour"]),
    (staff.hourly_branch, staff.HOURLY_BRANCH_SQL, ["branch", "hour"]),
    (staff.home_branch, staff.HOME_BRANCH_SQL, ["employee"]),
    (staff.customers_served, staff.CUSTOMERS_SERVED_SQL, ["employee", "month"]),
    (staff.sales_credit, staff.SALES_CREDIT_SQL, ["employee", "month", "side"]),
    (staff.shift_days, staff.SHIFT_DAYS_SQL, ["employee", "day"]),
    (staff.employee_monthly, staff.EMPLOYEE_MONTHLY_SQL, ["employee", "month"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, fn, sql, key):
    assert_matches(fn(spark, sf01), duck(sf01, with_ledger(sql)), key, atol=0.011)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, fn, sql, key):
    assert_matches(fn(spark, odd), duck(odd, with_ledger(sql)), key, atol=0.011)


def test_lines_of_each_person(spark, monkeypatch):
    columns = "source_file string, row_no long, branch string, month string, patient string, biller string, fetcher string"
    rows = [("a", 1, "X", "2025-01", "P", "Asha", "Asha"), ("a", 2, "X", "2025-01", "P", "Asha", "Ravi"),
            ("a", 2, "X", "2025-01", "P", "Asha", "Ravi"), ("a", 3, "X", "2025-01", None, None, "Ravi"),
            ("a", 4, "X", "2025-01", "Q", "Asha", None), ("a", 5, "X", "2025-01", "R", None, None),
            ("a", 6, "X", None, "", "Asha", "Ravi")]
    sales = spark.createDataFrame(rows, columns)
    monkeypatch.setattr(staff, "_sales", lambda *_: sales)
    assert {tuple(r) for r in staff.customers_served(spark, "").collect()} == {
        ("Asha", "2025-01", 2, 4), ("Ravi", "2025-01", 1, 3), ("Asha", None, 1, 1), ("Ravi", None, 1, 1)}
    assert {tuple(r) for r in staff.home_branch(spark, "").collect()} == {("Asha", "X", 5, 1.0), ("Ravi", "X", 4, 1.0)}


def test_people_of_a_line_take_no_lambda_function(spark, sf001, capsys):
    staff.customers_served(spark, sf001).explain()
    assert "lambda" not in capsys.readouterr().out


def test_windows_and_fetchers(spark, sf01):
    w = staff.employee_windows(spark, sf01).collect()
    assert w and all(r["start_h"] <= r["end_h"] for r in w)
    assert all(len(r["start_time"]) == 5 for r in w)
    f = staff.fetcher_stats(spark, sf01).collect()
    assert f and all(r["hours"] is None or r["hours"] >= 0.2 for r in f)


def test_targets_cover_day_months(spark, sf01):
    t = staff.shift_targets(spark, sf01)
    d = staff.shift_days(spark, sf01).select("employee", F.date_format("day", "yyyy-MM").alias("month")).distinct()
    assert t.count() == d.count()


def test_incidents_and_payable(spark, sf01):
    inc = staff.incident_counts(spark, sf01)
    assert inc.where("bills = 0 AND errors_per_100 IS NOT NULL").count() == 0
    pm = staff.payable_months(spark, sf01).collect()
    assert all(0 <= r["coverage"] <= 1 for r in pm)
