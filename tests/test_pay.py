"""Work measures against DuckDB; targets, scores, discipline and pay slips worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.plans import measures
from ledgerlens.sources.ledger import with_ledger
from tests.oracle import assert_matches, duck


def test_measures_against_sql(spark, sf01):
    assert_matches(measures.pay_measures(spark, sf01), duck(sf01, with_ledger(measures.PAY_MEASURES_SQL)), ["employee", "month"])


def test_targets_are_agreed_or_the_best_of_earlier_months(spark):
    months = [("Ana", "2025-01", 20, 4449.0, 30.0, 5.0, 90), ("Ana", "2025-02", 20, 4385.0, 31.0, 9.0, 80), ("Ana", "2025-03", 9, None, None, None, 70),
              ("Ana", "2025-04", 20, 9000.0, 20.0, 1.0, 60), ("Bo", "2025-01", 20, 100.0, 1.0, 1.0, 1), ("Cy", "2025-01", 20, 100.0, 1.0, 1.0, 1)]
    df = spark.createDataFrame([(*m, None) for m in months], "employee string, month string, active_days long, sales_per_day double, "
                               "bills_per_day double, fetch_per_day double, products_fetched long, entry_per_day double")
    terms = spark.createDataFrame([("Ana", "Biller", [("bills_per_day", 25.0), ("bills_per_day", 30.0), ("sales_per_day", 0.0), ("fetch_per_day", 3.0)]),
                                   ("Bo", None, []), ("Cy", "Helper", None)], "employee string, pay_role string, targets array<struct<measure: string, target: double>>")
    got = {(r.month, r.measure): tuple(r)[3:] for r in measures.targets_frame(df, terms).collect()}
    assert got == {
        ("2025-01", "bills_per_day"): (30.0, "set", 30.0, True, 1.0),            # nothing earlier for sales
        ("2025-02", "bills_per_day"): (30.0, "set", 31.0, True, 1.0),
        ("2025-02", "sales_per_day"): (4400.0, "own best", 4385.0, True, 1.0),   # 99.66 % of it
        ("2025-03", "bills_per_day"): (30.0, "set", 0.0, False, 0.0), ("2025-03", "sales_per_day"): (4400.0, "own best", 0.0, False, 0.0),
        ("2025-04", "bills_per_day"): (30.0, "set", 20.0, False, 0.5), ("2025-04", "sales_per_day"): (4400.0, "own best", 9000.0, True, 0.5)}


def test_group_weights_are_shared_out_anew(spark):
    scores = [("Ana", "2025-01", "sales", 90.0), ("Ana", "2025-01", "accuracy", 60.0), ("Ana", "2025-01", "entry", 10.0), ("Ana", "2025-02", "entry", 10.0)]
    roles = spark.createDataFrame([("Ana", "Biller")], "employee string, pay_role string")
    got = {r.group: r for r in measures.weigh_groups(spark.createDataFrame(scores, "employee string, month string, group string, score double"), roles).collect()}
    assert set(got) == {"sales", "accuracy"}        # a biller's entry work has no weight
    assert got["sales"].weight == pytest.approx(33 / 53)
    assert got["sales"].performance == got["accuracy"].performance == pytest.approx((33 * 90 + 20 * 60) / 53)


def test_scores_never_look_ahead(spark):
    values = [("2025-01", 4.0), ("2025-02", 0.0), ("2025-03", 2.0), ("2025-04", 4.0)]
    rows = [("Ana", m, item, v, item == "errors") for m, v in values for item in ("errors", "bills")]
    items = spark.createDataFrame(rows, "employee string, month string, item string, value double, lower_better boolean")
    got = {(r.item, r.month): r.score for r in measures.against_own_best(items).collect()}
    assert [got["errors", m] for m, _ in values] == [111.1, measures.CAP, 111.1, 55.6]
    assert [got["bills", m] for m, _ in values] == [111.1, 0.0, 55.6, 111.1]


def test_chart_months_and_returns(spark):
    rows = [("Ana", m, c, 10.0, q, t, a) for m, c, q, t, a in [
        ("2025-01", "sales", 9.0, 1000.0, 900.0), ("2025-01", "sales-return", 1.0, None, 45.0), ("2025-01", "items shelved", 12.0, None, None),
        ("2025-02", "sales", 4.5, 1000.0, 450.0)]]
    charts = spark.createDataFrame(rows, "employee string, month string, category string, target_qty double, achieved_qty double, "
                                   "target_amount double, achieved_amount double")
    got = {r.month: r for r in measures.chart_scores_frame(charts).collect()}
    assert got["2025-01"].returns_pct == 5 and got["2025-01"].targets_met == 1      # the shelved items
    assert got["2025-02"].score == 55.6 and got["2025-02"].returns_pct is None
