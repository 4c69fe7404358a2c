"""Demand, footfall and calendar plans: SQL statements of the same rules plus adding-up laws."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import demand
from ledgerlens.sources.ledger import with_ledger
from tests.oracle import assert_matches, duck

# Tolerances are one rounding unit of the output where float sums may sit on a rounding tie.
CASES = [
    (demand.demand_forecast, demand.DEMAND_FORECAST_SQL, ["product"]),
    (demand.footfall_daily, demand.FOOTFALL_DAILY_SQL, ["branch", "day"]),
    (demand.footfall_forecast, demand.FOOTFALL_FORECAST_SQL, ["branch"]),
    (demand.data_coverage, demand.DATA_COVERAGE_SQL, []),
    (demand.optimum_stock, demand.OPTIMUM_STOCK_SQL, ["branch", "product"], 0.1001),
    (demand.branch_summary, demand.BRANCH_SUMMARY_SQL, ["branch", "month"]),
    (demand.monthly_trend, demand.MONTHLY_TREND_SQL, ["month"]),
    (demand.calendar_days, demand.CALENDAR_DAYS_SQL, ["day"]),
    (demand.weekday_index, demand.WEEKDAY_INDEX_SQL, ["branch", "weekday"]),
]


CASES = [c if len(c) == 4 else (*c, 0.011) for c in CASES]


@pytest.mark.parametrize("fn,sql,key,atol", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, fn, sql, key, atol):
    assert_matches(fn(spark, sf01), duck(sf01, with_ledger(sql)), key, atol=atol)


@pytest.mark.parametrize("fn,sql,key,atol", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, fn, sql, key, atol):
    assert_matches(fn(spark, odd), duck(odd, with_ledger(sql)), key, atol=atol)


def test_daywise_adds_up(spark, sf01):
    day = demand.daywise_forecast(spark, sf01)
    ff = demand.footfall_forecast(spark, sf01)
    per_branch = (day.where(F.col("branch") != demand.ALL_BRANCHES).groupBy("branch")
                  .agg(F.sum("bills").alias("b")).join(ff, "branch").collect())
    days = day.select("day").distinct().count()
    for r in per_branch:
        assert abs(r["b"] - r["forecast_total"]) <= days / 2 + 1
    totals = day.where(F.col("branch") == demand.ALL_BRANCHES).count()
    assert totals == days


def test_special_factor_grid(spark, sf01):
    sf = demand.special_day_factor(spark, sf01)
    branches = demand.footfall_daily(spark, sf01).select("branch").distinct().count()
    assert sf.count() == branches * 4 * 2
    assert sf.where(F.col("factor").isNull()).count() == 0


def test_branch_forecast_rows(spark, sf01):
    bf = demand.branch_forecast(spark, sf01)
    from ledgerlens.sources.ledger import ledger
    pairs = ledger(spark, sf01).sales.select("branch", "product").distinct().count()
    assert bf.count() == pairs


def test_trend_and_overview(spark, sf01):
    tp = demand.trend_prediction(spark, sf01).collect()
    assert {r["metric"] for r in tp} == {"Over_Purchased", "Under_Purchased", "Dead_Stock", "Balanced", "Footfall"}
    ov = demand.dashboard_overview(spark, sf01).collect()
    assert len(ov) == 1 and ov[0]["months_of_history"] == sorted(ov[0]["months_of_history"])
