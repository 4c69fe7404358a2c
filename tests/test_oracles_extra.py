"""Product card, timing windows, fetcher statistics and plan search against DuckDB statements."""

import pytest

from ledgerlens.plans import places, staff, stock
from ledgerlens.sources.ledger import with_ledger
from tests.oracle import assert_matches, duck

CASES = [
    (stock.product_card, stock.PRODUCT_CARD_SQL, ["product", "month"], True),
    (staff.employee_windows, staff.EMPLOYEE_WINDOWS_SQL, ["employee"], True),
    (staff.fetcher_stats, staff.FETCHER_STATS_SQL, ["employee"], True),
    (places.find_product, places.FIND_PRODUCT_SQL, ["branch_code", "pos"], False),
]


@pytest.mark.parametrize("fn,sql,key,led", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, fn, sql, key, led):
    assert_matches(fn(spark, sf01), duck(sf01, with_ledger(sql) if led else sql), key, atol=0.011)


@pytest.mark.parametrize("fn,sql,key,led", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, fn, sql, key, led):
    assert_matches(fn(spark, odd), duck(odd, with_ledger(sql) if led else sql), key, atol=0.011)


def test_dashboard_overview(spark, sf01):
    from ledgerlens.plans import demand
    assert_matches(demand.dashboard_overview(spark, sf01), duck(sf01, with_ledger(demand.DASHBOARD_OVERVIEW_SQL)), [],
                   atol=0.011)


@pytest.mark.parametrize("mod,name,key", [("staff", "shift_targets", ["employee", "month"]),
                                          ("staff", "payable_months", ["month"]),
                                          ("demand", "trend_prediction", ["metric"])])
def test_staff_and_trend(spark, sf01, mod, name, key):
    import importlib
    m = importlib.import_module(f"ledgerlens.plans.{mod}")
    sql = getattr(m, name.upper() + "_SQL")
    assert_matches(getattr(m, name)(spark, sf01), duck(sf01, with_ledger(sql)), key, atol=0.011)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_special_day_factor(spark, request, folder):
    from ledgerlens.plans import demand
    data_dir = request.getfixturevalue(folder)
    assert_matches(demand.special_day_factor(spark, data_dir),
                   duck(data_dir, with_ledger(demand.SPECIAL_DAY_FACTOR_SQL)), ["branch", "day_type", "metric"],
                   rtol=1e-9, atol=1e-9)


def test_daywise_forecast(spark, sf01):
    from ledgerlens.plans import demand
    assert_matches(demand.daywise_forecast(spark, sf01), duck(sf01, with_ledger(demand.DAYWISE_FORECAST_SQL)),
                   ["day", "branch"], atol=0.011)


def test_place_status(spark, sf01):
    from ledgerlens.plans import places
    assert_matches(places.place_status(spark, sf01), duck(sf01, with_ledger(places.PLACE_STATUS_SQL)),
                   ["branch_code", "product"])
