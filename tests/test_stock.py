"""Stock and margin plans against DuckDB statements of the same definitions."""

import pytest

from ledgerlens.plans import stock
from ledgerlens.sources.ledger import with_ledger
from tests.oracle import assert_matches, duck

CASES = [
    (stock.channel_profit, stock.CHANNEL_PROFIT_SQL, ["branch"]),
    (stock.over_under, stock.OVER_UNDER_SQL, ["product"]),
    (stock.profit_margin, stock.PROFIT_MARGIN_SQL, ["product"]),
    (stock.cost_unknown, stock.COST_UNKNOWN_SQL, ["product"]),
    (stock.product_factor, stock.PRODUCT_FACTOR_SQL, ["product"]),
    (stock.strip_priced_lines, stock.STRIP_PRICED_LINES_SQL, ["source_file", "row_no"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, fn, sql, key):
    assert_matches(fn(spark, sf01), duck(sf01, with_ledger(sql)), key, atol=0.011)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, fn, sql, key):
    assert_matches(fn(spark, odd), duck(odd, with_ledger(sql)), key, atol=0.011)


def test_status_top_ranks(spark, sf01):
    out = stock.status_top(spark, sf01, "over_purchased", 5).collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    values = [r["value"] for r in out]
    assert values == sorted(values, reverse=True)


def test_net_is_bought_minus_sold(spark, sf01):
    bad = stock.over_under(spark, sf01).where("abs(net_qty - (bought - sold)) > 1e-9").count()
    assert bad == 0
