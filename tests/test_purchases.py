"""Purchase checks and supplier economics against DuckDB statements of the same definitions."""

import pytest

from ledgerlens.plans import distributors as dist

LINE = ["source_file", "row_no"]


def test_excluded_plus_kept_is_all(spark, sf01):
    kept = dist.distributor_lines(spark, sf01).where("valid").count()
    excluded = dist.excluded_lines(spark, sf01).count()
    from ledgerlens.sources.ledger import ledger
    assert kept + excluded == ledger(spark, sf01).purchases.count()
