"""A ledger that is kept between sessions follows the uploads and rewrites only what changed."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import ledger as ledgers
from ledgerlens.sources.ledger_store import current_snapshot
from ledgerlens.sources.tables import read_table, table_version

KEY = ["source_file", "landed_at"]


def _same_rows(kept, fresh):
    columns = sorted(fresh.columns)
    assert sorted(kept.columns) == columns
    whole = [F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))]
    assert kept.agg(*whole).first() == fresh.agg(*whole).first()


@pytest.fixture
def uploads(spark, sf001, tmp_path):
    """A folder with the tables, in which the latest sale upload has not landed yet, and that upload."""
    folder = str(tmp_path / "tables")
    bills = read_table(spark, sf001, "bill_lines")
    active = ledgers.build_ledger(spark, sf001).manifest.where("register = 'sale' and status = 'active'")
    last = active.orderBy(F.desc("landed_at")).select(*KEY).limit(1)
    for name in ("purchase_lines", "branch_codes", "staff"):
        read_table(spark, sf001, name).write.parquet(f"{folder}/{name}.parquet")
    bills.join(last, KEY, "left_anti").write.parquet(f"{folder}/bill_lines.parquet")
    return folder, bills.join(last, KEY, "left_semi").select(bills.columns)


def test_only_changed_months_are_written(spark, uploads, tmp_path):
    folder, late = uploads
    store = str(tmp_path / "store")
    first = ledgers.update_ledger(spark, folder, store)
    _same_rows(first.sales, ledgers.build_ledger(spark, folder).sales)
    _same_rows(first.purchases, ledgers.build_ledger(spark, folder).purchases)
    before = current_snapshot(spark, f"{store}/sale")
    spark.conf.set(ledgers.STORE_SETTING, store)
    try:
        assert ledgers.ledger(spark, folder).sales.count() == first.sales.count()
    finally:
        spark.conf.unset(ledgers.STORE_SETTING)
    assert current_snapshot(spark, f"{store}/sale") == before       # nothing has landed, so nothing is written

    late.write.mode("append").parquet(f"{folder}/bill_lines.parquet")
    second = ledgers.update_ledger(spark, folder, store)
    _same_rows(second.sales, ledgers.build_ledger(spark, folder).sales)
    after = current_snapshot(spark, f"{store}/sale")
    changed = {m for m in after[1] if after[1][m] != before[1].get(m)}
    assert after[0] == before[0] + 1 and len(changed) == 1
    assert len(os.listdir(f"{store}/purchase/rows")) == 1


def test_a_stopped_run_leaves_the_old_ledger(spark, uploads, tmp_path, monkeypatch):
    folder, late = uploads
    store = str(tmp_path / "store")
    rows = ledgers.update_ledger(spark, folder, store).sales.count()
    before = current_snapshot(spark, f"{store}/sale")
    late.write.mode("append").parquet(f"{folder}/bill_lines.parquet")

    def stop(*_, **__):
        raise RuntimeError("stopped before the snapshot")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            ledgers.update_ledger(spark, folder, store)
    assert current_snapshot(spark, f"{store}/sale") == before
    assert ledgers.update_ledger(spark, folder, store).sales.count() > rows


def test_new_uploads_are_noticed_by_any_path(spark, uploads):
    folder, late = uploads
    for path in (folder, f"file://{folder}"):
        before = table_version(spark, path)
        assert table_version(spark, path) == before
        late.write.mode("append").parquet(f"{folder}/bill_lines.parquet")
        assert table_version(spark, path) != before
