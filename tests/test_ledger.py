"""The ledger view and upload manifest against an independent DuckDB statement of the same rules."""

from ledgerlens.sources.ledger import REGISTER_MANIFEST_SQL, build_ledger, with_ledger
from tests.oracle import assert_matches, duck


def _check(spark, data_dir):
    led = build_ledger(spark, data_dir)
    assert_matches(led.manifest, duck(data_dir, REGISTER_MANIFEST_SQL), ["register", "source_file", "landed_at"])
    cols = ["source_file", "row_no", "bill_date", "day", "month", "branch", "channel", "units", "customer",
            "biller", "fetcher"]
    expected = duck(data_dir, with_ledger("SELECT " + ", ".join(cols) + " FROM sales"))
    assert_matches(led.sales.select(*cols), expected, ["source_file", "row_no"])
    pcols = ["source_file", "row_no", "inv_date", "month", "f", "entered_by"]
    expected = duck(data_dir, with_ledger("SELECT " + ", ".join(pcols) + " FROM purchases"))
    assert_matches(led.purchases.select(*pcols), expected, ["source_file", "row_no"])


def test_ledger_sf001(spark, sf001):
    _check(spark, sf001)


def test_ledger_odd(spark, odd):
    _check(spark, odd)


def test_manifest_statuses(spark, sf01):
    led = build_ledger(spark, sf01)
    statuses = {r.status for r in led.manifest.select("status").distinct().collect()}
    assert "active" in statuses
    one_active = (led.manifest.where("status = 'active'").groupBy("register", "upload_month").count()
                  .where("count <> 1").count())
    assert one_active == 0


def test_cross_month_rows(spark, sf01):
    from ledgerlens.plans import ingest
    assert_matches(ingest.cross_month_rows(spark, sf01), duck(sf01, with_ledger(ingest.CROSS_MONTH_ROWS_SQL)),
                   ["register", "source_file", "row_month"], atol=1e-6)


def test_write_ledgers_is_idempotent(spark, sf001, tmp_path):
    from ledgerlens.plans import ingest
    out = str(tmp_path / "ledgers")
    paths = ingest.write_ledgers(spark, sf001, out)
    first = spark.read.parquet(paths["sales"]).select("source_file", "row_no", "units").collect()
    ingest.write_ledgers(spark, sf001, out)
    again = spark.read.parquet(paths["sales"]).select("source_file", "row_no", "units").collect()
    assert sorted(first) == sorted(again)
    manifest = spark.read.parquet(paths["manifest"])
    assert manifest.where("status = 'active' AND register = 'sale'").agg({"rows": "sum"}).collect()[0][0] == len(first)
