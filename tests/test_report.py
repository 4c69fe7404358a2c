"""The monthly run: KPI row agrees with the report tables; every table is written."""

from ledgerlens.plans import demand, report, stock


def test_kpis_agree_with_tables(spark, sf01):
    k = report.monthly_report(spark, sf01).collect()
    assert len(k) == 1
    k = k[0]
    ou = stock.over_under(spark, sf01)
    assert k["over_purchased"] == ou.where(f"status = '{stock.STATUS_OVER}'").count()
    assert k["months_of_history"] == demand.data_coverage(spark, sf01).collect()[0]["months"]


def test_write_monthly_report(spark, sf001, tmp_path):
    paths = report.write_monthly_report(spark, sf001, str(tmp_path / "report"))
    assert len(paths) == len(report.REPORT_TABLES) + 1
    assert spark.read.parquet(paths["kpis"]).count() == 1
