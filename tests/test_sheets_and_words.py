"""Place sheets, performance charts and products by words, on small tables made up for the test."""

import datetime as dt

from ledgerlens.plans import attendance, places


def test_place_contents(spark, tmp_path):
    row = ("QA", "A-B3", "bin", "Drops", "10", 2.0, None, False, True)
    rows = [row, row, ("QA", "A-B3", "bin", "drops ", "10", 1.5, None, False, False),
            ("QA", "P-C4", "park", None, None, None, None, None, None), ("ZZ", "XA-B3", "bin", "Gel", "1", 1.0, None, False, True)]
    spark.createDataFrame(rows, "branch_code string, place string, kind string, product string, pack string, avg_month double, "
                                "mark string, moved boolean, placed boolean").write.parquet(f"{tmp_path}/rack_items.parquet")
    spark.createDataFrame([("2425QA", "Old Quay"), ("2526qa", "Quay")], "code string, branch string").write.parquet(
        f"{tmp_path}/branch_codes.parquet")
    got = {(r.branch_code, r.place): r for r in places.place_contents(spark, str(tmp_path)).collect()}
    shelf = got["QA", "A-B3"]
    assert (shelf.branch, shelf.products, shelf.placed, shelf.monthly_packs) == ("Quay", 1, 1, 3.5)
    assert [i.product for i in shelf["items"]] == ["Drops", "drops "]
    assert got["QA", "P-C4"].products == 0 and got["ZZ", "XA-B3"].branch is None
    named = lambda place: {r.place for r in places.place_contents(spark, str(tmp_path), place).collect()}
    assert named("a b3") == {"A-B3"}            # three characters: only the place itself
    assert named("xab3") == {"XA-B3"} and named("c4") == set()


def test_performance_charts(spark, tmp_path):
    early, late = dt.datetime(2025, 5, 20), dt.datetime(2025, 6, 1)
    rows = [(" ana ", "2025-05", early, 1, "Sales", 10.0, 9.0, 5.0), ("ANA", "2025-05", late, 1, "Sales ", 10.0, 4.0, 7.0),
            ("Ana", "2025-05", late, 2, "sales", 10.0, None, None), ("Ana", "2025-05", late, 3, "Shelved", 0.0, 3.0, 1.0),
            ("Nobody", "2025-05", late, 1, "Sales", 1.0, 1.0, 1.0)]
    charts = spark.createDataFrame(rows, "site_name string, chart_month string, exported_at timestamp_ntz, line_no long, "
                                         "category string, target_qty double, achieved_qty double, earned_amount double")
    charts.selectExpr("*", "double(null) target_amount", "double(null) achieved_amount").write.parquet(
        f"{tmp_path}/target_charts.parquet")
    spark.createDataFrame([("E1", "Ana Roy", "Ana")], "emp_code string, name string, site_name string").write.parquet(
        f"{tmp_path}/staff.parquet")
    got = {r.category: (r.target_qty, r.achieved_qty, r.target_amount, r.earned, r.achieved_pct, r.total_earned)
           for r in attendance.performance_charts(spark, str(tmp_path)).collect()}
    assert got == {"sales": (20.0, 4.0, None, 7.0, 20.0, 8.0), "shelved": (0.0, 3.0, None, 1.0, None, 8.0)}
