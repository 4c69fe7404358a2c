"""Tax report text worked out by hand, and reports of the test tables against their own totals."""

import datetime as dt

from ledgerlens.plans import tax

COLUMNS = "No\tRate\tTrade value\tDiscount\tTaxable\tTax\tIGST\tCGST\tSGST"


def test_sections_go_on_over_pages(spark):
    first = f"Report\t2025-01\n\nPURCHASE DETAILS\n{COLUMNS}\n1\tGST@ 5\t1,100.00\t100.00\t1,000.00\t50.00\t10.00\t20.00\t20.00"
    second = (f"2\tGST@ 12\t500.00\t0.00\t500.00\t60.00\t0.00\t30.00\t30.00\n\tTotal\t1,600.00\t100.00\t1,500.00\t110.00\t10.00\t50.00\t50.00\r\n"
              f"WHOLESALE DETAILS (REGISTERED)\n{COLUMNS}\n\tTotal\t10.00\t0.00\t10.00\t9.00\t0.00\t0.00\t0.00\n1\tGST@ 5\t10\t0\t10\t0.5\t0\t0\t0\n\n"
              "NET GST PAYABLE DETAILS   Rs: -1,059.50\n1\tGST@ 5\t-10.00\t-20.00\t-20.00\n2\tGST@ 12\t1.00\t2.00\t3.00")
    early, late = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 2)
    rows = [("r1", early, 1, first), ("r1", early, 2, second), ("r1", early, 2, second), ("r1", late, 1, "PURCHASE DETAILS\n\tTotal\t1\t1\t1\t1\t1\t1\t1"),
            ("r2", late, 1, "SALES DETAILS"), ("r3", late, None, None)]
    got = {r.section: r for r in tax.gst_totals_frame(spark.createDataFrame(
        rows, "report_id string, fetched_at timestamp_ntz, page_no long, page_text string")).collect()}
    assert {r.report_id for r in got.values()} == {"r1"}        # the later fetch and the other reports were still loading
    assert set(got) == {"purchase", "wholesale registered", "net gst payable"}
    bought, net = got["purchase"], got["net gst payable"]
    assert [bought[a] for a in tax.AMOUNTS] == [1600, 100, 1500, 110, 10, 50, 50] and bought.adds_up
    assert [(r.rate, r.taxable) for r in bought.by_rate] == [(5, 1000), (12, 500)]
    assert not got["wholesale registered"].adds_up
    assert (net.net_payable, net.igst, net.cgst, net.sgst, net.tax) == (-1059.5, -9, -18, -17, None)


def test_reports_add_up(spark, sf01):
    rows = tax.gst_totals(spark, sf01).collect()
    reports = spark.read.parquet(f"{sf01}/tax_reports.parquet").select("report_id").distinct().count()
    assert sum(r.net_payable is not None for r in rows) == reports
    assert all(r.adds_up for r in rows if r.section != tax.NET)
