"""Tables written by month: no task sorts its rows for that, however many it holds, and all rows arrive."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def test_rows_are_written_by_month_without_a_sort(spark, tmp_path, monkeypatch):
    rows = spark.range(1000).select("id", F.concat(F.lit("m"), F.col("id") % 150).alias("month"))      # more months than open files
    rows.createOrReplaceTempView("lines")
    spark.sql(f"CREATE TABLE by_month (id bigint, month string) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}/t'")
    plans, write = [], DataFrameWriter.parquet

    def explained(writer, path, *args, **kwargs):
        plans.append(spark.sql("EXPLAIN INSERT INTO by_month SELECT * FROM lines").first()[0])
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    try:
        back = materialize(rows, "by-month", ["month"])
    finally:
        spark.sql("DROP TABLE by_month")
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
