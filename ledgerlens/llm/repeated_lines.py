"""Removal of passages that occur again: three lines in a row, found by hash over all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.sources.tables import read_table

WINDOW_LINES = 3


def _name(*parts: Column) -> Column:
    """128 bits that stand for a value; 64 would let a few of very many different passages look alike."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _windows(lines: Column) -> Column:
    """array: a name for each WINDOW_LINES lines in a row; null where they hold no word."""
    last = F.greatest(F.size(lines) - WINDOW_LINES, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: let(F.slice(lines, i + 1, WINDOW_LINES), lambda some: F.when(
        F.exists(some, lambda line: F.trim(line) != ""), _name(some))))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the later occurrences of repeated passages cut from the text, and the column `lines_removed`.

    Each three lines in a row form a window (a text of one or two lines is one window by itself). A window that occurs
    more than once stays where it is first, by key and then by line; elsewhere its lines go. Windows overlap, so the
    lines of a longer passage are covered together. A repeat that overlaps its own first occurrence only loses the
    lines after it. Windows without a word are left alone.

    Null and empty texts are returned as they are, with 0 lines removed. Rows that are equal in key and text are
    treated alike, as one document. Rows without a key come first in the order. Other columns are kept, but a column
    named `lines_removed` is replaced.
    """
    docs = docs.drop("lines_removed")
    row = _name(F.col(key), F.col(text)).alias("row")
    windows = docs.select(F.col(key).alias("key"), row, F.posexplode(let(F.split(text, "\n", -1), _windows)).alias(
        "line", "window")).where("window is not null")

    # Partial sums keep a window that fills a third of the corpus from being sent row by row.
    repeated = windows.groupBy("window").agg(
        F.min(F.struct("key", "row", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = repeated.select("window", F.col("first.row").alias("first_row"), F.col("first.line").alias("first_line"))
    later = windows.join(repeated, "window").where("row <> first_row or line <> first_line")
    begin = F.when(F.col("row") == F.col("first_row"), F.greatest("line", F.col("first_line") + WINDOW_LINES)).otherwise(
        F.col("line"))
    covered = later.select("row", begin.alias("begin"), (F.col("line") + WINDOW_LINES - 1).alias("end")).where(
        "begin <= end").distinct()
    # Merging what the windows of a document cover: at most one entry for each of its lines.
    merged = covered.select("row", F.explode(F.sequence("begin", "end")).alias("line")).groupBy("row").agg(
        F.collect_set("line").alias("gone"))

    cut = docs.select(F.struct("*").alias("doc"), row).join(merged, "row", "left")
    whole = F.col("doc")[text]
    cut = cut.withColumn("kept", F.when(F.col("gone").isNotNull(), let(F.split(whole, "\n", -1), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i)))))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size(F.split(whole, "\n", -1)) - F.size("kept"))
    left = F.coalesce(F.array_join("kept", "\n"), whole)
    return cut.select(*((left if c == text else F.col("doc")[c]).alias(c) for c in docs.columns), removed.alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages cut that an earlier document (or an earlier part of it) has already."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))
