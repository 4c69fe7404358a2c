"""Running sums and carried values for groups of any size, also for one order over a whole table.

A plain window sorts each group in one task. Here the rows are cut into ranges of the order first: every task works inside its
range, and a small table with one row per group and range says what came before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows with the number of their range. They are written, as a recomputed shuffle could cut elsewhere."""
    cut = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    return materialize(cut, "ranges")


def _with_ranges(rows: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Join a table of (keys, _range) to the rows; null keys are a group too."""
    other = ranges.select(*(F.col(k).alias(f"_of_{k}") for k in [*keys, "_range"]), *(c for c in ranges.columns if c not in [*keys, "_range"]))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_range"]))
    return rows.join(other, same).drop(*(f"_of_{k}" for k in [*keys, "_range"]), "_range")


def running_sums(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add a running sum for each entry {new column: summed column}, per ``keys`` (none: whole table) in ascending ``order``.

    The order has to name each row of a group uniquely. Nulls count as 0.
    """
    rows = _in_ranges(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_range").agg(*(F.sum(c).alias(f"_before_{name}") for name, c in sums.items()))
    before = totals.select(*keys, "_range", *(F.coalesce(F.sum(f"_before_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums))
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: F.coalesce(F.sum(c).over(inside), F.lit(0)) for name, c in sums.items()})
    return _with_ranges(summed, before, keys).withColumns(
        {name: F.col(name) + F.col(f"_before_{name}") for name in sums}).drop(*(f"_before_{n}" for n in sums))


def last_seen(df: DataFrame, keys: list[str], order: list[str], value: str, name: str, own_row: bool = True) -> DataFrame:
    """Add the latest ``value`` that isn't null up to each row, per ``keys`` in ascending ``order``; null if there is none.

    own_row: whether the row's own value counts. The order has to name each row of a group uniquely.
    """
    rows = _in_ranges(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lasts = rows.groupBy(*keys, "_range").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    before = lasts.select(*keys, "_range", F.last("_last", True).over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    found = rows.withColumn(name, F.last(value, True).over(inside))
    return _with_ranges(found, before, keys).withColumn(name, F.coalesce(name, "_before")).drop("_before")
