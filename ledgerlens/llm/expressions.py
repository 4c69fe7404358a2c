"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row.

    Inside a lambda function the optimizer may put an expression in place of the column that holds it; then a split of
    the text, say, would run again for every word.
    """
    return F.transform(F.array(value), body)[0]
