"""Labelled texts for the models that learn on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, marks: dict[str, Column], most: int, key: str = "doc_id",
                   text: str = "text") -> list[Row]:
    """At most ``most`` labelled documents, as rows of `text` and the marks (0, 1 or null for unknown).

    They are chosen by a hash of their key, from keys and labels alone, so only the texts of the chosen ones are read and
    moved. marks: conditions on the columns of ``labels``. Of several labels of a document the higher mark counts, of several
    texts the first in order.
    """
    judged = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        *(F.max(condition.cast("int")).alias(name) for name, condition in marks.items()))
    judged = judged.where(F.coalesce(*marks).isNotNull())
    keys = docs.select(F.col(key).alias("id"))
    chosen = judged.join(keys, "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id", *marks).agg(F.min("text").alias("text")).collect()
    return sorted(rows, key=lambda row: row.id)
