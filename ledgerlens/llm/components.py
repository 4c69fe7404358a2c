"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Each pass gives a node the smallest label among its neighbours, then the label of that label, so paths shorten
    by more than half a pass. Labels are written to the shared checkpoint folder between passes; nothing but one
    count comes to the driver. A node with very many links is safe: minima are taken before rows are shuffled.
    Null ends, loops and repeated links change nothing.
    """
    pairs = links.select("a", "b").where("a is not null and b is not null")
    pairs = materialize(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = materialize(pairs.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = pairs.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                F.least("component", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        moved = materialize(step.join(ahead, "next").select(
            "node", F.least("next", "ahead").alias("component"), (F.least("next", "ahead") < F.col("old")).alias("moved")),
            "labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
