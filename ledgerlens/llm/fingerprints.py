"""Document fingerprints by winnowing, as column expressions.

Every run of GRAM words has a hash. Of each WINDOW hashes in a row the smallest is chosen, the rightmost of equals, and
kept with its position. So two texts that share GRAM + WINDOW - 1 words in a row share a chosen hash, and the positions
tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.sources.tables import read_table

GRAM = 3
WINDOW = 4
_PLACES = 31    # low bits of a ranked hash: its position, counted down, so that the rightmost of equals is smallest


def winnowed(text: Column) -> Column:
    """array<struct<hash bigint, position int>>: the chosen hashes in the order of the text.

    Words are separated by white space. A text of fewer than GRAM words has one hash, of all its words; a text without
    words (null, empty, blank) has an empty array. Fewer than WINDOW hashes form one window.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return let(words, _choose)


def _choose(words: Column) -> Column:
    last = F.greatest(F.size(words) - GRAM, F.lit(0))
    far = (1 << _PLACES) - 1
    # The upper 32 bits of the hash rank it, sign included; below them stands the position.
    ranked = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
        F.shiftright(F.xxhash64(F.slice(words, i + 1, GRAM)), 32), _PLACES).bitwiseOR(far - i.cast("long")))
    chosen = let(ranked, lambda hashes: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1))),
        lambda i: F.array_min(F.slice(hashes, i, WINDOW)))))
    return F.when(F.size(words) == 0, F.array().cast("array<struct<hash:bigint,position:int>>")).otherwise(F.transform(
        chosen, lambda r: F.struct(F.shiftright(r, _PLACES).alias("hash"),
                                   (far - r.bitwiseAND(far)).cast("int").alias("position"))))


def likeness(one: Column, two: Column) -> Column:
    """Jaccard similarity of two arrays of chosen hashes; 1 if both are empty."""
    either = F.size(F.array_union(one, two))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, two)) / either)


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """(key, text, next_text): each document with the text of the next one by key; after the last comes the first.

    Keys are cut into ranges at quantiles of the data, each range is sorted by itself, and the head of each range is
    also sent to the range before. Rows with equal keys are ordered by text. Null texts count as empty. Rows without
    a key come first, in the first range.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, cuts = docs.agg(F.min("key"), F.percentile_approx(
        "key", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()
    cuts = sorted(set(cuts or []))      # values of the column itself, so each is the head of its range
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    ranged = docs.withColumn("part", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))
    heads = ranged.where(F.col("key").isNull() | F.col("key").isin([k for k in (low, *cuts) if k is not None]))
    first = heads.groupBy("part").agg(F.min(F.struct("key", "text")).alias("head"))
    order = Window.orderBy("part")      # one row per range
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    ghosts = first.select(F.lit(None).cast(docs.schema["key"].dataType).alias("key"), F.col("head.text").alias("text"),
                          before.alias("part"), F.lit(True).alias("ghost"))
    joined = ranged.withColumn("ghost", F.lit(False)).unionByName(ghosts)
    following = F.lead("text").over(Window.partitionBy("part").orderBy("ghost", "key", "text"))
    return joined.withColumn("next_text", following).where("not ghost").select(
        F.col("key").alias(key), F.col("text").alias(text), "next_text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last quarter comes from the next document, and how
    near the document's fingerprint is to that of the edited text and to that of the next document."""
    docs = with_next_text(read_table(spark, data_dir, "documents"))
    n = F.length("text")
    swapped = F.floor(n / 4).cast("int")
    edited = F.concat(F.left("text", n - swapped), F.left("next_text", swapped))
    texts = docs.select("doc_id", n.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    prints = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), winnowed(F.col("text")).alias("own"),
                          winnowed(F.col("edited")).alias("changed"), winnowed(F.col("next_text")).alias("following"))
    digest = lambda c: F.sha2(F.to_json(c), 256)
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", digest("own").alias("fingerprint"),
        digest("changed").alias("edited_fingerprint"), likeness(F.col("own.hash"), F.col("changed.hash")).alias("near_edited"),
        likeness(F.col("own.hash"), F.col("following.hash")).alias("near_next"))
