"""Groups of texts whose sets of word shingles are alike, by parity sketches.

Two sets with a Jaccard similarity of at least s differ in at most d = (1 - s) / (1 + s) * (sum of their sizes)
shingles. Sets are put into bands by size, so that linked ones are in the same band or in neighbouring ones, and each
band has one bound d. A set's sketch in a band is a row of more than d blocks of 64 bits: each shingle flips one bit of
one block. A shingle that only one of two sets has changes one block at most, so the sketches of linked sets agree in
some block (the pigeonhole principle), and their Hamming distance is at most d. Sets that agree in a block are
candidates; the shingles themselves decide.

A block that no shingle has touched says nothing. The sketch of a linked pair must agree in a touched block, which is
sure once one of the two has more than d touched blocks; a set that has fewer is sketched again with another seed, as
often as it takes. Either way both sets share the sketch of the one that needed fewer seeds. So no link is lost.

A passage that many texts share can fill a block on its own, so texts that have nothing else in common agree there. What
tells them apart is the stretch of blocks that follows. The blocks stand in a ring, with at most d changes over more than
d blocks; so as many of them as there are blocks beyond d start stretches in which, after any number of blocks, fewer
changes than blocks have been met (the cycle lemma). One of these starts is a touched block. Each key therefore carries
the parity of the next few blocks, and only rows whose parities are that near are a pair.

Equal sets are one node. Each node is first compared with one other only, the smallest that is near it in a bucket; then
just the pairs that are not yet in the same group are compared. So a large group of near copies costs in proportion to
its size. Versions of one text that lie just beyond the limit share blocks too, and no group takes them in. Therefore a
pair is only formed if a second sketch, a fixed number of parity bits over the whole set, leaves room for a link: its
Hamming distance, too, is never more than the number of shingles in which the sets differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.perfect_hash import mix
from ledgerlens.llm.shingles import shingle_sets
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

_AHEAD = 4      # following blocks whose parity a key carries
_PARITY = 16     # words of 64 parity bits over a whole set
_SKETCHED = ("id long, n_shingles long, set_a long, set_b long, parity array<long>, "
             "blocks array<struct<block: long, ahead: int>>")


def band_of(size: int, percent: int) -> int:
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def most_different(band: int, percent: int) -> int:
    """Bound on the shingles in which linked sets differ, if the smaller is in this band and the larger here or next."""
    ratio = 100 / percent
    smaller = ratio ** (band + 1)
    return int((100 - percent) / (100 + percent) * (smaller + smaller * ratio) + 1e-6)


def block_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit key, 31-bit parity of the blocks that follow) of each touched block of the set's sketches.

    There is a sketch for the set's own band and one for the band below.
    """
    keys, ahead = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int32)]
    band = band_of(len(shingles), percent)
    for level in (band, band - 1):
        bound = most_different(level, percent)
        if level < 0 or not bound:
            continue                        # only equal sets are linked there, and those are one node
        n_blocks, seed = bound + 2 + bound // 16, 0
        while True:
            spread = mix(shingles, 100 + seed)
            blocks = np.zeros(n_blocks, dtype=np.uint64)
            np.bitwise_xor.at(blocks, (spread % np.uint64(n_blocks)).astype(np.int64),
                              np.uint64(1) << (spread >> np.uint64(58)))
            touched = np.flatnonzero(blocks)
            keys.append(mix(mix(blocks[touched], seed) + touched.astype(np.uint64), 1000 + level))
            short = ((blocks ^ (blocks >> np.uint64(32))) & np.uint64(0x7FFFFFFF)).astype(np.int32)
            following = [np.roll(short, -k) for k in range(1, min(_AHEAD, n_blocks - 1) + 1)]
            ahead.append(np.bitwise_xor.reduce(following)[touched])
            if len(touched) > bound or len(shingles) <= bound:
                break
            seed += 1
    return np.concatenate(keys), np.concatenate(ahead)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """(_PARITY,): each shingle flips one bit."""
    spread = mix(shingles, 31)
    bits = np.zeros(_PARITY, dtype=np.uint64)
    np.bitwise_xor.at(bits, (spread % np.uint64(_PARITY)).astype(np.int64), np.uint64(1) << (spread >> np.uint64(58)))
    return bits


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """docs: id, text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()        # of this task: of equal sets, only the first brings its blocks
        for batch in batches:
            sizes, names, keys, parity = [], [], [], []
            for known, shingles in zip(batch.column(0).is_valid().to_pylist(),
                                       shingle_sets(batch.column(1).to_pylist(), words)):
                sizes.append(len(shingles))
                names.append((int(np.add.reduce(mix(shingles, 21))), int(np.add.reduce(mix(shingles, 22)))))
                parity.append(parity_bits(shingles))
                new = known and len(shingles) > 0 and names[-1] not in seen
                keys.append(block_keys(shingles, percent) if new else (shingles[:0], np.zeros(0, dtype=np.int32)))
                if new:
                    seen.add(names[-1])
            if not sizes:
                continue
            longs = lambda x: pa.array(np.asarray(x, dtype=np.uint64).view(np.int64), pa.int64())
            offsets = pa.array(np.append(0, np.cumsum([len(k) for k, _ in keys])), pa.int32())
            blocks = pa.StructArray.from_arrays([longs(np.concatenate([k for k, _ in keys])), pa.array(
                np.concatenate([a for _, a in keys]), pa.int32())], names=["block", "ahead"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), *(longs([n[i] for n in names]) for i in (0, 1)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * _PARITY, pa.int32()),
                                         longs(np.concatenate(parity))),
                pa.ListArray.from_arrays(offsets, blocks)],
                names=["id", "n_shingles", "set_a", "set_b", "parity", "blocks"])

    return docs.mapInArrow(sketch, _SKETCHED)


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose shingles are alike. Only the texts of these documents are read."""

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        found = list(shingle_sets(texts.to_pylist(), words))
        offsets = pa.array(np.append(0, np.cumsum([len(s) for s in found])), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).view(np.int64), pa.int64()))

    pairs = materialize(pairs.select("a", "b"), "candidate-pairs")
    nodes = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "candidates")
    shingles = materialize(docs.join(nodes, "id").select("id", sets("text").alias("shingles")), "shingles")
    for side in "ab":
        pairs = pairs.join(shingles.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - shared
    return materialize(pairs.where(100 * shared >= percent * either).select("a", "b"), "links")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when at least ``percent`` % of the shingles that either has are in both. component_id is the
    smallest key that a row reaches over links, its own included. Texts without words (null, empty or blank) are
    linked with nothing. Rows with equal keys count as one document: they are in one component. Rows without a key
    keep a null component and link nothing. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketched = materialize(_sketches(rows, words, percent), "sketches")
    named = sketched.select("id", "n_shingles", "set_a", "set_b")
    owners = materialize(named.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("node")), "set-owners")
    owned = materialize(named.join(owners, ["set_a", "set_b"], "left").select("id", "n_shingles", "node"), "owners")

    # Buckets: nodes that agree in a block of the sketch. One shuffle by block serves both steps: equal sets of
    # different tasks become one node, and blocks of a single node go.
    same_block = Window.partitionBy("block")
    found = sketched.select("id", F.inline("blocks")).select(
        "id", "block", "ahead", F.min("id").over(same_block).alias("low"), F.max("id").over(same_block).alias("high"))
    found = materialize(found.where("low < high").select("id", "block", "ahead"), "shared-blocks")
    nodes = owned.select("id", "node", F.col("n_shingles").cast("int").alias("n")).distinct()
    held = found.join(nodes, "id").select("node", "n", "block", "ahead").repartition("block").distinct()
    b = held.select("*", F.min(F.struct("node", "n", "ahead")).over(same_block).alias("a"),
                    F.max("node").over(same_block).alias("last")).where("a.node < last")
    buckets = materialize(b.select("node", "n", "block", "ahead", F.when(
        (F.col("a.node") < F.col("node")) & _may_link(percent, b=""), F.col("a.node")).alias("first")), "buckets")
    firsts = buckets.where("first is not null").groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a"))
    links = _linked(firsts, rows, words, percent)
    labels = connected_components(links)

    # What is left: pairs of a bucket that are not in one group yet.
    labelled = buckets.select("node", "n", "block", "ahead").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).repartition("block")
    mixed = labelled.select("*", F.min("component").over(same_block).alias("low"),
                            F.max("component").over(same_block).alias("high")).where("low < high").drop("low", "high")
    # Rows that have a partner at all, each once; only these are sent with their parity bits.
    apart = F.expr("a.block = b.block and a.component <> b.component") & _may_link(percent)
    mixed = mixed.alias("a").join(mixed.alias("b"), apart, "left_semi")
    parity = sketched.select(F.col("id").alias("node"), "parity").distinct()
    mixed = materialize(mixed.join(parity, "node"), "mixed-buckets")
    changes = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(_PARITY))
    rest = mixed.alias("a").join(mixed.alias("b"), apart & F.expr("a.node < b.node") & (
        changes * (100 + percent) <= (100 - percent) * (F.col("a.n") + F.col("b.n"))))
    rest = rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    links = links.union(_linked(rest, rows, words, percent))
    copies = owned.where("id <> node").select(F.col("node").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links.union(copies))
    return owned.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _may_link(percent: int, a: str = "a.", b: str = "b.") -> Column:
    """Whether the sizes of two rows of a bucket, and the blocks that follow in their sketches, leave room for a link."""
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    changes = F.bit_count(F.col(f"{a}ahead").bitwiseXOR(F.col(f"{b}ahead")))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (changes <= _AHEAD)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
