"""Find typed names in a list of known ones: as a part of a name, by close spelling, or the nearest few.

Likeness is that of matching blocks: the longest common block, then the same to its left and right, as a share of both
lengths. Two names can't be more alike than the letters they share, whatever their order, so names are compared from the
highest such bound down and the rest is skipped once nothing better can come. Requests and names meet in blocks, and each
pair of blocks is a row that any executor can take.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

CLOSE = 0.8
NEAREST = 5
BLOCK = 1000        # names and requests compared in one go
KINDS = ["contains", "close", "nearest"]
_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
_FOUND = ArrayType(StructType([StructField(c, StringType()) for c in ("request", "candidate", "kind")] + [StructField("ratio", DoubleType())]))


def plain(name: str) -> str:
    """Lower case, letters a-z and digits only."""
    return re.sub("[^a-z0-9]", "", name.lower())


def likeness(request: str, name: str) -> float:
    """Of two plain names. Of the known name only as much counts as the request could cover with two letters left out."""
    return SequenceMatcher(None, request, name[: len(request) + 2], autojunk=False).ratio()


class NameBlock:
    """Known names, ready to be searched."""

    def __init__(self, names: list[str]):
        self.names = sorted(names, reverse=True)    # of equally near names the later one wins
        self.plain = [plain(n) for n in self.names]
        self._counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _bounds(self, request: str) -> np.ndarray:
        """The most that each name can be like the request: all letters that both have, in any order."""
        size = len(request) + 2
        if size not in self._counts:
            cut = [p[:size] for p in self.plain]
            self._counts[size] = (np.array([[p.count(c) for c in _LETTERS] for p in cut]), np.array([len(p) for p in cut]))
        counts, sizes = self._counts[size]
        shared = np.minimum(counts, [request.count(c) for c in _LETTERS]).sum(axis=1)
        return 2.0 * shared / (len(request) + sizes)

    def search(self, request: str) -> list[tuple[str, str, float | None]]:
        """(name, kind, likeness): all names of the best kind that this block has, or its NEAREST."""
        wanted = plain(request)
        if not wanted or not self.names:
            return []
        inside = [(n, KINDS[0], None) for n, p in zip(self.names, self.plain) if wanted in p]
        if inside:
            return inside
        bounds, found = self._bounds(wanted), []
        for i in np.argsort(-bounds, kind="stable").tolist():
            enough = min(CLOSE, sorted((f[0] for f in found), reverse=True)[NEAREST - 1] if len(found) >= NEAREST else 0)
            if bounds[i] < enough:
                break
            found.append((likeness(wanted, self.plain[i]), self.names[i]))
        close = [(n, KINDS[1], ratio) for ratio, n in found if ratio >= CLOSE]
        return close or [(n, KINDS[2], ratio) for ratio, n in sorted(found, reverse=True)[:NEAREST]]


@F.arrow_udf(_FOUND)
def _searched(requests: pa.Array, names: pa.Array) -> pa.Array:
    out = []
    for some, known in zip(requests.to_pylist(), names.to_pylist()):
        block = NameBlock(known)
        out.append([dict(zip(("request", "candidate", "kind", "ratio"), (r, *found))) for r in some for found in block.search(r)])
    return pa.array(out, pa.list_(pa.struct([("request", pa.string()), ("candidate", pa.string()), ("kind", pa.string()), ("ratio", pa.float64())])))


def _in_blocks(names: DataFrame, column: str) -> tuple[DataFrame, int]:
    """(block, values) with the different non-null values in lists of about BLOCK, and the number of blocks."""
    names = names.select(F.col(column).alias("value")).where("value is not null").distinct()
    blocks = names.count() // BLOCK + 1
    block = F.pmod(F.xxhash64("value"), F.lit(blocks)).alias("block")
    return names.groupBy(block).agg(F.collect_list("value").alias("values")), blocks


def match_names(requests: DataFrame, names: DataFrame, request: str = "request", name: str = "name") -> DataFrame:
    """(request, candidate, kind, ratio) for each different request: every name that contains it ('contains'); else every name
    at least CLOSE in spelling ('close'); else the NEAREST names ('nearest'). Requests without a letter or digit have no rows.
    """
    (known, blocks), (asked, _) = _in_blocks(names, name), _in_blocks(requests, request)
    every = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
    pairs = asked.select(F.col("values").alias("asked"), every)
    pairs = pairs.join(known, "block")
    found = pairs.select(F.explode(_searched("asked", "values")).alias("f")).select("f.*")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    same = Window.partitionBy("request")
    best = found.withColumn("rank", rank).withColumn("best", F.min("rank").over(same)).where("rank = best")
    place = F.row_number().over(same.orderBy(F.desc("ratio"), F.desc("candidate")))
    return best.withColumn("place", place).where((F.col("kind") != KINDS[2]) | (F.col("place") <= NEAREST)).select(
        "request", "candidate", "kind", "ratio")
