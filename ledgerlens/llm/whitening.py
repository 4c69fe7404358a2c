"""Whitening of embeddings: their leading components, uncorrelated and with a variance of one.

The components are eigenvectors of the covariance matrix. How many eigenvalues lie above a shift is read from the signs in
the factorisation L D L^T of the shifted matrix. Halving intervals by these counts isolates each leading eigenvalue;
Rayleigh quotient iteration then finds it to full precision, and the counts on both sides of it certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

COMPONENTS = 16
STEPS, SHIFT = 64, 1_000_000        # fixed point: steps of a unit, and what lifts the numbers above zero
LARGEST = 2.0 ** 50                 # entries from here on can't be told apart in steps
_ROWS = 4096                        # vectors multiplied at once
_PIVOT = (1 + 17 ** 0.5) / 8        # least size of a single pivot, relative to what stands beside it


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are above zero: the positive signs in D of L D L^T, with pivoting."""
    a, positive = matrix.copy(), 0
    while len(a):
        beside = np.abs(a[1:, 0])
        r = int(beside.argmax()) + 1 if len(beside) else 0
        wide, double = (beside[r - 1] if r else 0.0), False
        if abs(a[0, 0]) < _PIVOT * wide:
            column = np.abs(a[:, r])
            column[r] = 0
            if abs(a[0, 0]) * column.max() < _PIVOT * wide * wide:
                double = abs(a[r, r]) < _PIVOT * column.max()
                order = np.arange(len(a))
                order[[int(double), r]] = r, int(double)
                a = a[np.ix_(order, order)]
        if double:              # two by two, with eigenvalues of either sign
            positive += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            positive += a[0, 0] > 0
            a = a[1:, 1:] - (np.outer(a[1:, 0], a[0, 1:] / a[0, 0]) if a[0, 0] else 0)
    return int(positive)


def _near(matrix: np.ndarray, shift: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near the shift with its unit eigenvector, which is orthogonal to those already found."""
    x = np.cos(np.arange(len(matrix)) * (1.0 + len(found)))
    value, before, one = shift, np.inf, np.eye(len(matrix))
    for step in range(30):
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x = x / np.linalg.norm(x)
        if step > 2:            # near enough for the quotient to converge to the eigenvalue that is meant
            value = float(x @ matrix @ x)
            rest = np.linalg.norm(matrix @ x - value * x)
            if rest <= tiny / 8 or (rest <= tiny and rest >= before / 2):
                break
            before = rest
        try:
            x = np.linalg.solve(matrix - value * one, x)
        except np.linalg.LinAlgError:       # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (value + tiny / 8) * one, x)
    return float(x @ matrix @ x), x


def leading_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues from the largest on, eigenvectors as rows) of a covariance matrix. Those without variance are left out."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = 4 * size * np.finfo(float).eps * scale
    values, vectors = [], np.zeros((0, size))
    above = {2 * scale: 0}

    def count(shift: float) -> int:
        if shift not in above:
            above[shift] = positive_eigenvalues(matrix - shift * np.eye(size))
        return above[shift]

    while scale and len(values) < min(wanted, size, count(tiny)):
        k = len(values) + 1
        while True:
            low, high = max(s for s, n in above.items() if n >= k), min(s for s, n in above.items() if n < k)
            narrow = high - low <= 4 * tiny
            if narrow or (above[low], above[high]) == (k, k - 1):
                value, vector = _near(matrix, (low + high) / 2, vectors, tiny)
                if narrow or (low <= value <= high and count(value + tiny) < k <= count(value - tiny)):
                    break
            count((low + high) / 2)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of an Arrow column as matrices of bounded size."""
    for at in range(0, len(column), _ROWS):
        part = column.slice(at, _ROWS)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _total(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of_block`` over all vectors: first within each partition, then over the partitions."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch.column(0)):
                total = of_block(block) if total is None else total + of_block(block)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    parts = vectors.mapInArrow(partial, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([r[1] for r in sorted(parts.groupBy("pos").agg(F.sum("col")).collect())])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """A row for each vector of whole numbers and each component, numbered from 1 by falling variance.

    Mean and covariance are those of the different vectors, each counted once, so copies don't pull the components. n: how
    many these are; deviation: sum of (n * entry - sum of the entries)^2, exact, null beyond 64 bits; whitened: the
    coordinate; explained: the component's share of all variance; identity_error: how far the covariance of the whitened
    vectors is from the identity. The driver gets sums of dimension^2 numbers, never vectors.

    Null vectors, vectors with a null entry, and those not of the most common length have no rows. Without variance there
    are no components and no rows. Repeated rows and keys are kept. Other columns are not looked at.
    """
    usable = vectors.select(F.col(key).alias(key), F.col(vector).cast("array<bigint>").alias("x"))
    usable = usable.where(F.col("x").isNotNull() & ~F.exists("x", F.isnull))
    distinct = materialize(usable.select("x").distinct(), "different-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size, n = lengths or (0, 0)
    usable, distinct = usable.where(F.size("x") == size), distinct.where(F.size("x") == size)
    values, basis, sums, variance, error = np.zeros(0), np.zeros((0, size)), np.zeros(size, np.int64), 1.0, 0.0
    if size:
        sums = _total(distinct, lambda x: x.sum(axis=0), "bigint")
    whole, part = sums // max(n, 1), sums % max(n, 1) / max(n, 1)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    if size:
        covariance = _total(distinct, lambda x: centred(x).T @ centred(x), "double").reshape(size, size) / n
        values, basis = leading_components((covariance + covariance.T) / 2, components)
        variance = float(np.trace(covariance))
    to_white = (basis / np.sqrt(values)[:, None]).T
    if len(values):
        def moments(x: np.ndarray) -> np.ndarray:
            white = centred(x) @ to_white
            return np.vstack([white.sum(axis=0), white.T @ white])

        mean, *second = _total(distinct, moments, "double").reshape(-1, len(values)) / n
        error = float(np.abs(np.array(second) - np.outer(mean, mean) - np.eye(len(values))).max())

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def placed(column: pa.Array) -> pa.Array:
        deviations, white = [], []
        for x in _blocks(column):
            apart = x * n - sums if _fits(x, n, sums) else x.astype(object) * n - sums.astype(object)
            deviations += [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]
            white.append(centred(x) @ to_white)
        flat = np.concatenate(white).ravel() if white else np.zeros(0)
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(values)
        return pa.StructArray.from_arrays([pa.array(deviations, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                                          ["deviation", "whitened"])

    shares = F.array(*(F.lit(float(v / variance)) for v in values)).cast("array<double>")
    rows = usable.select(key, placed("x").alias("at")).select(key, "at.deviation", F.posexplode("at.whitened"))
    return rows.select(key, (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       F.col("col").alias("whitened"), F.get(shares, F.col("pos")).alias("explained"),
                       F.lit(error).alias("identity_error"))


def _fits(x: np.ndarray, n: int, sums: np.ndarray) -> bool:
    """Whether the squared deviations of these vectors can be summed in 64 bits."""
    if np.abs(x).max(initial=0) > (1 << 62) // max(n, 1):
        return False
    apart = (x * n - sums).astype(float)
    return bool((apart * apart).sum(axis=1).max(initial=0) < 2.0 ** 62)


def in_steps(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The vectors as whole numbers: entries in steps of a 64th, rounded down. Null where an entry is null, not a number,
    infinite or beyond LARGEST."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return vectors.withColumn(vector, F.when(~bad, steps))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every usable vector of the table `embeddings`."""
    return whiten(in_steps(read_table(spark, data_dir, "embeddings")), vector="embedding")
