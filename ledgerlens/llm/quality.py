"""Quality of texts by a small convolutional network over their bytes, in numpy.

Filters slide over every byte of a text. In each chunk of CHUNK bytes (neighbouring chunks share what a filter spans)
the largest response of each filter is kept; the mean and the largest of these over the chunks of the text enter one
logistic unit. A filter's weights are a table of one number for each byte value at each of its places, so the response
is a sum of table lookups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.training import labelled_texts
from ledgerlens.sources.tables import read_table

WIDTH, FILTERS, CHUNK = 6, 16, 256
MAX_TRAINING_ROWS = 2500        # labelled texts that the network learns from, taken by hash of their key
EPOCHS, BATCH, RATE = 10, 32, 0.02
THRESHOLD = 0.3
_SLICE = 1 << 20                # bytes convolved at once


@dataclass
class Network:
    table: np.ndarray       # (WIDTH, 256, FILTERS)
    bias: np.ndarray        # (FILTERS,)
    out: np.ndarray         # (2 * FILTERS,): for the mean and the largest over chunks
    rest: float


def _chunk_starts(n: int) -> np.ndarray:
    return np.arange(0, max(n, 1), CHUNK)


def _responses(net: Network, data: np.ndarray) -> np.ndarray:
    """(len(data), FILTERS); data has WIDTH - 1 zero bytes behind the text."""
    n = len(data) - WIDTH + 1
    total = net.table[0][data[:n]]
    for k in range(1, WIDTH):
        total += net.table[k][data[k: n + k]]
    return total


def chunk_maxima(net: Network, text: bytes) -> np.ndarray:
    """(chunks, FILTERS): the largest response of each filter in each chunk, over the whole text."""
    out, text = [], text or b"\0"
    for at in range(0, len(text), _SLICE):
        part = text[at: at + _SLICE + WIDTH - 1].ljust(min(len(text) - at, _SLICE) + WIDTH - 1, b"\0")
        data = np.frombuffer(part, dtype=np.uint8)
        response = _responses(net, data)
        out.append(np.maximum.reduceat(response, _chunk_starts(len(response)), axis=0))
    return np.maximum(np.concatenate(out) + net.bias, 0)


def score(net: Network, texts: Sequence[str | None]) -> np.ndarray:
    """Probability of good quality of each text; null and empty texts count as one zero byte."""
    pooled = np.empty((len(texts), 2 * FILTERS), dtype=np.float32)
    for i, text in enumerate(texts):
        maxima = chunk_maxima(net, (text or "").encode("utf-8", "surrogatepass"))
        pooled[i, :FILTERS], pooled[i, FILTERS:] = maxima.mean(axis=0), maxima.max(axis=0)
    return 1 / (1 + np.exp(-np.clip(pooled @ net.out + net.rest, -30, 30)))


def train(texts: Sequence[str | None], labels: Sequence[int], seed: int = 0) -> Network:
    """Gradient descent (Adam) on the logistic loss; both labels weigh the same in total. Without texts the network answers one
    half to everything."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.float32)
    good = labels.mean() if len(labels) else 0.5
    weigh = np.where(labels == 1, 0.5 / max(good, 1e-6), 0.5 / max(1 - good, 1e-6)).astype(np.float32)
    weigh = np.minimum(weigh, 20)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32) * bool(len(labels)), 0.0)
    weights = [net.table, net.bias, net.out, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    coded = [np.frombuffer((t or "").encode("utf-8", "surrogatepass").ljust(1, b"\0") + bytes(WIDTH - 1),
                           np.uint8) for t in texts]
    step = 0
    for _ in range(EPOCHS if len(coded) else 0):
        order = rng.permutation(len(coded))
        for begin in range(0, len(order), BATCH):
            grads = [np.zeros_like(w) for w in weights]
            for i in order[begin: begin + BATCH]:
                _add_gradient(net, weights[3][0], coded[i], labels[i], weigh[i], grads)
            step += 1
            for w, g, (m, v) in zip(weights, grads, moments):
                g /= BATCH
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    net.rest = float(weights[3][0])
    return net


def _add_gradient(net: Network, rest: float, data: np.ndarray, label: float, weight: float, grads: list) -> None:
    response = _responses(net, data)
    starts = _chunk_starts(len(response))
    padded = np.full((len(starts) * CHUNK, FILTERS), -np.inf, dtype=np.float32)
    padded[: len(response)] = response
    where = padded.reshape(len(starts), CHUNK, FILTERS).argmax(axis=1) + starts[:, None]
    top = response[where, np.arange(FILTERS)] + net.bias
    maxima = np.maximum(top, 0)
    largest = maxima.argmax(axis=0)
    pooled = np.concatenate([maxima.mean(axis=0), maxima.max(axis=0)])
    error = weight * (1 / (1 + np.exp(-np.clip(pooled @ net.out + rest, -30, 30))) - label)
    grads[2] += error * pooled
    grads[3] += error
    back = np.repeat((error * net.out[:FILTERS] / len(starts))[None], len(starts), axis=0)
    back[largest, np.arange(FILTERS)] += error * net.out[FILTERS:]
    back *= top > 0
    grads[1] += back.sum(axis=0)
    for k in range(WIDTH):
        np.add.at(grads[0][k], (data[where + k], np.arange(FILTERS)), back)


def quality_score(text: Column, net: Network) -> Column:
    """double: the network's probability that a text is good."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(net, texts.to_pylist()).astype(np.float64))

    return scored(F.coalesce(text, F.lit("")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. A fifth of the documents, by checksum of the id, is held out from learning. Without labels every
    score is one half."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isin(0, 1))
    rows = labelled_texts(docs.where("not held_out"), labels, {"is_good": F.col("quality") == 1}, MAX_TRAINING_ROWS)
    net = train([r.text for r in rows], [r.is_good for r in rows])
    return docs.select("doc_id", "held_out", quality_score(F.col("text"), net).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
