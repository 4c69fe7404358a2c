"""Toxicity by a chain of classifiers: each category's linear model also sees the probabilities of those before it.

For learning, these probabilities come from models that haven't seen the text (out of fold), as they will in use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.training import labelled_texts
from ledgerlens.sources.tables import read_table

MAX_TRAINING_ROWS = 8000    # labelled texts that the chain learns from, taken by hash of their key
FOLDS = 3
MAX_FEATURES = 400          # for each category: the words and word beginnings that tell its labels apart best
LEAST_TEXTS = 5             # a feature is in this many texts at least
STEM = 4                    # letters of a word beginning
THRESHOLD = 0.2             # the ridge holds probabilities back where a text has a single telling word
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The words of a text in lower case, and the beginnings of longer ones with a star behind."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:STEM]}*" for w in words if len(w) > STEM}


@dataclass
class Chain:
    categories: list[str]
    places: dict[str, int]          # of features
    weights: list[np.ndarray]       # for each category: features, the probabilities before, constant

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """(texts, categories)"""
        out = np.zeros((len(texts), len(self.categories)))
        for row, text in enumerate(texts):
            at = [self.places[f] for f in features(text) & self.places.keys()]
            for k, w in enumerate(self.weights):
                z = w[at].sum() + w[len(self.places): -1] @ out[row, :k] + w[-1]
                out[row, k] = 1 / (1 + np.exp(-np.clip(z, -30, 30))) if z > -np.inf else 0
        return out


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton's method; the last column of x is the constant."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None].astype(x.dtype)).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return w


def _never(size: int) -> np.ndarray:
    """Weights that give a probability of 0 to every text."""
    return np.append(np.zeros(size - 1), -np.inf)


def _telling(texts: Sequence[str | None], frequent: dict[str, int], y: np.ndarray) -> list[str]:
    """The features whose share of texts differs most between the labels, in standard errors."""
    total, with_1 = np.zeros(len(frequent)), np.zeros(len(frequent))
    for text, label in zip(texts, y):
        at = [frequent[f] for f in features(text) & frequent.keys()]
        total[at] += 1
        with_1[at] += label
    n1, n0 = max(y.sum(), 1), max(len(y) - y.sum(), 1)
    share = total / max(len(y), 1)
    score = np.abs(with_1 / n1 - (total - with_1) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-9)
    return sorted(frequent, key=lambda f: (-score[frequent[f]], f))[:MAX_FEATURES]


def train(texts: Sequence[str | None], labels: dict[str, Sequence[int | None]]) -> Chain:
    """labels: for each category in the order of the chain, 1, 0 or None (unknown) for each text."""
    known = {c: np.array([v is not None for v in y], dtype=bool) for c, y in labels.items()}
    marks = {c: np.array([v or 0 for v in y], dtype=np.float32) for c, y in labels.items()}
    # The texts are gone through again for each step, so that the features of all of them are never held at once.
    counts: Counter[str] = Counter()
    for text in texts:
        counts.update(features(text))
    frequent = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= LEAST_TEXTS))}
    del counts
    chosen = sorted({f for c in labels for f in _telling(
        [t for t, k in zip(texts, known[c]) if k], frequent, marks[c][known[c]])})
    places = {f: i for i, f in enumerate(chosen)}
    x = np.zeros((len(texts), len(places)), dtype=np.float32)
    for row, text in enumerate(texts):
        x[row, [places[f] for f in features(text) & places.keys()]] = 1
    before, weights, fold = np.zeros((len(texts), 0), np.float32), [], np.arange(len(texts)) % FOLDS
    for c in labels:
        full = np.hstack([x, before, np.ones((len(texts), 1), np.float32)])
        weights.append(_fit(full[known[c]], marks[c][known[c]]) if known[c].any() else _never(full.shape[1]))
        unseen = np.zeros(len(texts), np.float32)
        for k in range(FOLDS if len(weights) < len(labels) else 0):
            w = _fit(full[known[c] & (fold != k)], marks[c][known[c] & (fold != k)])
            unseen[fold == k] = 1 / (1 + np.exp(-np.clip(full[fold == k] @ w, -30, 30)))
        before = np.hstack([before, unseen[:, None]])
    return Chain(list(labels), places, weights)


def chain_probabilities(text: Column, chain: Chain) -> Column:
    """array<double>: the probability of each category, in the order of the chain."""

    @F.arrow_udf("array<double>")
    def scored(texts: pa.Array) -> pa.Array:
        found = chain.probabilities(texts.to_pylist())
        offsets = np.arange(len(found) + 1) * len(chain.categories)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel(), pa.float64()))

    return scored(F.coalesce(text, F.lit("")))


def train_on(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], key: str = "doc_id",
             text: str = "text") -> Chain:
    """Learn from at most MAX_TRAINING_ROWS documents that have labels. categories: conditions on the labels' columns,
    in the order of the chain; null means unknown. A category without any label has a probability of 0 everywhere."""
    rows = labelled_texts(docs, labels, categories, MAX_TRAINING_ROWS, key, text)
    return train([r.text for r in rows], {name: [r[name] for r in rows] for name in categories})


def _chain_of_labels(docs: DataFrame, labels: DataFrame, key: str, text: str) -> Column:
    """The probabilities of the faults that the labels know: that a text is unfit to read, and then that it is toxic."""
    chain = train_on(docs, labels, {"is_unfit": F.col("quality") == 0, "is_toxic": F.col("toxic") == 1}, key, text)
    return chain_probabilities(F.col(text), chain)


def with_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the columns unfit, toxicity (probabilities) and is_toxic.

    Null and empty texts are scored as texts without words. Without labels nothing is known against a text, and none is
    toxic. Columns of the same names are replaced.
    """
    found = _chain_of_labels(docs, labels, key, text)
    return docs.drop("unfit", "toxicity", "is_toxic").select(
        "*", found[0].alias("unfit"), found[1].alias("toxicity"), (found[1] >= THRESHOLD).alias("is_toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that with_toxicity doesn't call toxic, with their own columns only."""
    return docs.where(_chain_of_labels(docs, labels, key, text)[1] < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, read_table(spark, data_dir, "labels")).drop("text")
