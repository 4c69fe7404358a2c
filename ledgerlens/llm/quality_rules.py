"""Quality rules whose votes are weighed by how reliable each rule proves to be over the whole corpus.

Each rule reads a few counts of a text and votes that it is good, that it is bad, or abstains. No labels are needed:
expectation-maximisation finds how often each rule votes each way on good and on bad texts, from how the rules agree.
A text is then kept by its probability of being good, so one rule that misfires doesn't cost a good text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5     # share of words in windows of three that occur again
_UPPER, _LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_SPACE = b" \t\n\v\f\r"
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
            "n_sign_words", "n_signed_words", "n_stops", "n_loud", "n_upper", "n_letters"]

# Rule -> (condition of a bad text, condition of a good text). Where neither holds, the rule abstains. Rules that look for
# one fault have no opinion on texts without it; only rules on how ordinary prose looks can speak for a text.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "capitals": ("n_letters >= 20 and n_upper > 0.3 * n_letters", "false"),
    "shouting": ("n_loud > 0.1 * n_words", "false"),
    "words of signs": ("n_sign_words > 0.2 * n_words", "false"),
    "punctuation": ("n_words >= 20 and n_signed_words > 0.4 * n_words", "n_words >= 20 and n_signed_words between 0.02 * n_words and 0.3 * n_words"),
    "sentences": ("n_words >= 50 and n_stops < 0.005 * n_words", "n_words >= 20 and n_stops between 0.02 * n_words and 0.3 * n_words"),
    "word length": ("word_chars < 3 * n_words or word_chars > 12 * n_words", "word_chars between 4 * n_words and 9 * n_words"),
    "repeated words": ("n_repeat_words > 0.3 * n_words", "false"),
    "repeated lines": ("n_lines >= 4 and n_dup_lines > 0.3 * n_lines", "false"),
    "vocabulary": ("n_words between 50 and 2000 and n_distinct_words < 0.2 * n_words", "n_words between 50 and 2000 and n_distinct_words > 0.4 * n_words"),
}
_ENDS = bytes(ord(".") if bytes([c]) in _SIGNS else 32 if bytes([c]) in _SPACE else c for c in range(256))


def _without(data: bytes, signs: bytes) -> int:
    return len(data) - len(data.translate(None, signs))


def repeated_words(words: np.ndarray, distinct: int) -> int:
    """Number of words in windows of three words that occur twice or more. words: a number for each word."""
    if len(words) < 4:
        return 0
    pairs, known = pd.factorize(words[:-1] * distinct + words[1:])
    windows, _ = pd.factorize(pairs[:-1] * np.int64(distinct) + words[2:])
    again = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[k: k + len(again)] |= again
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """MEASURES of one text. Words are what stands between ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0, 0, _without(data, SYMBOLS), *[0] * (len(MEASURES) - 3))
    numbers, distinct = pd.factorize(np.array([*words, None], dtype=object)[:-1])
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - _without(data, _SPACE), _without(data, SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(numbers.astype(np.int64), len(distinct)), len(lines), len(distinct),
            len(words) - len(data.translate(None, _SIGNS).split()), (data + b" ").translate(_ENDS).count(b". "),
            _without(data, b".!?"), data.count(b"!"),
            _without(data, _UPPER), _without(data, _LETTERS))


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measured(texts: pa.Array) -> pa.Array:
    found = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T], MEASURES)


@dataclass
class Reliability:
    """What the corpus tells about the rules."""
    good: float             # share of good texts
    votes: np.ndarray       # (rules, 2, 3): how often a bad, good text gets the vote bad, none, good

    def weights(self) -> np.ndarray:
        """(rules, 3): what each vote adds to the log-odds that a text is good."""
        return np.log(self.votes[:, 1] / self.votes[:, 0])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Reliability:
    """Expectation-maximisation over the different rows of votes (-1 bad, 0 none, 1 good) and how many texts have each.

    It starts from the strict reading, in which one bad vote makes a text bad. Each vote counts as seen once more than it
    was, so no rule is ever certain.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    found = Reliability(0.5, np.full((votes.shape[1], 2, 3), 1 / 3))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        seen = np.stack([weight @ (votes == v) for v in (-1, 0, 1)], axis=-1).transpose(1, 0, 2) + 1.0
        found = Reliability((weight[1].sum() + 1) / (counts.sum() + 2), seen / seen.sum(axis=2, keepdims=True))
        odds = np.log(found.good / (1 - found.good)) + sum(w[votes[:, j] + 1] for j, w in enumerate(found.weights()))
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return found


def good_probability(votes: Sequence[Column], found: Reliability) -> Column:
    odds = F.lit(float(np.log(found.good / (1 - found.good))))
    for vote, (bad, none, good) in zip(votes, found.weights().tolist()):
        odds += F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Mapping[str, tuple[str, str]] = RULES) -> DataFrame:
    """For each document: its key, MEASURES, votes (map from rule to -1, 0, 1) and good, the probability that it is good.

    The reliability of the rules comes from all documents with a word; what reaches the driver is one row for each
    combination of votes, at most 3 to the power of the number of rules. Null and empty texts have no words and measures
    of 0. Repeated rows are judged alike and count as often as they occur. Other columns are not looked at.
    """
    measured = docs.select(F.col(key).alias(key), _measured(F.col(text)).alias("m")).select(key, "m.*")
    votes = [F.expr(f"int(case when n_words = 0 then 0 when {bad} then -1 when {good} then 1 else 0 end)").alias(f"vote_{i}")
             for i, (bad, good) in enumerate(rules.values())]
    voted = materialize(measured.select("*", *votes), "rule-votes")
    names = [f"vote_{i}" for i in range(len(rules))]
    rows = sorted(tuple(r) for r in voted.where("n_words > 0").groupBy(*names).count().collect())
    table = np.array(rows, dtype=np.int64).reshape(-1, len(names) + 1)
    found = estimate(table[:, :-1], table[:, -1].astype(float))
    as_map = F.create_map(*(part for rule, name in zip(rules, names) for part in (F.lit(rule), F.col(name))))
    return voted.select(key, *MEASURES, as_map.alias("votes"), good_probability([F.col(n) for n in names], found).alias("good"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether it is kept.

    A document fails at once with fewer than LEAST_WORDS words or when more than MOST_REPEATED of its words are
    repetition; beyond that it is kept when it is more likely good than bad.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = judge(read_table(spark, data_dir, "documents")).withColumn("base_failed", failed)
    return judged.select("doc_id", *MEASURES[:5], "base_failed", (~failed & (F.col("good") >= 0.5)).alias("kept"), "good", "votes")
