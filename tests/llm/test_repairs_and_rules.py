"""Whitening, conversation repair and quality rules against plain Python versions, with odd rows."""

import heapq
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import conversations, quality_rules, whitening
from ledgerlens.llm.conversations import Turn


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_components_of_matrices_with_equal_and_zero_eigenvalues(size):
    rng = np.random.default_rng(size)
    for _ in range(20):
        basis, _ = np.linalg.qr(rng.normal(size=(size, size)))
        wanted = np.sort(rng.choice([0, 1e-3, 1, 1, 2.5, 100], size))[::-1]
        matrix = (basis * wanted) @ basis.T
        matrix = (matrix + matrix.T) / 2
        shifted = matrix - rng.normal() * np.eye(size)
        assert whitening.positive_eigenvalues(shifted) == (np.linalg.eigvalsh(shifted) > 0).sum()
        values, vectors = whitening.leading_components(matrix)
        assert len(values) == min((wanted > 0).sum(), 16)
        np.testing.assert_allclose(values, wanted[:len(values)], atol=1e-11)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-11)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=5).round(3).tolist(), i) for i in range(60)] + [(7, [1.0] * 5, 0)] * 30
    odd = [(100, None, 0), (101, [1.0, None, 1.0, 1.0, 1.0], 0), (102, [float("nan")] * 5, 0), (103, [1e300] * 5, 0), (104, [1.0], 0),
           (105, [], 0), (None, [2.0] * 5, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, deviation int")
    got = whitening.whiten(whitening.in_steps(table), vector="embedding", components=3).toPandas()
    assert len(got) == 3 * 91 and set(got.component) == {1, 2, 3}
    x = np.floor(np.array([r[1] for r in rows + odd[-1:]]) * 64).astype(int) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    apart = different - sums / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    assert (got.n == n).all() and got.identity_error.max() < 1e-10
    assert Counter(got[got.component == 1].deviation) == Counter(((n * x - sums) ** 2).sum(axis=1).tolist())
    for k in (1, 2, 3):
        rows_k = got[(got.component == k) & (got.vec_id < 60) & ~((got.vec_id == 7) & got.duplicated(["vec_id", "component"], keep=False))]
        expected = {i: v for i, v in enumerate((x[:60] - sums / n) @ vectors[:, -k] / values[-k] ** 0.5)}
        found = np.array([abs(w - expected[i]) for i, w in zip(rows_k.vec_id, rows_k.whitened)])
        turned = np.array([abs(w + expected[i]) for i, w in zip(rows_k.vec_id, rows_k.whitened)])
        assert min(found.max(), turned.max()) < 1e-9
        assert abs(got[got.component == k].explained.iloc[0] - values[-k] / values.sum()) < 1e-12


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], "vec_id long, vector array<long>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.where("false")).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    table = spark.createDataFrame([(1, [1 << 50]), (2, [-(1 << 50)]), (3, [0])], "vec_id long, vector array<long>")
    assert {r.vec_id: r.deviation for r in whitening.whiten(table).collect()} == {1: None, 2: None, 3: 0}


def cheapest_by_search(turns):
    """Cheapest edits by trying them in order of (cost, edits)."""
    after, queue, seen = {"": "u", "s": "u", "a": "u", "u": "a"}, [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, state = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(queue, (cost + 2, edits + "I", i, after[state]))
        if i < len(turns):
            turn = turns[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, state))
            if not turn.unfit:
                keep = turn.initial == after[state]
                heapq.heappush(queue, (cost + 2 * (not keep) + turn.cut_short, edits + "RK"[keep], i + 1, after[state]))
                if turn.initial == "s" and state == "":
                    heapq.heappush(queue, (cost + turn.cut_short, edits + "K", i + 1, "s"))


@pytest.mark.parametrize("segment", [1, 3, 512])
def test_edits_are_the_cheapest_also_in_segments(segment, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    for _ in range(1500):
        turns = [Turn(rng.choice("suauaua?"), rng.random() < 0.15, False) for _ in range(rng.randint(0, 9))]
        for turn in turns:
            turn.cut_short = not turn.unfit and rng.random() < 0.2
        assert conversations.cheapest_edits(turns) == cheapest_by_search(turns)


def test_repaired_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "user", "Well, hello!"), (1, 3, "user", "Well, hello!"),
            (2, 5, "user", "Is it late?"), (2, 6, "assistant", "It is"), (2, None, "user", " \t"), (None, None, None, None),
            (4, 0, "user", "gone"), (5, 0, "assistant", "x" * 300_000 + ".")]
    table = spark.createDataFrame([(*r, r[3] != "gone", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, there boolean, cost int")
    got = {r.conv_id: r for r in conversations.repair(table, present=table.there).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert counts == {1: (1, 0, 1, 0, 2, 5, "KKRD"), 2: (0, 1, 0, 1, 1, 4, "DKK"), None: (0, 1, 0, 0, 0, 3, "D"), 4: (0,) * 6 + ("",),
                      5: (0, 0, 0, 0, 0, 2, "IK")}
    assert [tuple(t) for t in got[1].turns] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Well, hello!")]
    assert [tuple(t) for t in got[5].turns][0] == ("user", "") and got[None].turns == got[4].turns == []
    assert conversations.repair(table.where("false")).count() == 0


def test_a_conversation_of_many_turns_is_repaired():
    turns = [Turn("ua"[i % 2], i % 40 == 7, False) for i in range(5000)]
    cost, edits = conversations.cheapest_edits(turns)
    assert edits.count("D") >= 125 and len(edits) - edits.count("I") == 5000
    assert cost == 3 * edits.count("D") + 2 * (edits.count("I") + edits.count("R"))


def repeated_by_hand(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)})


def test_measures_equal_plain_counts():
    rng = random.Random(5)
    for _ in range(300):
        words = rng.choices(["a", "b", "É", "cd", "#x"], k=rng.randint(0, 30))
        text = "".join(w + rng.choice([" ", "\n", "\t \n", "  "]) for w in words)
        got = dict(zip(quality_rules.MEASURES, quality_rules.measure(text)))
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        assert got["n_words"] == len(words) and got["word_chars"] == sum(len(w.decode()) for w in words)
        assert got["n_dup_lines"] == len(lines) - len(set(lines)) and got["n_symbols"] == text.count("#")
        assert got["n_repeat_words"] == repeated_by_hand(words)
    assert set(quality_rules.measure(None)) == set(quality_rules.measure("")) == {0}


def test_reliability_is_found_without_labels():
    rng = np.random.default_rng(2)
    truth = rng.random(40_000) < 0.8
    right = [0.95, 0.9, 0.85, 0.8, 0.5]     # the last rule guesses
    votes = np.stack([np.where(rng.random(len(truth)) < 0.3, 0, np.where((rng.random(len(truth)) < p) == truth, 1, -1)) for p in right], 1)
    different, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality_rules.estimate(different, counts.astype(float))
    assert abs(found.good - 0.8) < 0.03
    voted = found.votes[:, :, 2] / (found.votes[:, :, 0] + found.votes[:, :, 2])
    np.testing.assert_allclose(voted[:, 1], right, atol=0.04)


def test_one_misfiring_rule_costs_no_good_text(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(900)]
    texts = [(i, " ".join(" ".join(rng.choices(words, k=rng.randint(5, 12))) + "." for _ in range(12))) for i in range(200)]
    texts += [(1000 + i, " ".join(f"BUY{i + k}!! $$$ ###" for k in range(60))) for i in range(30)] + [(2000, None), (2001, ""), (None, "one")]
    rules = quality_rules.RULES | {"unlucky": ("n_words % 7 = 3", "false")}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, good string")
    got = {r.doc_id: r for r in quality_rules.judge(docs, rules=rules).collect()}
    assert len(got) == len(texts)
    assert all(got[i].good > 0.5 for i in range(200)) and all(got[1000 + i].good < 0.5 for i in range(30))
    assert got[2000].n_words == 0 and set(got[2000].votes.values()) == {0}
    assert quality_rules.judge(docs.where("false")).count() == 0


def test_kept_documents_are_those_labelled_good(spark, sf01):
    rows = quality_rules.document_rules(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert all(not r.kept for r in rows if r.base_failed)
    judged = [r for r in rows if not r.base_failed]
    assert sum(r.kept == (r.quality == 1) for r in judged) > 0.97 * len(judged)
