"""Near copies, repeated passages, fingerprints and benchmark passages against plain Python versions."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import benchmark_overlap, fingerprints, repeated_lines, similar_texts

SCHEMA = "doc_id long, text string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_hand(rows, size, percent):
    group = {key: key for key, _ in rows if key is not None}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    sets = [(key, shingles(text, size)) for key, text in rows if key is not None]
    for (a, one), (b, two) in combinations(sets, 2):
        if one and two and 100 * len(one & two) >= percent * len(one | two):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {key: top(key) for key in group}


def near_copies(seed):
    """Invented texts: chains of copies with a few words changed each time, and unrelated ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows, key = [], 0
    for length in (1, 2, 3, 5, 8, 13, 30, 60, 150, 400):
        text = rng.choices(words, k=length)
        for _ in range(8):
            rows.append((key, " ".join(text)))
            key += 1
            for _ in range(rng.randint(0, max(1, length // 60))):
                text[rng.randrange(length)] = rng.choice(words)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = near_copies(size) + [(900, None), (901, ""), (902, " \n"), (903, "Same Words"), (904, "same\twords"), (None, "same words")]
    got = similar_texts.similar_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == groups_by_hand(rows, size, percent)
    sizes = {key: len(shingles(text, size)) for key, text in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in got)


def test_patterned_long_words_are_not_linked(spark):
    bits = [bin(i).count("1") % 2 for i in range(1024)]     # cancels out in polynomial hashes modulo 2^64
    rows = [(flip, "".join("ab"[b ^ flip] for b in bits)) for flip in (0, 1)]
    got = similar_texts.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1}


def test_groups_of_no_documents(spark):
    assert similar_texts.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_passages_go(spark):
    passage = "first line here\nsecond line here\nthird line here\nfourth line here"
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"{passage}\nother end"), (3, "own start\nsecond line here\nother"),
            (4, "a\na\na\na\na"), (5, None), (6, ""), (7, "\n\n\n"), (8, "\n\n\n"), (9, "short"), (10, "short")]
    docs = spark.createDataFrame([(k, t, "x", "y", 1) for k, t in rows], SCHEMA + ", lines_removed string, row string, gone int")
    got = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert got[1] == (rows[0][1], 0)
    assert got[2] == ("other end", 4)
    assert got[3] == (rows[2][1], 0)
    assert got[4] == ("a\na\na", 2)
    assert got[5] == (None, 0) and got[6] == ("", 0)
    assert got[7] == got[8] == ("\n\n\n", 0)
    assert got[9] == ("short", 0) and got[10] == ("", 1)
    assert repeated_lines.without_repeated_lines(docs.where("false")).count() == 0


def test_fingerprints_are_the_rightmost_minima(spark):
    rng = random.Random(4)
    texts = ["", None, "one", "one two three four", " ".join(rng.choices("abc", k=200))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], SCHEMA)
    grams = "transform(sequence(0, greatest(size(w) - 3, 0)), i -> xxhash64(slice(w, i + 1, 3)))"
    rows = df.select("doc_id", fingerprints.winnowed(df.text).alias("got"), "text").selectExpr(
        "doc_id", "got", "filter(split(coalesce(text, ''), '\\\\s+'), x -> x <> '') w").selectExpr(
        "doc_id", "got", "w", f"{grams} hashes").collect()
    for row in rows:
        hashes = [h >> 32 for h in row.hashes] if row.w else []
        expected = []
        for i in range(max(1, len(hashes) - 3) if hashes else 0):
            window = hashes[i: i + 4]
            low = max(j for j, h in enumerate(window) if h == min(window))
            if (window[low], i + low) not in expected:
                expected.append((window[low], i + low))
        assert [tuple(x) for x in row.got] == expected


def test_edited_texts(spark, tmp_path):
    rows = [(3, "abcdefgh"), (1, "x y z w"), (2, None), (9, "last one here")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    import hashlib
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert {k: r.edited_sha256 for k, r in got.items()} == {
        1: digest("x y z "), 2: digest(""), 3: digest("abcdefla"), 9: digest("last one hx y")}
    assert got[2].fingerprint == got[2].edited_fingerprint and got[2].near_edited == 1


def test_benchmark_passages_with_replaced_words(spark):
    item = "the quick brown fox jumps over the lazy dog while seven cats watch from the garden wall"
    words = item.split()
    changed = words.copy()
    changed[4], changed[9] = "leaps", "as"
    rows = [(1, f"before it {item} after it"), (2, "x " + " ".join(changed).upper()), (3, "a text about garden cats and a dog"),
            (4, None), (5, ""), (6, "the quick"), (7, " ".join(words[:5]) + " and then something else follows for a while")]
    docs, items = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        [(0, item), (1, None), (2, ""), (3, "two words")], "item_id long, text string")
    got = benchmark_overlap.benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 0)}
    kept = benchmark_overlap.without_benchmark(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7}
    assert benchmark_overlap.without_benchmark(docs, items.where("false")).count() == 7


def passages_by_hand(text, item):
    """{(document_word, item_word, run_words, equal_words)} of a text and a benchmark item."""
    doc, item = ([w for w in re.split(r"[\s!-/:-@\[-`{-~]+", (t or "").lower()) if w] for t in (text, item))
    if min(len(doc), len(item)) < 6:
        return set()
    shifts = {p - q for mask in benchmark_overlap.SEEDS for p in range(len(doc) - mask[-1]) for q in range(len(item) - mask[-1])
              if all(doc[p + o] == item[q + o] for o in mask)}
    n, found = min(len(item), benchmark_overlap.RUN_WORDS), set()
    for shift in shifts:
        equal = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        most, start = max((sum(equal[i: i + n]), -i) for i in range(len(item) - n + 1))
        if most >= benchmark_overlap.LEAST_EQUAL * n:
            found.add((shift - start, -start, n, most))
    return found


def test_benchmark_passages_against_plain_python(spark):
    rng = random.Random(5)
    some = lambda least, most: " ".join(rng.choice(("the", "Fox", "jumps", "over,", "a", "dog")) for _ in range(rng.randint(least, most)))
    items = [(k, some(4, 20)) for k in range(12)]
    items += [(None, items[0][1]), (40, items[0][1]), items[1], (3, some(9, 9)), (50, None), (51, ""), (52, "  ...  ")]
    docs = [(k, f" {some(0, 9)} {items[k % 12][1]} {some(0, 4)}") for k in range(20)] + [(k, some(1, 60)) for k in range(20, 60)]
    docs += [docs[0], docs[0], (0, docs[1][1]), (None, docs[2][1]), (None, docs[3][1]), (70, None), (71, ""), (72, "?!"), (None, None)]
    got = benchmark_overlap.benchmark_passages(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    expected = [(key, item, *found) for key, text in set(docs) for item, found in {
        (item, found) for item, passage in items for found in passages_by_hand(text, passage)}]
    order = lambda rows: sorted(rows, key=str)
    assert len(expected) > 20 and order(tuple(r) for r in got.drop("row").collect()) == order(expected)


def test_seeds_are_not_hashed_in_lambda_functions(spark, monkeypatch, capsys):
    def explained(df, name):
        df.explain()
        return df

    monkeypatch.setattr(benchmark_overlap, "materialize", explained)
    docs = spark.createDataFrame([(1, "one two three four five six seven")], SCHEMA)
    benchmark_overlap.benchmark_passages(docs, docs, item_key="doc_id")
    plans = capsys.readouterr().out
    assert "sequence(" in plans and not re.search(r"transform\(sequence\(", plans)


def test_parity_bits_never_tell_more_changes_than_there_are():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.concatenate([a[size // 5:], rng.integers(0, 1 << 63, size // 7, dtype=np.uint64)])
        changed = similar_texts.parity_bits(a) ^ similar_texts.parity_bits(b)
        assert int(np.bitwise_count(changed).sum()) <= len(np.setxor1d(a, b))
    assert not similar_texts.parity_bits(a[:0]).any()
