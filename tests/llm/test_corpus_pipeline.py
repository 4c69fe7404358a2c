"""Each stage of the corpus pipeline on small invented texts."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
N = 400
SCHEMA = "doc_id long, text string, lang string, toxicity string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=60)) + "." for _ in range(N)]


@pytest.fixture()
def folder(spark, tmp_path, texts):
    """Tables beside the documents. The insult is made up for the test."""
    marks = [(i, 1, int(i % 4 == 0)) for i in range(N)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[50])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t + (" zonk" if i % 4 == 0 else ""), "x", "own") for i, t in enumerate(texts)]
    rows += [(1000, None, None, None), (1001, "", "x", "own"), (None, "no key here", None, None), (1002, texts[51], "x", "own")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def ids(df):
    return {r.doc_id for r in df.collect()}


def test_only_toxic_texts_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns and {r.toxicity for r in kept.collect()} == {"own", None}
    assert ids(docs) - ids(kept) == {i for i in range(N) if i % 4 == 0}


def test_nothing_goes_without_labels(spark, folder, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/other/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert STAGES["toxicity"](spark, docs, f"{tmp_path}/other").count() == docs.count()


def test_emptied_documents_go(spark, folder):
    passage = "one line\nanother line\na third line"
    docs = spark.createDataFrame([(1, passage, 33), (2, f"own\n{passage}", 37), (3, passage, 33), (4, "", 0), (5, None, None)],
                                 "doc_id long, text string, n_chars long")
    kept = {r.doc_id: (r.text, r.n_chars) for r in STAGES["line dedup"](spark, docs, folder).collect()}
    assert kept == {1: (passage, 33), 2: ("own", 3), 4: ("", 0), 5: (None, None)}


def test_whole_run(spark, folder, texts):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # 50 is in the benchmark, 1002 is a copy of 51
    assert set(got) == {i for i in range(N) if i % 4} - {50} | {1000, 1001, None}
    assert got[1000].ids == got[1001].ids == [] and len(got[51].ids) > 60 and got[1].toxicity == "own"


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for stage in STAGES.values():
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
