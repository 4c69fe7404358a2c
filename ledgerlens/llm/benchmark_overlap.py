"""Documents that hold passages of a benchmark, also with some words replaced, by spaced seeds.

A seed looks at some words of a short span and ignores the others, so a replaced word only hides the seeds that look at
it. Seeds of documents and benchmark items are joined by hash; around each hit the two texts are laid side by side and
their equal words counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table

# Words of the span that each seed looks at. Together they find every run of 13 words with two replaced, and 99.6 % of
# those with three.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 3, 4, 5))
RUN_WORDS = 13          # words laid side by side; a shorter item counts whole
LEAST_EQUAL = 0.75      # share of them that must be equal
BROADCAST_SEEDS = 2_000_000     # about 100 MB; beyond that the two sides are shuffled by hash


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")


def _seeds(texts: DataFrame, *keep: str) -> DataFrame:
    """(*keep, place, seed): the seeds at each place of the array ``words``.

    Places become rows before their words are hashed: a lambda function over the places would run outside the generated
    code, which takes several times as long.
    """
    ends = [mask[-1] for mask in SEEDS]
    hashed = texts.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    places = hashed.select("*", F.explode(F.when(F.size("hashes") > max(ends), F.sequence(
        F.lit(0), F.size("hashes") - 1 - min(ends)))).alias("place"))
    seeds = (F.when(F.col("place") + mask[-1] < F.size("hashes"), F.xxhash64(
        F.lit(number), *(F.get("hashes", F.col("place") + o) for o in mask))) for number, mask in enumerate(SEEDS))
    return places.select(*keep, "place", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, row, item_key, document_word, item_word, run_words, equal_words): one row for each place at which a
    document and a benchmark item run side by side for RUN_WORDS words of which LEAST_EQUAL are equal.

    Words are compared in lower case without punctuation. The best run of each alignment is returned, the first of
    equals. Null and empty texts, and those of fewer than six words, match nothing. `row` is a hash of key and text
    that tells rows with the same key (or none) apart; equal rows count once, and equal items each by themselves.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    items = materialize(benchmark.select(F.col(item_key).alias("item"), _words(F.col(item_text)).alias("item_words"))
                        .where("item_words is not null").distinct(), "benchmark-words")
    items = items.withColumn("item_row", F.xxhash64("item_words"))
    item_seeds = materialize(_seeds(items.withColumnRenamed("item_words", "words"), "item", "item_row").withColumnRenamed(
        "place", "item_place"), "benchmark-seeds")
    seeds = _seeds(texts.select("row", _words(F.col("text")).alias("words")), "row")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = seeds.join(item_seeds, "seed").select("row", "item_row", "item", (F.col("place") - F.col("item_place")).alias("shift"))
    hits = materialize(hits.distinct(), "benchmark-hits")

    sided = texts.join(hits, "row").join(items.withColumnRenamed("item", "named"), "item_row").where(F.col("named").eqNullSafe(F.col("item")))
    equal = let(_words(F.col("text")), lambda words: F.transform("item_words", lambda w, i: F.when(
        (i + F.col("shift") >= 0) & w.eqNullSafe(F.get(words, F.greatest(i + F.col("shift"), F.lit(0)))), 1).otherwise(0)))
    sided = sided.select("key", "row", "item", "shift", equal.alias("equal"))
    run = F.least(F.size("equal"), F.lit(RUN_WORDS))
    best = sided.withColumn("run_words", run).withColumn("best", let(F.col("equal"), lambda equal: F.array_max(F.transform(
        F.sequence(F.lit(0), F.size(equal) - F.least(F.size(equal), F.lit(RUN_WORDS))), lambda i: F.struct(
            F.aggregate(F.slice(equal, i + 1, RUN_WORDS), F.lit(0), lambda a, b: a + b).alias("equal_words"),
            (-i).alias("start"))))))
    return best.where(F.col("best.equal_words") >= F.ceil(LEAST_EQUAL * F.col("run_words"))).select(
        F.col("key").alias(key), "row", F.col("item").alias(item_key),
        (F.col("shift") - F.col("best.start")).alias("document_word"), (-F.col("best.start")).alias("item_word"),
        "run_words", F.col("best.equal_words").alias("equal_words")).distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without a passage of the benchmark, with their own columns."""
    found = materialize(benchmark_passages(docs, benchmark, key, text).select(F.col("row").alias("_row")).distinct(),
                        "benchmark-documents")
    return docs.withColumn("_row", F.xxhash64(key, text)).join(found, "_row", "left_anti").select(*docs.columns)


def documents_with_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark passage in the documents: which item, where in both, how many words, and how many are equal."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row")
