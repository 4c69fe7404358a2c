"""From raw documents to token ids: toxic texts, repeated passages, near copies and benchmark texts go.

Each stage is a function of (spark, docs, sf_dir), where sf_dir holds the tables that it needs beside the documents.
Its result is written and read again before the next begins, so a lost executor costs no more than its own tasks.

Documents need the columns doc_id and text; others are carried along. Null and empty texts stay, and get no token ids. Rows
with the same id count as one document: they are kept or dropped together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import benchmark_overlap, byte_bpe, repeated_lines, similar_texts, toxicity
from ledgerlens.session import materialize
from ledgerlens.sources.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic. Without labels all stay."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages stay where they are first. A document of which nothing is left goes; others that were cut are counted anew."""
    cut = repeated_lines.without_repeated_lines(docs)
    cut = cut.where("lines_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = similar_texts.similar_groups(docs)
    gone = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return benchmark_overlap.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks())


STAGES = [
    ("toxicity", keep_civil),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
