"""Secrets in documents: candidate strings, judged by a random forest that has learned from labelled findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.session import materialize

TREES, DEPTH = 20, 6
NEIGHBOURS = 3              # words before a candidate that are looked at
DICTIONARY_LEAST = 20       # a word this frequent in the documents is in the dictionary
# Words that introduce credentials.
KEY_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential)"
# The same, directly before a value: password=, "token": ", Bearer, the secret is.
_LEADS = KEY_WORDS + r"[\w-]{0,30}[\"']?\s*([:=]+>?|\bis\b)?\s*[\"'`(<]*$"
_NAME = (r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential)"
         r"[\w-]{0,30}")
# A word is read as gaps and values. A value is what a credential's name, the user in an address or an opening quote leads
# to, with any signs, or else a run of the signs that keys are written in.
_PIECE = (r"(?i)([^A-Za-z0-9+/_-]*?(?:(?<=:)//)?)("
          r"(?<=" + _NAME + r"[\"']?[:=]{1,2}[\"']?)[^\s\"'&,;<>(){}\[\]][^\s\"'&,;<>]{3,}(?:(?=[\"'])|(?<=[a-z0-9+/=_-]))"
          r"|(?<=://[^\s/:@]{1,64}:)[^\s/@]+(?=@)"
          r"|(?<=^[\"'])[^\s\"':=&?,;]+={0,2}(?=[\"'])"
          r"|[A-Za-z0-9+/_-]+={0,2}(?![A-Za-z0-9]))")
LEAD_SIGNS = 200            # of the words before, as many signs are looked at
FEATURES = ("length", "changes", "digits", "capitals", "distinct_signs", "dictionary", "path", "assigned", "key_word",
            "key_word_after")


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row, word_no, part_no, value, before, after): every string that may be a secret.

    These are strings of eight signs or more with a digit among them, and any of four signs or more that a credential word
    leads to. A word can hold several; part_no counts its parts. `before` has what leads to the value: the three words
    before and the parts before it in its own word.
    """
    lead = lambda words, i: F.array_join(F.slice(
        words, F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), F.least(i, F.lit(NEIGHBOURS))), " ")
    words = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.inline(let(
        F.struct(F.split(text, r"\s+").alias("words"), F.col(text).rlike(KEY_WORDS).alias("named")),
        lambda doc: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(doc["words"]) - 1), lambda i: (
                (F.length(F.get(doc["words"], i)) >= 8) & F.get(doc["words"], i).rlike(r"\d"))
                | (doc["named"] & (F.length(F.get(doc["words"], i)) >= 4)
                   & F.concat_ws(" ", lead(doc["words"], i), F.get(doc["words"], i)).rlike(KEY_WORDS))),
            lambda i: F.struct(
                i.alias("word_no"), F.get(doc["words"], i).alias("word"),
                F.right(lead(doc["words"], i), F.lit(LEAD_SIGNS)).alias("lead"),
                F.coalesce(F.get(doc["words"], i + 1), F.lit("")).alias("next"))))))
    parts = words.select("key", "row", "word_no", F.inline(let(
        F.struct(F.regexp_extract_all("word", F.lit(_PIECE), 0).alias("pieces"),
                 F.regexp_extract_all("word", F.lit(_PIECE), 1).alias("gaps"),
                 F.regexp_extract_all("word", F.lit(_PIECE), 2).alias("values"), "lead", "next"),
        lambda word: F.transform(word["values"], lambda value, k: F.struct(
            k.alias("part_no"), value.alias("value"), F.concat(
                F.when(k < NEIGHBOURS, F.concat(word["lead"], F.lit(" "))).otherwise(""),
                F.array_join(F.slice(word["pieces"], F.greatest(k + 1 - NEIGHBOURS, F.lit(1)),
                                     F.least(k, F.lit(NEIGHBOURS))), ""),
                F.get(word["gaps"], k)).alias("before"),
            F.coalesce(F.get(word["values"], k + 1), word["next"]).alias("after"))))))
    return parts.where((F.length("value") >= 8) & F.col("value").rlike(r"\d")
                       | (F.length("value") >= 4) & F.col("before").rlike(_LEADS)).distinct()


def dictionary(docs: DataFrame, text: str = "text") -> DataFrame:
    """(part): the words of three letters or more that are frequent in the documents, in lower case."""
    return docs.select(F.explode(F.split(F.lower(text), r"[^a-z]+")).alias("part")).where(
        "length(part) >= 3").groupBy("part").count().where(F.col("count") >= DICTIONARY_LEAST).select("part")


def with_features(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """The candidates with the columns FEATURES."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(
        F.lower("value"), F.lit("([a-z]{3,})"), 1)).alias("part"))
    covered = parts.join(known_words, "part").groupBy("value").agg(F.sum(F.length("part")).alias("covered"))
    return found.join(covered, "value", "left").select(
        *found.columns, size.cast("double").alias("length"),
        share("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])").alias("changes"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("distinct_signs"),
        (F.coalesce("covered", F.lit(0)) / size).alias("dictionary"),
        (F.regexp_count(F.concat("before", "value"), F.lit(r"/|\\|\.\w{1,4}\b")) / size).alias("path"),
        F.col("before").rlike(r"[=:]\s*[\"']?\s*$").cast("double").alias("assigned"),
        F.col("before").rlike(KEY_WORDS).cast("double").alias("key_word"),
        F.col("after").rlike(KEY_WORDS).cast("double").alias("key_word_after"))


def find_secrets(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each candidate with the forest's probability that it is a secret.

    findings: (key, value, is_secret), candidates that people or a verifier have judged, in these documents. Returns
    (key, word_no, part_no, value_sha256, value_length, probability, is_secret); the value itself isn't repeated. Null and empty
    texts have no candidates. Equal rows count once. If the findings don't hold both labels there is nothing to tell
    apart: every candidate gets their only label, or null without any.
    """
    found = materialize(with_features(candidates(docs, key, text), dictionary(docs, text)), "secret-candidates")
    labels = findings.select(F.col(key).alias("key"), "value", F.col("is_secret").cast("int").alias("label")).where(
        "label is not null").groupBy("key", "value").agg(F.max("label").alias("label"))
    judged = materialize(found.join(labels, ["key", "value"]).select("label", *FEATURES), "judged-candidates")
    kinds = [r.label for r in judged.select("label").distinct().limit(2).collect()]
    if len(kinds) == 2:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, labelCol="label")
        model = forest.fit(vectors.transform(judged))
        scored = model.transform(vectors.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = found.withColumn("probability", F.lit(float(kinds[0]) if kinds else None).cast("double"))
    return scored.select(
        F.col("key").alias(key), "word_no", "part_no", F.sha2("value", 256).alias("value_sha256"),
        F.length("value").alias("value_length"), "probability", (F.col("probability") >= 0.5).alias("is_secret"))
