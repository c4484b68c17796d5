"""Secrets in texts: long mixed tokens, cleared of false alarms by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned, words

#: A candidate is a run of at least 16 such characters, a digit among them.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
#: A word of the corpus's dictionary is held by this many texts at least.
MIN_TEXTS = 20
#: Labelled findings to learn from, at most; chosen by a hash of place and id.
MAX_LABELLED = 20_000

_SWITCHES = {
    "letter_digit": r"(?<=[A-Za-z])(?=[0-9])",
    "digit_letter": r"(?<=[0-9])(?=[A-Za-z])",
    "case": r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])",
    "same": r"(.)(?=\1)",
}
_NUMBERS = ["length", "digits", *_SWITCHES, "coverage"]
_NAMES = ["before_2", "before", "after", "folder"]


def candidates(docs: DataFrame) -> DataFrame:
    """Possible secrets of whole texts (columns doc_id, path and text), with their neighbouring words.

    ``place`` is the number of the word in its text and ``run`` that of the run
    in its word, both from 0: a word such as a line of minified JSON can hold
    many.  NULL texts have none.
    """
    spoken = docs.where(F.col("text").rlike(RUN)).select("doc_id", "path", words(F.col("text")).alias("words"))
    found = spoken.select("doc_id", "path", "words", F.posexplode("words").alias("place", "word")).where(F.col("word").rlike(RUN))
    near = {"before_2": -2, "before": -1, "after": 1}
    runs = found.select(
        "doc_id",
        F.coalesce(F.regexp_extract("path", r"^(.*)/", 1), F.lit("")).alias("folder"),
        "place",
        *[_name(F.coalesce(F.get("words", F.col("place") + k), F.lit(""))).alias(name) for name, k in near.items()],
        F.posexplode(F.regexp_extract_all("word", F.lit(RUN), F.lit(0))).alias("run", "value"),
    )
    return runs.where(F.col("value").rlike("[0-9]")).select("doc_id", "folder", "place", "run", "value", *near)


def _name(word: Column) -> Column:
    """The word, or its hash when it is long: every run beside it carries a copy."""
    return F.when(F.length(word) > 64, F.sha2(word, 256)).otherwise(word)


def dictionary(docs: DataFrame) -> DataFrame:
    """Letter words found in at least 20 texts."""
    terms = F.array_distinct(F.split(F.lower("text"), r"[^a-z]+"))
    word = docs.select(F.explode(terms).alias("word")).where(F.length("word").between(3, 16))
    return word.groupBy("word").count().where(F.col("count") >= MIN_TEXTS).select("word")


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def described(found: DataFrame, known: DataFrame) -> DataFrame:
    """Candidates with length, character transitions and the share of characters in dictionary words."""
    runs = found.select("value").distinct().select("value", F.explode(F.expr("regexp_extract_all(lower(value), '[a-z]{3,}', 0)")).alias("word"))
    covered = runs.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "value", "left").select(
        found["*"],
        F.length("value").alias("length"),
        _share("[0-9]").alias("digits"),
        *[_share(pattern).alias(name) for name, pattern in _SWITCHES.items()],
        (F.coalesce("covered", F.lit(0)) / F.length("value")).alias("coverage"),
    )


def fit_filter(findings: DataFrame, labels: DataFrame) -> PipelineModel:
    """Random forest that tells secrets from false alarms.

    ``labels`` has doc_id, place, run and secret (0 or 1); without ``run`` they
    are about the first run of each word.  Learns from 20,000 labelled findings
    at most.
    """
    if "run" not in labels.columns:
        labels = labels.withColumn("run", F.lit(0))
    # Findings are few beside the texts, so this join stays small.
    labelled = findings.join(labels, ["doc_id", "place", "run"]).orderBy(F.xxhash64("doc_id", "place"), "run").limit(MAX_LABELLED)
    names = FeatureHasher(inputCols=_NAMES, outputCol="names", numFeatures=512)
    features = VectorAssembler(inputCols=[*_NUMBERS, "names"], outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=30, maxDepth=6, featureSubsetStrategy="onethird", seed=1)
    return Pipeline(stages=[names, features, forest]).fit(pinned(labelled))


def secrets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every candidate of the documents with its probability of being a secret.

    Returns doc_id, place, run, value, probability and secret.  Without candidates
    there are no rows; with candidates but no labels nothing can be learnt and the
    fit fails.  NULL and empty texts have no candidates, long ones are read whole.
    Repeated rows are judged alike, each on its own.
    """
    findings = pinned(described(pinned(candidates(docs)), dictionary(docs)))
    if findings.isEmpty():
        nothing = findings.select("doc_id", "place", "run", "value", F.lit(0.0).alias("probability"))
        return nothing.withColumn("secret", F.lit(False))
    judged = fit_filter(findings, labels).transform(findings)
    p = vector_to_array("probability")[1]
    return judged.select("doc_id", "place", "run", "value", p.alias("probability"), (p >= 0.5).alias("secret"))
