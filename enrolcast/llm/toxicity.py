"""Toxicity by a classifier chain: each category's model also sees the probabilities of the earlier ones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned

#: Labelled documents to learn from, at most; chosen by a hash of the id.
MAX_LABELLED = 20_000
STEM = 5
FOLDS = 3
#: Terms that each category's model sees: those whose share of positive texts stands out most.
TELLING_TERMS = 100
#: A missed text weighs as much as so many false alarms.
POSITIVE_WEIGHT = 4.0
#: Order of the chain: whether a text is junk, then whether it is toxic.
CATEGORIES = ("junk", "toxic")
THRESHOLD = 0.5


@dataclass
class Link:
    """One category's part of the chain: the terms that tell it and a linear model over them."""

    category: str
    terms: CountVectorizerModel
    model: LogisticRegressionModel


def _terms(text: Column) -> Column:
    """Pieces of five letters, in lower case, of the words of the whole text.

    Endings vary too much to learn, so they are pieces of their own; scripts
    without blanks are read to the end.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(rf"\p{{L}}{{1,{STEM}}}"), 0)


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.withColumn("words", _terms(F.col("text"))).drop("text")


def _telling(rows: DataFrame, category: str) -> CountVectorizerModel:
    """Terms with the largest chi-squared statistic against the category."""
    share = rows.agg(F.avg(category)).first()[0]
    held = rows.select(category, F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum(category).alias("hits"))
    surprise = F.try_divide(F.pow(F.col("hits") - F.col("n") * share, F.lit(2)), F.col("n") * (share * (1 - share)))
    best = held.orderBy(F.desc(surprise), "word").limit(TELLING_TERMS).collect()
    return CountVectorizerModel.from_vocabulary([r["word"] for r in best], inputCol="words", outputCol="telling")


def _joined(rows: DataFrame, terms: CountVectorizerModel, earlier: list[str]) -> DataFrame:
    """Features, all in percent: the share of each telling term among the text's, and earlier probabilities."""
    percent = F.transform(vector_to_array("telling"), lambda n: 100 * n / F.greatest(F.size("words"), F.lit(1)))
    rated = terms.transform(rows).withColumn("telling", array_to_vector(percent))
    # On a scale of their own the penalty would remove the probabilities from the chain.
    rated = rated.withColumn("earlier", array_to_vector(F.array(*[100 * F.col(p) for p in earlier]).cast("array<double>")))
    return VectorAssembler(inputCols=["telling", "earlier"], outputCol="features").transform(rated).drop("earlier")


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> Link:
    terms = _telling(rows, category)
    weighed = _joined(rows, terms, earlier).select("features", category, F.when(F.col(category) == 1, POSITIVE_WEIGHT).otherwise(1.0).alias("weight"))
    learner = LogisticRegression(labelCol=category, weightCol="weight", maxIter=30, regParam=0.003, elasticNetParam=1.0, standardization=False)
    return Link(category, terms, learner.fit(pinned(weighed)))


def _scored(rows: DataFrame, link: Link, earlier: list[str]) -> DataFrame:
    out = link.model.transform(_joined(rows, link.terms, earlier))
    return out.withColumn(f"p_{link.category}", vector_to_array("probability")[1]).drop(
        "telling", "features", "rawPrediction", "probability", "prediction"
    )


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> list[Link]:
    """Fit one linear model for each category, in order (``labels``: doc_id and a 0/1 column each).

    While fitting, a later model sees the earlier probabilities as they look
    on new documents: from models that did not learn from the same fold.
    Rows with a NULL label are left out.  Learns from 20,000 documents at most.
    """
    labelled = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
    sample = pinned(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    # At most 20,000 rows of numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = pinned(_with_words(rows.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)))))
    chain, earlier = [], []
    for k, category in enumerate(categories):
        chain.append(_fit(rows, category, earlier))
        if k + 1 < len(categories):
            inside, outside = ([rows.where((F.col("fold") == f) == own) for f in range(FOLDS)] for own in (True, False))
            folds = [_scored(a, _fit(b, category, earlier), earlier) for a, b in zip(inside, outside, strict=True)]
            rows = pinned(reduce(DataFrame.union, folds))
            earlier.append(f"p_{category}")
    return chain


def scored(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """Probability of each category for each document (columns doc_id and text).

    NULL and empty texts are scored as texts without words.  Repeated rows are
    scored alike, each on its own.
    """
    rows, earlier = _with_words(docs.select("doc_id", "text")), []
    for link in chain:
        rows = _scored(rows, link, earlier)
        earlier.append(f"p_{link.category}")
    return rows.select("doc_id", *earlier)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity verdict on every row of ``documents``, learnt from ``labels``."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = fit_chain(docs, marks)
    return scored(docs, chain).withColumn("toxic", F.col("p_toxic") >= THRESHOLD)
