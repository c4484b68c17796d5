"""Source mixing: whole epochs, then a weighted sample without replacement up to each token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolcast.llm.texts import count_words, pinned

#: A source is repeated at most so many times.
MAX_EPOCHS = 3
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Ranges of sampling keys in each doubling of the key, for which sizes are summed before documents are ordered.
#: Exponential keys of any rate put at most ln(2) / e / 1024 of a source, 1 row in 4,000, into one range.
BUCKETS = 1024


def quality_weight(text: Column) -> Column:
    """Sampling weight of a text: 1 for plain prose, falling to 0.1 as symbols take over."""
    plain = 1 - F.try_divide(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.length(text))
    return F.coalesce(F.greatest(F.lit(0.1), F.pow(plain, F.lit(4))), F.lit(1.0))


def key_range(key: Column) -> Column:
    """Number of the range that holds a sampling key; ranges are ordered as the keys are."""
    return F.floor(F.log2(key) * BUCKETS).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Token budgets of the sources (columns ``source`` and ``source_size``, a row for each).

    The sources share the sum of all sizes by weight.  No budget exceeds
    three times its source's size; what is over goes to the others by weight.
    Windows run over the list of sources only.
    """
    name = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (name - 1) % len(weights) + 1)
    # Sources reach their cap in this order as the level (budget per weight) rises.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * MAX_EPOCHS
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    listed = sizes.withColumn("weight", weight).withColumn("level", (F.sum("source_size").over(everything) - full) / left)
    cap = (MAX_EPOCHS * F.col("source_size")).cast("double")
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))
    level = F.min(fits).over(everything)["level"]
    return listed.select("source", "source_size", F.least(cap, level * F.col("weight")).alias("target"))


def mixed(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each row (columns ``doc_id``, ``source``, ``size`` and ``quality``).

    Adds source_size, target and copies.  A source is taken whole as often as
    its budget allows; the rest is filled with documents in the order of
    Efraimidis-Spirakis keys, -ln(u) / quality with u drawn from a hash of the
    row and the seed, so that reruns agree.  The last document is taken when
    at least half of it fits.  Sizes are summed over ranges of keys first; a
    large source is therefore ordered in thousands of small parts, whatever
    its weights.

    A NULL source is a source of its own.  Rows that repeat a doc_id are
    taken or left one by one.  Empty texts take part with size 0, long ones
    with their full size.  No rows give no rows.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = pinned(source_targets(sizes, weights)).withColumnRenamed("source", "of")
    u = (F.shiftrightunsigned(F.xxhash64(*rows.columns, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    keyed = rows.withColumn("key", -F.log(u) / F.col("quality"))
    keyed = keyed.withColumn("bucket", key_range(F.col("key")))
    sums = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    lower = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("in"), F.col("bucket").alias("part"), F.coalesce(F.sum("bucket_size").over(lower), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("end", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("in")) & (F.col("bucket") == F.col("part"))
    )
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    middle = F.col("start") + F.col("end") - F.col("size") / 2
    sampled = (middle <= F.col("target") - epochs * F.col("source_size")) & (epochs < MAX_EPOCHS)
    return placed.select(*rows.columns, "source_size", "target", (epochs + sampled.cast("int")).cast("int").alias("copies"))


def _measured(docs: DataFrame) -> DataFrame:
    """Narrow rows to mix, with a hash that tells texts of one doc_id apart."""
    text = F.col("text")
    return docs.select("doc_id", "source", count_words(text).alias("size"), quality_weight(text).alias("quality"), F.xxhash64("text").alias("text_id"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them, columns unchanged."""
    taken = mixed(pinned(_measured(docs)), weights).groupBy("doc_id", "source", "text_id").agg(F.max("copies").alias("copies"))
    taken = taken.where("copies > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("text_id").alias("of_text"), F.sequence(F.lit(1), "copies").alias("copies")
    )
    same = docs["doc_id"].eqNullSafe(taken["of_id"]) & docs["source"].eqNullSafe(taken["of_source"]) & (F.xxhash64(docs["text"]) == taken["of_text"])
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.join(taken, same).select(row, F.explode(taken["copies"])).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``."""
    rows = pinned(_measured(spark.read.parquet(f"{folder}/documents.parquet")))
    return mixed(rows).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
