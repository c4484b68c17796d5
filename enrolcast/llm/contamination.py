"""Benchmark passages in training texts, found by a broadcast set of token windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolcast.llm.texts import lower_ascii, pinned

WINDOW = 13
#: A document is contaminated from 1 hit word in 20.
SHARE = 20
#: Window hashes broadcast at once (about 100 MB); larger benchmarks are matched in several passes.
MAX_BROADCAST = 4_000_000


def tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _window_hashes(words: str, width: int) -> Column:
    """Hash of each run of ``width`` words, in text order."""
    w = F.col(words)
    starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(width), *[F.get(w, i + k) for k in range(width)]))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the benchmark items: item_id, width, words and hash.

    Items of fewer than 13 words are one window; items without words have none.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(WINDOW)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)).alias("start")
    cut = items.select("item_id", "width", "words", starts).select("item_id", "width", F.slice("words", "start", "width").alias("words"))
    return cut.distinct().withColumn("hash", F.xxhash64("width", "words"))


def _hits(texts: DataFrame, hashes: DataFrame, widths: list[int]) -> DataFrame:
    """Places whose window hash is in the set, and one row without a place and without words for each text.

    The row without a place has the text's own hash, so that such rows spread over all tasks.
    """
    n = F.size("words")
    windows = F.concat(*[_window_hashes("words", w) for w in widths], F.array(F.lit(None).cast("long")))
    found = texts.select("doc_id", "text_id", "words", F.posexplode(windows).alias("place", "hash"))
    found = found.join(F.broadcast(hashes), "hash", "left").where("width is not null or hash is null")
    before = F.lit(0)
    place = F.lit(None).cast("int")
    for w in widths:
        place = F.when(F.col("width") == w, F.col("place") - before).otherwise(place)
        before = before + F.greatest(n - w + 1, F.lit(0))
    run = F.when(F.col("width").isNotNull(), F.slice("words", place + 1, F.col("width"))).otherwise(F.array().cast("array<string>"))
    spread = F.coalesce("hash", F.xxhash64("doc_id", "text_id")).alias("hash")
    return found.select("doc_id", "text_id", n.alias("n_words"), spread, "width", place.alias("place"), run.alias("run"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in benchmark windows of 13 words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, n_words, n_hit (words in any occurrence), items (sorted item_ids
    as text, those found) and contaminated (at least one word in 20 is hit).
    Whole texts are scanned once against a broadcast set of window hashes;
    hits are then verified word by word.  Rows equal in doc_id and text are
    one document.  NULL texts have no words, NULL item_ids are not listed but
    their windows count.  An empty benchmark hits nothing.
    """
    windows = pinned(item_windows(benchmark))
    # Widths are 1 to 13, so this list is short.
    widths = sorted((r["width"] for r in windows.select("width").distinct().collect()), reverse=True)
    keys = windows.select("hash", "width").distinct()
    passes = max(1, -(-keys.count() // MAX_BROADCAST))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), tokens(F.col("text")).alias("words"))
    parts = [_hits(texts, keys.where(F.pmod("hash", F.lit(passes)) == k), widths) for k in range(passes)]
    found = reduce(DataFrame.union, parts)
    exact = windows.select("hash", F.col("words").alias("run"), "item_id", F.lit(True).alias("known"))
    verified = found.join(exact, ["hash", "run"], "left").where("known or width is null")
    by_text = verified.groupBy("doc_id", "text_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("known"), F.struct("place", "width"))).alias("runs"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    inside = F.flatten(F.transform("runs", lambda r: F.sequence(r["place"], r["place"] + r["width"] - 1)))
    n_hit = F.size(F.array_distinct(inside)).cast("long")
    return by_text.select("doc_id", "text_id", "n_words", n_hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    found = contamination(docs, benchmark).where("contaminated")
    marks = found.select(F.col("doc_id").alias("hit_id"), F.col("text_id").alias("hit_text"))
    same = docs["doc_id"].eqNullSafe(marks["hit_id"]) & (F.xxhash64(docs["text"]) == marks["hit_text"])
    return docs.join(marks, same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every row of ``documents``."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
