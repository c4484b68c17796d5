"""Quality rules whose thresholds follow each language and source, from mergeable quantile sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned, words

#: Shares by which a document is judged; large values are bad.
RATES = {
    "symbol_rate": "try_divide(n_symbols, word_chars)",
    "repeat_rate": "try_divide(n_repeat_words, n_words)",
    "dup_line_rate": "try_divide(n_dup_lines, n_lines)",
}
#: No group accepts more than this, so a source full of junk is still judged.
CEILINGS = {"symbol_rate": 0.2, "repeat_rate": 0.5, "dup_line_rate": 0.5}
#: Quantiles among which the widest gap parts good documents from junk.  Up to three quarters may be junk.
QUANTILES = tuple(k / 100 for k in range(25, 100))
#: Sketch size: ranks are right within about 0.2 %, and groups of up to about 1,000 rows exact.
SKETCH_K = 1000
#: The language's threshold counts as much as so many documents of the group itself.
PRIOR_ROWS = 20


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # In sorted order a repeated window stands beside its like.
    pairs = F.arrays_zip(
        F.slice(numbered, 1, F.greatest(F.size(numbered) - 1, F.lit(0))).alias("a"), F.slice(numbered, 2, F.size(numbered)).alias("b")
    )
    alike = F.filter(pairs, lambda p: p["a"]["h"] == p["b"]["h"])
    places = F.flatten(F.transform(alike, lambda p: F.array(p["a"]["i"], p["b"]["i"])))
    covered = F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))
    distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(distinct, 0).otherwise(F.size(F.array_distinct(covered))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules need, for each document (column ``text``), beside doc_id, lang and source.

    NULL and blank texts count 0 everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.when(x.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(x))), lambda h: h.isNotNull())
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform(words(text), lambda w: F.xxhash64(w)).alias("hashes"),
    )
    h = F.col("hashes")
    last = F.size(h) - 2
    windows = F.when(last < 1, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(h, 1, F.greatest(last, F.lit(1))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
    )
    windowed = counted.withColumn("windows", windows)
    return windowed.select(
        "doc_id",
        "lang",
        "source",
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(h, F.col("windows")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def _limit(rate: str) -> Column:
    """Middle of the widest gap between neighbouring quantiles, the ceiling being the last of them."""
    ceiling = F.lit(CEILINGS[rate])
    found = F.kll_sketch_get_quantile_double(rate, F.array(*map(F.lit, QUANTILES)))
    upper = F.concat(F.slice(found, 2, len(QUANTILES)), F.array(ceiling))
    gaps = F.zip_with(found, upper, lambda a, b: F.struct((F.least(b, ceiling) - F.least(a, ceiling)).alias("gap"), F.least(a, ceiling).alias("low")))
    widest = F.array_max(gaps)
    return widest["low"] + widest["gap"] / 2


def thresholds(measured: DataFrame) -> DataFrame:
    """Highest accepted rates for each language and source that occurs.

    One pass sketches the rates by (lang, source); sketches of a language are
    merged, not recomputed, and steady the thresholds of its small groups.
    """
    rated = measured.where("n_words > 0").select("lang", "source", *[F.expr(f"coalesce({e}, 0)").cast("double").alias(c) for c, e in RATES.items()])
    groups = pinned(
        rated.groupBy("lang", "source").agg(F.count("*").alias("rows"), *[F.kll_sketch_agg_double(c, F.lit(SKETCH_K)).alias(c) for c in RATES])
    )
    merged = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(c, F.lit(SKETCH_K)).alias(c) for c in RATES])
    whole = merged.select(F.col("lang").alias("of_lang"), *[_limit(c).alias(f"lang_{c}") for c in RATES])
    own = groups.select("lang", "source", "rows", *[_limit(c).alias(f"own_{c}") for c in RATES])
    return own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        *[((F.col("rows") * F.col(f"own_{c}") + PRIOR_ROWS * F.col(f"lang_{c}")) / (F.col("rows") + PRIOR_ROWS)).alias(f"max_{c}") for c in RATES],
    )


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document (columns doc_id, text, lang, source).

    ``base_failed`` marks texts under 50 words and texts of which more than
    half the words are in repeated three-word windows.  ``kept`` also needs
    every rate to stay under the threshold of the document's language and
    source.  NULL languages and sources form groups of their own; repeated
    rows are judged alike, each on its own.  NULL and empty texts fail, texts
    of any length are read whole, and no rows give no rows.
    """
    measured = pinned(text_measures(docs))
    limits = pinned(thresholds(measured))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    within = [F.expr(f"coalesce({e}, 0)") <= F.coalesce(f"max_{c}", F.lit(1.0)) for c, e in RATES.items()]
    good = ~F.col("base_failed")
    for rule in within:
        good &= rule
    return (
        measured.join(limits, same, "left")
        .withColumn("base_failed", failed)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", good.alias("kept"), "lang", "source")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, columns unchanged.

    Each row goes or stays by its own text, language and source, also where
    rows share a doc_id or have none.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_id"))
    rejected = judged(docs.withColumn("doc_id", key)).where("not kept")
    marks = rejected.select(
        F.col("doc_id.doc_id").alias("bad_id"), F.col("doc_id.text_id").alias("bad_text"), F.col("lang").alias("bad_lang"), F.col("source").alias("bad_source")
    ).distinct()
    same = docs["doc_id"].eqNullSafe(marks["bad_id"]) & (F.xxhash64(docs["text"]) == marks["bad_text"])
    same &= docs["lang"].eqNullSafe(marks["bad_lang"]) & docs["source"].eqNullSafe(marks["bad_source"])
    return docs.join(marks, same, "left_anti")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"))
