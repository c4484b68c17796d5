"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolcast.llm.components import components
from enrolcast.llm.texts import mix, pinned, shingle_sets

WIDTH = 5
#: Linked from 75 shared shingles in 100.
PERCENT = 75
#: Each permutation gives two signature values, its minimum and its maximum.
PERMUTATIONS = 64
#: Values in a band.  32 bands of 4 miss a pair of similarity 0.75 five times in a million.
ROWS = 4
#: log2 of the cells that count shingles approximately, to order them by rarity.
CELL_BITS = 18

_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 512


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the set under each permutation (an odd factor modulo 2**64)."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for k in range(0, len(shingles), _STEP):
        values = shingles[k : k + _STEP, None] * _FACTORS
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    return np.concatenate([low, high])


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each signature; keys of different bands never meet."""
    bands = signatures.reshape(len(signatures), -1, ROWS)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.uint64)
    for batch in batches:
        sets, first = shingle_sets(batch["text"], WIDTH), 0
        while part := list(islice(sets, 1000)):
            full = [k for k, s in enumerate(part) if len(s)]
            bands = [none] * len(part)
            if full:
                for k, keys in zip(full, band_keys(np.array([signature(part[k]) for k in full])), strict=True):
                    bands[k] = keys
            sums = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s), initial=0)] for s in part], np.uint64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(first, len(part)),
                    "n_shingles": pa.array([len(s) for s in part], pa.int64()),
                    "sum": pa.array(sums[:, 0].view(np.int64)),
                    "xor": pa.array(sums[:, 1].view(np.int64)),
                    "bands": _lists(bands),
                }
            )
            first += len(part)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, first = shingle_sets(batch["text"], WIDTH), 0
        while part := list(islice(sets, 1000)):
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(part)), "shingles": _lists(part)})
            first += len(part)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold.

    Merge joins, so that pairs never gather on the Spark driver to be broadcast.
    """
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total = F.size("set_a") + F.size("set_b")
    return pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where(100 * shared >= PERCENT * (total - shared)).select("a", "b")


def _rare_first(counts: np.ndarray):
    """Of each set, the rarest shingles that any linked set must share, with their places."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lists = batch["shingles"]
            values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            heads = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                own = values[a:b]
                order = np.lexsort((own, counts[own >> np.uint64(64 - CELL_BITS)]))
                heads.append(own[order[: len(own) - -(-PERCENT * len(own) // 100) + 1]])
            sizes = np.array([len(x) for x in heads], np.int64)
            rows = pa.array(np.repeat(np.arange(len(heads)), sizes))
            yield pa.record_batch(
                {
                    "shingle": pa.array(np.concatenate(heads).view(np.int64)),
                    "id": batch["doc_id"].take(rows),
                    "component": batch["component"].take(rows),
                    "members": batch["members"].take(rows),
                    "size": pa.array(np.repeat(np.diff(edges), sizes).astype(np.int64)),
                    "place": pa.array(np.concatenate([np.arange(n) for n in sizes]).astype(np.int64)),
                }
            )

    return postings


def _across(open_sets: DataFrame) -> DataFrame:
    """Pairs from different components that may still be linked; no linked pair is missing.

    Shingles are ordered from rare to frequent, the same way for every set.
    The first shingle that two linked sets share then stands so early in both
    that enough of each set is left for the overlap they need.  Texts that
    share a frequent passage but little else meet nowhere.
    """
    cell = F.shiftrightunsigned("shingle", 64 - CELL_BITS).alias("cell")
    found = open_sets.select(F.explode("shingles").alias("shingle")).groupBy(cell).count().toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found["cell"].to_numpy()] = found["count"].to_numpy()
    rows = open_sets.mapInArrow(
        _rare_first(counts), "shingle long, id long, component long, members long, size long, place long"
    )
    # All pairs across components have a member outside the largest component that holds the shingle.
    widest = (
        rows.groupBy("shingle")
        .agg(F.max(F.struct("members", "component")).alias("top"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("shingle", F.col("top.component").alias("main"))
    )
    rows = rows.join(widest, "shingle")
    a, b = rows.where("component <> main").alias("a"), rows.alias("b")
    enough = 100 * F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) * (
        100 + PERCENT
    ) >= 100 * PERCENT * (F.col("a.size") + F.col("b.size"))
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & enough
    return a.join(b, met).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _stars(members: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's leader (a, b).

    The leader is the text that meets most others over all its buckets.  In a
    group of edited copies that is the text they were made from, whatever the
    ids are; all copies then link to it at once.
    """
    met = members.groupBy("doc_id").agg(F.sum("members").alias("met"))
    order = F.struct("met", (-F.col("doc_id")).alias("id"))
    leaders = members.join(met, "doc_id").groupBy("band").agg((-F.max(order)["id"]).alias("leader"))
    pairs = members.join(leaders, "band").where("doc_id <> leader")
    return pairs.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate group of each document (columns ``doc_id`` and ``text``; others are ignored).

    Returns one row per input row: doc_id, n_shingles (distinct runs of five
    lower-cased words; a shorter text counts as one run), component_id (the
    smallest doc_id reachable over links) and kept (whether that is its own).
    Two documents are linked when they share at least 75 % of their united
    shingles.

    1. Texts with equal sets collapse to the smallest doc_id.
    2. Bands of min-max signatures put similar sets into common buckets; each
       member is compared with its bucket's most connected one.
    3. Buckets that still hold several components are searched exactly, by
       rare shingles that linked sets must share (``_across``).

    Texts without words (empty or NULL) are linked with nothing.  Rows that
    repeat a doc_id are one vertex with the links of all its texts.  A NULL
    doc_id is linked with nothing, has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = pinned(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, sum long, xor long, bands array<long>"))
    alike = ["n_shingles", "sum", "xor"]
    full = sketches.where("doc_id is not null and n_shingles > 0")
    classes = pinned(full.groupBy(*alike).agg(F.min("doc_id").alias("first")))

    bands = full.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band")
    )
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("members")).where("low < high")
    members = pinned(bands.join(buckets, "band").select("band", "doc_id", "members").distinct())
    sets = pinned(
        docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>")
    )
    same_id = full.join(classes, alike).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = pinned(_confirmed(_stars(members), sets))

    found = pinned(components(links))
    sizes = found.groupBy("component").agg(F.count("*").alias("members"))
    placed = members.join(found.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_docs = placed.join(mixed, "band", "left_semi").select("doc_id", "component").distinct()
    open_sets = pinned(
        sets.join(open_docs, "doc_id").join(sizes, "component", "left").withColumn("members", F.coalesce("members", F.lit(1)))
    )
    late = _confirmed(_across(open_sets), sets)

    final = components(links.union(late).union(same_id))
    labels = final.select(F.col("vertex").alias("doc_id"), F.col("component").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return sketches.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; columns unchanged.

    Groups follow the texts alone: unrelated texts that share a doc_id all
    stay, and copies without a doc_id go like any others.  Texts without words
    go only when doc_id and text are repeated.
    """
    # Written once, so that the number of a row is the same in every later read.
    rows = pinned(docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_id"), F.monotonically_increasing_id().alias("row")))
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    groups = groups.select(F.col("doc_id").alias("row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"))
    placed = rows.select("row", "text_id", F.col("doc.doc_id").alias("doc_id")).join(groups, "row")
    wordless = F.when(F.col("component").isNull(), F.struct("doc_id", "text_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id", "row")
    first = placed.groupBy("component", wordless.alias("wordless")).agg(F.min(order)["row"].alias("row"))
    return rows.join(first.select("row"), "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
