"""Shards of near-equal bytes by histogram sort: probe key boundaries, then exchange the rows once."""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned

SHARDS = 24
#: A splitter may miss its place by this share of a shard.
TOLERANCE = 0.01
FIRST_PROBES = 4096
#: One task orders the rows of a key range: at most this share of a shard, by bytes and by rows.
LARGEST_RANGE = 0.05
#: New probes inside a key range that is still too heavy.
PROBES = 256
_LOW_BITS = (1 << 24) - 1


def copies_together(text: Column, doc_id: Column) -> Column:
    """Pseudo-random sort key under which equal texts are neighbours, ordered by a hash of the id."""
    high = F.xxhash64(text).bitwiseAND(F.lit(~_LOW_BITS))
    return high.bitwiseOR(F.xxhash64(doc_id, F.lit("order")).bitwiseAND(F.lit(_LOW_BITS)))


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _range_of(probes: list[int]):
    """Column function: number of probes at or below the key, which names its range."""
    edges = np.array(probes, np.int64)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(np.int64), "right").astype(np.int32))

    return place


def _ranges(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Probes, and (range, shard, first slot) of each key range that has rows.

    Each pass counts the exact bytes and rows between neighbouring probes.
    Ranges that hold the place of a splitter and are heavier than the
    tolerance get more probes, and so do ranges too large for one task, until
    none is left or a range is one row or one key.
    """
    low, high = -(1 << 63), 1 << 63
    probes = [low + k * ((high - low) // FIRST_PROBES) for k in range(1, FIRST_PROBES)]
    while True:
        counted = keys.groupBy(_range_of(probes)("key").alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        found = sorted(counted.collect())
        total, n_rows = sum(r["size"] for r in found), sum(r["rows"] for r in found)
        more, table, below = set(), [], 0
        first = dict.fromkeys(range(shards), 0)
        for r in found:
            a = probes[r["range"] - 1] if r["range"] else low
            b = probes[r["range"]] if r["range"] < len(probes) else high
            splits = below * shards // total != (below + r["size"]) * shards // total
            large = max(r["size"] / total, r["rows"] / n_rows) * shards > LARGEST_RANGE
            if (large or splits and r["size"] > tolerance * total / shards) and r["rows"] > 1 and b - a > 1:
                more.update(range(a + max(1, (b - a) // PROBES), b, max(1, (b - a) // PROBES)))
            shard = min(shards - 1, (2 * below + r["size"]) * shards // (2 * total))
            table.append((r["range"], shard, first[shard]))
            first[shard] += r["rows"]
            below += r["size"]
        if not more:
            return probes, table
        for probe in more:
            bisect.insort(probes, probe)


def sharded(rows: DataFrame, key: Column, size: Column, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows with columns ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``key`` is a long that orders the rows, ``size`` a positive number of
    bytes.  Shards are consecutive key ranges of near-equal bytes.  Rows with
    equal keys stay in one shard; a NULL key counts as 0.  Input columns named
    shard or slot are replaced.  No rows give no rows.  A range of many rows
    is cut until a task orders at most a twentieth of a shard; only rows with
    one and the same key stay together.
    """
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(F.struct("*").alias("row"), F.coalesce(key, F.lit(0)).alias("key"), size.alias("size"))
    probes, table = _ranges(pinned(rows.select("key", "size")), shards, tolerance)
    # As many rows as probes at most, whatever the input.
    places = rows.sparkSession.createDataFrame(table, "range int, shard int, first long")
    order = Window.partitionBy("range").orderBy("key", "size", F.xxhash64("row"))
    placed = rows.withColumn("range", _range_of(probes)("key")).withColumn("at", F.row_number().over(order))
    return placed.join(F.broadcast(places), "range").select(*kept, "shard", (F.col("first") + F.col("at") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Documents in shuffled shards of near-equal text bytes, equal texts side by side."""
    return sharded(docs, copies_together(docs["text"], docs["doc_id"]), text_bytes(docs["text"]) + 8, shards)


def write_shards(docs: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in slot order."""
    docs.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and checksum of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.select(
        "doc_id",
        (text_bytes(F.col("text")) + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        copies_together(F.col("text"), F.col("doc_id")).alias("order"),
    )
    out = sharded(rows, F.col("order"), F.col("size"))
    return out.drop("order").withColumn("grown_shard", F.lit(None).cast("int"))
