"""Reproducible splits and folds from hashes of row values.

Assignments depend only on a row's values and the seed, so reruns and any
repartitioning give the same result and identical rows land together.
Exact fold balance needs a rank, and a rank within one label would put half
the data in one task; instead each row gets a hash bucket, rows are ranked
within (label, bucket), and bucket offsets come from a small table of bucket
counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of each stratum in which rows are ranked side by side.
RANK_BUCKETS = 4096
_MASK53 = (1 << 53) - 1


def row_hash(df: DataFrame, seed: int, *salt: Column, columns: Sequence[str] | None = None) -> Column:
    cols = [F.col(c) for c in (columns or df.columns)]
    return F.xxhash64(F.lit(seed), *salt, *cols)


def unit_hash(h: Column) -> Column:
    """A 64-bit hash mapped to a double in [0, 1)."""
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


# Buckets of row hashes whose exact counts place the cut between test and train.
SPLIT_BUCKETS = 1 << 16


def holdout_split(df: DataFrame, test_fraction: float = 0.25, seed: int = 0) -> DataFrame:
    """Add ``split`` = 'test' for the lowest ``test_fraction`` of row hashes, else 'train'.

    Rows are counted exactly in 65,536 buckets of their hash and the cut is the
    bucket edge nearest to the fraction, so it does not depend on partitioning.
    """
    bucket = F.floor(unit_hash(row_hash(df, seed)) * SPLIT_BUCKETS)
    counts = sorted((r["b"], r["count"]) for r in df.groupBy(bucket.alias("b")).count().collect())
    wanted = test_fraction * sum(n for _, n in counts)
    below, cut = 0, -1
    for b, n in counts:
        if abs(below + n - wanted) > abs(below - wanted):
            break
        below, cut = below + n, b
    return df.withColumn("split", F.when(bucket <= cut, F.lit("test")).otherwise(F.lit("train")))


def balanced_folds(
    df: DataFrame,
    k: int,
    seed: int,
    strata: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that fold sizes differ by at most one within each stratum.

    ``group_cols`` are carried into the hash and the ranking (used for repeats).
    """
    hash_columns = list(hash_columns or [c for c in df.columns if c not in group_cols])
    salt = [F.col(c) for c in group_cols]
    # Two hashes order the rows, so that no other column has to be sorted or moved for it.
    h, tie = (row_hash(df, n, *salt, columns=hash_columns) for n in (seed, seed + 1))
    keys = [*group_cols, *strata, "__b"]
    rows = df.withColumns({"__h": h, "__tie": tie, "__b": F.pmod(h, F.lit(RANK_BUCKETS))})
    rows = rows.withColumn("__r", F.row_number().over(Window.partitionBy(*keys).orderBy("__h", "__tie")) - 1)
    # Offsets over the small table of (stratum, bucket) counts.
    before = Window.partitionBy(*keys[:-1]).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*[F.col(k).alias(f"__of_{k}") for k in keys], *[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(*[f"__of_{k}" for k in keys], F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__o"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys])
    fold = F.pmod(F.col("__o") + F.col("__r"), F.lit(k)).cast("int")
    return rows.join(offsets, same).select(*df.columns, fold.alias("fold"))


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 0, label: str = "yield") -> DataFrame:
    return balanced_folds(df, k, seed, strata=[label])


def repeated_folds(
    df: DataFrame, k: int = 10, repeats: int = 10, seed: int = 0, hash_columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per (input row, repeat) with an unstratified balanced fold per repeat."""
    cols = df.columns
    exploded = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    return balanced_folds(exploded, k, seed, group_cols=["repeat"], hash_columns=hash_columns or cols)
