"""Merkle manifest of a dataset: an append log of tree nodes, and a proof for every row.

The leaves of a tree are cut into aligned blocks.  One builder for each block
writes a node as soon as its last child is there, so its log is in postorder.
The roots of the blocks are the leaves of the next round, until one is left.
Where a node stands in a log follows from the sizes of the subtrees before
it; proofs are read from the logs by these positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned

#: Children of a node.
ARITY = 8
#: Levels that one builder closes, and the leaves of its block.
LEVELS = 4
BLOCK = ARITY**LEVELS
#: Name of the tree over all trees; the others are empty or begin with "=".
WHOLE = "/"

_SEGMENT = "tree string, block long, size long, nodes array<string>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_PATH = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the values, each as ``-`` (NULL) or its UTF-8 length, a colon and its text."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """Root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on the way up, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while ARITY**levels < leaves:
        levels += 1
    return levels


def grown(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree over the leaves, in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for k, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            waiting[level].append(node)
            if len(waiting[level]) < ARITY and k + 1 < len(leaves):
                break
            node = sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level] = []
            log.append(node)
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Place of a node in the log of a tree: the nodes that are complete before it."""
    first, end = index * ARITY**level, min((index + 1) * ARITY**level, leaves)
    inside = sum(-(-end // ARITY**below) for below in range(level + 1))
    return inside + sum(first // ARITY**above for above in range(level + 1, levels + 1)) - 1


def paths(log: list[str], leaves: int, levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each leaf the siblings before and after it on every level, ``above`` being those of the root."""
    upper = [above]
    for level in reversed(range(levels)):
        width = -(-leaves // ARITY**level)
        nodes = [log[position(level, k, leaves, levels)] for k in range(width)]
        own = []
        for k in range(width):
            run = k - k % ARITY
            own.append([("".join(nodes[run:k]), "".join(nodes[k + 1 : run + ARITY])), *upper[k // ARITY]])
        upper = own
    return upper


def _levels(size: int) -> int:
    return min(LEVELS, height(size))


def _build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows, size = rows.sort_by("at"), rows["size"][0].as_py()
    nodes = grown(rows["digest"].to_pylist(), _levels(size))
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "nodes": [nodes]})


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all blocks, round by round, of leaves (tree, at, size, digest)."""
    rounds = []
    while True:
        blocks = leaves.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block"))
        rounds.append(pinned(blocks.applyInArrow(_build, _SEGMENT)))
        if (rounds[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return rounds
        size = F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size")
        leaves = rounds[-1].select("tree", F.col("block").alias("at"), size, F.element_at("nodes", -1).alias("digest"))


def _above(segments: DataFrame, roots: DataFrame) -> DataFrame:
    """Paths (tree, at, path) of the leaves of each segment; ``roots`` has the paths of their roots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = min(BLOCK, row["size"] - row["block"] * BLOCK)
                steps = [(x["before"], x["after"]) for x in row["path"]]
                found = pa.array(paths(row["nodes"], n, _levels(row["size"]), steps), _STEPS)
                at = range(row["block"] * BLOCK, row["block"] * BLOCK + n)
                yield pa.record_batch({"tree": pa.array([row["tree"]] * n), "at": pa.array(at, pa.int64()), "path": found})

    joined = segments.join(roots.withColumnRenamed("at", "block"), ["tree", "block"])
    return joined.mapInArrow(run, f"tree string, at long, path {_PATH}")


def _attach(key: tuple[pa.Scalar, ...], rows: pa.Table, segments: pa.Table) -> pa.Table:
    (segment,) = segments.to_pylist()
    first, size = segment["block"] * BLOCK, segment["size"]
    steps = [(x["before"], x["after"]) for x in segment["path"]]
    found = paths(segment["nodes"], min(BLOCK, size - first), _levels(size), steps)
    chosen = pa.array([found[at - first] for at in rows["at"].to_pylist()], _STEPS)
    subroot = pa.array([segment["subroot"]] * len(rows), pa.string())
    return pa.table({"row": rows["row"], "digest": rows["digest"], "subroot": subroot, "path": chosen})


def _numbered(leaves: DataFrame) -> DataFrame:
    """The rows with their gapless place ``at`` in their tree and its ``size``."""
    order = ["tree", "key", "digest"]
    # Written once, so that parts and places are the same in every later read.
    rows = pinned(
        pinned(leaves)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    )
    # A row for each part and for each tree that begins in one.
    parts = rows.groupBy("part", "tree").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", "tree", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(starts, ["part", "tree"]).select("row", "tree", "digest", (F.col("place") + F.col("shift")).alias("at"), "size")


def with_proofs(rows: DataFrame, tree: Column, order: Column, digest: Column) -> DataFrame:
    """The rows with ``leaf``, ``subroot``, ``root`` and ``path``, the siblings on the way from leaf to root.

    Rows with the same ``tree`` form one tree, ordered by ``order`` and then by
    digest; NULL is a tree of its own and the first, and a NULL order comes
    first.  Eight neighbours at a time become one node, also when fewer are
    left, until one remains: the subroot.  The subroots form the last tree in
    the same way.  A lone leaf is its own root.  Equal rows are leaves of
    their own, a NULL digest counts as that of a NULL value, and no rows give
    no rows.  Rows are carried along as they are, so choose narrow ones;
    columns named like the new ones are replaced.
    """
    added = ("leaf", "subroot", "root", "path")
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in added])
    digest = F.coalesce(digest, record_digest(F.lit(None)))
    leaves = pinned(_numbered(rows.select(kept.alias("row"), name.alias("tree"), order.alias("key"), digest.alias("digest"))))
    trees = _rounds(leaves.drop("row"))

    # A row for each tree.
    everything = Window.partitionBy(F.lit(0))
    tops = trees[-1].select(
        F.lit(WHOLE).alias("tree"),
        (F.row_number().over(everything.orderBy("tree")) - 1).cast("long").alias("at"),
        F.count("*").over(everything).alias("size"),
        F.element_at("nodes", -1).alias("digest"),
        F.col("tree").alias("of"),
    )
    tops = pinned(tops)
    whole = _rounds(tops.drop("of"))
    root = whole[-1].select(F.element_at("nodes", -1).alias("root")).first()

    up = whole[-1].select("tree", F.col("block").alias("at"), F.expr(f"cast(array() as {_PATH})").alias("path"))
    for segments in reversed(whole):
        up = _above(segments, up)
    up = up.join(tops.select("at", "of"), "at").select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    for segments in reversed(trees[1:]):
        up = _above(segments, up)
    segments = trees[0].join(up.withColumnRenamed("at", "block"), ["tree", "block"])
    segments = segments.join(tops.select(F.col("of").alias("tree"), F.col("digest").alias("subroot")), "tree")

    schema = f"row {leaves.schema['row'].dataType.simpleString()}, digest string, subroot string, path {_PATH}"
    leaves = leaves.withColumn("block", F.expr(f"at div {BLOCK}"))
    proven = leaves.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(_attach, schema)
    return proven.select("row.*", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["root"]).alias("root"), "path")
