"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast.llm.texts import pinned


def components(edges: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex of ``edges`` (two columns of one type).

    Returns (vertex, component).  Alternates large-star and small-star steps
    (Kiveris et al., 2014): each connects neighbours to the smallest vertex
    around them, so every component becomes a star after a logarithmic number
    of steps.  A vertex with many edges is only ever reduced to a minimum and
    joined, never gathered.
    """
    a, b = edges.columns
    arcs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    state = None
    while True:
        arcs = pinned(_small_star(_large_star(arcs)))
        now = arcs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return arcs.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(arcs.select("v", "v").distinct())


def _large_star(arcs: DataFrame) -> DataFrame:
    both = arcs.union(arcs.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(arcs: DataFrame) -> DataFrame:
    least = arcs.groupBy("u").agg(F.min("v").alias("m"))
    moved = arcs.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
