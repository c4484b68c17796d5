"""Nearest census tract and commute-time lookup.

Nearest point (k = 1, Euclidean on raw degrees) without a cross join: the
tract points are placed on a hierarchy of square grids.  For each grid level
every cell carries the candidate list of the tracts in its 3 x 3
neighbourhood; a home point joins to its own cell with an equi-join and takes
the minimum of (squared distance, borough, tract) over that short list.  A
tract outside the neighbourhood is at least one cell width away, so a best
distance below the cell width is exact; other points fall through to a
coarser level, and the last level's single neighbourhood spans the globe, so
every point gets exactly one tract.  The home-point side is never shuffled
when the candidate tables are broadcast, and they are only broadcast after
their size has been checked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolcast import config as C
from enrolcast.functions import rules as R

# Broadcast the per-level candidate tables only up to this many candidate entries in total.
MAX_BROADCAST_CANDIDATES = 5_000_000
# Cell width of the last level, in degrees: one neighbourhood covers every latitude and longitude.
GLOBAL_CELL = 1000.0


def _tract_points(tracts: DataFrame) -> DataFrame:
    return tracts.select(
        F.col("lat_orig").alias("t_lat"),
        F.col("long_orig").alias("t_lon"),
        "boro_int",
        "census_tract_int",
    )


def grid_levels(tracts: DataFrame, target_per_cell: float = 2.0) -> tuple[list[float], int]:
    """Cell widths from the tract count and extent (one small aggregate on the fixed table)."""
    st = _tract_points(tracts).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t_lat").alias("lat0"),
        F.max("t_lat").alias("lat1"),
        F.min("t_lon").alias("lon0"),
        F.max("t_lon").alias("lon1"),
    ).first()
    n = int(st["n"] or 0)
    if n == 0:
        return [GLOBAL_CELL], 0
    span = max(st["lat1"] - st["lat0"], st["lon1"] - st["lon0"], 1e-9)
    area = max((st["lat1"] - st["lat0"]) * (st["lon1"] - st["lon0"]), span * 1e-6)
    cell = max(math.sqrt(area * target_per_cell / n), 1e-7)
    levels = []
    while cell < span and len(levels) < 8:
        levels.append(cell)
        cell *= 4.0
    levels.append(GLOBAL_CELL)
    return levels, n


def _candidates(points: DataFrame, cell: float, level: int) -> DataFrame:
    """Per cell, the tracts of its 3 x 3 neighbourhood as one candidate array."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    ci, cj = f"__ci{level}", f"__cj{level}"
    return (
        points.select(
            F.floor(F.col("t_lat") / cell).alias("ci"),
            F.floor(F.col("t_lon") / cell).alias("cj"),
            F.struct("t_lat", "t_lon", "boro_int", "census_tract_int").alias("t"),
        )
        .select(F.explode(offsets).alias("di"), "ci", "cj", "t")
        .select(F.explode(offsets).alias("dj"), "di", "ci", "cj", "t")
        .groupBy((F.col("ci") + F.col("di")).alias(ci), (F.col("cj") + F.col("dj")).alias(cj))
        .agg(F.collect_list("t").alias(f"__cand{level}"))
    )


def nearest_tract(
    rows: DataFrame,
    tracts: DataFrame,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Add ``boro_int`` and ``census_tract_int`` of the nearest tract point.

    The point columns must already be imputed (no NULL or NaN).  Ties go to
    the lowest borough, then the lowest tract.
    """
    levels, n = grid_levels(tracts)
    points = _tract_points(tracts)
    broadcast_ok = n * 9 * len(levels) <= MAX_BROADCAST_CANDIDATES
    lat, lon = F.col(lat_col), F.col(lon_col)
    out = rows
    best = None
    helper_cols: list[str] = []
    for level, cell in enumerate(levels):
        cand = _candidates(points, cell, level)
        if broadcast_ok:
            cand = F.broadcast(cand)
        ci, cj, cc = f"__ci{level}", f"__cj{level}", f"__cand{level}"
        out = out.withColumns({ci: F.floor(lat / cell), cj: F.floor(lon / cell)})
        out = out.join(cand, [ci, cj], "left")
        nearest = F.array_min(
            F.transform(
                F.col(cc),
                lambda t: F.struct(
                    (F.pow(lat - t["t_lat"], 2) + F.pow(lon - t["t_lon"], 2)).alias("d2"),
                    t["boro_int"].alias("boro_int"),
                    t["census_tract_int"].alias("census_tract_int"),
                ),
            )
        )
        last = level == len(levels) - 1
        bound = (cell * 0.999) ** 2
        certified = F.lit(True) if last else nearest["d2"] < F.lit(bound)
        step = F.when(certified, nearest)
        best_col = f"__best{level}"
        out = out.withColumn(best_col, step if best is None else F.coalesce(F.col(best), step))
        helper_cols += [ci, cj, cc, best_col]
        best = best_col
    return out.withColumns(
        {
            "boro_int": F.col(best)["boro_int"],
            "census_tract_int": F.col(best)["census_tract_int"],
        }
    ).drop(*helper_cols)


def expand_aliases(tracts: DataFrame, schools: DataFrame) -> DataFrame:
    """One row per commute entry and school name sharing its code (broadcast fixed dimension)."""
    names = F.broadcast(
        schools.filter(F.col("commute_code").isNotNull()).select(
            F.col("name").alias("school"), F.col("commute_code")
        )
    )
    entries = tracts.select("boro_int", "census_tract_int", F.explode("commutes").alias("c")).select(
        "boro_int",
        "census_tract_int",
        F.col("c.school").alias("code"),
        F.col("c.time_walking_min").alias("time_walking_min"),
        F.col("c.time_transit_min").alias("time_transit_min"),
        F.col("c.time_driving_min").alias("time_driving_min"),
    )
    return entries.join(names, F.col("code") == F.col("commute_code"), "inner").select(
        "boro_int", "census_tract_int", "school", "time_walking_min", "time_transit_min", "time_driving_min"
    )


def commute_matrix(tracts: DataFrame, schools: DataFrame) -> DataFrame:
    """Faster of walking and transit minutes per tract and school name; junk is missing."""
    return expand_aliases(tracts, schools).select(
        "boro_int",
        "census_tract_int",
        "school",
        F.least(R.coerce_number("time_walking_min"), R.coerce_number("time_transit_min")).alias("commute_time"),
    )


def commute_lookup(
    rows: DataFrame,
    matrix: DataFrame,
    school_col: str = "accepted_school",
    fill_missing: bool = True,
    upper: float = C.COMMUTE_MAX_MINUTES,
    fill: float = C.COMMUTE_FILL_MINUTES,
) -> DataFrame:
    """Left join on (borough, tract, school name), then replace outliers (and gaps when filling).

    Each matching matrix row gives one output row; rows are never dropped.
    The matrix is derived from the two fixed dimension tables, so adaptive
    execution broadcasts it at run time once its size is known.
    """
    m = matrix.select(
        F.col("boro_int").alias("__m_boro"),
        F.col("census_tract_int").alias("__m_tract"),
        F.col("school").alias("__m_school"),
        F.col("commute_time").alias("__m_time"),
    )
    out = rows.join(
        m,
        (F.col("boro_int") == F.col("__m_boro"))
        & (F.col("census_tract_int") == F.col("__m_tract"))
        & (F.col(school_col) == F.col("__m_school")),
        "left",
    )
    return out.withColumn(
        "commute_time", R.replace_outliers("__m_time", upper, fill, fill_missing)
    ).drop("__m_boro", "__m_tract", "__m_school", "__m_time")
