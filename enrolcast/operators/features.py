"""Model features: grade encodings, log terms, category vocabularies and projections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from enrolcast import config as C
from enrolcast.functions import rules as R
from enrolcast.operators.joins import left_join_nullable


def grade_features(df: DataFrame, grade_col: str = "grade", es=(0, 4), ms=(5, 5)) -> DataFrame:
    """Ordinal grade and its elementary and grade-five bands (bounds are parameters)."""
    df = df.withColumn("scholar_grade", R.grade_ordinal(grade_col))
    return df.withColumns(
        {
            "es_school": R.in_band("scholar_grade", *es),
            "ms_school": R.in_band("scholar_grade", *ms),
        }
    )


def log_commute_terms(df: DataFrame, commute_col: str = "commute_time") -> DataFrame:
    lg = R.safe_log(commute_col)
    return df.withColumns(
        {
            "intercept": F.lit(1),
            "log_commute": lg,
            "log_commute_square": F.pow(lg, 2),
            "log_commute_third": F.pow(lg, 3),
        }
    )


def valid_grade_filter(df: DataFrame, grade_col: str = "grade", invalid: Sequence[str] = ("PK", "Not In School")) -> DataFrame:
    g = F.col(grade_col)
    return df.filter(g.isNotNull() & ~g.isin(list(invalid)))


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN in a floating column) in any chosen column."""
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    conds: list[Column] = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def select_features(df: DataFrame, key: str = "id", target: str | None = C.TARGET) -> DataFrame:
    cols = [key, *C.PREDICTORS] + ([target] if target else [])
    return df.select(*cols)


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values, numbered in code-point order: a table of ``level`` and ``level_index``."""
    levels = df.select(F.col(column).alias("level")).where("level is not null").distinct().sort("level")
    layout = StructType([levels.schema["level"], StructField("level_index", LongType())])
    return df.sparkSession.createDataFrame(levels.rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[1])), layout)


def with_level(df: DataFrame, column: str, vocabulary: DataFrame, name: str) -> DataFrame:
    """Add the number of the value's level; unseen and NULL values get the number of levels."""
    levels = vocabulary.select(F.col("level").alias("__level"), F.col("level_index").cast("int").alias(name))
    joined = left_join_nullable(df, levels, [(column, "__level")])
    return joined.withColumn(name, F.coalesce(name, F.lit(vocabulary.count()).cast("int"))).drop("__level")


def with_one_hot(df: DataFrame, column: str, vocabulary: DataFrame, name: str) -> DataFrame:
    """Add one 0/1 entry per level, none dropped; unseen and NULL values give all zeros."""
    size = vocabulary.count()
    places = F.sequence(F.lit(0), F.lit(size - 1)) if size else F.array().cast("array<int>")
    return with_level(df, column, vocabulary, name).withColumn(name, F.transform(places, lambda i: (i == F.col(name)).cast("int")))


def assemble_flags(df: DataFrame, flags: Sequence[str] = C.BEHAVIOUR_FLAGS, key: str = "id", label: str = C.TARGET) -> DataFrame:
    return df.select(
        key,
        F.array(*[F.col(f).cast("double") for f in flags]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
