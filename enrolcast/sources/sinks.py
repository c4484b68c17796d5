"""Dated outputs: partitioned prediction writes, history merges and CSV snapshots.

A dated table is a folder of runs and a list of commits that says which run
holds each date.  Readers follow the list, so a date changes all at once.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructField, StructType

_COMMITS = "day string, run string, layout string"

# Marker a quoted empty field reads as, so that it stays an empty string and not NULL.
_EMPTY = "\u0000empty\u0000"


def write_dates(df: DataFrame, path: str, dates: Iterable, partition_col: str = "ds") -> None:
    """Make ``df`` the rows of the given dates; other dates stay as they are.

    Rows go to a folder of their own first.  The dates change hands when one
    small file is added to the list of commits, so a stopped job leaves the
    old rows readable, and a date without rows in ``df`` becomes empty.
    """
    run = f"{time.time_ns()}-{uuid.uuid4().hex}"
    df.write.partitionBy(partition_col).parquet(f"{path}/data/run={run}")
    commits = df.sparkSession.createDataFrame([(str(day), run, df.schema.json()) for day in dates], _COMMITS)
    commits.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_dates(spark: SparkSession, path: str, partition_col: str = "ds") -> DataFrame:
    """Rows of every committed date, from its latest commit."""
    commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits")
    # A row for each date of the history.
    latest = commits.groupBy("day").agg(F.max("run").alias("run"))
    schema = StructType.fromJson(json.loads(commits.agg(F.max_by("layout", "run")).first()[0]))
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{path}/data")
    live = (rows["run"] == latest["run"]) & (rows[partition_col].cast("string") == latest["day"])
    return rows.join(F.broadcast(latest), live, "left_semi").select(*schema.names)


def stored_dates(spark: SparkSession, path: str) -> set[str]:
    """Dates that the table at ``path`` holds, as ISO text; none when there is no table yet."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {row.day for row in commits.select("day").distinct().collect()}


def merge_into_history(run: DataFrame, history_path: str, dates: Iterable, partition_col: str = "ds") -> DataFrame:
    """Replace the given dates in the history by the run's rows; other dates are untouched. Idempotent."""
    write_dates(run, history_path, dates, partition_col)
    return read_dates(run.sparkSession, history_path, partition_col)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    base = base.rstrip("/")
    return "/".join([base, *parts]) if parts else base


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared folder, for one run's outputs."""
    return shared_folder(spark, *parts, uuid.uuid4().hex)


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """One CSV folder with a header line; NULL as an empty field, text quoted as needed.

    Empty strings are quoted so that they read back as empty strings, not NULL.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _read_lines(spark: SparkSession, path: str, schema: StructType, corrupt: str) -> DataFrame:
    """Lines of a CSV folder under the schema, each with its raw text in ``corrupt`` if it does not fit."""
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(StructType([*schema.fields, StructField(corrupt, StringType())]))
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Read a CSV folder with a header under a declared schema.

    Returns (rows, rejected): a line whose field does not parse as its
    declared type goes to ``rejected`` (with its raw text) and not to rows.
    """
    corrupt = "__corrupt_record"
    raw = _read_lines(spark, path, schema, corrupt)
    # Spark reads the raw line only alongside parsed fields, so the parse is persisted once
    # and both outputs read from it.
    raw = raw.withColumn("__bad", F.col(corrupt).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    rows = raw.filter(~F.col("__bad")).select(
        *[
            F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
    # The raw line travels with the parsed fields (a query may not read the raw line alone).
    rejected = raw.filter(F.col("__bad")).select(F.col(corrupt).alias("raw_line"), *[f.name for f in schema.fields])
    return rows, rejected


def _parsed(text: Column, kind: DataType) -> Column:
    """The text as a value of the type, or NULL; casts alone would take '2023' for a date and '12d' for a number."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        text = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text)
    if isinstance(kind, NumericType):
        text = F.when(~text.rlike(r"[\d.][dDfF]\s*\z"), text)
    return text.try_cast(kind)


def split_csv(spark: SparkSession, path: str, schema: StructType, rows: str, rejected: str) -> DataFrame:
    """Write the sound lines of a CSV folder to ``rows`` and the others, as text, to ``rejected``.

    Returns the rejected lines with ``bad_fields``, a list of (column_name,
    bad_value).  An empty field is NULL and fits every type.
    """
    line = "__line"
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = _read_lines(spark, path, text, line)
    kept = {f.name: F.when(F.col(f.name) == _EMPTY, "" if f.dataType == StringType() else None).otherwise(F.col(f.name)) for f in schema.fields}
    raw = raw.select(line, *[value.alias(name) for name, value in kept.items()])
    values = {f.name: _parsed(F.col(f.name), f.dataType) for f in schema.fields}

    def bad(name: str | None, value: str, test: Column) -> Column:
        return F.when(test, F.struct(F.lit(name).cast("string").alias("column_name"), F.col(value).alias("bad_value")))

    fields = [bad(name, name, F.col(name).isNotNull() & value.isNull()) for name, value in values.items()]
    checked = raw.withColumn("bad_fields", F.array_compact(F.array(bad(None, line, F.col(line).isNotNull()), *fields)))
    sound = F.size("bad_fields") == 0
    checked.where(sound).select(*[value.alias(name) for name, value in values.items()]).write.parquet(rows)
    checked.where(~sound).drop(line).write.parquet(rejected)
    return spark.read.parquet(rejected)
