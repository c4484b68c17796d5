"""Reading the raw extracts under their declared schemas, and auditing them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from enrolcast.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declaration."""


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Return ``df`` projected onto the declared columns, or raise on drift.

    Column names and data types must match exactly (nullability is not a
    storage property of Parquet files written by other tools, so it is not
    compared).
    """
    stored = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in declared.fields]
    if sorted(stored, key=lambda t: t[0]) != sorted(wanted, key=lambda t: t[0]):
        raise SchemaMismatch(
            f"table {name!r}: stored {df.schema.simpleString()} "
            f"differs from declared {declared.simpleString()}"
        )
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table ``<root>/<name>.parquet`` and validate its schema."""
    declared = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return check_schema(df, declared, name)


class Tables:
    """Lazy accessor for the raw tables of one extract folder.

    Each table is read at most once per accessor, so one job plan reuses the
    same scan node (and Spark can reuse its exchange).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same extract with some tables exchanged for the given ones."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **tables}
        return other


#: Number that stands for the whole row among a table's columns.
_WHOLE_ROW = -1


def _value_hashes(df: DataFrame, table_name: str) -> DataFrame:
    """A row for each value, and for each whole row, with the 128 bits that stand for it; NULL has none."""
    nested = (ArrayType, MapType, StructType)
    values = [f"to_json(`{f.name}`)" if isinstance(f.dataType, nested) else f"`{f.name}`" for f in df.schema.fields]
    listed = [f"struct({k} as column, if({v} is null, null, xxhash64('a', {v})) as a, xxhash64('b', {v}) as b)" for k, v in enumerate(values)]
    # Hashes pass over NULL; its place in the row must still count.
    row = ", ".join(f"{v}, {v} is null" for v in values)
    listed.append(f"struct({_WHOLE_ROW} as column, xxhash64('a', {row}) as a, xxhash64('b', {row}) as b)")
    return df.selectExpr(f"'{table_name}' as table_name", f"inline(array({', '.join(listed)}))")


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL, distinct-value and repeated-row counts for every column of every table.

    Values of all tables are counted together, by 128-bit hashes: first how
    often each occurs, which tasks begin before anything moves, then how many
    there are.  NaN is a value, not a NULL, and lists compare by content.
    """
    stacked = reduce(DataFrame.union, [_value_hashes(df, name) for name, df in tables.items()])
    values = stacked.groupBy("table_name", "column", "a", "b").agg(F.count("*").alias("n"))
    counts = values.groupBy("table_name", "column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("a").isNull(), F.col("n"))), F.lit(0)).alias("nulls"), F.count("a").alias("distinct_values")
    )
    # A row for each column from here on; empty tables have no counts.
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, k, c) for name, df in tables.items() for k, c in enumerate(df.columns)]
    listed = ", ".join(f"struct('{name}' as table_name, {k} as column, '{c}' as column_name)" for name, k, c in columns)
    listed = spark.range(1).selectExpr(f"inline(array({listed}))")
    repeated = F.max(F.when(F.col("column") == _WHOLE_ROW, F.col("rows") - F.col("distinct_values"))).over(Window.partitionBy("table_name"))
    numbers = ("rows", "nulls", "distinct_values", "repeated_rows")
    found = listed.join(counts.withColumn("repeated_rows", repeated), ["table_name", "column"], "left").fillna(0, numbers)
    return found.select("table_name", "column_name", *numbers)


def raw_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit every raw table under its declared schema (fails on schema drift)."""
    return audit({name: read_table(spark, root, name) for name in RAW_SCHEMAS})


def asof_query(spark: SparkSession, root: str, sql: str, as_of, tables=RAW_SCHEMAS) -> DataFrame:
    """Run SQL text over the raw tables with the as-of date bound as ``:as_of`` (never spliced).

    Each raw table is registered as a temporary view under its own name.
    """
    for name in tables:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(sql, args={"as_of": as_of})


def _audit_sql() -> str:
    """DuckDB SQL stating the audit: one SELECT per (table, column), unioned."""
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        repeated = f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))"
        for f in schema.fields:
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
                f"{repeated} AS repeated_rows FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


# Row, NULL, distinct-value and repeated-row counts of every raw column, as DuckDB SQL.
RAW_LOAD_AUDIT_SQL = _audit_sql()
