"""The queryable layer tables: listing, previews, read-only SQL and freshness."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import read_table, table_exists

# Statements the assistant may run: queries only.
_QUERY_START = re.compile(r"^\s*(\(\s*)*(select|with|values|table|from)\b", re.IGNORECASE)
_COMMENTS = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)

DEFAULT_ROW_CAP = 100


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name, for SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def catalog_listing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: name, position, column, SQL type and the table's row count.

    Tables are registered as views as a side effect, so their names work in SQL.
    """
    register_tables(tables)
    parts = []
    for order, (name, df) in enumerate(tables.items()):
        cols = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"))
            for i, f in enumerate(df.schema.fields)
        ])
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(order).alias("_order"), F.lit(name).alias("table_name"),
                                    F.inline(cols), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_order", "position").select("table_name", "position", "column_name", "data_type", "row_count")


def preview_table(table: DataFrame, key: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort)."""
    return table.orderBy(*key).limit(n)


def is_read_only(sql: str) -> bool:
    """Whether the text starts like a query; :func:`adhoc_query` leaves the rest to Spark's parser."""
    return bool(_QUERY_START.match(_COMMENTS.sub(" ", sql)))


def adhoc_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None,
                limit: int | None = DEFAULT_ROW_CAP) -> DataFrame:
    """Run one read-only Spark SQL query over the layer views, capped at ``limit`` rows.

    The text runs as a subquery, which can hold neither a write nor several
    statements, so anything but a single query raises ``ValueError``.  Names
    resolve exactly; other errors are Spark's.
    """
    if not is_read_only(sql):
        raise ValueError("only a single read-only query is allowed")
    if tables:
        register_tables(tables)
    try:
        df = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise ValueError(f"only a single read-only query is allowed: {error}") from error
    return df.limit(limit) if limit is not None else df


def layer_freshness(spark: SparkSession, layers: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Per layer (name -> (path, time column)): presence, rows, newest data time, files, last change.

    Counts and times come from one aggregate over each table with its file
    metadata columns; only per-layer totals reach the driver's plan.
    """
    rows = []
    schema = ("layer string, present boolean, row_count bigint, latest_data_time timestamp, "
              "file_count bigint, last_modified timestamp")
    for order, (name, (path, time_col)) in enumerate(layers.items()):
        df = None
        if table_exists(spark, path):
            try:
                df = read_table(spark, path)
                _ = df.schema
            except Exception:
                df = None
        if df is None:
            rows.append(spark.createDataFrame([(order, name, False, 0, None, 0, None)],
                                              "_order int, " + schema))
            continue
        rows.append(df.agg(
            F.lit(order).alias("_order"),
            F.lit(name).alias("layer"),
            F.lit(True).alias("present"),
            F.count(F.lit(1)).alias("row_count"),
            F.max(F.col(time_col).cast("timestamp")).alias("latest_data_time"),
            F.countDistinct("_metadata.file_path").alias("file_count"),
            F.max("_metadata.file_modification_time").alias("last_modified"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("_order").drop("_order")
