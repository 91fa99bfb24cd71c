"""Keeping silver and the hourly tables current as bronze grows.

Each micro-batch of messages is appended to bronze, stored by event date and
batch id.  Copies of one event share their raw time text and hence their
event date, so silver for a date depends only on that date's bronze rows, and
an hour lies in one date.  The batch therefore rewrites only the silver and
gold partitions of the dates it touches, reading only those bronze partitions,
and the tables equal a full recompute after every trigger.  Writes replace
whole partitions, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import parse_instant
from shoplake.operators import clean, hourly, quality
from shoplake.sources.messages import BRONZE_COLUMNS, BRONZE_SCHEMA, decode_events
from shoplake.sources.tables import table_exists
from shoplake.streaming.ingest import AVAILABLE_NOW, read_topic

log = logging.getLogger(__name__)

LAYERS = ("silver", "revenue_per_hour", "active_users_per_hour", "conversion_rate")


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _read_dates(spark: SparkSession, path: str, dates: list, schema: T.StructType) -> DataFrame:
    """Some event dates of a table, without listing the folders of the others."""
    folders = [os.path.join(path, f"event_date={date}") for date in dates]
    found = [folder for folder in folders if table_exists(spark, folder)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def _layer_schema(spark: SparkSession, name: str) -> T.StructType:
    """A layer's columns, which a table without rows does not tell."""
    silver = clean.clean_events(spark.createDataFrame([], BRONZE_SCHEMA))
    df = silver if name == "silver" else hourly.gold_from_summary(hourly.hourly_summary(silver))[name]
    return T.StructType(df.schema.fields)


def refresh_batch(batch: DataFrame, batch_id: int, out_dir: str) -> dict[str, int]:
    """Append one batch to bronze and rewrite the silver and gold dates it touches; an empty one changes nothing."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return {}
    paths = {name: os.path.join(out_dir, name) for name in ("bronze", *LAYERS, "quality")}
    bronze = decode_events(batch).withColumn(
        "event_date", F.to_date(parse_instant(F.col("event_timestamp")))).withColumn("batch_id", F.lit(batch_id))
    _overwrite_partitions(bronze, paths["bronze"], "event_date", "batch_id")
    stored = spark.read.schema(bronze.schema).option("basePath", paths["bronze"]).parquet(
        os.path.join(paths["bronze"], "event_date=*", f"batch_id={batch_id}"))
    report = quality.quality_report(stored.select(*BRONZE_COLUMNS)).withColumn("batch_id", F.lit(batch_id))
    _overwrite_partitions(report, paths["quality"], "batch_id")
    counts = {r.rule: r.violations for r in
              spark.read.parquet(os.path.join(paths["quality"], f"batch_id={batch_id}")).collect()}
    log.info("batch %d quality rules: %s", batch_id, counts)
    # The dates a batch touches: at most one per calendar day in its rows.
    dates = [r.event_date for r in stored.select("event_date").filter(F.col("event_date").isNotNull())
             .distinct().collect()]
    if not dates:
        return counts
    touched = _read_dates(spark, paths["bronze"], dates, bronze.schema).select(*BRONZE_COLUMNS)
    silver = clean.clean_events(touched).withColumn("event_date", F.to_date("event_timestamp"))
    _overwrite_partitions(silver, paths["silver"], "event_date")
    day_silver = _read_dates(spark, paths["silver"], dates, silver.schema).drop("event_date")
    # One aggregation of the touched dates gives all hourly measures; the three tables are projections of it.
    summary_path = os.path.join(out_dir, "_hourly_summary")
    day_summary = hourly.hourly_summary(day_silver).withColumn("event_date", F.to_date("hour"))
    _overwrite_partitions(day_summary, summary_path, "event_date")
    summary = _read_dates(spark, summary_path, dates, day_summary.schema).drop("event_date")
    for name, df in hourly.gold_from_summary(summary).items():
        _overwrite_partitions(df.withColumn("event_date", F.to_date("hour")), paths[name], "event_date")
    return counts


def start_refresh(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, wait: bool = True,
                  options: dict[str, str] | None = None,
                  trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Run the refresh, resuming from ``checkpoint``; by default over what the topic holds now.

    ``options`` go to the source, ``trigger`` to the stream writer.
    """
    stream = read_topic(spark, source, fmt, max_files_per_trigger, options)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def layer(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A refreshed layer as a table (storage partition column dropped, hourly tables newest first)."""
    path, schema = os.path.join(out_dir, name), _layer_schema(spark, name)
    if table_exists(spark, path):
        df = spark.read.schema(schema.add("event_date", T.DateType())).parquet(path).drop("event_date")
    else:
        df = spark.createDataFrame([], schema)
    return df.orderBy(F.col("hour").desc()) if name != "silver" else df


def layer_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row count of each refreshed layer."""
    rows = [(name, layer(spark, out_dir, name).count()) for name in LAYERS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
