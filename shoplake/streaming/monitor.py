"""Live per-minute counts of raw events by type, with a report of late arrivals.

Each micro-batch is aggregated on its own and stored as one partition of a
partial-count table keyed by batch id; reading the monitor merges the
partials.  Replaying a batch after a failure overwrites its own partition, so
counts are exact under restarts, and late rows are counted, never dropped.
A row is late when it reached the broker more than the allowed lateness after
its event time, which does not depend on how the input is cut into batches.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import parse_instant
from shoplake.sources.messages import decode_events
from shoplake.sources.tables import table_exists
from shoplake.streaming.ingest import AVAILABLE_NOW, read_topic

log = logging.getLogger(__name__)

DEFAULT_LATENESS = "10 minutes"


def _write_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


COUNTS_SCHEMA = "minute timestamp, event_type string, events bigint, batch_id bigint"
ARRIVALS_SCHEMA = "arrival_hour timestamp, events bigint, late_events bigint, batch_id bigint"


def monitor_batch(batch: DataFrame, batch_id: int, out_dir: str, lateness: str = DEFAULT_LATENESS) -> None:
    """Fold one micro-batch of envelope rows into the monitor tables and log its late rows."""
    spark = batch.sparkSession
    rows = (
        decode_events(batch)
        .select("event_type", "kafka_timestamp", parse_instant(F.col("event_timestamp")).alias("event_time"))
        .filter(F.col("event_time").isNotNull() & F.col("event_type").isNotNull())
        .persist()
    )
    counts = rows.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "event_type").agg(
        F.count(F.lit(1)).alias("events"))
    _write_partition(counts.withColumn("batch_id", F.lit(batch_id)), os.path.join(out_dir, "counts"))
    late = F.col("event_time") < F.col("kafka_timestamp") - F.expr(f"INTERVAL {lateness}")
    arrivals = rows.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"))
    _write_partition(arrivals.withColumn("batch_id", F.lit(batch_id)), os.path.join(out_dir, "arrivals"))
    rows.unpersist()
    done = late_report(spark, out_dir).filter(F.col("batch_id") == batch_id).collect()
    log.info("batch %d: %d events, %d of them late", batch_id, *((done[0].events, done[0].late_events) if done else (0, 0)))


def start_monitor(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, lateness: str = DEFAULT_LATENESS,
                  wait: bool = True, options: dict[str, str] | None = None,
                  trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Run the monitor, resuming from ``checkpoint``.

    ``options`` go to the source (a broker address, say).  ``trigger`` holds
    the arguments of the stream writer's trigger; by default the run takes
    what the topic holds now and stops.
    """
    stream = read_topic(spark, source, fmt, max_files_per_trigger, options)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: monitor_batch(df, bid, out_dir, lateness))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def _partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of partial counts; without rows as long as no batch has counted any."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def monitor_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per event-time minute and raw event type, merged over all batches."""
    return (
        _partials(spark, os.path.join(out_dir, "counts"), COUNTS_SCHEMA)
        .groupBy("minute", "event_type")
        .agg(F.sum("events").alias("events"))
        .orderBy("minute", "event_type")
    )


def _arrivals_by(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    return (
        _partials(spark, os.path.join(out_dir, "arrivals"), ARRIVALS_SCHEMA)
        .groupBy(key)
        .agg(F.sum("events").alias("events"), F.sum("late_events").alias("late_events"))
        .orderBy(key)
    )


def late_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counted events and late events per micro-batch."""
    return _arrivals_by(spark, out_dir, "batch_id")


def late_by_arrival_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counted events and late events per hour of arrival at the broker, over all batches."""
    return _arrivals_by(spark, out_dir, "arrival_hour")
