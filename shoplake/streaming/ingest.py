"""Landing the event topic in the append-only bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.session import use_utc
from collections.abc import Sequence

from shoplake.sources.messages import ENVELOPE_SCHEMA, decode


# The default trigger: take what the source holds now, then stop.
AVAILABLE_NOW = {"availableNow": True}


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """The event topic as a stream of envelope rows, from the earliest data.

    With ``fmt="kafka"`` ``source`` is the topic name (the Kafka package must
    be on the classpath); lost offsets are tolerated rather than failing the
    query.  Otherwise ``source`` is a folder of landed envelope files, taken in
    arrival order.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("subscribe", source).option("startingOffsets", "earliest").option(
            "failOnDataLoss", "false")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = reader.schema(ENVELOPE_SCHEMA)
    source = _as_stream_path(spark, source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a glob matching only that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


# Storage column of bronze: the micro-batch that landed a row.
BATCH_COLUMN = "ingest_batch"


def land_batch(batch: DataFrame, batch_id: int, bronze_path: str, extra_fields: Sequence[str] = ()) -> None:
    """Decode one micro-batch and store it as the bronze partition of that batch.

    Replaying a batch after a failure overwrites only its own partition, so the
    table never holds a batch twice.
    """
    (decode(batch, extra_fields).withColumn(BATCH_COLUMN, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(bronze_path))


def bronze_ingest(spark: SparkSession, source: str, bronze_path: str, checkpoint: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, wait: bool = True,
                  options: dict[str, str] | None = None, extra_fields: Sequence[str] = (),
                  trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Decode every message and append it to bronze, resuming from ``checkpoint``.

    The stream itself carries only the envelope; each micro-batch is decoded
    and stored as its own partition, replaced whole on a replay, so a restart
    after a stop neither loses nor repeats rows and a restart with no new data
    adds nothing.  Since decoding happens inside the batch, ``extra_fields``
    (payload fields of newer app releases) can be added under the same
    checkpoint; older partitions read back with nulls there.  Nothing is
    filtered or deduplicated here.  By default the run takes what is available
    and stops, and a scheduler restarts it; ``trigger`` (say
    ``{"processingTime": "1 minute"}`` with ``wait=False``) keeps it running.
    """
    stream = read_topic(spark, source, fmt, max_files_per_trigger, options)
    fields = tuple(extra_fields)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, bronze_path, fields))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The landed bronze rows, all batches, with columns merged across batches."""
    from shoplake.sources.tables import read_table_folder

    return read_table_folder(spark, bronze_path).drop(BATCH_COLUMN)
