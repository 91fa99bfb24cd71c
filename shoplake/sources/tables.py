"""Reading and writing layer tables by path.

Tables are folders of Parquet files by default; the format is a parameter so a
deployment with the Delta package can pass ``"delta"``.  A Parquet overwrite
is not atomic (files are replaced in place); transactions are left to a table
format that provides them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import run_dir

log = logging.getLogger(__name__)

TRANSACTION_LOG = "_delta_log"


class TransactionLogFolderError(ValueError):
    """A folder managed by a transaction log cannot be read as plain files."""


def has_transaction_log(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a transaction log folder (checked through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, TRANSACTION_LOG)))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current rows of a table."""
    return spark.read.format(fmt).load(path)


def read_table_folder(spark: SparkSession, path: str, expected: T.StructType | None = None) -> DataFrame:
    """Read every Parquet part file of a folder as one table, merging drifting schemas by name.

    A column missing from a file reads as null there.  With ``expected``, the
    result has exactly those columns in that order, and one that no file
    holds reads as null throughout.  Names starting with ``_`` or ``.`` are
    not data.  A folder with a transaction log is refused, since its folder
    also holds files of superseded versions.
    """
    if has_transaction_log(spark, path):
        raise TransactionLogFolderError(f"{path} holds a {TRANSACTION_LOG} folder; read it with its table format")
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if expected is None:
        return df
    present = set(df.columns)
    return df.select(*[
        F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in expected.fields
    ])


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = ()) -> int:
    """Replace a table's rows and schema with ``df`` and return the number of live rows written.

    The count is read back from the written table, which for Parquet comes
    from file footers rather than a second run of the plan.  (An
    ``Observation`` would count during the write, but it leaves the session
    unable to serialize fitted MLlib models that keep a training summary.)
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return read_table(df.sparkSession, path, fmt).count()


def rewrite_table(df: DataFrame, path: str) -> int:
    """Replace a table by rows computed from itself, and return their number.

    Spark cannot overwrite files that it still reads, so the rows first go to
    a copy under the session's shared folder.  The copy is removed once the table is
    written; if that fails, it stays as the only whole copy and is logged.
    """
    spark = df.sparkSession
    copy = run_dir(spark, "rewrite")
    df.write.parquet(copy)
    try:
        n = overwrite_table(read_table(spark, copy), path)
    except Exception:
        log.error("%s was not written; its rows are in %s", path, copy)
        raise
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    return n


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows; with Parquet, new columns are allowed and read back with ``mergeSchema``."""
    writer = df.write.mode("append").format(fmt)
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
