"""Intermediate tables of multi-step text jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then start from files that survive a lost executor, instead
    of computing the texts again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shard_count(df: DataFrame, size: Column, shard_size: int) -> int:
    """How many shards keep each to about ``shard_size`` of the summed ``size``.

    There are at least as many as the session's shuffle partitions.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(total) // shard_size))
