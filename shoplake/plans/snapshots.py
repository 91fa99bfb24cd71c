"""Stored feature snapshots, and lookups answered from them alone.

The feature table of every snapshot is kept in files by snapshot time and by a
bucket of the user id.  A lookup reads only the files that can hold its user.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators import features, lookup
from shoplake.sources.tables import read_table

# Files of users per snapshot; about one per million users keeps them at 100 MB.
USER_BUCKETS = 8


def _bucket(user_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(buckets)).cast("int")


def store_feature_snapshots(
    silver: DataFrame, as_ofs: Sequence[dt.datetime], path: str, buckets: int = USER_BUCKETS
) -> None:
    """Add the feature tables of some snapshot times, each from the events received by then.

    A snapshot stored before is replaced, so a repeated run changes nothing.
    """
    table = features.features_as_known(silver, as_ofs)
    keyed = table.withColumn("snapshot", F.unix_timestamp("feature_timestamp")).withColumn("bucket", _bucket("user_id", buckets))
    (keyed.repartition("snapshot", "bucket").sortWithinPartitions("snapshot", "bucket", "user_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot", "bucket").parquet(path))


def lookup_replay(lookups: DataFrame, path: str, buckets: int = USER_BUCKETS) -> DataFrame:
    """Answer each request from the latest snapshot stored at or before its time.

    Returns ``request_id``, ``status``, ``user_id`` and the user's feature row,
    null unless found.  Before the first snapshot nobody is found.
    """
    stored = read_table(lookups.sparkSession, path)
    # The times of the snapshots, from folder names.
    times = sorted(r.snapshot for r in stored.select("snapshot").distinct().collect())
    asked = F.array_max(F.filter(F.array(*[F.lit(t).cast("long") for t in times]), lambda t: t <= F.unix_timestamp("requested_at")))
    requests = lookup.resolve_requests(lookups, "requested_at").withColumn("snapshot", asked)
    requests = requests.withColumn("bucket", _bucket("user_id", buckets))
    # At most one pair per stored folder.
    folders: dict[int, list[int]] = {}
    for row in requests.where("user_id is not null and snapshot is not null").select("snapshot", "bucket").distinct().collect():
        folders.setdefault(row.snapshot, []).append(row.bucket)
    own = [(F.col("snapshot") == t) & F.col("bucket").isin(found) for t, found in folders.items()]
    held = stored.where(functools.reduce(operator.or_, own, F.lit(False))).withColumn("_found", F.lit(True))
    held = held.withColumn("snapshot", F.col("snapshot").cast("long"))
    return requests.join(held, ["snapshot", "bucket", "user_id"], "left").select(
        "request_id", lookup.status_of("_found").alias("status"), "user_id", *features.FEATURE_COLUMNS[1:]
    )
