"""Building the layers from a folder holding the landed tables.

``data_dir`` holds ``event_messages``, ``user_segments`` and
``lookup_requests`` as Parquet.  Each function returns a lazy DataFrame;
nothing is computed until a caller acts on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import clean, features, hourly
from shoplake.session import use_utc
from shoplake.sources import messages


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows decoded from the landed messages."""
    return messages.decode_events(landed(spark, data_dir, "event_messages"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_events(bronze(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = silver(spark, data_dir)
    return {
        "revenue_per_hour": hourly.revenue_per_hour(s),
        "active_users_per_hour": hourly.active_users_per_hour(s),
        "conversion_rate": hourly.conversion_rate(s),
    }


def user_features(spark: SparkSession, data_dir: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    return features.build_user_features(silver(spark, data_dir), as_of)


def build_layers(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the layers in pipeline order, each read from the one stored before it, and return them as stored.

    Bronze is decoded once; silver is cleaned from stored bronze; the hourly
    tables come from one hourly summary of stored silver, and the features
    from stored silver too.
    """
    from shoplake.plans import jobs
    from shoplake.sources.tables import overwrite_table, read_table

    path = {name: os.path.join(out_dir, name) for name in
            ("bronze", "silver", "revenue_per_hour", "active_users_per_hour", "conversion_rate", "user_features")}
    overwrite_table(bronze(spark, data_dir), path["bronze"])
    overwrite_table(clean.clean_events(read_table(spark, path["bronze"])), path["silver"])
    stored_silver = read_table(spark, path["silver"])
    jobs.gold_refresh(stored_silver, out_dir)
    jobs.build_user_features_job(stored_silver, path["user_features"])
    out = {name: read_table(spark, p) for name, p in path.items()}
    for name in ("revenue_per_hour", "active_users_per_hour", "conversion_rate"):
        out[name] = out[name].orderBy(F.col("hour").desc())
    return out
