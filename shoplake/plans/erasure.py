"""Erasing users from every stored layer, for deletion requests or to purge test accounts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import strip_spaces
from shoplake.operators import clean, features
from shoplake.plans import jobs
from shoplake.sources.tables import read_table, rewrite_table

# Stored tables that hold or derive from users' messages, in the order in which they are rewritten.
MESSAGE_TABLES = ("bronze", "undecodable", "quarantine")
ERASED_TABLES = (*MESSAGE_TABLES, "silver", *jobs.GOLD_TABLES, "user_features")


def _keys(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").cast("string").alias("_key"))


def _has_key() -> Column:
    return strip_spaces(F.col("kafka_key")) == F.col("_key")


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows that belong to none of ``users``, by decoded user id or by message key.

    The key finds messages that could not be decoded, and those whose payload
    names another user or none.
    """
    kept = rows.join(_keys(users), _has_key(), "left_anti")
    if "user_id" in rows.columns:
        kept = kept.join(users, "user_id", "left_anti")
    return kept.select(*rows.columns)


def erase_users(spark: SparkSession, folder: str, users: DataFrame) -> DataFrame:
    """Rewrite every table of ERASED_TABLES under ``folder`` as if ``users`` had never sent a message.

    ``users`` has a column ``user_id``.  Returns ``table_name``,
    ``rows_before`` and ``rows_after``.  Ids without messages change nothing,
    nor does a second run; a run that broke off is finished by running it again.

    A message can carry an erased user's key and another user's id.  So the
    events and features of everyone who loses a message are made anew from the
    bronze rows left, and all others' are kept as stored.  The hourly tables
    are counted again from silver.
    """
    path = {name: os.path.join(folder, name) for name in ERASED_TABLES}
    stored = {name: read_table(spark, p) for name, p in path.items()}
    before = {name: table.count() for name, table in stored.items()}
    users = users.select(F.col("user_id").cast("bigint")).where("user_id is not null").distinct()
    by_key = stored["bronze"].join(_keys(users), _has_key(), "left_semi").select("user_id")
    # Written down, since the messages that tell who is touched are erased next.
    touched = users.union(by_key.where("user_id is not null")).distinct().checkpoint()

    after = {}
    # Bronze goes last of these: until then a broken-off run still finds whom it touches.
    remaining = without_users(stored["bronze"], users)
    for name in ("undecodable", "quarantine"):
        after[name] = rewrite_table(without_users(stored[name], users), path[name])
    silver = clean.clean_events(remaining.join(touched, "user_id", "left_semi"))
    untouched = stored["silver"].join(touched, "user_id", "left_anti")
    after["silver"] = rewrite_table(untouched.unionByName(silver), path["silver"])
    silver = read_table(spark, path["silver"])

    as_of = stored["user_features"].agg(F.max("feature_timestamp").cast("string")).collect()[0][0]
    others = stored["user_features"].join(touched, "user_id", "left_anti")
    if as_of is not None:
        anew = features.build_user_features(silver.join(touched, "user_id", "left_semi"), as_of)
        others = others.unionByName(anew)
    after["user_features"] = rewrite_table(others, path["user_features"])
    after |= dict(jobs.gold_refresh(silver, folder))
    after["bronze"] = rewrite_table(remaining, path["bronze"])
    return spark.createDataFrame([(name, before[name], after[name]) for name in ERASED_TABLES],
                                 "table_name string, rows_before bigint, rows_after bigint")
