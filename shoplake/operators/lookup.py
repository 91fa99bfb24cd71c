"""Dashboard lookups: resolve typed user ids to feature rows and model verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.typed_ids import typed_id_parses, typed_id_value


def resolve_requests(lookups: DataFrame, *keep: str) -> DataFrame:
    """Each request with its parsed ``user_id`` (null if unparseable or beyond 64 bits), a parse flag and ``keep``."""
    text = F.col("user_input")
    return lookups.select("request_id", *keep, typed_id_value(text).alias("user_id"), typed_id_parses(text).alias("_parses"))


def status_of(found_col: str) -> F.Column:
    """What became of a request: unreadable, of no known user, or found."""
    return (
        F.when(~F.col("_parses"), F.lit("invalid_input"))
        .when(F.col(found_col).isNull(), F.lit("not_found"))
        .otherwise(F.lit("found"))
    )


def user_lookup(lookups: DataFrame, features: DataFrame) -> DataFrame:
    """One row per request: status, the parsed id and the user's feature row when found.

    A plain equi-join on ``user_id``; Spark broadcasts a side only when its
    measured size is under the threshold, otherwise both sides shuffle.
    """
    feats = features.withColumn("_found", F.lit(True))
    joined = resolve_requests(lookups).join(feats, "user_id", "left")
    cols = [c for c in features.columns if c != "user_id"]
    return joined.select("request_id", status_of("_found").alias("status"), "user_id", *cols)


def user_prediction_lookup(lookups: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per request: parsed id, status and, when found, the user's score."""
    s = scores.select("user_id", "probability", "predicted", "confidence", F.lit(True).alias("_found"))
    joined = resolve_requests(lookups).join(s, "user_id", "left")
    return joined.select("request_id", "user_id", status_of("_found").alias("status"),
                         "probability", "predicted", "confidence")
