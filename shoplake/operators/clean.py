"""Deduplication and cleaning: bronze to silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import EVENT_TYPES, normalize_type, parse_instant

# Bronze columns that identify one event when compared as raw text.
EVENT_KEY = ("user_id", "product_id", "event_type", "event_timestamp")
# Broker arrival order: the first copy received survives.
ARRIVAL = ("kafka_timestamp", "partition", "offset")

SILVER_COLUMNS = ("user_id", "product_id", "event_type", "price", "event_timestamp", "ingestion_timestamp")


def first_copy(df: DataFrame, key: Sequence[str | Column], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keep, per key, the row that comes first in ``order``; null keys match null.

    Written as ``row_number() == 1`` so Spark plans a group limit that drops
    later copies before the shuffle as well as after it: a key repeated many
    times is cut down on the map side.  The key's hash comes first in the
    window, so that rows are sorted by one number each; only copies, and keys
    of equal hash, are compared in full.
    """
    w = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*order)
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def dedup_events(bronze: DataFrame) -> DataFrame:
    """Remove re-sent copies: one row per raw (user, product, type, time), the first received."""
    return first_copy(bronze, EVENT_KEY)


def dedup_events_normalized(bronze: DataFrame) -> DataFrame:
    """Deduplicate on the normalised type and the parsed instant (raw text if it does not parse).

    So 'VIEW' and 'view', or one instant written in two zones, are one event.
    The surviving row keeps its raw columns.
    """
    instant = parse_instant(F.col("event_timestamp"))
    keyed = bronze.select(
        "*",
        normalize_type(F.col("event_type")).alias("_t"),
        instant.alias("_instant"),
        F.when(instant.isNull(), F.col("event_timestamp")).alias("_unparsed"),
    )
    key = ["user_id", "product_id", "_t", "_instant", "_unparsed"]
    return first_copy(keyed, key).drop("_t", "_instant", "_unparsed")


def clean_events(bronze: DataFrame) -> DataFrame:
    """Silver: deduplicated events with a user, a known type and a parsed time.

    Copies are found on the raw key; then rows without a user, with a type that
    is not view, cart or purchase once spaces are stripped and case lowered, or
    with an unparseable time are dropped.  Each of those tests depends only on
    the raw key, so they run before the shuffle and shrink it.  Product and
    price stay as decoded.
    """
    t = normalize_type(F.col("event_type"))
    instant = parse_instant(F.col("event_timestamp"))
    # Out of a generator, so that the filter stays above it and each time text is parsed once.
    valid = bronze.select(
        *EVENT_KEY, "price", *ARRIVAL, F.inline(F.array(F.struct(t.alias("_t"), instant.alias("_instant"))))
    ).filter(F.col("user_id").isNotNull() & F.col("_t").isin(*EVENT_TYPES) & F.col("_instant").isNotNull())
    first = first_copy(valid, EVENT_KEY)
    return first.select(
        "user_id",
        "product_id",
        F.col("_t").alias("event_type"),
        "price",
        F.col("_instant").alias("event_timestamp"),
        F.col("kafka_timestamp").alias("ingestion_timestamp"),
    )


def silver_reconciliation(bronze: DataFrame) -> DataFrame:
    """What became of every bronze row: rows per arrival date and outcome.

    Outcomes in the order of cleaning: ``duplicate`` (a copy of an event
    received earlier), ``null_user``, ``invalid_type``, ``invalid_time``, else
    ``kept``.  They sum to the rows of bronze.

    One aggregation counts each event's copies and each date's rows, both
    combined before the shuffle, so a message sent a million times is never
    ranked in one task.  A date's duplicates are its rows less the events
    first received on it.
    """
    rows = bronze.select(*EVENT_KEY, "kafka_timestamp", F.to_date("kafka_timestamp").alias("arrival_date"))
    counts = rows.groupingSets([[F.col(c) for c in EVENT_KEY], [F.col("arrival_date")]], *EVENT_KEY, "arrival_date").agg(
        F.grouping("arrival_date").alias("_is_event"), F.min("kafka_timestamp").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    is_event = F.col("_is_event") == 1
    outcome = (
        F.when(~is_event, "duplicate")
        .when(F.col("user_id").isNull(), "null_user")
        .when(~F.coalesce(normalize_type(F.col("event_type")).isin(*EVENT_TYPES), F.lit(False)), "invalid_type")
        .when(parse_instant(F.col("event_timestamp")).isNull(), "invalid_time")
        .otherwise("kept")
    )
    first_seen = counts.select(
        F.when(is_event, F.to_date("_first")).otherwise(F.col("arrival_date")).alias("arrival_date"), outcome.alias("outcome"),
        F.when(is_event, F.lit(1)).otherwise(F.col("_rows")).alias("_rows"),
    ).groupBy("arrival_date", "outcome").agg(F.sum("_rows").alias("_rows"))
    # At most five rows per date from here on.
    firsts = F.sum(F.when(F.col("outcome") != "duplicate", F.col("_rows")).otherwise(0)).over(Window.partitionBy("arrival_date"))
    left = F.when(F.col("outcome") == "duplicate", F.col("_rows") - firsts).otherwise(F.col("_rows"))
    return first_seen.select("arrival_date", "outcome", left.alias("bronze_rows")).filter(F.col("bronze_rows") > 0)
