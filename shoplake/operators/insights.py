"""Dashboard and monitor computations: KPIs, distributions, top-k lists and slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import exact_mean, exact_sum, normalize_type, parse_instant, ratio
from shoplake.functions.money import MONEY, has_inexact


def _nan_safe_sum(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def overview_kpis(silver: DataFrame, revenue: DataFrame, activity: DataFrame, conversion: DataFrame) -> DataFrame:
    """One row of headline numbers, each as the dashboard shows it and in a corrected form.

    ``active_user_hours`` counts a user once per active hour, ``unique_users``
    once overall; ``mean_hourly_*`` average the hourly values, ``pooled_*`` are
    ratios of totals.  Empty inputs and zero divisors give 0.
    """
    r = revenue.agg(
        _nan_safe_sum(F.col("total_revenue")).alias("total_revenue"),
        F.coalesce(F.avg("avg_order_value"), F.lit(0.0)).alias("mean_hourly_order_value"),
    )
    a = activity.agg(F.coalesce(F.sum("active_users"), F.lit(0)).cast("bigint").alias("active_user_hours"))
    c = conversion.agg(F.coalesce(F.avg("overall_conversion_rate"), F.lit(0.0)).alias("mean_hourly_conversion"))
    t = F.col("event_type")
    purchase_price = F.when(t == "purchase", F.col("price"))
    n_purchases = F.count_if(t == "purchase")
    s = silver.agg(
        F.countDistinct("user_id").alias("unique_users"),
        F.coalesce(F.try_divide(F.count_if(t == "purchase") * F.lit(100.0), F.count_if(t == "view")), F.lit(0.0)).alias(
            "pooled_conversion"
        ),
        F.coalesce(F.try_divide(F.sum(purchase_price.try_cast("decimal(38,10)")), n_purchases).cast("double"),
                   F.lit(0.0)).alias("_pooled_exact"),
        F.try_divide(F.sum(purchase_price), n_purchases).alias("_pooled_double"),
        F.max(F.coalesce(F.isnan(purchase_price) | (F.abs(purchase_price) == F.lit(float("inf"))), F.lit(False))).alias(
            "_nonfinite"
        ),
    )
    pooled_ov = F.when(F.col("_nonfinite"), F.col("_pooled_double")).otherwise(F.col("_pooled_exact"))
    s = s.select("unique_users", F.col("pooled_conversion").cast("double"), F.coalesce(pooled_ov, F.lit(0.0)).alias("pooled_order_value"))
    # Four one-row aggregates side by side: stacked by name and folded into one
    # row, each column holding the single non-null value of its own input.
    parts = [r, a, c, s]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in KPI_COLUMNS]
    )


KPI_COLUMNS = (
    "total_revenue",
    "active_user_hours",
    "unique_users",
    "mean_hourly_conversion",
    "pooled_conversion",
    "mean_hourly_order_value",
    "pooled_order_value",
)


def metric_trend(table: DataFrame, metric: str = "total_revenue") -> DataFrame:
    """One hourly metric in ascending time order, hours without a row left out."""
    return table.select("hour", F.col(metric).cast("double").alias("value")).orderBy("hour")


def peak_purchase_hour(revenue: DataFrame) -> DataFrame:
    """The hour with the most purchases, the earliest among equals; no row without purchases."""
    return revenue.orderBy(F.col("purchase_count").desc(), F.col("hour").asc()).limit(1).select(
        "hour", "purchase_count", "total_revenue"
    )


def events_by_hour_of_day(silver: DataFrame) -> DataFrame:
    """Silver events per UTC hour of the day, across all dates."""
    return (
        silver.groupBy(F.hour("event_timestamp").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("hour_of_day")
    )


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """All-time bronze headline: messages, distinct raw types, distinct users."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("event_type").alias("event_types"),
        F.countDistinct("user_id").alias("unique_users"),
    )


def events_per_minute(bronze: DataFrame) -> DataFrame:
    """Raw messages per event-time minute, ascending; unparseable times left out."""
    minute = F.date_trunc("minute", parse_instant(F.col("event_timestamp")))
    return (
        bronze.select(minute.alias("minute"))
        .filter(F.col("minute").isNotNull())
        .groupBy("minute")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy("minute")
    )


def latest_events(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest raw messages by parsed event time (unparseable last), partition and offset."""
    return (
        bronze.withColumn("event_time", parse_instant(F.col("event_timestamp")))
        .orderBy(F.col("event_time").desc_nulls_last(), F.col("partition").asc(), F.col("offset").asc())
        .limit(k)
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per non-null event type, most frequent first, then by type."""
    return (
        events.filter(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("event_type").asc())
    )


def _top_by_sum(purchases: DataFrame, key: str, value_name: str, k: int) -> DataFrame:
    # Sum of prices per key; NaN sorts after every number (Spark orders NaN
    # above +infinity, so descending order would put it first).
    totals = purchases.groupBy(key).agg(F.coalesce(exact_sum(F.col("price"), None), F.lit(0.0)).alias(value_name))
    v = F.col(value_name)
    order = [F.isnan(v).asc(), v.desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    # Ranks are taken over the k rows only, so this window runs on one small partition.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, value_name)


def top_products(silver: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` products by summed purchase price, ties by product id."""
    purchases = silver.filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
    return _top_by_sum(purchases, "product_id", "revenue", k)


def top_spenders(silver: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` users by summed purchase price, ties by user id."""
    purchases = silver.filter(F.col("event_type") == "purchase")
    return _top_by_sum(purchases, "user_id", "total_spent", k)


# Default dashboard slice: one week, views and purchases, VIP customers.
SLICE_START = dt.datetime(2026, 2, 9)
SLICE_END = dt.datetime(2026, 2, 16)
SLICE_TYPES = ("view", "purchase")
SLICE_SEGMENT = "vip"


def _ts(value) -> Column:
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def segment_members(segments: DataFrame, segment: str) -> DataFrame:
    """Distinct user ids with a segment row matching ``segment`` (spaces stripped, case ignored)."""
    return (
        segments.filter(normalize_type(F.col("segment")) == F.lit(segment.strip(" ").lower()))
        .select("user_id")
        .distinct()
    )


def slice_events(
    silver: DataFrame,
    segments: DataFrame | None,
    start=SLICE_START,
    end=SLICE_END,
    types: Iterable[str] = SLICE_TYPES,
    segment: str | None = SLICE_SEGMENT,
) -> DataFrame:
    """Silver rows in [start, end), of the given types, from users in a segment.

    On stored silver with an ``event_date`` partition column only the dates
    of the range are read.

    The segment is a semi join on distinct member ids, so a user listed twice
    does not repeat events.  The member list is a deduplicated id column, and
    Spark broadcasts it only when its measured size is under the broadcast
    threshold; otherwise both sides are shuffled on ``user_id``.
    """
    types = list(types)
    t = F.col("event_timestamp")
    rows = silver.filter((t >= _ts(start)) & (t < _ts(end)))
    if "event_date" in silver.columns:
        # Stored silver is partitioned by event date: name the dates so the scan prunes partitions.
        rows = rows.filter(F.col("event_date").between(F.to_date(_ts(start)), F.to_date(_ts(end))))
    rows = rows.filter(F.col("event_type").isin(*types)) if types else rows.filter(F.lit(False))
    if segment is None or segments is None:
        return rows
    return rows.join(segment_members(segments, segment), "user_id", "left_semi")


def overview_kpis_from_silver(silver: DataFrame) -> DataFrame:
    """The same headline row as :func:`overview_kpis`, in one pass over silver.

    A ``rollup`` over the hour gives every hourly value and the all-time totals
    (including the all-time distinct users) from a single aggregation; the row
    is then folded from the at most one row per hour.
    """
    t = F.col("event_type")
    price = F.when(t == "purchase", F.col("price"))
    n_purchases = F.count_if(t == "purchase")
    hours = (
        silver.rollup(F.date_trunc("hour", "event_timestamp").alias("hour"))
        .agg(
            F.grouping_id().alias("_total"),
            n_purchases.alias("purchases"),
            F.count_if(t == "view").alias("views"),
            exact_sum(price).alias("revenue"),
            exact_mean(price, n_purchases).alias("order_value"),
            F.countDistinct("user_id").alias("users"),
            exact_sum(price, None).alias("_sum"),
        )
    )
    hourly = F.col("_total") == 0
    in_revenue = hourly & (F.col("purchases") > 0)
    conversion = ratio(F.col("purchases"), F.col("views"), 2, 100)
    pooled_ov = F.try_divide(F.col("_sum"), F.col("purchases"))
    total = ~hourly
    return hours.agg(
        F.coalesce(F.sum(F.when(in_revenue, F.col("revenue"))), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(hourly, F.col("users"))), F.lit(0)).cast("bigint").alias("active_user_hours"),
        F.coalesce(F.max(F.when(total, F.col("users"))), F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce(F.avg(F.when(hourly, conversion)), F.lit(0.0)).alias("mean_hourly_conversion"),
        F.coalesce(F.max(F.when(total, F.try_divide(F.col("purchases") * F.lit(100.0), F.col("views")))),
                   F.lit(0.0)).alias("pooled_conversion"),
        F.coalesce(F.avg(F.when(in_revenue, F.col("order_value"))), F.lit(0.0)).alias("mean_hourly_order_value"),
        F.coalesce(F.max(F.when(total, pooled_ov)), F.lit(0.0)).alias("pooled_order_value"),
    )


# Arrival-delay buckets, in report order: (name, bound on broker time minus event time in seconds,
# whether the bound itself belongs to the bucket).
DELAY_BUCKETS = (
    ("early", 0, False),
    ("under_1_minute", 60, False),
    ("up_to_90_minutes", 90 * 60, True),
    ("up_to_72_hours", 72 * 3600, True),
    ("over_72_hours", None, False),
)


def arrival_delays(bronze: DataFrame) -> DataFrame:
    """How late messages reach the broker: rows per delay bucket, their share and the largest delay.

    The delay is broker time minus the parsed event time (rows whose time does
    not parse are left out); 'early' means a client clock running fast.  This
    is what a stream's allowed lateness should be chosen from.
    """
    et = parse_instant(F.col("event_timestamp"))
    delay = (F.unix_micros("kafka_timestamp") - F.unix_micros(et)) / F.lit(1e6)
    bucket = None
    for order, (name, upper, inclusive) in enumerate(DELAY_BUCKETS):
        if upper is None:
            cond = F.lit(True)
        else:
            cond = (F.col("delay") <= F.lit(upper)) if inclusive else (F.col("delay") < F.lit(upper))
        label = F.struct(F.lit(order).alias("o"), F.lit(name).alias("bucket"))
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    rows = bronze.select(delay.alias("delay")).filter(F.col("delay").isNotNull())
    counted = rows.groupBy(bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("events"), F.max("delay").alias("max_delay_seconds"))
    w = Window.partitionBy()  # over at most five bucket rows
    return counted.select(
        F.col("b.bucket").alias("bucket"), "events",
        (F.col("events") * F.lit(100.0) / F.sum("events").over(w)).alias("percent"),
        "max_delay_seconds", F.col("b.o").alias("_o"),
    ).orderBy("_o").drop("_o")


def segment_funnel(silver: DataFrame, segments: DataFrame) -> DataFrame:
    """Funnel per customer segment: users, events by type, revenue and conversion percentage.

    Segments are compared with spaces stripped and case lowered; a user in
    several segments counts in each, a repeated assignment once.  Events are
    added up per user before the join, so a user with many events is one row in it.
    """
    pairs = (
        segments.select("user_id", normalize_type(F.col("segment")).alias("segment"))
        .filter(F.col("segment").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )
    t = F.col("event_type")
    price = F.when(t == "purchase", F.col("price"))
    exact = F.try_sum(price.try_cast(MONEY))
    users = silver.groupBy("user_id").agg(
        *[F.count_if(t == kind).alias(f"{kind}s") for kind in ("view", "cart", "purchase")],
        exact.alias("exact"), F.sum(price).alias("double"),
        (has_inexact(price) | (exact.isNull() & F.sum(price).isNotNull())).alias("inexact"),
    )
    revenue = F.when(F.max("inexact"), F.sum("double")).otherwise(
        F.coalesce(F.round(F.try_sum("exact"), 2).cast("double"), F.sum("double")))
    return (
        users.join(pairs, "user_id").groupBy("segment")
        .agg(F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in ("views", "carts", "purchases")],
             revenue.alias("revenue"))
        .withColumn("conversion_rate", ratio(F.col("purchases"), F.col("views"), 2, 100))
        .orderBy("segment")
    )
