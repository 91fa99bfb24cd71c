"""What users do over time: visits, ordered funnels per product, and active users of any time range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import ratio
from shoplake.functions.money import MONEY, has_inexact

SESSION_GAP = dt.timedelta(minutes=30)
# HLL sketch size (log2 of buckets): about 0.8 % error, and exact for small counts.
USER_SKETCH_LG_K = 14
# Days that end with each date of the default dashboard ranges.
RANGE_DAYS = (1, 7, 28)


def user_sessions(silver: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per visit: a user's events, each at most ``gap`` after the one before it.

    Returns ``user_id``, ``session_start``, ``session_end``, the counts of each
    event type and ``revenue``, the exact sum of purchase prices (0.0 without
    any, NaN if one is NaN).

    Events are first added up per user and span of ``gap``, since events of one
    span belong to one visit.  That needs no sorting, and spreads a user who is
    active all the time over many tasks.  Then neighbouring parts whose distance
    is at most ``gap`` are joined, which leaves one small row per part to sort
    by user.

    No task holds two large tables at once: events are dealt out before they are
    added up, not while they are still sorted to find copies, and parts are
    joined in sorted order.
    """
    t = F.col("event_type")
    price = F.when(t == "purchase", F.col("price"))
    micros = F.unix_micros("event_timestamp")
    span = micros - F.pmod(micros, F.lit(max(gap // dt.timedelta(microseconds=1), 1)))
    parts = (
        silver.withColumn("_span", span).repartition("user_id", "_span").groupBy("user_id", "_span")
        .agg(
            F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end"),
            *[F.count_if(t == name).alias(name) for name in ("view", "cart", "purchase")],
            F.try_sum(price.try_cast(MONEY)).alias("exact"), F.sum(price).alias("double"),
            has_inexact(price).alias("inexact"), F.count(price).alias("prices"),
        )
    )
    by_time = Window.partitionBy("user_id").orderBy("start")
    is_new = F.coalesce(F.col("start") - F.lag("end").over(by_time) > F.lit(gap), F.lit(True))
    numbered = parts.withColumn("_new", is_new.cast("int")).withColumn("_session", F.sum("_new").over(by_time))
    # A part or total beyond the decimal range has no exact sum; the double sum stands in.
    lost = F.max((F.col("prices") > 0) & F.col("exact").isNull())
    exact = F.when(~F.max("inexact") & ~lost, F.try_sum("exact").cast("double"))
    has_price = F.sum("prices") > 0
    # The least of a struct is found in sorted rows, so no hash table of all visits is built.
    return numbered.groupBy("user_id", "_session").agg(
        F.min(F.struct("start"))["start"].alias("session_start"), F.max("end").alias("session_end"),
        *[F.sum(name).alias(f"{name}_count") for name in ("view", "cart", "purchase")],
        F.when(has_price, F.coalesce(exact, F.sum("double"))).otherwise(F.lit(0.0)).alias("revenue"),
    ).drop("_session")


def ordered_product_funnel(silver: DataFrame) -> DataFrame:
    """Per product viewed: users who viewed it, then put it in the cart, then bought it, in that order.

    A cart event counts from the user's first view of the product on, and a
    purchase from the first such cart event on, so no stage has more users than
    the one before it.  ``conversion`` is buyers per viewer in percent.

    Each step is a minimum over one user and product that depends on the
    minimum before it, so all three share one shuffle.  Views, by far the most
    events, are cut to each user's first before it.
    """
    t, when = F.col("event_type"), F.col("event_timestamp")
    one = ["user_id", "product_id"]
    # Only the first view matters; carts and purchases keep their different times.
    events = (
        silver.filter(F.col("product_id").isNotNull())
        .groupBy(*one, "event_type", F.when(t != "view", when).alias("_later"))
        .agg(F.min(when).alias("event_timestamp"))
    )
    w = Window.partitionBy(*one)
    staged = events.withColumn("_view", F.min(F.when(t == "view", when)).over(w))
    staged = staged.withColumn("_cart", F.min(F.when((t == "cart") & (when >= F.col("_view")), when)).over(w))
    staged = staged.withColumn("_bought", (t == "purchase") & (when >= F.col("_cart")))
    users = staged.filter(F.col("_view").isNotNull()).groupBy(*one).agg(
        F.max(F.col("_cart").isNotNull()).alias("carted"), F.max(F.coalesce("_bought", F.lit(False))).alias("bought")
    )
    counts = users.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("carted").alias("carters"), F.count_if("bought").alias("buyers")
    )
    return counts.withColumn("conversion", ratio(F.col("buyers"), F.col("viewers"), 2, 100))


def hourly_user_sketches(silver: DataFrame) -> DataFrame:
    """One mergeable summary of the distinct users per hour: ``hour`` and ``users`` (an HLL sketch).

    Counts per hour cannot be added up, since a user can be active in many
    hours; sketches can be merged.  One takes at most 16 kB.
    """
    return silver.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.hll_sketch_agg("user_id", F.lit(USER_SKETCH_LG_K)).alias("users")
    )


def ranges_by_date(sketches: DataFrame, days: Iterable[int] = RANGE_DAYS) -> DataFrame:
    """For every date with an event, the ranges of ``days`` days that end with it."""
    end = F.date_trunc("day", "hour") + F.expr("INTERVAL 1 DAY")
    return sketches.select(end.alias("range_end")).distinct().select(
        F.explode(F.array(*[F.col("range_end") - F.expr(f"INTERVAL {int(d)} DAYS") for d in days])).alias("range_start"), "range_end"
    )


def range_active_users(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct active users in each range, from the hourly summaries alone.

    ``ranges`` has ``range_start`` and ``range_end`` (exclusive), whole hours;
    one given twice has one row, and one without events gives 0.
    """
    last = F.col("range_end") - F.expr("INTERVAL 1 HOUR")
    hours = F.when(F.col("range_start") <= last, F.sequence("range_start", last, F.expr("INTERVAL 1 HOUR")))
    wanted = ranges.select("range_start", "range_end").distinct()
    return (
        wanted.select("*", F.explode_outer(hours).alias("hour")).join(sketches, "hour", "left")
        .groupBy("range_start", "range_end")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("bigint").alias("active_users"))
    )
