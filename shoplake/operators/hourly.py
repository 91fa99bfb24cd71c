"""Hourly gold tables over silver, one aggregate each, keyed by the event-time hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import exact_mean, exact_sum, ratio



def hour_of(col: str = "event_timestamp"):
    """The event-time hour bucket (UTC)."""
    return F.date_trunc("hour", F.col(col)).alias("hour")

# Relative standard error of the approximate distinct counts.
APPROX_RSD = 0.05
# HLL sketch size (log2 of buckets); 12 gives about 1.6% error and exact small counts.
HLL_LG_K = 12


def revenue_per_hour(silver: DataFrame) -> DataFrame:
    """Per hour with a purchase: revenue, purchases and average order value, newest first.

    Money is summed exactly and rounded half up to cents; the average is the
    unrounded sum over all purchases of the hour, null prices included in the
    count.
    """
    purchases = silver.filter(F.col("event_type") == "purchase")
    n = F.count(F.lit(1))
    return (
        purchases.groupBy(hour_of())
        .agg(
            exact_sum(F.col("price")).alias("total_revenue"),
            n.alias("purchase_count"),
            exact_mean(F.col("price"), n).alias("avg_order_value"),
        )
        .orderBy(F.col("hour").desc())
    )


def active_users_per_hour(silver: DataFrame) -> DataFrame:
    """Per hour: exact distinct users, events, and distinct products over all event types."""
    return (
        silver.groupBy(hour_of())
        .agg(
            F.countDistinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("total_events"),
            F.countDistinct("product_id").alias("unique_products_viewed"),
        )
        .orderBy(F.col("hour").desc())
    )


def approx_distinct(col: str, cap=None):
    """Sketch-based distinct count: exact for small counts, about 1.6% error beyond."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))
    return est if cap is None else F.least(est, cap)


def active_users_per_hour_approx(silver: DataFrame) -> DataFrame:
    """As :func:`active_users_per_hour`, with sketch-based distinct counts.

    Sketches merge map-side, so each hour shuffles a few kilobytes instead of
    its distinct (hour, user) pairs.
    """
    n = F.count(F.lit(1))
    return (
        silver.groupBy(hour_of())
        .agg(
            approx_distinct("user_id", n).alias("active_users"),
            n.alias("total_events"),
            approx_distinct("product_id", n).alias("unique_products_viewed"),
        )
        .orderBy(F.col("hour").desc())
    )


def funnel_counts(silver: DataFrame, by) -> DataFrame:
    t = F.col("event_type")
    return silver.groupBy(by).agg(
        F.count_if(t == "view").alias("view_count"),
        F.count_if(t == "cart").alias("cart_count"),
        F.count_if(t == "purchase").alias("purchase_count"),
        F.countDistinct("user_id").alias("unique_users"),
    )


def conversion_rate(silver: DataFrame) -> DataFrame:
    """Per hour: counts by type, distinct users and three percentages rounded to 2 places.

    A zero divisor gives 0.0; the rates ignore event order, so they can exceed 100.
    """
    v, c, p = F.col("view_count"), F.col("cart_count"), F.col("purchase_count")
    return (
        funnel_counts(silver, hour_of())
        .select(
            "hour",
            "view_count",
            "cart_count",
            "purchase_count",
            "unique_users",
            ratio(c, v, 2, 100).alias("view_to_cart_rate"),
            ratio(p, c, 2, 100).alias("cart_to_purchase_rate"),
            ratio(p, v, 2, 100).alias("overall_conversion_rate"),
        )
        .orderBy(F.col("hour").desc())
    )


def hourly_summary(silver: DataFrame) -> DataFrame:
    """Every hourly measure of the three gold tables, from one aggregation of silver."""
    t = F.col("event_type")
    price = F.when(t == "purchase", F.col("price"))
    purchases = F.count_if(t == "purchase")
    return silver.groupBy(hour_of()).agg(
        exact_sum(price).alias("total_revenue"),
        purchases.alias("purchase_count"),
        exact_mean(price, purchases).alias("avg_order_value"),
        F.countDistinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("product_id").alias("unique_products_viewed"),
        F.count_if(t == "view").alias("view_count"),
        F.count_if(t == "cart").alias("cart_count"),
    )


def gold_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The three hourly tables as projections of :func:`hourly_summary` (store the summary first)."""
    v, c, p = F.col("view_count"), F.col("cart_count"), F.col("purchase_count")
    newest = F.col("hour").desc()
    return {
        "revenue_per_hour": summary.filter(p > 0)
        .select("hour", "total_revenue", "purchase_count", "avg_order_value").orderBy(newest),
        "active_users_per_hour": summary.select("hour", "active_users", "total_events", "unique_products_viewed")
        .orderBy(newest),
        "conversion_rate": summary.select(
            "hour", "view_count", "cart_count", "purchase_count", F.col("active_users").alias("unique_users"),
            ratio(c, v, 2, 100).alias("view_to_cart_rate"),
            ratio(p, c, 2, 100).alias("cart_to_purchase_rate"),
            ratio(p, v, 2, 100).alias("overall_conversion_rate"),
        ).orderBy(newest),
    }
