"""How the shop does over time: users who come back, and hours that depart from what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import exact_sum, ratio

# Days before an hour that say what is usual at its time of day, and how far off a value may be.
USUAL_DAYS = 7
ALERT_FACTOR = 2.0


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Users first seen in a week who are active in each later one.

    Returns ``cohort_week`` (a Monday), ``weeks_later``, ``cohort_users``,
    ``active_users`` and ``retention`` in percent; weeks in which nobody of a
    cohort comes back have no row.  Events are cut to one row per user and week
    before the shuffle.
    """
    weeks = silver.select("user_id", F.date_trunc("week", "event_timestamp").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everyone of a cohort is active in its own week.
    users = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", users).select(
        "cohort_week", "weeks_later", "cohort_users", "active_users",
        ratio(F.col("active_users"), F.col("cohort_users"), 2, 100).alias("retention"),
    )


def hourly_levels(silver: DataFrame, days: int = USUAL_DAYS, factor: float = ALERT_FACTOR) -> DataFrame:
    """Events and revenue received per hour, beside the mean of the same hour on the ``days`` days before.

    One row per metric and hour from ``days`` days after the first hour with a
    row on: ``hour``, ``metric``, ``value``, ``expected`` and ``alert``, which
    is true for a value below ``expected / factor`` or above ``expected *
    factor``.  Hours without a row count as 0, so silence raises an alert too.
    Null and NaN prices are left out of revenue.
    """
    price = F.when((F.col("event_type") == "purchase") & ~F.isnan("price"), F.col("price"))
    received = silver.groupBy(F.date_trunc("hour", "ingestion_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("double").alias("events"), exact_sum(price, None).alias("revenue")
    )
    # From here on there is one row per hour.  The hours without a row come out of the gap
    # before the next one, so that silver is read once.
    by_hour, one_hour = Window.orderBy("hour"), F.expr("INTERVAL 1 HOUR")
    gap_end = F.coalesce(F.lead("hour").over(by_hour) - one_hour, F.col("hour"))
    spaced = received.select("*", F.min("hour").over(by_hour).alias("first"), gap_end.alias("_gap_end"))
    hours = spaced.withColumn("_at", F.explode(F.sequence("hour", "_gap_end", one_hour)))
    levels = hours.select(
        "first", F.col("_at").alias("hour"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.coalesce(F.when(F.col("_at") == F.col("hour"), F.col(name)), F.lit(0.0)).alias("value"))
            for name in ("events", "revenue")
        ])),
    )
    before = Window.partitionBy("metric", F.hour("hour")).orderBy("hour").rowsBetween(-days, -1)
    value, expected = F.col("value"), F.col("expected")
    return (
        levels.withColumn("expected", F.avg("value").over(before))
        .where(F.col("hour") >= F.col("first") + F.expr(f"INTERVAL {int(days)} DAYS"))
        .select("hour", "metric", "value", "expected", ((value < expected / factor) | (value > expected * factor)).alias("alert"))
    )
