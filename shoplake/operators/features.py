"""Per-user features over silver, built as one grouped aggregate (no join)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import exact_mean, exact_sum, money_round, ratio
from shoplake.functions.money import MONEY, has_inexact

# Snapshot time of the feature table unless a run names another one.
DEFAULT_AS_OF = dt.datetime(2026, 3, 2, 0, 0, 0)
# Snapshot time used to build training rows, leaving room for a forward label.
TRAINING_AS_OF = dt.datetime(2026, 2, 28, 0, 0, 0)
LOOKBACK = dt.timedelta(hours=24)
HORIZON = dt.timedelta(hours=48)

# The fifteen model features, in model input order.
FEATURE_NAMES = (
    "purchases_last_24h",
    "total_purchases",
    "total_revenue",
    "avg_order_value",
    "max_purchase_value",
    "min_purchase_value",
    "total_events",
    "view_count",
    "cart_count",
    "unique_products",
    "activity_span_hours",
    "events_per_hour",
    "view_to_cart_ratio",
    "cart_to_purchase_ratio",
    "overall_conversion",
)
PURCHASE_FEATURES = FEATURE_NAMES[:6]
FEATURE_COLUMNS = ("user_id",) + FEATURE_NAMES + ("first_activity", "last_activity", "feature_timestamp", "is_purchaser")


def instant(value: dt.datetime | str | Column) -> Column:
    """A UTC time as a timestamp column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def up_to(silver: DataFrame, as_of) -> DataFrame:
    """Silver rows at or before the snapshot time."""
    return silver.filter(F.col("event_timestamp") <= instant(as_of))


def _purchase_aggs(as_of, lookback: dt.timedelta, seen: Column) -> list[Column]:
    is_p = seen & (F.col("event_type") == "purchase")
    price = F.when(is_p, F.col("price"))
    since = instant(as_of) - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    return [
        F.count_if(is_p & (F.col("event_timestamp") >= since)).alias("purchases_last_24h"),
        F.count_if(is_p).alias("total_purchases"),
        exact_sum(price).alias("total_revenue"),
        exact_mean(price).alias("avg_order_value"),
        money_round(F.max(price)).alias("max_purchase_value"),
        money_round(F.min(price)).alias("min_purchase_value"),
    ]


def _activity_aggs(seen: Column) -> list[Column]:
    t = F.col("event_type")
    ts = F.when(seen, F.col("event_timestamp"))
    return [
        F.count_if(seen).alias("total_events"),
        F.count_if(seen & (t == "view")).alias("view_count"),
        F.count_if(seen & (t == "cart")).alias("cart_count"),
        F.count_if(seen & (t == "purchase")).alias("_purchase_rows"),
        F.countDistinct(F.when(seen, F.col("product_id"))).alias("unique_products"),
        F.min(ts).alias("first_activity"),
        F.max(ts).alias("last_activity"),
    ]


def _activity_columns() -> list[Column]:
    secs = F.unix_timestamp("last_activity") - F.unix_timestamp("first_activity")
    hundredths = F.round(secs / F.lit(36.0)).cast("long")
    span = (hundredths / F.lit(100.0)).cast("double")
    rate = F.when(hundredths == 0, F.col("total_events").cast("double")).otherwise(
        ratio(F.col("total_events"), hundredths, 2, 100)
    )
    return [span.alias("activity_span_hours"), rate.alias("events_per_hour")]


def _conversion_columns() -> list[Column]:
    v, c, p = F.col("view_count"), F.col("cart_count"), F.col("_purchase_rows")
    return [
        ratio(c, v, 4).alias("view_to_cart_ratio"),
        ratio(p, c, 4).alias("cart_to_purchase_ratio"),
        ratio(p, v, 4).alias("overall_conversion"),
    ]


def user_purchase_features(silver: DataFrame, as_of=DEFAULT_AS_OF, lookback=LOOKBACK) -> DataFrame:
    """Per purchaser: purchases in the last 24 h up to ``as_of``, all purchases, price statistics.

    Sums and means are exact and rounded half up to cents; NaN ranks above every
    number, so it makes the sum, mean and maximum NaN and is the minimum only
    when every price is NaN.
    """
    purchases = up_to(silver, as_of).filter(F.col("event_type") == "purchase")
    return purchases.groupBy("user_id").agg(*_purchase_aggs(as_of, lookback, F.lit(True)))


def user_activity_features(silver: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: event counts, distinct products, first and last activity, span in hours and event rate."""
    agg = up_to(silver, as_of).groupBy("user_id").agg(*_activity_aggs(F.lit(True)))
    return agg.select(
        "user_id", "total_events", "view_count", "cart_count", "unique_products",
        *_activity_columns(), "first_activity", "last_activity",
    )


def user_conversion_features(silver: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: carts per view, purchases per cart and purchases per view, as fractions to 4 places."""
    agg = up_to(silver, as_of).groupBy("user_id").agg(*_activity_aggs(F.lit(True)))
    return agg.select("user_id", *_conversion_columns())


def _feature_columns(as_of) -> list[Column]:
    zero = {
        name: F.when(F.col(name).isNull() | F.isnan(F.col(name)), F.lit(0).cast(dtype)).otherwise(F.col(name))
        for name, dtype in [
            ("purchases_last_24h", "bigint"), ("total_purchases", "bigint"), ("total_revenue", "double"),
            ("avg_order_value", "double"), ("max_purchase_value", "double"), ("min_purchase_value", "double"),
        ]
    }
    return [
        F.col("user_id"),
        *[zero[n].alias(n) for n in PURCHASE_FEATURES],
        F.col("total_events"), F.col("view_count"), F.col("cart_count"), F.col("unique_products"),
        *_activity_columns(),
        *_conversion_columns(),
        F.col("first_activity"), F.col("last_activity"),
        instant(as_of).alias("feature_timestamp"),
        (F.col("total_purchases") > 0).cast("int").alias("is_purchaser"),
    ]


def build_user_features(
    silver: DataFrame, as_of=DEFAULT_AS_OF, lookback=LOOKBACK, added: Mapping[str, Column] | None = None
) -> DataFrame:
    """The feature table: one row per user active up to ``as_of``, in a single ``groupBy``.

    The purchase, activity and conversion features are conditional aggregates
    of the same grouping, so the table needs one shuffle of silver and no join.
    Purchase features are 0 for users who never bought and wherever they are
    null or NaN.  ``is_purchaser`` flags users with a purchase.

    ``added`` names features of the caller's own: aggregates over a user's
    silver rows up to ``as_of``, such as ``{"carts": F.count_if(F.col("event_type")
    == "cart")}``.  They join the same grouping and come last, in their order.
    """
    seen, added = F.lit(True), dict(added or {})
    if taken := sorted({name.lower() for name in added} & set(FEATURE_COLUMNS)):
        raise ValueError(f"feature names already in use: {', '.join(taken)}")
    agg = up_to(silver, as_of).groupBy("user_id").agg(
        *_purchase_aggs(as_of, lookback, seen), *_activity_aggs(seen),
        *[value.alias(f"_added_{i}") for i, value in enumerate(added.values())],
    )
    return agg.select(*_feature_columns(as_of), *[F.col(f"_added_{i}").alias(name) for i, name in enumerate(added)])


def custom_features() -> dict[str, Column]:
    """Two features to add: days with an event, and different products bought."""
    bought = F.when(F.col("event_type") == "purchase", F.col("product_id"))
    return {
        "active_days": F.count_distinct(F.to_date("event_timestamp")),
        "purchased_products": F.count_distinct(bought),
    }


def features_with_forward_label(
    silver: DataFrame, as_of=TRAINING_AS_OF, horizon=HORIZON, lookback=LOOKBACK
) -> DataFrame:
    """Feature rows at ``as_of`` plus ``label``: a purchase in (as_of, as_of + horizon].

    Features and label are conditional aggregates of one grouping of the rows
    up to the horizon's end: features see rows up to ``as_of`` only, the label
    only rows after it, so nothing leaks and no join runs.  Users with no event
    up to ``as_of`` are left out.
    """
    return _labelled(silver.filter(F.col("event_timestamp") <= _after(instant(as_of), horizon)), instant(as_of), horizon, lookback)


def _after(start: Column, span: dt.timedelta) -> Column:
    return start + F.expr(f"INTERVAL {int(span.total_seconds())} SECONDS")


def _labelled(rows: DataFrame, as_of: Column, horizon: dt.timedelta, lookback: dt.timedelta, *keys: str) -> DataFrame:
    t = F.col("event_timestamp")
    seen = t <= as_of
    later = (t > as_of) & (t <= _after(as_of, horizon)) & (F.col("event_type") == "purchase")
    agg = (
        rows.groupBy(*keys, "user_id")
        .agg(*_purchase_aggs(as_of, lookback, seen), *_activity_aggs(seen), F.count_if(later).alias("_later"))
        .filter(F.col("total_events") > 0)
    )
    return agg.select(*keys, *_feature_columns(as_of), (F.col("_later") > 0).cast("int").alias("label"))


def features_as_known(silver: DataFrame, as_ofs: Sequence[dt.datetime], lookback=LOOKBACK) -> DataFrame:
    """The feature tables of several times, each from the events that had been received by then.

    Silver keeps the first copy received of each event, so its rows received
    up to a time are silver as it stood then.  One pass makes all tables, told
    apart by ``feature_timestamp``.

    An event counts from the first snapshot that knows it.  So events are added
    up per user and first snapshot, these sums are added up over time, and only
    the finished rows are repeated for the snapshots until the user's next event.
    """
    times = F.array_sort(F.array(*[instant(as_of) for as_of in dict.fromkeys(as_ofs)]))
    known = F.greatest("event_timestamp", "ingestion_timestamp")
    since = F.get(F.filter(times, lambda as_of: known <= as_of), F.lit(0))
    recent_until = F.col("event_timestamp") + F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    # The first snapshot for which a purchase is no longer recent, if it was recent for one.
    forgotten = F.get(F.filter(times, lambda as_of: as_of > recent_until), F.lit(0))
    is_p = F.col("event_type") == "purchase"
    rows = silver.withColumn("_since", since).where(F.col("_since").isNotNull())
    by_product = Window.partitionBy("user_id", "product_id").orderBy("_since")
    rows = rows.withColumn("_new_product", F.col("product_id").isNotNull() & (F.row_number().over(by_product) == 1))
    arrives = F.struct(F.col("_since").alias("_at"), F.lit(True).alias("_arrives"))
    leaves = F.struct(forgotten.alias("_at"), F.lit(False).alias("_arrives"))
    was_recent = is_p & (F.col("_since") <= recent_until) & forgotten.isNotNull()
    changes = rows.select("*", F.inline(F.when(was_recent, F.array(arrives, leaves)).otherwise(F.array(arrives))))

    new, price = F.col("_arrives"), F.when(F.col("_arrives") & is_p, F.col("price"))
    when = F.when(new, F.col("event_timestamp"))
    steps = changes.groupBy("user_id", "_at").agg(
        (F.count_if(new & is_p & (F.col("_since") <= recent_until)) - F.count_if(~new)).alias("_recent"),
        *[F.count_if(new & (F.col("event_type") == name)).alias(f"_{name}") for name in ("view", "cart", "purchase")],
        F.count_if(new).alias("_events"), F.count_if(new & F.col("_new_product")).alias("_products"),
        F.try_sum(price.try_cast(MONEY)).alias("_exact"), F.sum(price).alias("_double"), F.count(price).alias("_prices"),
        has_inexact(price).alias("_inexact"), F.max(price).alias("_max"), F.min(price).alias("_min"),
        F.min(when).alias("_first"), F.max(when).alias("_last"),
    )
    by_time = Window.partitionBy("user_id").orderBy("_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.sum(name).over(so_far)
    # A sum beyond the decimal range has no exact value; the double sum stands in.
    inexact = F.max(F.col("_inexact") | ((F.col("_prices") > 0) & F.col("_exact").isNull())).over(so_far)
    exact, double, prices = F.try_sum("_exact").over(so_far), total("_double"), total("_prices")

    def money(of_exact: Column, of_double: Column) -> Column:
        return F.when(inexact, of_double).otherwise(F.coalesce(F.round(of_exact, 2).cast("double"), of_double))

    sums = steps.select(
        "user_id", "_at", F.lead("_at").over(by_time).alias("_next"),
        total("_recent").alias("purchases_last_24h"), total("_purchase").alias("total_purchases"),
        money(exact, double).alias("total_revenue"),
        money(F.try_divide(exact, prices), F.try_divide(double, prices)).alias("avg_order_value"),
        money_round(F.max("_max").over(so_far)).alias("max_purchase_value"),
        money_round(F.min("_min").over(so_far)).alias("min_purchase_value"),
        total("_events").alias("total_events"), total("_view").alias("view_count"), total("_cart").alias("cart_count"),
        total("_purchase").alias("_purchase_rows"), total("_products").alias("unique_products"),
        F.min("_first").over(so_far).alias("first_activity"), F.max("_last").over(so_far).alias("last_activity"),
    )
    valid = F.filter(times, lambda as_of: (as_of >= F.col("_at")) & (F.col("_next").isNull() | (as_of < F.col("_next"))))
    table = sums.select(*_feature_columns(F.col("_at")), valid.alias("_valid"))
    return table.withColumn("feature_timestamp", F.explode("_valid")).drop("_valid")


def snapshot_features(silver: DataFrame, as_ofs: Sequence[dt.datetime], horizon=HORIZON, lookback=LOOKBACK) -> DataFrame:
    """Labelled features at several snapshot times, from one pass over silver.

    Each event goes to the snapshots whose features or label it can touch, and
    one grouping by ``as_of`` and user makes all of them.  The rows of one
    ``as_of`` equal :func:`features_with_forward_label` at that time.
    """
    times = F.array(*[instant(as_of) for as_of in dict.fromkeys(as_ofs)])
    touched = F.filter(times, lambda as_of: F.col("event_timestamp") <= _after(as_of, horizon))
    return _labelled(silver.withColumn("as_of", F.explode(touched)), F.col("as_of"), horizon, lookback, "as_of")


def forward_purchase_labels(silver: DataFrame, as_of=TRAINING_AS_OF, horizon=HORIZON) -> DataFrame:
    """Leak-free label per featured user, with the full-history purchaser flag for comparison."""
    return features_with_forward_label(silver, as_of, horizon).select("user_id", "label", "is_purchaser")
