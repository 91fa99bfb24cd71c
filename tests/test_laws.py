"""Laws that tie the layers together, on the dirty table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.operators import clean, features, hourly, insights, model
from shoplake.plans import queries


def bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_silver(spark, odd_dir):
    return queries.clean_events(spark, odd_dir).cache()


def test_hourly_totals_equal_silver(odd_silver):
    n = odd_silver.count()
    purchases = odd_silver.filter("event_type = 'purchase'").count()
    assert hourly.revenue_per_hour(odd_silver).agg(F.sum("purchase_count")).collect()[0][0] == purchases
    assert hourly.active_users_per_hour(odd_silver).agg(F.sum("total_events")).collect()[0][0] == n
    assert insights.events_by_hour_of_day(odd_silver).agg(F.sum("events")).collect()[0][0] == n
    conv = hourly.conversion_rate(odd_silver).agg(F.sum(F.col("view_count") + F.col("cart_count")
                                                         + F.col("purchase_count"))).collect()[0][0]
    assert conv == n
    users = features.build_user_features(odd_silver).agg(F.sum("total_events")).collect()[0][0]
    assert users == n


def test_cleaning_ignores_row_order_and_partitioning(spark, odd_dir, odd_silver):
    from shoplake.sources import messages

    msgs = spark.read.parquet(f"{odd_dir}/event_messages.parquet")
    shuffled = msgs.repartition(7).orderBy(F.rand(11))
    assert bag(clean.clean_events(messages.decode_events(shuffled))) == bag(odd_silver)


def test_dedup_is_idempotent_and_normalized_is_coarser(spark, odd_dir):
    bronze = queries.decode_events(spark, odd_dir)
    once = clean.dedup_events(bronze)
    assert bag(clean.dedup_events(once)) == bag(once)
    key = ["user_id", "product_id", "event_type", "event_timestamp"]
    assert once.groupBy(*key).count().filter("count > 1").count() == 0
    assert clean.dedup_events_normalized(bronze).count() <= once.count()


def test_silver_rows_break_no_rule_in_quarantine_mode(spark, odd_dir):
    from shoplake.operators import quality

    bronze = queries.decode_events(spark, odd_dir)
    silver = clean.clean_events(quality.passing_rows(bronze))
    as_bronze = silver.select("user_id", "product_id", "event_type", "price")
    assert quality.quarantine_events(as_bronze).count() == 0


def test_scores_follow_their_laws(spark, odd_dir):
    rows = queries.training_rows(spark, odd_dir)
    from shoplake.plans import jobs

    fitted, split, scored = jobs.train_and_evaluate(rows)
    scores = fitted.score(rows)
    bad = scores.filter((F.col("confidence") < 50) | (F.col("confidence") > 100)
                        | (F.col("predicted") != (F.col("probability") > 0.5).cast("int")))
    assert bad.count() == 0
    balance = model.class_balance(rows).agg(F.sum("percent"), F.sum("users")).collect()[0]
    assert balance[0] == pytest.approx(100.0) and balance[1] == rows.count()
    cm = model.confusion_matrix(scored).agg(F.sum("count")).collect()[0][0]
    assert cm == split.filter("split = 'test'").count()
