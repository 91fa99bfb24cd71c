"""Retention, hourly alerts and lookups from stored snapshots."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import SILVER_SCHEMA
from shoplake.operators import clean, features, lookup, trends
from shoplake.plans import queries, snapshots


@pytest.fixture(scope="module")
def silver(spark, odd_dir):
    return queries.clean_events(spark, odd_dir).cache()


def test_retention_equals_counting_by_hand(silver):
    weeks = defaultdict(set)
    for row in silver.select("user_id", "event_timestamp").collect():
        day = row.event_timestamp.date()
        weeks[row.user_id].add(day - dt.timedelta(days=day.weekday()))
    active, users = defaultdict(int), defaultdict(int)
    for own in weeks.values():
        users[min(own)] += 1
        for week in own:
            active[min(own), (week - min(own)).days // 7] += 1
    found = trends.weekly_retention(silver).collect()
    assert {(r.cohort_week.date(), r.weeks_later): (r.cohort_users, r.active_users) for r in found} == {
        key: (users[key[0]], n) for key, n in active.items()}
    assert all(r.retention == 100 for r in found if r.weeks_later == 0)


def test_alerts_compare_an_hour_with_the_week_before(spark):
    start, rows = dt.datetime(2024, 1, 1), []
    for day in range(9):
        for n in range({7: 5, 8: 0}.get(day, 2)):
            at = start + dt.timedelta(days=day, hours=10)
            rows.append((n, 1, "purchase", float("nan") if n == 4 else 1.5, at, at))
    last = start + dt.timedelta(days=8, hours=12)
    rows.append((1, 1, "view", 0.0, last, last))
    levels = trends.hourly_levels(spark.createDataFrame(rows, SILVER_SCHEMA))
    found = {(r.hour, r.metric): (r.value, r.expected, r.alert) for r in levels.collect()}
    assert len(found) == 2 * 27 and min(found)[0] == start + dt.timedelta(days=7, hours=10)
    assert found[start + dt.timedelta(days=7, hours=10), "events"] == (5.0, 2.0, True)
    assert found[start + dt.timedelta(days=7, hours=10), "revenue"] == (6.0, 3.0, False)     # exactly at the bound
    assert found[start + dt.timedelta(days=8, hours=10), "events"] == (0.0, 17 / 7, True)    # silence
    assert found[start + dt.timedelta(days=8, hours=3), "events"] == (0.0, 0.0, False)
    assert trends.hourly_levels(spark.createDataFrame([], SILVER_SCHEMA)).count() == 0


def test_alerts_read_silver_once(spark, silver, tmp_path):
    silver.write.parquet(str(tmp_path / "silver"))
    levels = trends.hourly_levels(spark.read.parquet(str(tmp_path / "silver")))
    assert levels._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_snapshots_add_up_events_before_repeating_them(spark):
    # Six hours apart, so that a purchase is recent for several snapshots; some events arrive late.
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(300):
        at = start + dt.timedelta(hours=(i * 7) % 100, minutes=i % 3)
        price = float("nan") if i == 40 else 10.005 + i
        rows.append((i % 5, i % 11 or None, ("view", "cart", "purchase")[i % 3], price, at, at + dt.timedelta(hours=9 * (i % 4))))
    events = spark.createDataFrame(rows, SILVER_SCHEMA)
    as_ofs = [start + dt.timedelta(hours=6 * k) for k in (9, 1, 2, 3, 4, 12, 13, 25, 25)]
    tables = features.features_as_known(events, as_ofs)
    plan = tables._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]
    tables = tables.cache()
    assert tables.columns == list(features.FEATURE_COLUMNS)
    for as_of in as_ofs:
        want = features.build_user_features(events.where(F.col("ingestion_timestamp") <= features.instant(as_of)), as_of)
        got = tables.where(F.col("feature_timestamp") == features.instant(as_of))
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_replay_answers_from_the_snapshot_of_the_time(spark, odd_dir, silver, tmp_path):
    as_ofs, path = queries.DAILY_AS_OFS[5:20:7], str(tmp_path / "snapshots")
    snapshots.store_feature_snapshots(silver, as_ofs[:2], path)
    snapshots.store_feature_snapshots(silver, as_ofs[1:], path)
    bronze = queries.decode_events(spark, odd_dir)
    requests = spark.read.parquet(f"{odd_dir}/lookup_requests.parquet")
    found = snapshots.lookup_replay(requests, path)
    assert found.count() == requests.count() and found.where("status = 'found'").count() > 0
    for as_of, until in zip(as_ofs, [*as_ofs[1:], dt.datetime(2100, 1, 1)]):
        at = features.instant(as_of)
        table = features.build_user_features(clean.clean_events(bronze.where(F.col("kafka_timestamp") <= at)), as_of)
        due = requests.where((F.col("requested_at") >= at) & (F.col("requested_at") < features.instant(until)))
        want = lookup.user_lookup(due, table)
        got = found.join(due.select("request_id"), "request_id").select(*want.columns)
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    early = found.join(requests.where(F.col("requested_at") < features.instant(as_ofs[0])), "request_id")
    assert early.where("status = 'found'").count() == 0
