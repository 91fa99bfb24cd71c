"""Visits, ordered funnels and active users of time ranges, on small made-up silver rows."""

import datetime as dt

from helpers import silver_frame
from pyspark.sql import functions as F
from shoplake.operators import journeys
from shoplake.plans import queries


def test_a_visit_ends_only_when_more_than_the_gap_passes(spark):
    rows = silver_frame(spark, [
        (1, 10, "view", 0.0, "2024-01-01 23:40:00"),
        (1, 10, "cart", 0.0, "2024-01-02 00:10:00"),          # exactly 30 minutes later, past midnight
        (1, 10, "purchase", 0.1, "2024-01-02 00:40:00"),
        (1, 10, "purchase", 0.2, "2024-01-02 00:40:00"),
        (1, 10, "purchase", -3.0, "2024-01-02 01:10:00.000001"),
        (2, None, "purchase", None, "2024-01-01 10:00:00"),
        (2, 10, "purchase", float("nan"), "2024-01-01 12:00:00"),
    ])
    found = [tuple(r)[3:] for r in journeys.user_sessions(rows).orderBy("user_id", "session_start").collect()]
    assert found[:3] == [(1, 1, 2, 0.3), (0, 0, 1, -3.0), (0, 0, 1, 0.0)]
    assert found[3][:3] == (0, 0, 1) and found[3][3] != found[3][3]
    assert journeys.user_sessions(rows, dt.timedelta(hours=3)).count() == 2
    assert journeys.user_sessions(rows.limit(0)).count() == 0


def test_busy_hours_join_into_one_visit(spark):
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(minutes=7 * i) for i in range(600)]
    rows = spark.createDataFrame([(5, 1, "view", 0.0, t, t) for t in times], silver_frame(spark, []).schema)
    [visit] = journeys.user_sessions(rows.repartition(5)).collect()
    assert (visit.session_start, visit.session_end, visit.view_count) == (times[0], times[-1], 600)


def test_funnel_counts_stages_only_in_order(spark):
    at = lambda minute: f"2024-01-01 10:{minute:02d}:00"
    rows = silver_frame(spark, [
        (1, 10, "view", 0.0, at(1)), (1, 10, "cart", 0.0, at(1)), (1, 10, "purchase", 1.0, at(1)),   # all at once counts
        (2, 10, "cart", 0.0, at(1)), (2, 10, "view", 0.0, at(2)), (2, 10, "purchase", 1.0, at(3)),   # cart before the view
        (3, 10, "view", 0.0, at(1)), (3, 10, "purchase", 1.0, at(2)), (3, 10, "cart", 0.0, at(3)),   # bought before the cart
        (4, 10, "cart", 0.0, at(1)), (4, 10, "view", 0.0, at(2)), (4, 10, "view", 0.0, at(1)), (4, 10, "purchase", 1.0, at(9)),
        (5, 11, "purchase", 1.0, at(1)), (6, None, "view", 0.0, at(1)),
    ])
    assert [tuple(r) for r in journeys.ordered_product_funnel(rows).collect()] == [(10, 4, 3, 2, 50.0)]


def test_range_estimates_stay_close_and_need_no_events(spark, data_root):
    silver = queries.clean_events(spark, f"{data_root}/sf0.01").cache()
    found = queries.range_active_users(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == 3 * silver.select(F.to_date("event_timestamp")).distinct().count()
    users = {(r.user_id, r.hour) for r in silver.select("user_id", F.date_trunc("hour", "event_timestamp").alias("hour")).distinct().collect()}
    for row in found:
        exact = len({user for user, hour in users if row.range_start <= hour < row.range_end})
        assert abs(row.active_users - exact) <= (0.05 * exact if exact >= 20 else 0)
    sketches = journeys.hourly_user_sketches(silver)
    day = dt.datetime(2020, 1, 1)
    ranges = spark.createDataFrame([(day, day + dt.timedelta(days=2)), (day, day + dt.timedelta(days=2)), (day, day)],
                                   "range_start timestamp, range_end timestamp")
    assert [r.active_users for r in journeys.range_active_users(sketches, ranges).collect()] == [0, 0]


def test_events_are_added_up_without_sorting_them_into_visits(spark):
    rows = silver_frame(spark, [(1, 10, "view", 0.0, f"1969-12-31 {h}") for h in ("22:59:59", "23:29:59", "23:59:59")]
                        + [(1, 10, "purchase", 2.5, "1970-01-01 00:29:59"), (1, 10, "view", 0.0, "1970-01-01 01:00:00")])
    visits = journeys.user_sessions(rows)
    assert [(r.view_count, r.purchase_count, r.revenue) for r in visits.orderBy("session_start").collect()] == [(3, 1, 2.5), (1, 0, 0.0)]
    assert "MergingSessions" not in visits._jdf.queryExecution().executedPlan().toString()
