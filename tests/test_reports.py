"""Values of the dashboard's and monitor's small reports, from rows made up for the tests."""

import datetime as dt
import json

from shoplake.operators import catalog, hourly, insights, profile
from shoplake.sources import messages, tables
from tests.helpers import GOLDEN, envelope, event, silver_frame


def monitored(spark):
    return messages.decode_events(envelope(spark, [
        event(user_id=1, timestamp="2024-01-01T10:00:59Z"),
        event(user_id=1, timestamp="2024-01-01T10:01:00Z", event_type="VIEW"),
        event(user_id=2, timestamp="2024-01-01T12:01:30+02:00", event_type="cart"),
        event(user_id=None, timestamp="nope", event_type=None),
        "no json",
    ]))


def test_monitor_reports(spark):
    bronze = monitored(spark)
    assert tuple(insights.ingest_summary(bronze).first()) == (5, 3, 2)
    assert [tuple(r) for r in insights.events_per_minute(bronze).collect()] == [
        (dt.datetime(2024, 1, 1, 10, 0), 1), (dt.datetime(2024, 1, 1, 10, 1), 2)]
    assert [r.offset for r in insights.latest_events(bronze, 4).collect()] == [2, 1, 0, 3]
    assert [tuple(r) for r in insights.event_type_counts(bronze).collect()] == [("VIEW", 1), ("cart", 1), ("view", 1)]


def test_trend_and_peak_hour(spark):
    revenue = hourly.revenue_per_hour(silver_frame(spark, GOLDEN))
    hours = [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 9)]
    assert [tuple(r) for r in insights.metric_trend(revenue).collect()] == list(zip(hours, [30.01, 5.0]))
    assert [tuple(r) for r in insights.metric_trend(revenue, "purchase_count").collect()] == list(zip(hours, [2.0, 1.0]))
    assert [tuple(r) for r in insights.peak_purchase_hour(revenue).collect()] == [(hours[0], 2, 30.01)]
    tied = revenue.selectExpr("hour", "1 AS purchase_count", "total_revenue")
    assert insights.peak_purchase_hour(tied).first().hour == hours[0]
    assert insights.peak_purchase_hour(revenue.limit(0)).count() == 0


def test_digest_of_small_and_large_tables(spark):
    numbers = spark.range(60).selectExpr("59 - id AS k", "id * 2 AS v")
    small = profile.table_digest(numbers.where("k < 3"), order=["k"]).collect()
    assert [(r.part, json.loads(r.body)) for r in small] == [("row", {"k": k, "v": 2 * (59 - k)}) for k in range(3)]
    large = profile.table_digest(numbers, sample=2).collect()
    assert [r.part for r in large] == ["count", "stats", "stats", "sample", "sample"]
    assert json.loads(large[0].body) == {"rows": 60}
    assert [json.loads(r.body)["max"] for r in large[1:3]] == [59.0, 118.0]
    assert [json.loads(r.body)["k"] for r in large[3:]] == [0, 1]


def test_freshness_of_present_and_missing_layers(spark, tmp_path):
    path = str(tmp_path / "silver")
    silver = silver_frame(spark, GOLDEN)
    assert tables.overwrite_table(silver.repartition(2), path) == 7
    rows = catalog.layer_freshness(spark, {"silver": (path, "event_timestamp"), "gold": (str(tmp_path / "no"), "hour")})
    there, missing = rows.collect()
    assert tuple(there)[:5] == ("silver", True, 7, dt.datetime(2024, 1, 2, 9), 2)
    assert abs(there.last_modified - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(days=1)
    assert tuple(missing) == ("gold", False, 0, None, 0, None)


def test_overwriting_replaces_rows_and_columns(spark, tmp_path):
    path = str(tmp_path / "table")
    assert tables.overwrite_table(spark.range(5), path) == 5
    assert tables.overwrite_table(spark.createDataFrame([("x", 1.5)], "name string, price double"), path) == 1
    assert [r.asDict() for r in tables.read_table(spark, path).collect()] == [{"name": "x", "price": 1.5}]
