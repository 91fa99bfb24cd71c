"""Plan shape: work stays in the JVM, copies are cut before the shuffle, scans are pruned."""

import pytest
from pyspark.sql import functions as F

from helpers import envelope, event
from shoplake.operators import clean
from shoplake.plans import queries
from shoplake.sources import messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_events", "revenue_per_hour", "active_users_per_hour_approx",
                                  "conversion_rate", "build_user_features", "user_lookup", "sliced_top_products",
                                  "overview_kpis", "column_profile", "quality_report", "arrival_delays"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = executed(getattr(queries, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_dedup_limits_copies_before_the_shuffle(spark, small_dir):
    plan = executed(queries.clean_events(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_group_of_copies(spark):
    # A third of all messages are copies of one event, re-sent at later offsets.
    hot = event(user_id=5, price=9.0)
    values = [hot] * 300 + [event(user_id=1000 + i, timestamp=f"2024-01-01T10:{i % 60:02d}:00Z") for i in range(600)]
    env = envelope(spark, values).repartition(8)
    out = clean.dedup_events(messages.decode_events(env))
    rows = out.filter(F.col("user_id") == 5).collect()
    assert len(rows) == 1 and rows[0].offset == 0
    assert out.count() == 1 + 600


def test_segment_scan_is_pruned_and_filtered(spark, small_dir):
    plan = executed(queries.slice_events(spark, small_dir))
    seg_scan = [line for line in plan.split("\n") if "user_segments" in line][0]
    assert "PushedFilters" in seg_scan and "IsNotNull(user_id)" in seg_scan
    assert "ReadSchema: struct<user_id:bigint,segment:string>" in seg_scan


def test_slice_prunes_stored_date_partitions(spark, tmp_path):
    import datetime as dt

    from helpers import GOLDEN, silver_frame
    from shoplake.operators import insights

    path = str(tmp_path / "silver")
    silver_frame(spark, GOLDEN).withColumn("event_date", F.to_date("event_timestamp")).write.partitionBy(
        "event_date").parquet(path)
    stored = spark.read.parquet(path)
    sliced = insights.slice_events(stored, None, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), ["purchase"], None)
    plan = executed(sliced)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert [r.user_id for r in sliced.collect()] == [3]


def test_a_message_is_checked_once_for_all_its_fields(spark, small_dir):
    lines = executed(queries.decode_events(spark, small_dir)).split("\n")
    rows = [line for line in lines if "Generate inline" in line]
    assert len(rows) == 1 and "CASE" not in rows[0] and "from_json" not in rows[0]


def test_a_filter_on_the_event_time_parses_it_once(spark):
    bronze = messages.decode_events(envelope(spark, [event()]))
    assert executed(clean.clean_events(bronze)).count("RLIKE(event_timestamp") == 1


def test_a_filter_on_decoded_messages_does_not_repeat_the_parse(spark):
    lines = executed(messages.undecodable_messages(envelope(spark, [event(), "no json"]))).split("\n")
    filters = [line for line in lines if "Filter" in line]
    # Only the check for objects with fields of other types, in text, may parse again.
    assert filters and not any("StructField(user_id,LongType" in line for line in filters)
