"""Jobs that write tables leave the rows that a full recompute gives."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake.operators import clean, quality
from shoplake.plans import jobs
from shoplake.plans import queries as q
from shoplake.sources.messages import decode_events
from shoplake.sources.tables import overwrite_table, read_table, table_exists
from tests.helpers import envelope, event


def test_silver_refresh_by_date_equals_full_cleaning(spark, small_dir, tmp_path):
    bronze = q.decode_events(spark, small_dir)
    since, path = q.NEW_SINCE, str(tmp_path / "silver")
    jobs.write_by_event_date(clean.clean_events(bronze.filter(F.col("kafka_timestamp") < F.lit(since))), path)
    before = set(os.listdir(path))
    report = jobs.silver_partition_refresh(bronze, since, path).collect()
    want = clean.clean_events(bronze)
    got = read_table(spark, path).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    per_date = dict(want.groupBy(F.to_date("event_timestamp")).count().collect())
    assert report and all(per_date[r.event_date] == r.row_count for r in report)
    assert len(report) < len(per_date) and before <= set(os.listdir(path))
    assert jobs.silver_partition_refresh(bronze, since, path).collect() == report
    assert jobs.silver_partition_refresh(bronze, dt.datetime(2030, 1, 1), path).count() == 0


def test_daily_run_keeps_users_whose_events_are_all_quarantined(spark, tmp_path):
    """User 2 has a view without a product, which the quality rules hold back (made up for the test)."""
    rows = [event(user_id=1, event_type="purchase", price=5.0), event(user_id=2, product_id=None)]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    envelope(spark, rows).write.parquet(topic)
    counts = dict(jobs.daily_run(spark, topic, out).collect())
    assert (counts["bronze"], counts["silver"], counts["quarantine"], counts["user_features"]) == (2, 1, 1, 2)
    assert sorted(r.user_id for r in read_table(spark, os.path.join(out, "user_features")).collect()) == [1, 2]


def bronze_with_faults(spark):
    """Three good events, one sent twice, a view without a product and an unknown type (made up for the test)."""
    good = [event(), event(), event(user_id=2, event_type="purchase", price=7.5), event(user_id=3, event_type="cart")]
    return decode_events(envelope(spark, [*good, event(user_id=4, product_id=None), event(user_id=5, event_type="click")]))


def users(spark, path):
    return sorted(r.user_id for r in read_table(spark, path).collect())


def test_silver_runs_differ_in_what_they_do_with_faults(spark, tmp_path):
    bronze, path, aside = bronze_with_faults(spark), str(tmp_path / "silver"), str(tmp_path / "aside")
    with pytest.raises(quality.QualityError):
        jobs.silver_refresh_strict(bronze, path)
    assert not table_exists(spark, path)
    counts, n = jobs.silver_refresh_report_only(bronze, path)
    assert (sum(counts.values()), n, users(spark, path)) == (2, 4, [1, 2, 3, 4])
    assert jobs.silver_refresh(bronze, path, aside) == (counts, 3, 2)
    assert (users(spark, path), users(spark, aside)) == ([1, 2, 3], [4, 5])
    report = jobs.silver_refresh_strict(bronze.where("user_id < 3"), path)
    assert [r.violations for r in report.collect()] == [0] * 5 and users(spark, path) == [1, 2]


def test_scheduled_refresh_writes_all_layers_or_fails(spark, tmp_path):
    written = dict(jobs.scheduled_refresh(bronze_with_faults(spark), str(tmp_path / "all")).collect())
    assert written == {"silver": 3, "quarantine": 2, "revenue_per_hour": 1, "active_users_per_hour": 1, "conversion_rate": 1}
    revenue = read_table(spark, str(tmp_path / "all" / "revenue_per_hour")).first()
    assert (revenue.hour, revenue.total_revenue, revenue.purchase_count) == (dt.datetime(2024, 1, 1, 10), 7.5, 1)
    with pytest.raises(jobs.EmptyTableError, match="revenue_per_hour"):
        jobs.scheduled_refresh(bronze_with_faults(spark).where("user_id = 1"), str(tmp_path / "no-purchase"))


def test_missing_and_empty_tables_are_told(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("full", "empty", "missing")}
    overwrite_table(spark.range(2), paths["full"])
    overwrite_table(spark.range(0), paths["empty"])
    check = jobs.tables_nonempty(spark, paths)
    assert [tuple(r) for r in check.collect()] == [("full", 2, True), ("empty", 0, False), ("missing", 0, False)]
    with pytest.raises(jobs.EmptyTableError, match="empty, missing"):
        jobs.require_nonempty(check)


def test_scored_rows_are_read_from_the_stored_split(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    schema = "user_id long, total_events double, label int"
    matrix = spark.range(200).selectExpr("id user_id", "double(id % 7) total_events", "int(id % 3 = 0) label").mapInArrow(count, schema)
    fitted, _, scored = jobs.train_and_evaluate(matrix)
    before = computed.value
    assert (fitted.extra["n_train"], scored.count()) == (160, 40)
    assert scored.select("probability").distinct().count() == 7
    assert computed.value == before
