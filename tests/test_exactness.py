"""Results that must be exact: large prices, quartiles, ties, times and read-only SQL."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.functions.times import parse_instant
from shoplake.operators import catalog, features, hourly, insights, profile
from shoplake.streaming import refresh
from tests.helpers import envelope, event, silver_frame


def test_large_finite_prices_count(spark):
    rows = [(1, 1, "purchase", 1e30, "2024-01-01 10:00:00"), (1, 1, "purchase", 5.0, "2024-01-01 10:01:00")]
    assert hourly.revenue_per_hour(silver_frame(spark, rows)).first().total_revenue == 1e30 + 5.0


@pytest.mark.parametrize("sizes", [[1, 2, 3, 6, 7, 10], [11, 33, 50, 60, 2001, 2002]])
def test_quartiles_equal_numpy(spark, sizes):
    columns = [F.when(F.col("id") < n, F.col("id") * 1.5).alias(f"n{n}") for n in sizes]
    found = {r.column_name: r for r in profile.summary_stats(spark.range(max(sizes)).select(*columns)).collect()}
    for n in sizes:
        row = found[f"n{n}"]
        assert np.allclose([row.q25, row.q50, row.q75], np.quantile(np.arange(n) * 1.5, [0.25, 0.5, 0.75])), n


def test_ties_of_sums_go_by_id(spark):
    rows = [(1, 9, "purchase", 0.1, "2024-01-01 10:00:00"), (1, 9, "purchase", 0.2, "2024-01-01 10:01:00"),
            (1, 4, "purchase", 0.3, "2024-01-01 10:02:00")]
    assert [r.product_id for r in insights.top_products(silver_frame(spark, rows)).collect()] == [4, 9]


def test_tiny_prices_rank_by_their_sums(spark):
    rows = [(1, 4, "purchase", 1e-11, "2024-01-01 10:00:00"), (2, 9, "purchase", 3e-11, "2024-01-01 10:01:00")]
    found = insights.top_products(silver_frame(spark, rows)).collect()
    assert [(r.product_id, r.revenue) for r in found] == [(9, 3e-11), (4, 1e-11)]
    assert [r.user_id for r in insights.top_spenders(silver_frame(spark, rows)).collect()] == [2, 1]


def test_quartiles_of_infinite_and_repeated_values(spark):
    inf = float("inf")
    rows = [(inf, -inf, 1.0), (inf, 0.0, 1.0), (inf, 1.0, 1.0), (inf, inf, 2.0)]
    found = profile.summary_stats(spark.createDataFrame(rows, "a double, b double, c double")).collect()
    assert [(r.q25, r.q50, r.q75) for r in found] == [(inf, inf, inf), (-inf, 0.5, inf), (1.0, 1.0, 1.25)]


def test_quartiles_of_a_long_column_with_a_common_value(spark):
    column = F.when(F.col("id") % 3 == 0, 7.0).otherwise(F.pmod(F.hash("id"), F.lit(100_003)) / 7).alias("v")
    frame = spark.range(0, 120_000, 1, 6).select(column)
    row = profile.summary_stats(frame).first()
    values = frame.toPandas()["v"]
    assert np.allclose([row.q25, row.q50, row.q75], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_event_rate_rounds_a_tie_up(spark):
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(seconds=i) for i in range(80)] + [start + dt.timedelta(hours=43.2)]
    silver = silver_frame(spark, [(1, 1, "view", 0.0, str(t)) for t in times])
    assert features.user_activity_features(silver, dt.datetime(2024, 1, 9)).first().events_per_hour == 1.88


def test_time_with_a_trailing_newline_fails(spark):
    frame = spark.createDataFrame([("2026-02-10T10:00:00Z\n",), ("2026-02-10T10:00:00Z",)], "t string")
    assert [r.t is None for r in frame.select(parse_instant(F.col("t")).alias("t")).collect()] == [True, False]


def test_only_queries_run_and_literals_stay(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    for text in ("WITH a AS (SELECT 1 AS id) INSERT INTO numbers SELECT * FROM a",
                 "FROM (SELECT 1 AS id) INSERT INTO numbers SELECT *", "SELECT 1; SELECT 2"):
        with pytest.raises(ValueError):
            catalog.adhoc_query(spark, text)
    row = catalog.adhoc_query(spark, "SELECT 'a/*x*/b' AS a, 'a--b' AS b, 'a;b' AS c -- end\n;").first()
    assert tuple(row) == ("a/*x*/b", "a--b", "a;b")


def test_refresh_starts_with_batches_without_usable_events(spark, tmp_path):
    batches = [[event(user_id=None)], [event(timestamp="nope")], [event()], [event(event_type="purchase", price=7.0)]]
    counts = []
    for number, values in enumerate(batches):
        refresh.refresh_batch(envelope(spark, values), number, str(tmp_path))
        counts.append(tuple(r.row_count for r in refresh.layer_counts(spark, str(tmp_path)).collect()))
    assert counts == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 1, 1), (2, 1, 1, 1)]
