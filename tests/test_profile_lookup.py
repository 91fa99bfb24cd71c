import os

import numpy as np
import pytest

from shoplake.functions.typed_ids import typed_id_parses, typed_id_value
from shoplake.operators import catalog, lookup, profile
from shoplake.sources import tables


def test_summary_stats_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, size=2001).astype(float)
    b = rng.normal(size=2001)
    rows = [(int(x), float(y), "t") for x, y in zip(a, b)]
    rows += [(None, float("nan"), "u")]
    df = spark.createDataFrame(rows, "a bigint, b double, c string")
    for approx in (False, True):
        out = profile.summary_stats(df, approx=approx).collect()
        assert [(r.position, r.column_name) for r in out] == [(1, "a"), (2, "b")]
        for r, col in zip(out, (a, b)):
            assert r["count"] == len(col)
            assert r.mean == pytest.approx(col.mean())
            assert r.stddev == pytest.approx(col.std(ddof=1))
            assert (r.min, r.max) == (col.min(), col.max())
            qs = np.quantile(col, [0.25, 0.5, 0.75])
            if not approx:
                assert [r.q25, r.q50, r.q75] == pytest.approx(list(qs))
            else:
                assert r.min <= r.q25 <= r.q50 <= r.q75 <= r.max
                ranks = [np.searchsorted(np.sort(col), v) for v in (r.q25, r.q50, r.q75)]
                for rank, p in zip(ranks, (0.25, 0.5, 0.75)):
                    assert abs(rank - p * len(col)) <= 0.01 * len(col) + 1


def test_summary_stats_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (float("inf"), None)], "x double, y bigint")
    out = profile.summary_stats(df).collect()
    assert out[0]["count"] == 2 and out[0].q50 == float("inf")
    assert out[1]["count"] == 0 and out[1].mean is None and out[1].stddev is None
    one = profile.summary_stats(spark.createDataFrame([(4.0,)], "x double")).collect()[0]
    assert (one.stddev, one.q25, one.q75) == (None, 4.0, 4.0)


def test_column_and_table_profile(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (1, "A", float("nan")), (None, "a ", None), (2, None, 2.0)], "k bigint, s string, v double")
    cp = profile.column_profile(df).collect()
    assert [(r.position, r.column_name, r.data_type, r.nulls, r.non_nulls, r.distinct_values) for r in cp] == [
        (1, "k", "bigint", 1, 3, 2), (2, "s", "string", 1, 3, 3), (3, "v", "double", 2, 2, 2)]
    ap = profile.column_profile(df, approx=True).collect()
    assert [r.distinct_values for r in ap] == [2, 3, 2]
    tp = profile.table_profile(df).collect()[0]
    assert (tp.rows, tp.columns, tp.null_cell_percent) == (4, 3, pytest.approx(100 * 4 / 12))
    empty = profile.table_profile(df.limit(0)).collect()[0]
    assert (empty.rows, empty.null_cell_percent) == (0, 0.0)


def test_typed_ids_follow_python_int(spark):
    # Inputs made up for the test: spaces, full-width digits, signs, junk and overflow.
    inputs = [" 123 ", "\t42\n", "１２３", "+7", "-5", "1_000", "1__0", "_1", "123.0", "user 123", "", None, "abc",
              "NaN", "42; drop table x", "99999999999999999999", "٣", "0x10"]
    df = spark.createDataFrame([(s,) for s in inputs], "t string")
    got = df.select(typed_id_parses(df.t).alias("ok"), typed_id_value(df.t).alias("v")).collect()
    for text, r in zip(inputs, got):
        try:
            expect = int(text) if text is not None else None
            parses = text is not None and text.strip() != ""
        except ValueError:
            expect, parses = None, False
        assert r.ok == parses, text
        if parses and -(2**63) <= expect < 2**63:
            assert r.v == expect, text
        else:
            assert r.v is None, text


def test_user_lookup_statuses(spark):
    feats = spark.createDataFrame([(5, 3), (7, 0)], "user_id bigint, total_events bigint")
    reqs = spark.createDataFrame([(1, " 5"), (2, "x"), (3, "8"), (4, None), (5, "５")],
                                 "request_id bigint, user_input string")
    res = lookup.user_lookup(reqs, feats.selectExpr("user_id", "total_events", "0 AS total_purchases")
                             ).select("request_id", "status", "user_id", "total_events").collect()
    got = {r.request_id: (r.status, r.user_id, r.total_events) for r in res}
    assert got == {1: ("found", 5, 3), 2: ("invalid_input", None, None), 3: ("not_found", 8, None),
                   4: ("invalid_input", None, None), 5: ("found", 5, 3)}


def test_adhoc_query_is_read_only_and_capped(spark):
    df = spark.range(500).withColumnRenamed("id", "x")
    out = catalog.adhoc_query(spark, "SELECT x FROM nums WHERE x % 2 = 0", {"nums": df})
    assert out.count() == 100
    for bad in ("DROP TABLE nums", "SELECT 1; DROP TABLE nums", "INSERT INTO nums VALUES (1)", "CREATE TABLE t AS SELECT 1"):
        with pytest.raises(ValueError):
            catalog.adhoc_query(spark, bad)
    assert catalog.adhoc_query(spark, "-- comment\nWITH a AS (SELECT 1 AS v) SELECT v FROM a", limit=None).count() == 1


def test_catalog_and_preview(spark):
    a = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "id bigint, s string")
    listing = catalog.catalog_listing({"first": a, "second": a.select("s")}).collect()
    assert [(r.table_name, r.position, r.column_name, r.data_type, r.row_count) for r in listing] == [
        ("first", 1, "id", "bigint", 3), ("first", 2, "s", "string", 3), ("second", 1, "s", "string", 3)]
    assert spark.sql("SELECT count(*) FROM second").collect()[0][0] == 3
    assert [r.id for r in catalog.preview_table(a, ["id"], 2).collect()] == [1, 2]


def test_table_folder_merges_schemas_and_refuses_logs(spark, tmp_path):
    folder = str(tmp_path / "parts")
    tables.append_table(spark.createDataFrame([(1, "x")], "a bigint, extra string"), folder)
    tables.append_table(spark.createDataFrame([(2,)], "a bigint"), folder)
    got = sorted((r.a, r.extra) for r in tables.read_table_folder(spark, folder).collect())
    assert got == [(1, "x"), (2, None)]
    expected = "a bigint, extra string, never string"
    full = tables.read_table_folder(spark, folder, spark.createDataFrame([], expected).schema)
    assert full.columns == ["a", "extra", "never"] and full.filter("never IS NOT NULL").count() == 0
    os.makedirs(os.path.join(folder, "_delta_log"))
    with pytest.raises(tables.TransactionLogFolderError):
        tables.read_table_folder(spark, folder)


def test_sketch_counts_exact_when_small(spark):
    from pyspark.sql import functions as F

    from shoplake.operators import hourly

    # Hour h holds h + 1 distinct users, each seen twice.
    rows = spark.range(0, 150).select(
        F.col("id").alias("h"), F.explode(F.sequence(F.lit(0), F.col("id"))).alias("u"))
    rows = rows.union(rows).select(
        (F.col("u") * 7919 + 5).alias("user_id"), F.col("u").alias("product_id"), F.lit("view").alias("event_type"),
        F.lit(0.0).alias("price"),
        (F.lit("2024-01-01 00:00:00").cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("h"))).alias(
            "event_timestamp"))
    approx = {r.hour: r for r in hourly.active_users_per_hour_approx(rows).collect()}
    exact = {r.hour: r for r in hourly.active_users_per_hour(rows).collect()}
    assert approx.keys() == exact.keys()
    for h, r in exact.items():
        a = approx[h]
        assert a.total_events == r.total_events
        if r.active_users <= 100:
            assert (a.active_users, a.unique_products_viewed) == (r.active_users, r.unique_products_viewed)
        assert abs(a.active_users - r.active_users) <= 0.15 * r.active_users
