"""Each query with DuckDB reference SQL gives the same rows as that SQL, on the dirty table."""

import datetime as dt
import math

import duckdb
import pytest

from shoplake.plans import duckdb_sql, queries

UNORDERED = {"decode_events", "clean_events", "dedup_events", "user_activity_features", "user_conversion_features",
             "user_purchase_features", "build_user_features", "forward_purchase_labels", "slice_events",
             "undecodable_messages", "quarantine_events", "dedup_events_normalized", "user_lookup", "user_sessions",
             "ordered_product_funnel", "silver_reconciliation", "bought_together"}


def norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(odd_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ("event_messages", "user_segments", "lookup_requests"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_query_matches_sql(spark, con, odd_dir, name):
    want = [tuple(norm(x) for x in r) for r in con.execute(duckdb_sql.QUERIES[name]).fetchall()]
    df = getattr(queries, name)(spark, odd_dir)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    if name in UNORDERED:
        want, got = sorted(want, key=repr), sorted(got, key=repr)
    assert got == want
