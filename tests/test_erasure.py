"""Erased users leave every stored layer, as if they had never sent a message."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import envelope, event
from shoplake.operators import clean, features, hourly, quality
from shoplake.plans import erasure
from shoplake.sources import messages
from shoplake.sources.tables import overwrite_table, read_table


def layers_of(landed):
    """Every table that erasure rewrites, computed from landed messages."""
    bronze = messages.decode_events(landed)
    silver = clean.clean_events(bronze)
    return {
        "bronze": bronze, "undecodable": messages.undecodable_messages(landed), "quarantine": quality.quarantine_events(bronze),
        "silver": silver, "revenue_per_hour": hourly.revenue_per_hour(silver),
        "active_users_per_hour": hourly.active_users_per_hour(silver), "conversion_rate": hourly.conversion_rate(silver),
        "user_features": features.build_user_features(silver),
    }


def same(a, b):
    columns = a.columns
    return a.exceptAll(b.select(*columns)).count() == 0 and b.select(*columns).exceptAll(a).count() == 0


@pytest.fixture
def made_up(spark):
    # Made-up messages: user 7 is erased; some of its messages name user 8, and some name nobody.
    shared = event(user_id=8, product_id=3, event_type="purchase", price=9.5)
    bodies = [
        event(user_id=7), shared, shared, "{broken", "[1]", "{broken", event(user_id=7, event_type="bad"),
        event(user_id=8, product_id=4), event(user_id=9, price=-1.0), event(user_id=None), event(user_id=70), None,
    ]
    keys = ["7", " 7 ", "8", "7", None, "70", "9", "7", "9", "\t7", "07", "7"]
    return envelope(spark, bodies, keys)


def test_every_layer_equals_the_one_of_the_remaining_messages(spark, made_up, tmp_path):
    for name, table in layers_of(made_up).items():
        overwrite_table(table, str(tmp_path / name))
    users = spark.createDataFrame([(7,), (7,), (None,), (12345,)], "user_id int")
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_users(spark, str(tmp_path), users).collect()}
    gone = [0, 1, 3, 6, 7, 11]
    want = layers_of(made_up.where(~F.col("offset").isin(gone)))
    for name, table in want.items():
        assert same(table, read_table(spark, str(tmp_path / name))), name
        assert report[name][1] == table.count(), name
    assert report["bronze"] == (12, 6) and report["undecodable"] == (4, 2)
    again = erasure.erase_users(spark, str(tmp_path), users).collect()
    assert all(r.rows_before == r.rows_after == report[r.table_name][1] for r in again)


def test_whole_tables(spark, odd_dir, tmp_path):
    landed = spark.read.parquet(os.path.join(odd_dir, "event_messages.parquet"))
    for name, table in layers_of(landed).items():
        overwrite_table(table, str(tmp_path / name))
    ids = [r.user_id for r in messages.decode_events(landed).where("user_id % 5 = 2").select("user_id").distinct().collect()]
    erasure.erase_users(spark, str(tmp_path), spark.createDataFrame([(i,) for i in ids], "user_id bigint"))
    key = F.btrim(F.col("key").cast("string"), F.lit(" "))
    own = messages.decode_events(landed).where(F.col("user_id").isin(ids)).select("partition", "offset").distinct()
    remaining = landed.where(~F.coalesce(key.isin([str(i) for i in ids]), F.lit(False))).join(own, ["partition", "offset"], "left_anti")
    for name, table in layers_of(remaining.select(*landed.columns)).items():
        assert same(table, read_table(spark, str(tmp_path / name))), name
