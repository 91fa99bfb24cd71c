"""Streams over small landed files equal the batch results after stops, restarts and late data."""

import datetime as dt
import os

from helpers import GOLDEN, envelope, event
from shoplake.operators import clean, hourly
from shoplake.sources import messages
from shoplake.streaming import ingest, monitor, refresh


def golden_messages():
    """The golden silver rows as producer messages (made up for the test)."""
    out = []
    for u, p, t, price, ts in GOLDEN:
        out.append({"user_id": u, "product_id": p, "event_type": t, "price": price,
                    "timestamp": ts.replace(" ", "T") + "+00:00"})
    return out


def land_files(spark, folder):
    """Rows 2-5, then 6-7, then row 1 (late) with a copy of row 3, each file later in broker time."""
    m = golden_messages()
    parts = [m[1:5], m[5:7], [m[0], m[2]]]
    offset = 0
    for i, part in enumerate(parts):
        env = envelope(spark, part, keys=[str(x["user_id"]) for x in part], start_offset=offset)
        env = env.withColumn("timestamp", env["timestamp"] + dt.timedelta(hours=i))
        offset += len(part)
        yield lambda env=env, i=i: env.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"slice={i}"))


def test_stream_fixture(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    writers = list(land_files(spark, topic))
    for write in writers:
        write()
        ingest.bronze_ingest(spark, topic, os.path.join(out, "bronze"), os.path.join(out, "cp-bronze"))
        refresh.start_refresh(spark, topic, os.path.join(out, "layers"), os.path.join(out, "cp-layers"))
        monitor.start_monitor(spark, topic, os.path.join(out, "monitor"), os.path.join(out, "cp-monitor"))
    # One more restart with no new file changes nothing.
    ingest.bronze_ingest(spark, topic, os.path.join(out, "bronze"), os.path.join(out, "cp-bronze"))
    refresh.start_refresh(spark, topic, os.path.join(out, "layers"), os.path.join(out, "cp-layers"))

    bronze = ingest.read_bronze(spark, os.path.join(out, "bronze"))
    assert bronze.count() == 8
    silver = clean.clean_events(bronze.select(*messages.BRONZE_COLUMNS))
    assert silver.count() == 7  # the copy of row 3 is a re-sent message
    layers = os.path.join(out, "layers")
    for name, fn in (("revenue_per_hour", hourly.revenue_per_hour),
                     ("active_users_per_hour", hourly.active_users_per_hour),
                     ("conversion_rate", hourly.conversion_rate)):
        want = sorted(tuple(r) for r in fn(silver).collect())
        got = sorted(tuple(r) for r in refresh.layer(spark, layers, name).select(*fn(silver).columns).collect())
        assert got == want, name
    rev = {r.hour: r for r in refresh.layer(spark, layers, "revenue_per_hour").collect()}
    assert (rev[dt.datetime(2024, 1, 1, 10)].total_revenue, rev[dt.datetime(2024, 1, 1, 10)].avg_order_value) == (
        30.01, 15.01)
    counts = monitor.monitor_counts(spark, os.path.join(out, "monitor"))
    assert counts.agg({"events": "sum"}).collect()[0][0] == 8
    late = monitor.late_report(spark, os.path.join(out, "monitor")).collect()
    assert [(r.events, r.late_events) for r in late] == [(4, 4), (2, 2), (2, 2)]  # two years behind their arrival


def test_lateness_is_measured_at_arrival(spark, tmp_path):
    """Exactly the allowed lateness is on time, as is a clock that runs ahead."""
    times = ["2026-02-01T23:50:00Z", "2026-02-01T23:50:00.999Z", "2026-02-02T05:00:00Z", "nope"]
    out = str(tmp_path / "monitor")
    monitor.monitor_batch(envelope(spark, [event(timestamp="nope")]), 0, out)
    assert monitor.monitor_counts(spark, out).count() == 0
    monitor.monitor_batch(envelope(spark, [event(timestamp=t) for t in times]), 1, out)
    monitor.monitor_batch(envelope(spark, [event(timestamp=t) for t in times]), 1, out)  # a replay counts once
    want = (dt.datetime(2026, 2, 2), 3, 1)
    assert [tuple(r) for r in monitor.late_by_arrival_hour(spark, out).collect()] == [want]


def test_single_file_source_becomes_exact_glob(spark, tmp_path):
    path = str(tmp_path / "landed.parquet")
    envelope(spark, [golden_messages()[0]]).coalesce(1).write.parquet(path + ".dir")
    # A single Parquet file: the written part file itself.
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.link(os.path.join(path + ".dir", part), path)
    glob = ingest._as_stream_path(spark, path)
    assert glob.endswith("landed.parque[t]")
    folder = str(tmp_path)
    assert ingest._as_stream_path(spark, folder) == folder
