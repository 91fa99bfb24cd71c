"""Builders of small envelope and silver frames for tests."""

import datetime as dt
import json

from shoplake.sources.messages import ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)


def envelope(spark, values, keys=None, partition=0, start_offset=0):
    """Envelope rows for raw message values (bytes, str or dict), one second apart in broker time.

    Every message built here is made up for the tests.
    """
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        if isinstance(v, str):
            v = v.encode("utf-8")
        key = None if keys is None else keys[i]
        if isinstance(key, str):
            key = key.encode("utf-8")
        rows.append((key, v, "storefront.events", partition, start_offset + i, T0 + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def event(user_id=1, product_id=10, event_type="view", price=0.0, timestamp="2024-01-01T10:00:00+00:00", **extra):
    body = {"user_id": user_id, "product_id": product_id, "event_type": event_type, "price": price,
            "timestamp": timestamp}
    body.update(extra)
    return body


SILVER_SCHEMA = ("user_id bigint, product_id bigint, event_type string, price double, "
                 "event_timestamp timestamp, ingestion_timestamp timestamp")


def silver_frame(spark, rows):
    """Silver rows from (user, product, type, price, 'YYYY-mm-dd HH:MM:SS') tuples."""
    out = []
    for u, p, t, price, ts in rows:
        when = dt.datetime.fromisoformat(ts)
        out.append((u, p, t, price, when, when))
    return spark.createDataFrame(out, SILVER_SCHEMA)


# Golden silver rows: an hour boundary, the inclusive 24-hour boundary, a
# half-cent tie, a rate above 100, zero divisors, a span that rounds to zero
# and a user with no purchase.
GOLDEN = [
    (1, 10, "view", 0.00, "2024-01-01 10:00:00"),
    (1, 10, "cart", 0.00, "2024-01-01 10:10:00"),
    (1, 10, "purchase", 10.00, "2024-01-01 10:29:59"),
    (1, 11, "purchase", 20.01, "2024-01-01 10:30:00"),
    (2, 12, "view", 0.00, "2024-01-01 10:59:50"),
    (2, 12, "view", 0.00, "2024-01-01 11:00:00"),
    (3, 13, "purchase", 5.00, "2024-01-02 09:00:00"),
]
GOLDEN_AS_OF = dt.datetime(2024, 1, 2, 10, 30, 0)
