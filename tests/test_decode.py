import json
import math

from pyspark.sql import functions as F

from helpers import envelope, event
from shoplake.sources import messages


def python_decode(value):
    """Plain decoding of one message value with the standard json module, for comparison."""
    if value is None:
        return (None,) * 5
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5

    def integer(x):
        return x if type(x) is int and -(2**63) <= x < 2**63 else None

    def text_of(x):
        if x is None or isinstance(x, str):
            return x
        return json.dumps(x, separators=(",", ":"))

    price = obj.get("price")
    price = float(price) if type(price) in (int, float) else None
    return (integer(obj.get("user_id")), integer(obj.get("product_id")), text_of(obj.get("event_type")), price,
            text_of(obj.get("timestamp")))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_matches_python_json_on_dirty_table(spark, odd_dir):
    msgs = spark.read.parquet(f"{odd_dir}/event_messages.parquet")
    raw = msgs.select("value", "offset", "partition").collect()
    got = messages.decode_events(msgs).collect()
    assert len(got) == len(raw)
    for r, d in zip(raw, got):
        assert (d.partition, d.offset) == (r.partition, r.offset)
        want = python_decode(r.value)
        have = (d.user_id, d.product_id, d.event_type, d.price, d.event_timestamp)
        assert all(same(x, y) for x, y in zip(want, have)), (r.value, want, have)


def test_field_types_and_non_objects(spark):
    # Deliberately broken messages, made up for the test.
    values = [
        event(user_id="7"),                      # quoted id: null
        event(user_id=7.0),                      # decimal id: null
        event(product_id=123456789012345678901),  # beyond 64 bits: null
        '{"user_id": 1, "price": NaN, "event_type": "purchase"}',
        '{"user_id": 1, "price": "NaN"}',        # quoted NaN is a string: null
        '{"user_id": 1, "price": "12.5"}',
        '{"user_id": 1, "event_type": 12, "timestamp": 1771234567890}',
        "{bad", "", "   ", '"view"', "null", "[1,2]", None, b"\xff\xfe",
        '{"user_id": 5, "coupon": "A"}',
    ]
    rows = messages.decode_events(envelope(spark, values, keys=["7"] * len(values))).collect()
    assert [r.user_id for r in rows[:3]] == [None, None, 1]
    assert rows[2].product_id is None
    assert math.isnan(rows[3].price)
    assert rows[4].price is None and rows[5].price is None
    assert rows[6].event_type == "12" and rows[6].event_timestamp == "1771234567890"
    for r in rows[7:15]:
        assert (r.user_id, r.product_id, r.event_type, r.price, r.event_timestamp) == (None,) * 5
    assert rows[15].user_id == 5
    assert all(r.kafka_key == "7" and r.topic == "storefront.events" for r in rows)


def test_undecodable_reasons(spark):
    # Made-up values: valid objects, blanks, broken JSON, non-objects and a byte that is not UTF-8.
    values = ['{"a": 1}', "{}", None, b"", "   ", "{bad", '"view"', "[1]", "null", "42", b"\xff"]
    out = messages.undecodable_messages(envelope(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in out] == [
        (2, "null_value"), (3, "empty"), (4, "malformed"), (5, "malformed"), (6, "not_object"),
        (7, "not_object"), (8, "not_object"), (9, "not_object"), (10, "malformed"),
    ]
    assert out[-1].raw_value == "�"


def test_evolving_fields(spark):
    values = [event(), event(session_id="s1", device={"os": "x"}), "{bad"]
    out = messages.decode_events_evolving(envelope(spark, values)).orderBy("offset").collect()
    assert "session_id" in out[0].asDict() and "device" in out[0].asDict()
    assert out[0].session_id is None
    assert out[1].session_id == "s1" and json.loads(out[1].device) == {"os": "x"}
    assert out[2].session_id is None
    # A field name garbled by bytes that are not UTF-8 (made up for the test) is a column too.
    garbled = envelope(spark, [b'{"user_i\xff\xfed": 1, "debug_trace": "x"}'])
    cols = messages.decode_events_evolving(garbled).columns
    assert cols[-7:-1] == list(messages.KNOWN_EXTRA_FIELDS)
    assert "\ufffd" in cols[-1]
    # A field seen only next to a NaN price, and one named like a bronze column.
    odd = envelope(spark, ['{"user_id": 1, "price": NaN, "coupon": "A"}', '{"user_id": 2, "topic": "x"}'])
    rows = messages.decode_events_evolving(odd).orderBy("offset").collect()
    assert rows[0].coupon == "A" and rows[1].payload_topic == "x" and rows[1].topic == "storefront.events"


def test_fields_differing_in_case_and_very_many_fields(spark):
    # Made-up field names.
    out = messages.decode_events_evolving(envelope(spark, ['{"user_id": 5, "Device": "a", "device": "b", "User_ID": 6}']))
    row = out.first()
    assert (row.user_id, row.device, row.payload_Device, row.payload_User_ID) == (5, "b", "a", "6")
    many = messages.payload_field_names(envelope(spark, [json.dumps({f"f{i}": i for i in range(1500)})]))
    assert len(many) == 1500


def test_text_around_an_object_is_malformed(spark):
    # Made-up broken messages, then two that only look broken.
    values = ["{'user_id': 5}", '{"user_id":5} xyz', '{"user_id":5}{"user_id":6}', '{"user_id":5}}', '{"user_id":5}]',
              '{"user_id":5},', '{"user_id":5},{"user_id":6}', "[1] x", '{"user_id":5},0]',
              '{"user_id":5, "note": "} x"}', '{"user_id":5, "price": NaN} ', '{"user_id":5, "a": {"b": {}}}\n']
    rows = messages.decode_events(envelope(spark, values)).orderBy("offset").collect()
    assert [row.user_id for row in rows] == [None] * 9 + [5] * 3
    assert [r.reason for r in messages.undecodable_messages(envelope(spark, values)).collect()] == ["malformed"] * 9


def test_numbers_keep_their_digits_and_nothing_is_lost_beside_nan(spark):
    # Made-up messages with numbers where text is expected.
    values = ['{"event_type": 12.50, "timestamp": 1e3}', '{"user_id": 1, "price": -Infinity, "k": [NaN, 1], "v": 1.10}',
              '{"event_type": "12.5", "timestamp": "1e3", "v": "7.0"}']
    rows = messages.decode_events_evolving(envelope(spark, values)).orderBy("offset").collect()
    assert [(r.event_type, r.event_timestamp) for r in rows] == [("12.50", "1e3"), (None, None), ("12.5", "1e3")]
    assert [r.v for r in rows] == [None, "1.10", "7.0"] and rows[1].k is not None


def test_payload_fields_are_listed_by_type(spark):
    # Made-up messages: all types, a bare NaN, a field named twice, a nested one named twice, and broken ones.
    values = ['{"a": 1, "b": "x", "c": {"k": 1}, "d": [NaN], "e": null, "f": true}', '{"a": NaN, "A": 2.5, " a": "NaN"}',
              '{"a": "s", "a": 5}', '{"a": -Infinity, "b": "{", "c": {"k": 1, "k": 2}, "d": [], "f": false, "e": null}',
              '{"a": 1} x', "[1]", None, '{"\\u0061": 1e5}', "{}"]
    found = {(r.field, r.json_type): r.messages for r in messages.payload_field_report(envelope(spark, values)).collect()}
    assert found == {("a", "number"): 4, ("a", "string"): 1, ("b", "string"): 2, ("c", "object"): 2, ("d", "array"): 2,
                     ("e", "null"): 2, ("f", "boolean"): 2, ("A", "number"): 1, (" a", "string"): 1}
    many = json.dumps({f"f{i}": i for i in range(1500)})
    assert messages.payload_field_report(envelope(spark, [many])).count() == 1500


def test_encode_then_decode_round_trip(spark):
    from shoplake.operators.clean import clean_events

    values = [event(price=12.5), event(user_id=2, product_id=None, price=None),
              '{"user_id": 3, "product_id": 1, "event_type": "purchase", "price": NaN, '
              '"timestamp": "2024-01-01T10:00:00.5Z"}']
    silver = clean_events(messages.decode_events(envelope(spark, values)))
    encoded = messages.encode_events(silver)
    keys = [bytes(r.key).decode() for r in encoded.collect()]
    back = clean_events(messages.decode_events(envelope(spark, [bytes(r.value) for r in encoded.collect()])))
    cols = ["user_id", "product_id", "event_type", "price", "event_timestamp"]
    a = sorted(silver.select(*cols).collect(), key=lambda r: r.user_id)
    b = sorted(back.select(*cols).collect(), key=lambda r: r.user_id)
    assert len(a) == len(b) == 3
    for x, y in zip(a, b):
        assert all(same(p, q) for p, q in zip(x, y))
    assert sorted(keys) == ["1", "2", "3"]
    assert messages.encode_events(silver).filter(F.col("value").isNull()).count() == 0
