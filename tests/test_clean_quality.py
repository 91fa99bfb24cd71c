from pyspark.sql import functions as F

from helpers import envelope, event
from shoplake.operators import clean, quality
from shoplake.sources import messages

BASE = event()  # a valid view message


def dirty_cases():
    # Made up for the test: each case corrupts one field of a valid message.
    return [
        ("padded upper type", event(event_type=" VIEW "), [], True),
        ("tab before type", event(event_type="\tview"), ["invalid_event_type"], False),
        ("unknown type", event(event_type="refund"), ["invalid_event_type"], False),
        ("null type", event(event_type=None), [], False),
        ("null user", event(user_id=None), ["null_user_id"], False),
        ("quoted user", event(user_id="7"), ["null_user_id"], False),
        ("null product", event(product_id=None), ["null_product_id"], True),
        ("view null price", event(price=None), [], True),
        ("negative purchase", event(event_type="purchase", price=-1.0), ["negative_price", "invalid_purchase_price"],
         True),
        ("free purchase", event(event_type="purchase", price=0.0), ["invalid_purchase_price"], True),
        ("bad time", event(timestamp="nope"), [], False),
        ("extra field", event(coupon="A"), [], True),
        ("malformed", "{bad", ["null_user_id", "null_product_id"], False),
    ]


def test_rules_and_cleaning_per_case(spark):
    cases = dirty_cases()
    # Distinct times keep the cases apart under deduplication.
    values = []
    for i, (_, v, _, _) in enumerate(cases):
        if isinstance(v, dict) and v.get("timestamp") != "nope":
            v = dict(v, timestamp=f"2024-01-01T10:{i:02d}:00+00:00")
        values.append(v)
    bronze = messages.decode_events(envelope(spark, values))
    q = quality.quarantine_events(bronze).collect()
    broken = {r.offset: list(r.broken_rules) for r in q}
    for i, (name, _, rules, _) in enumerate(cases):
        assert broken.get(i, []) == rules, name
    kept = {r.ingestion_timestamp for r in clean.clean_events(bronze).collect()}
    times = bronze.select("offset", "kafka_timestamp").collect()
    by_offset = {r.offset: r.kafka_timestamp for r in times}
    for i, (name, _, _, survives) in enumerate(cases):
        assert (by_offset[i] in kept) == survives, name
    report = quality.quality_report(bronze).collect()
    assert [r.rule for r in report] == list(quality.RULE_NAMES)
    expect = {name: sum(name in c[2] for c in cases) for name in quality.RULE_NAMES}
    assert {r.rule: r.violations for r in report} == expect


def test_nan_price_breaks_no_price_rule(spark):
    v = '{"user_id": 1, "product_id": 2, "event_type": "purchase", "price": NaN, "timestamp": "2024-01-01"}'
    bronze = messages.decode_events(envelope(spark, [v]))
    assert quality.quarantine_events(bronze).count() == 0
    flagged = quality.quarantine_events(bronze, finite_price=True).collect()
    assert [list(r.broken_rules) for r in flagged] == [["non_finite_price"]]
    report = quality.quality_report(bronze, finite_price=True).collect()
    assert [(r.rule, r.violations) for r in report][-1] == ("non_finite_price", 1)


def test_quality_report_on_empty_input(spark):
    bronze = messages.decode_events(envelope(spark, [])).limit(0)
    assert [r.violations for r in quality.quality_report(bronze).collect()] == [0] * 5


def test_dedup_keeps_first_received_and_raw_spellings(spark):
    a = event(price=1.0)
    values = [dict(a, price=2.0), a, dict(a, event_type="VIEW"), dict(a, timestamp="2024-01-01T12:00:00+02:00"), a]
    env = envelope(spark, values)
    # The second message reached the broker first.
    env = env.withColumn("timestamp", F.when(F.col("offset") == 1, F.col("timestamp") - F.expr("INTERVAL 1 HOUR"))
                         .otherwise(F.col("timestamp")))
    bronze = messages.decode_events(env)
    d = clean.dedup_events(bronze).collect()
    assert len(d) == 3
    plain = [r for r in d if r.event_type == "view" and r.event_timestamp.endswith("+00:00")][0]
    assert plain.offset == 1 and plain.price == 1.0
    assert len(clean.dedup_events_normalized(bronze).collect()) == 1
    silver = clean.clean_events(bronze).collect()
    assert len(silver) == 3  # 'VIEW' and the +02:00 spelling stay separate events
    assert {r.event_type for r in silver} == {"view"}


def test_time_formats(spark):
    from pyspark.sql import functions as F

    from shoplake.functions import parse_instant

    texts = ["2026-02-16T11:54:54.394601+00:00", "2026-02-16 11:54:54.394601+00:00", "2026-02-16T11:54:54Z",
             "2026-02-16T13:54:54+02:00", "2026-02-16T11:54:54", "2026-02-16", "2026-02-30T10:00:00+00:00",
             "nope", "", "31/02/2026 10:00", "1771234567890", "2026-02-16T11:54:54.1234567Z", None,
             " 2026-02-16", "2026-02-16T11:54"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.i for r in df.select(parse_instant(F.col("t")).alias("i")).collect()]
    ok = [g is not None for g in got]
    assert ok == [True] * 6 + [False] * 9
    assert got[2] == got[3]
    assert str(got[5]) == "2026-02-16 00:00:00"
