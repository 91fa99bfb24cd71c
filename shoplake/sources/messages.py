"""The event topic: landed messages, their decoding into bronze rows, and encoding back.

A landed message has the broker's envelope: ``key`` and ``value`` bytes,
``topic``, ``partition``, ``offset``, broker ``timestamp`` and
``timestampType``.  Decoding is one ``from_json`` per message, evaluated in
generated code; the rare messages that fail a strict check are looked at a
second time by lazily evaluated branches only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The payload fields of an event message and their bronze column names.
EVENT_FIELDS = ("user_id", "product_id", "event_type", "price", "timestamp")
PAYLOAD_COLUMNS = ("user_id", "product_id", "event_type", "price", "event_timestamp")
TRANSPORT_COLUMNS = ("topic", "partition", "offset", "kafka_timestamp")
BRONZE_COLUMNS = ("kafka_key",) + PAYLOAD_COLUMNS + TRANSPORT_COLUMNS

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)

_CORRUPT = "_malformed"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_STRICT_OPTIONS = _JSON_OPTIONS | {"allowNonNumericNumbers": "false"}


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a landed copy of the topic (one row per message read)."""
    return spark.read.format(fmt).load(path)


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def _typed_schema(extra: Sequence[str] = ()) -> T.StructType:
    fields = [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
    fields += [T.StructField(name, T.StringType()) for name in extra]
    fields.append(T.StructField(_CORRUPT, T.StringType()))
    return T.StructType(fields)


_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)
_PRICE_VARIANT = T.StructType([T.StructField("price", T.VariantType())])


def _with_typed(staged: DataFrame, text: str) -> DataFrame:
    """``staged`` with ``_typed``, the typed parse of its column ``text``.

    It comes out of a generator: a filter on it stays above instead of being
    pushed down with the parse copied into its condition several times.
    """
    typed = F.from_json(F.col(text), _typed_schema(), _JSON_OPTIONS)
    return staged.select("*", F.inline(F.array(F.struct(typed.alias("_typed")))))


def is_one_json_value(text: Column, options: dict[str, str] = _JSON_OPTIONS) -> Column:
    """Whether all of the text is one JSON value, with nothing but white space around it.

    Spark stops reading after the first value.  So the text is read as the
    first of two array elements, the second being a number made from the text:
    whatever follows the value breaks the array or moves that number.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", options)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark), F.lit(False))


def is_json_object(text: Column, typed: Column) -> Column:
    """Whether message text is a JSON object.

    ``typed`` is the typed parse of ``text``; it is null for blank text.  Its
    corrupt-record field is empty
    for a well-formed object whose fields all have the expected JSON types.  A
    field of another type (a quoted id, say) also marks the record, so only
    then is the text parsed again with every field read as text, which marks
    syntax errors and non-objects alone.  An object whose only closing brace is
    the text's last character has nothing after it; any other text is checked
    for that by a parse of its own.
    """
    retry = F.from_json(text, _TEXT_SCHEMA, _JSON_OPTIONS).getField(_CORRUPT).isNull()
    well_formed = F.when(typed.getField(_CORRUPT).isNull(), F.lit(True)).otherwise(retry)
    # Nested conditions, since Spark may compute both sides of an "and" for every row.
    return (
        F.when(text.isNull() | (F.length(text) == 0) | typed.isNull(), F.lit(False))
        .when(F.instr(text, "}") == F.length(text), well_formed)
        .otherwise(F.when(is_one_json_value(text), well_formed).otherwise(F.lit(False)))
    )


def _json_number_price(text: Column, typed: Column) -> Column:
    """The price only when it is a JSON number.

    Spark also reads the strings "NaN" and "Infinity" into a double column, so
    a non-finite value is checked against the field's JSON type.
    """
    price = typed.getField("price")
    token = F.schema_of_variant(F.from_json(text, _PRICE_VARIANT).getField("price"))
    return F.when(F.isnan(price) | (F.abs(price) == F.lit(float("inf"))),
                  F.when(token != F.lit("STRING"), price)).otherwise(price)


def _number_text(text: Column, value: Column, name: str) -> Column:
    """A field's text with a JSON number's digits as written: Spark gives 12.5 for 12.50.

    Most texts are told from numbers by their first character or a colon, which
    is much cheaper than the pattern.
    """
    maybe = F.substring(value, 1, 1).between("-", "9") & ~F.contains(value, F.lit(":"))
    written = F.regexp_extract(text, rf'"{re.escape(name)}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == value.try_cast("double")
    number = F.when(maybe, value.rlike(r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$"))
    return F.when(number, F.when(same, written).otherwise(value)).otherwise(value)


def extra_columns(fields: Sequence[str]) -> dict[str, str]:
    """Column name of each added payload field.

    A field keeps its name unless that is taken, in any case, by a bronze
    column or an earlier field; then ``payload_`` is put before it, as often as
    it takes.
    """
    taken = {name.lower() for name in BRONZE_COLUMNS}
    out = {}
    for name in fields:
        column = name
        while column.lower() in taken:
            column = f"payload_{column}"
        taken.add(column.lower())
        out[name] = column
    return out


def decode(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Decode messages into bronze rows, one per message, with ``extra_fields`` as text columns."""
    # Names that differ in case only cannot be told apart in a struct; those are looked up in a map.
    lowered = Counter(name.lower() for name in (*EVENT_FIELDS, _CORRUPT, *extra_fields))
    plain = [name for name in extra_fields if lowered[name.lower()] == 1]
    staged = messages.select(
        utf8_text(F.col("key")).alias("kafka_key"),
        utf8_text(F.col("value")).alias("_text"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    ).withColumn("_typed", F.from_json(F.col("_text"), _typed_schema(plain), _JSON_OPTIONS))
    t = F.col("_typed")
    obj = is_json_object(F.col("_text"), t)

    names = extra_columns(extra_fields)
    every = F.from_json(F.col("_text"), "map<string,string>", _JSON_OPTIONS)
    values = {
        "user_id": t.getField("user_id"),
        "product_id": t.getField("product_id"),
        "event_type": _number_text(F.col("_text"), t.getField("event_type"), "event_type"),
        "price": _json_number_price(F.col("_text"), t),
        "event_timestamp": _number_text(F.col("_text"), t.getField("timestamp"), "timestamp"),
    } | {
        column: _number_text(F.col("_text"), t.getField(name) if name in plain else every[name], name)
        for name, column in names.items()
    }
    # One struct, so that a message is checked once and not for every field.  Its
    # fields go by number, since added names may differ in case only.
    payload = F.when(obj, F.struct(*[value.alias(f"_{i}") for i, value in enumerate(values.values())]))
    checked = staged.select("kafka_key", *TRANSPORT_COLUMNS, payload.alias("_payload"))
    fields = [F.col("_payload").getField(f"_{i}").alias(column) for i, column in enumerate(values)]
    own = len(PAYLOAD_COLUMNS)
    row = F.struct(F.col("kafka_key"), *fields[:own], *[F.col(c) for c in TRANSPORT_COLUMNS], *fields[own:])
    # The decoded row is produced by a generator of one element.  A filter on
    # decoded columns then stays above it instead of being pushed into the
    # scan with the JSON parse copied into its condition, so each message is
    # parsed once however the bronze rows are filtered later.
    return checked.select(F.inline(F.array(row)))


def decode_events(messages: DataFrame) -> DataFrame:
    """Bronze rows: every message decoded, nothing dropped, transport metadata kept.

    Ids come only from JSON integers that fit 64 bits, the price from any JSON
    number (NaN included), and the type and time exactly as written.  A value
    that is not a JSON object gives null payload columns.
    """
    return decode(messages)


def payload_field_report(messages: DataFrame) -> DataFrame:
    """Every top-level field that JSON-object messages hold, by JSON type.

    Returns ``field`` as sent, ``json_type`` (string, number, boolean, object,
    array or null), the number of ``messages`` holding it so, and when the
    first and the last of them reached the broker.  NaN and infinities are
    numbers.  A field named twice in one object counts once, by its first
    value.  Values are read as VARIANT, which keeps their JSON types; objects
    that it refuses, since a nested object names a field twice, are typed by
    the text of their values.
    """
    text = F.col("_text")
    staged = messages.select(utf8_text(F.col("value")).alias("_text"), F.col("timestamp").alias("_received"))
    objects = _with_typed(staged, "_text").filter(is_json_object(text, F.col("_typed"))).select("_text", "_received")

    def named(column: Column, json_type) -> Column:
        keys = F.array_distinct(F.map_keys(column))
        once = F.transform(F.map_entries(column), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"])))
        first = F.transform(keys, lambda k: F.struct(k.alias("field"), json_type(column[k])))
        return F.when(F.size(keys) == F.size(column), once).otherwise(first)

    typed = F.from_json(text, "map<string,variant>", _JSON_OPTIONS)
    plain = F.from_json(text, "map<string,string>", _JSON_OPTIONS)
    # The maps come out of a generator, so that each message is parsed once.
    maps = objects.select("_received", F.inline(F.array(F.struct(typed.alias("_typed"), F.when(typed.isNull(), plain).alias("_plain")))))
    fields = F.coalesce(named(F.col("_typed"), _variant_type), named(F.col("_plain"), _text_type))
    return (
        maps.select("_received", F.inline(fields))
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("_received").alias("first_seen"), F.max("_received").alias("last_seen"))
    )


def _variant_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value) | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
        .alias("json_type")
    )


def _text_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r'^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|"NaN"|"-?Infinity")$'), "number")
        .when(value.startswith("{") & is_one_json_value(value), "object")
        .when(value.startswith("[") & is_one_json_value(value), "array")
        .otherwise("string")
        .alias("json_type")
    )


def payload_field_names(messages: DataFrame) -> list[str]:
    """Top-level field names, besides the event fields, found in any object value.

    This is a distributed distinct, first over the lists of names that messages
    hold, which are few, then over the names; only those, a schema, reach the
    driver.  Spark's key lister gives up on an object
    holding a bare NaN or Infinity anywhere, so such an object is parsed as a
    map, which allows them.
    """
    text = utf8_text(F.col("value"))
    parsed = F.map_keys(F.from_json(text, "map<string,string>", _JSON_OPTIONS))
    keys = (
        messages.select(F.coalesce(F.json_object_keys(text), parsed).alias("_keys")).distinct()
        .select(F.explode("_keys").alias("k"))
        .filter(~F.col("k").isin(*EVENT_FIELDS))
        .distinct()
    )
    return sorted(r.k for r in keys.collect())


def decode_events_evolving(messages: DataFrame, extra_fields: Sequence[str] | None = None) -> DataFrame:
    """Bronze rows that also carry the payload fields newer app releases add.

    Each added field is a nullable text column: the string value, or the JSON
    text of any other value.  The known release fields are always present, in
    release order, so the schema does not depend on which of them a batch
    happens to hold; other names found in the messages follow, sorted.
    :func:`extra_columns` says what a field is called whose name is taken.
    """
    if extra_fields is None:
        found = payload_field_names(messages)
        extra_fields = list(KNOWN_EXTRA_FIELDS) + [n for n in found if n not in KNOWN_EXTRA_FIELDS]
    return decode(messages, extra_fields)


# Fields that newer app releases add to the payload, in the order they were introduced.
KNOWN_EXTRA_FIELDS = ("session_id", "app_version", "device", "user_agent", "referrer", "debug_trace")


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Every message whose value is not a JSON object, with its raw text and the reason.

    Reasons: ``null_value``, ``empty`` (zero bytes), ``not_object`` (valid JSON
    of another kind) and ``malformed``.
    """
    text = utf8_text(F.col("value"))
    staged = messages.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        utf8_text(F.col("key")).alias("kafka_key"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value"),
        text.alias("raw_value"),
    )
    obj = is_json_object(F.col("raw_value"), F.col("_typed"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.length(F.col("value")) == 0, F.lit("empty"))
        .when(is_one_json_value(F.col("raw_value"), _STRICT_OPTIONS), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
    return _with_typed(staged, "raw_value").filter(~obj).select(
        "topic", "partition", "offset", "kafka_key", "kafka_timestamp", "raw_value", reason.alias("reason")
    )


def encode_events(silver: DataFrame) -> DataFrame:
    """Cleaned events as keyed JSON messages in the producer's format.

    The key is the user id's decimal text; the value holds exactly the five
    event fields, with nulls written as JSON null, the time in UTC with six
    fraction digits, and a non-finite price as a bare NaN or Infinity token so
    that decoding gives it back.
    """
    when_text = F.concat(
        F.date_format(F.col("event_timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00")
    )
    body = F.to_json(
        F.struct(
            F.col("user_id").alias("user_id"),
            F.col("product_id").alias("product_id"),
            F.col("event_type").alias("event_type"),
            F.col("price").alias("price"),
            when_text.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    body = F.regexp_replace(body, r'"price":"(NaN|Infinity|-Infinity)"', '"price":$1')
    return silver.select(
        F.col("user_id").cast("string").cast("binary").alias("key"),
        body.cast("binary").alias("value"),
    )
