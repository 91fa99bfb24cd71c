"""DuckDB SQL stating what the core queries return, over views named after the landed tables.

These are independent statements of the results (a different engine and a
different decoding path), used to check the Spark queries.  ``BRONZE`` and
``SILVER`` are shared common table expressions; each query constant is a
complete statement.  The DuckDB session time zone must be UTC.
"""

from __future__ import annotations

# Event-time shapes accepted by cleaning (see shoplake.functions.times).
ISO_INSTANT = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?"

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _utf8(col: str) -> str:
    """Bytes as UTF-8 text; bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD.

    Other invalid sequences give null.  The repair walks the hex digits pair by pair.
    """
    pair = f"substr(hex({col}), 2 * i + 1, 2)"
    fixed = (f"array_to_string(list_transform(range(0, octet_length({col})), lambda i: "
             f"CASE WHEN {pair} IN ('C0', 'C1') OR {pair} >= 'F5' THEN 'EFBFBD' ELSE {pair} END), '')")
    return f"coalesce(try(decode({col})), try(decode(unhex({fixed}))))"


BRONZE = f"""
raw AS (
    SELECT {_utf8('key')} AS kafka_key, value, {_utf8('value')} AS txt, topic, "partition", "offset",
           timezone('UTC', "timestamp") AS kafka_timestamp
    FROM event_messages
),
objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                   THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS obj
    FROM raw
),
bronze AS (
    SELECT kafka_key,
           CASE WHEN json_type(obj, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(obj, '$.user_id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(obj, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(obj, '$.product_id') AS BIGINT) END AS product_id,
           CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' THEN json_extract_string(obj, '$.event_type')
                WHEN json_type(obj, '$.event_type') IN {_NUMBER} THEN json_extract(obj, '$.event_type')::VARCHAR
                END AS event_type,
           CASE WHEN json_type(obj, '$.price') IN {_NUMBER}
                THEN TRY_CAST(json_extract_string(obj, '$.price') AS DOUBLE) END AS price,
           CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp')
                WHEN json_type(obj, '$.timestamp') IN {_NUMBER} THEN json_extract(obj, '$.timestamp')::VARCHAR
                END AS event_timestamp,
           topic, "partition", "offset", kafka_timestamp
    FROM objects
)"""

SILVER = f"""
typed AS (
    SELECT *, lower(trim(event_type, ' ')) AS t,
           CASE WHEN regexp_full_match(event_timestamp, '{ISO_INSTANT}')
                THEN timezone('UTC', TRY_CAST(event_timestamp AS TIMESTAMPTZ)) END AS instant
    FROM bronze
),
firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, product_id, event_type, event_timestamp
        ORDER BY kafka_timestamp, "partition", "offset") AS copy_no
    FROM typed
    WHERE user_id IS NOT NULL AND t IN ('view', 'cart', 'purchase') AND instant IS NOT NULL
),
silver AS (
    SELECT user_id, product_id, t AS event_type, price, instant AS event_timestamp,
           kafka_timestamp AS ingestion_timestamp
    FROM firsts WHERE copy_no = 1
)"""


def _half_up(num: str, den: str, scale: int) -> str:
    """num / den for non-negative integers, rounded half up to ``scale`` places, in exact integer arithmetic."""
    f = 10 ** scale
    return (f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE "
            f"((2 * ({num})::HUGEINT * {f} + ({den})) // (2 * ({den})::HUGEINT))::DOUBLE / {f} END")


def _money(total: str, den: str, scale: int = 2) -> str:
    """A DECIMAL(38,10) total divided by an integer, rounded half away from zero, exactly."""
    x = f"(({total}) * 10000000000)::HUGEINT"
    d = f"(({den})::HUGEINT * 10000000000)"
    f = 10 ** scale
    return (f"(sign({x}) * ((2 * abs({x}) * {f} + {d}) // (2 * {d})))::DOUBLE / {f}")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_MONEY = "DECIMAL(38,10)"
_FINITE = "CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END"

DECODE_EVENTS_SQL = _with(BRONZE) + "\nSELECT * FROM bronze"

CLEAN_EVENTS_SQL = _with(BRONZE, SILVER) + "\nSELECT * FROM silver"

QUALITY_REPORT_SQL = _with(BRONZE) + """,
r AS (
    SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
           count(*) FILTER (WHERE event_type IS NOT NULL
                            AND lower(trim(event_type, ' ')) NOT IN ('view', 'cart', 'purchase')) AS invalid_event_type,
           count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
           count(*) FILTER (WHERE price < 0 AND NOT isnan(price)) AS negative_price,
           count(*) FILTER (WHERE lower(trim(event_type, ' ')) = 'purchase'
                            AND (price IS NULL OR (price <= 0 AND NOT isnan(price)))) AS invalid_purchase_price
    FROM bronze
)
SELECT rule, violations FROM (
    SELECT 1 AS o, 'null_user_id' AS rule, null_user_id::BIGINT AS violations FROM r UNION ALL
    SELECT 2, 'invalid_event_type', invalid_event_type::BIGINT FROM r UNION ALL
    SELECT 3, 'null_product_id', null_product_id::BIGINT FROM r UNION ALL
    SELECT 4, 'negative_price', negative_price::BIGINT FROM r UNION ALL
    SELECT 5, 'invalid_purchase_price', invalid_purchase_price::BIGINT FROM r
) ORDER BY o"""

_REVENUE = f"""
SELECT date_trunc('hour', event_timestamp) AS hour,
       CASE WHEN bool_or(isnan(price) OR isinf(price)) THEN sum(price)
            ELSE round(sum(({_FINITE})::{_MONEY}), 2)::DOUBLE END AS total_revenue,
       count(*)::BIGINT AS purchase_count,
       CASE WHEN bool_or(isnan(price) OR isinf(price)) THEN sum(price) / count(*)
            ELSE {_money(f"sum(({_FINITE})::{_MONEY})", "count(*)")} END AS avg_order_value
FROM {{src}} WHERE event_type = 'purchase'
GROUP BY 1 ORDER BY hour DESC"""
REVENUE_PER_HOUR_SQL = _with(BRONZE, SILVER) + _REVENUE.format(src="silver")

ACTIVE_USERS_PER_HOUR_SQL = _with(BRONZE, SILVER) + """
SELECT date_trunc('hour', event_timestamp) AS hour, count(DISTINCT user_id)::BIGINT AS active_users,
       count(*)::BIGINT AS total_events, count(DISTINCT product_id)::BIGINT AS unique_products_viewed
FROM silver GROUP BY 1 ORDER BY hour DESC"""


_CONVERSION = f"""
SELECT hour, view_count, cart_count, purchase_count, unique_users,
       {_half_up("100 * cart_count", "view_count", 2)} AS view_to_cart_rate,
       {_half_up("100 * purchase_count", "cart_count", 2)} AS cart_to_purchase_rate,
       {_half_up("100 * purchase_count", "view_count", 2)} AS overall_conversion_rate
FROM (
    SELECT date_trunc('hour', event_timestamp) AS hour,
           count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
           count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
           count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
           count(DISTINCT user_id)::BIGINT AS unique_users
    FROM {{src}} GROUP BY 1
) ORDER BY hour DESC"""
CONVERSION_RATE_SQL = _with(BRONZE, SILVER) + _CONVERSION.format(src="silver")

EVENTS_BY_HOUR_OF_DAY_SQL = _with(BRONZE, SILVER) + """
SELECT hour(event_timestamp)::INTEGER AS hour_of_day, count(*)::BIGINT AS events
FROM silver GROUP BY 1 ORDER BY 1"""

INGEST_SUMMARY_SQL = _with(BRONZE) + """
SELECT count(*)::BIGINT AS total_events, count(DISTINCT event_type)::BIGINT AS event_types,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM bronze"""

EVENT_TYPE_COUNTS_SQL = _with(BRONZE, SILVER) + """
SELECT event_type, count(*)::BIGINT AS events FROM silver
WHERE event_type IS NOT NULL GROUP BY 1 ORDER BY events DESC, event_type"""

EVENTS_PER_MINUTE_SQL = _with(BRONZE) + f"""
SELECT minute, count(*)::BIGINT AS events FROM (
    SELECT date_trunc('minute', CASE WHEN regexp_full_match(event_timestamp, '{ISO_INSTANT}')
           THEN timezone('UTC', TRY_CAST(event_timestamp AS TIMESTAMPTZ)) END) AS minute
    FROM bronze
) WHERE minute IS NOT NULL GROUP BY 1 ORDER BY 1"""

_TOP = """
SELECT row_number() OVER (ORDER BY isnan({v}), {v} DESC, {k})::INTEGER AS rank, {k}, {v}
FROM (SELECT {k}, coalesce(sum(price), 0.0) AS {v} FROM {src}
      WHERE event_type = 'purchase' {extra} GROUP BY {k})
ORDER BY rank LIMIT {n}"""

TOP_PRODUCTS_SQL = _with(BRONZE, SILVER) + _TOP.format(
    k="product_id", v="revenue", extra="AND product_id IS NOT NULL", n=15, src="silver")

TOP_SPENDERS_SQL = _with(BRONZE, SILVER) + _TOP.format(k="user_id", v="total_spent", extra="", n=10, src="silver")

# Default dashboard slice: 2026-02-09 to 2026-02-16, segment 'vip' (spaces stripped, case ignored).
_SLICE = """
sliced AS (
    SELECT * FROM silver
    WHERE event_timestamp >= TIMESTAMP '2026-02-09 00:00:00' AND event_timestamp < TIMESTAMP '2026-02-16 00:00:00'
      AND event_type IN ({types})
      AND user_id IN (SELECT user_id FROM user_segments WHERE lower(trim(segment, ' ')) = 'vip')
)"""

SLICE_EVENTS_SQL = _with(BRONZE, SILVER, _SLICE.format(types="'view', 'purchase'")) + "\nSELECT * FROM sliced"
SLICED_REVENUE_PER_HOUR_SQL = _with(BRONZE, SILVER, _SLICE.format(types="'purchase'")) + _REVENUE.format(src="sliced")
SLICED_CONVERSION_RATE_SQL = (_with(BRONZE, SILVER, _SLICE.format(types="'view', 'cart', 'purchase'"))
                              + _CONVERSION.format(src="sliced"))
SLICED_TOP_PRODUCTS_SQL = _with(BRONZE, SILVER, _SLICE.format(types="'purchase'")) + _TOP.format(
    k="product_id", v="revenue", extra="AND product_id IS NOT NULL", n=15, src="sliced")
SLICED_TOP_SPENDERS_SQL = _with(BRONZE, SILVER, _SLICE.format(types="'purchase'")) + _TOP.format(
    k="user_id", v="total_spent", extra="", n=10, src="sliced")

LATEST_EVENTS_SQL = _with(BRONZE) + f"""
SELECT *, CASE WHEN regexp_full_match(event_timestamp, '{ISO_INSTANT}')
               THEN timezone('UTC', TRY_CAST(event_timestamp AS TIMESTAMPTZ)) END AS event_time
FROM bronze ORDER BY event_time DESC NULLS LAST, "partition", "offset" LIMIT 20"""

UNDECODABLE_MESSAGES_SQL = _with(BRONZE) + """
SELECT topic, "partition", "offset", kafka_key, kafka_timestamp, txt AS raw_value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty'
            WHEN json_valid(txt) AND txt NOT IN ('NaN', 'Infinity', '-Infinity') THEN 'not_object'
            ELSE 'malformed' END AS reason
FROM objects WHERE obj IS NULL"""

PEAK_PURCHASE_HOUR_SQL = (
    "WITH rev AS (" + REVENUE_PER_HOUR_SQL + ")\n"
    "SELECT hour, purchase_count, total_revenue FROM rev ORDER BY purchase_count DESC, hour LIMIT 1"
)

METRIC_TREND_SQL = "WITH rev AS (" + REVENUE_PER_HOUR_SQL + ")\nSELECT hour, total_revenue AS value FROM rev ORDER BY hour"

DEDUP_EVENTS_SQL = _with(BRONZE) + """
SELECT kafka_key, user_id, product_id, event_type, price, event_timestamp, topic, "partition", "offset",
       kafka_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id, event_type, event_timestamp
                                   ORDER BY kafka_timestamp, "partition", "offset") AS copy_no FROM bronze)
WHERE copy_no = 1"""

_AS_OF = "TIMESTAMP '2026-03-02 00:00:00'"

USER_ACTIVITY_FEATURES_SQL = _with(BRONZE, SILVER) + f"""
SELECT user_id, total_events, view_count, cart_count, unique_products, span_cents / 100.0 AS activity_span_hours,
       CASE WHEN span_cents = 0 THEN total_events::DOUBLE
            ELSE {_half_up("100 * total_events", "span_cents", 2)} END AS events_per_hour,
       first_activity, last_activity
FROM (SELECT *, ((2 * secs * 100 + 3600) // 7200)::BIGINT AS span_cents FROM (
    SELECT user_id, count(*)::BIGINT AS total_events,
           count(*) FILTER (WHERE event_type = 'view')::BIGINT AS view_count,
           count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS cart_count,
           count(DISTINCT product_id)::BIGINT AS unique_products,
           min(event_timestamp) AS first_activity, max(event_timestamp) AS last_activity,
           (floor(epoch(max(event_timestamp)))::BIGINT - floor(epoch(min(event_timestamp)))::BIGINT) AS secs
    FROM silver WHERE event_timestamp <= {_AS_OF} GROUP BY user_id
))"""


USER_CONVERSION_FEATURES_SQL = _with(BRONZE, SILVER) + f"""
SELECT user_id, {_half_up("c", "v", 4)} AS view_to_cart_ratio,
       {_half_up("p", "c", 4)} AS cart_to_purchase_ratio,
       {_half_up("p", "v", 4)} AS overall_conversion
FROM (
    SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS c,
           count(*) FILTER (WHERE event_type = 'purchase') AS p
    FROM silver WHERE event_timestamp <= {_AS_OF} GROUP BY user_id
)"""

USER_PURCHASE_FEATURES_SQL = _with(BRONZE, SILVER) + f"""
SELECT user_id,
       count(*) FILTER (WHERE event_timestamp >= {_AS_OF} - INTERVAL 24 HOUR)::BIGINT AS purchases_last_24h,
       count(*)::BIGINT AS total_purchases,
       CASE WHEN bool_or(isnan(price) OR isinf(price)) THEN sum(price)
            ELSE round(sum(({_FINITE})::{_MONEY}), 2)::DOUBLE END AS total_revenue,
       CASE WHEN bool_or(isnan(price) OR isinf(price)) THEN avg(price)
            ELSE {_money(f"sum(({_FINITE})::{_MONEY})", "count(price)")} END AS avg_order_value,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE round(max(price), 2) END AS max_purchase_value,
       CASE WHEN bool_and(isnan(price)) THEN 'NaN'::DOUBLE
            ELSE round(min(price) FILTER (WHERE NOT isnan(price)), 2) END AS min_purchase_value
FROM silver WHERE event_type = 'purchase' AND event_timestamp <= {_AS_OF}
GROUP BY user_id"""

QUERIES = {
    "decode_events": DECODE_EVENTS_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "revenue_per_hour": REVENUE_PER_HOUR_SQL,
    "active_users_per_hour": ACTIVE_USERS_PER_HOUR_SQL,
    "conversion_rate": CONVERSION_RATE_SQL,
    "events_by_hour_of_day": EVENTS_BY_HOUR_OF_DAY_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "event_type_counts": EVENT_TYPE_COUNTS_SQL,
    "events_per_minute": EVENTS_PER_MINUTE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_spenders": TOP_SPENDERS_SQL,
    "peak_purchase_hour": PEAK_PURCHASE_HOUR_SQL,
    "metric_trend": METRIC_TREND_SQL,
    "user_activity_features": USER_ACTIVITY_FEATURES_SQL,
    "user_conversion_features": USER_CONVERSION_FEATURES_SQL,
    "user_purchase_features": USER_PURCHASE_FEATURES_SQL,
    "slice_events": SLICE_EVENTS_SQL,
    "sliced_revenue_per_hour": SLICED_REVENUE_PER_HOUR_SQL,
    "sliced_conversion_rate": SLICED_CONVERSION_RATE_SQL,
    "sliced_top_products": SLICED_TOP_PRODUCTS_SQL,
    "sliced_top_spenders": SLICED_TOP_SPENDERS_SQL,
    "latest_events": LATEST_EVENTS_SQL,
    "undecodable_messages": UNDECODABLE_MESSAGES_SQL,
}


def _body(statement: str) -> str:
    """A per-user statement without its shared bronze and silver expressions, for use as a CTE."""
    prefix = _with(BRONZE, SILVER)
    assert statement.startswith(prefix)
    return statement[len(prefix):]


def _zero(col: str, dtype: str) -> str:
    return f"CASE WHEN p.{col} IS NULL OR isnan(p.{col}::DOUBLE) THEN 0 ELSE p.{col} END::{dtype} AS {col}"


BUILD_USER_FEATURES_SQL = _with(
    BRONZE, SILVER,
    f"act AS ({_body(USER_ACTIVITY_FEATURES_SQL)})",
    f"conv AS ({_body(USER_CONVERSION_FEATURES_SQL)})",
    f"pur AS ({_body(USER_PURCHASE_FEATURES_SQL)})",
) + f"""
SELECT a.user_id, {_zero("purchases_last_24h", "BIGINT")}, {_zero("total_purchases", "BIGINT")},
       {_zero("total_revenue", "DOUBLE")}, {_zero("avg_order_value", "DOUBLE")},
       {_zero("max_purchase_value", "DOUBLE")}, {_zero("min_purchase_value", "DOUBLE")},
       a.total_events, a.view_count, a.cart_count, a.unique_products, a.activity_span_hours, a.events_per_hour,
       c.view_to_cart_ratio, c.cart_to_purchase_ratio, c.overall_conversion, a.first_activity, a.last_activity,
       {_AS_OF} AS feature_timestamp,
       (CASE WHEN coalesce(p.total_purchases, 0) > 0 THEN 1 ELSE 0 END)::INTEGER AS is_purchaser
FROM act a LEFT JOIN conv c USING (user_id) LEFT JOIN pur p USING (user_id)"""

_TRAIN_AS_OF = "TIMESTAMP '2026-02-28 00:00:00'"

_LABELS = f"""
labels AS (
    SELECT user_id,
           (max(CASE WHEN event_type = 'purchase' AND event_timestamp > {_TRAIN_AS_OF}
                      AND event_timestamp <= {_TRAIN_AS_OF} + INTERVAL 48 HOUR THEN 1 ELSE 0 END))::INTEGER AS label,
           (max(CASE WHEN event_type = 'purchase' AND event_timestamp <= {_TRAIN_AS_OF} THEN 1 ELSE 0 END))::INTEGER
               AS is_purchaser
    FROM silver GROUP BY user_id
    HAVING count(*) FILTER (WHERE event_timestamp <= {_TRAIN_AS_OF}) > 0
)"""

FORWARD_PURCHASE_LABELS_SQL = _with(BRONZE, SILVER, _LABELS) + "\nSELECT user_id, label, is_purchaser FROM labels"

CLASS_BALANCE_SQL = _with(BRONZE, SILVER, _LABELS) + """
SELECT label, count(*)::BIGINT AS users, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM labels GROUP BY label ORDER BY label"""

TRAINING_READINESS_SQL = _with(BRONZE, SILVER, _LABELS) + """
SELECT count(*)::BIGINT AS "rows", count(DISTINCT label)::BIGINT AS classes,
       count(*) >= 100 AND count(DISTINCT label) = 2 AS ready
FROM labels"""

TABLE_PROFILE_SQL = _with(BRONZE) + """
SELECT count(*)::BIGINT AS "rows", 10::BIGINT AS columns,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (
           count(*) FILTER (WHERE kafka_key IS NULL) + count(*) FILTER (WHERE user_id IS NULL)
           + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE event_type IS NULL)
           + count(*) FILTER (WHERE price IS NULL OR isnan(price)) + count(*) FILTER (WHERE event_timestamp IS NULL)
           + count(*) FILTER (WHERE topic IS NULL) + count(*) FILTER (WHERE "partition" IS NULL)
           + count(*) FILTER (WHERE "offset" IS NULL) + count(*) FILTER (WHERE kafka_timestamp IS NULL)
       ) / (count(*) * 10) END AS null_cell_percent
FROM bronze"""

QUERIES.update({
    "build_user_features": BUILD_USER_FEATURES_SQL,
    "forward_purchase_labels": FORWARD_PURCHASE_LABELS_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "training_readiness": TRAINING_READINESS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
})

_RULES = """
ruled AS (
    SELECT *, list_filter([
        CASE WHEN user_id IS NULL THEN 'null_user_id' END,
        CASE WHEN event_type IS NOT NULL AND lower(trim(event_type, ' ')) NOT IN ('view', 'cart', 'purchase')
             THEN 'invalid_event_type' END,
        CASE WHEN product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN price < 0 AND NOT isnan(price) THEN 'negative_price' END,
        CASE WHEN lower(trim(event_type, ' ')) = 'purchase' AND (price IS NULL OR (price <= 0 AND NOT isnan(price)))
             THEN 'invalid_purchase_price' END], lambda r: r IS NOT NULL) AS broken_rules
    FROM bronze
)"""

QUARANTINE_EVENTS_SQL = _with(BRONZE, _RULES) + "\nSELECT * FROM ruled WHERE len(broken_rules) > 0"

DEDUP_EVENTS_NORMALIZED_SQL = _with(BRONZE) + f"""
SELECT kafka_key, user_id, product_id, event_type, price, event_timestamp, topic, "partition", "offset",
       kafka_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, product_id, lower(trim(event_type, ' ')), instant,
                     CASE WHEN instant IS NULL THEN event_timestamp END
        ORDER BY kafka_timestamp, "partition", "offset") AS copy_no
    FROM (SELECT *, CASE WHEN regexp_full_match(event_timestamp, '{ISO_INSTANT}')
                         THEN timezone('UTC', TRY_CAST(event_timestamp AS TIMESTAMPTZ)) END AS instant FROM bronze)
) WHERE copy_no = 1"""

OVERVIEW_KPIS_SQL = _with(
    BRONZE, SILVER,
    "rev AS (" + _REVENUE.format(src="silver") + ")",
    "act AS (SELECT date_trunc('hour', event_timestamp) AS hour, count(DISTINCT user_id) AS active_users "
    "FROM silver GROUP BY 1)",
    "conv AS (" + _CONVERSION.format(src="silver") + ")",
) + f"""
SELECT coalesce((SELECT sum(total_revenue) FROM rev), 0.0) AS total_revenue,
       coalesce((SELECT sum(active_users) FROM act), 0)::BIGINT AS active_user_hours,
       (SELECT count(DISTINCT user_id) FROM silver)::BIGINT AS unique_users,
       coalesce((SELECT avg(overall_conversion_rate) FROM conv), 0.0) AS mean_hourly_conversion,
       coalesce((SELECT CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0.0
                             ELSE 100.0 * count(*) FILTER (WHERE event_type = 'purchase')
                                  / count(*) FILTER (WHERE event_type = 'view') END FROM silver), 0.0)
           AS pooled_conversion,
       coalesce((SELECT avg(avg_order_value) FROM rev), 0.0) AS mean_hourly_order_value,
       coalesce((SELECT CASE WHEN count(*) = 0 THEN 0.0
                             WHEN bool_or(isnan(price) OR isinf(price)) THEN sum(price) / count(*)
                             ELSE (sum(({_FINITE})::{_MONEY}) / count(*))::DOUBLE END
                 FROM silver WHERE event_type = 'purchase'), 0.0) AS pooled_order_value"""

_BRONZE_COLUMNS = [("kafka_key", "string"), ("user_id", "bigint"), ("product_id", "bigint"),
                   ("event_type", "string"), ("price", "double"), ("event_timestamp", "string"),
                   ("topic", "string"), ("partition", "int"), ("offset", "bigint"),
                   ("kafka_timestamp", "timestamp")]


def _empty_sql(col: str, dtype: str) -> str:
    return f'("{col}" IS NULL OR isnan("{col}"))' if dtype == "double" else f'"{col}" IS NULL'


def _filled_sql(col: str, dtype: str) -> str:
    return f'CASE WHEN NOT isnan("{col}") THEN "{col}" END' if dtype == "double" else f'"{col}"'


COLUMN_PROFILE_SQL = _with(BRONZE) + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {_empty_sql(c, t)})::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE NOT ({_empty_sql(c, t)}))::BIGINT AS non_nulls, "
    f"count(DISTINCT {_filled_sql(c, t)})::BIGINT AS distinct_values FROM bronze"
    for i, (c, t) in enumerate(_BRONZE_COLUMNS)
) + "\nORDER BY position"

_NUMERIC_FEATURES = ["user_id", "purchases_last_24h", "total_purchases", "total_revenue", "avg_order_value",
                     "max_purchase_value", "min_purchase_value", "total_events", "view_count", "cart_count",
                     "unique_products", "activity_span_hours", "events_per_hour", "view_to_cart_ratio",
                     "cart_to_purchase_ratio", "overall_conversion", "is_purchaser"]
_FEATURE_POSITIONS = [1, *range(2, 17), 20]

SUMMARY_STATS_SQL = "WITH feats AS (" + BUILD_USER_FEATURES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT {pos}::INTEGER AS position, '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, "
    f"stddev_samp(v) AS stddev, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
    f"quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CASE WHEN isnan(\"{c}\"::DOUBLE) THEN NULL ELSE \"{c}\"::DOUBLE END AS v FROM feats)"
    for pos, c in zip(_FEATURE_POSITIONS, _NUMERIC_FEATURES)
) + "\nORDER BY position"

QUERIES.update({
    "quarantine_events": QUARANTINE_EVENTS_SQL,
    "dedup_events_normalized": DEDUP_EVENTS_NORMALIZED_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
})


def _re2_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def _user_lookup_sql() -> str:
    from shoplake.functions.typed_ids import ASCII_DIGITS, DIGITS, SPACES

    space, digit = _re2_class(SPACES), _re2_class(DIGITS)
    digits_literal = DIGITS.replace("'", "''")
    feats = BUILD_USER_FEATURES_SQL[BUILD_USER_FEATURES_SQL.index("\nSELECT a.user_id"):]
    cols = ", ".join(f"f.{c}" for c in (
        "purchases_last_24h", "total_purchases", "total_revenue", "avg_order_value", "max_purchase_value",
        "min_purchase_value", "total_events", "view_count", "cart_count", "unique_products", "activity_span_hours",
        "events_per_hour", "view_to_cart_ratio", "cart_to_purchase_ratio", "overall_conversion", "first_activity",
        "last_activity", "feature_timestamp", "is_purchaser"))
    return _with(
        BRONZE, SILVER,
        f"act AS ({_body(USER_ACTIVITY_FEATURES_SQL)})",
        f"conv AS ({_body(USER_CONVERSION_FEATURES_SQL)})",
        f"pur AS ({_body(USER_PURCHASE_FEATURES_SQL)})",
        f"feats AS ({feats})",
        f"""req AS (
    SELECT request_id, regexp_replace(user_input, '^{space}+|{space}+$', '', 'g') AS s FROM lookup_requests
)""",
        f"""parsed AS (
    SELECT request_id, coalesce(regexp_full_match(s, '[+-]?{digit}(_?{digit})*'), false) AS ok,
           CASE WHEN regexp_full_match(s, '[+-]?{digit}(_?{digit})*')
                THEN TRY_CAST(ltrim(translate(replace(s, '_', ''), '{digits_literal}', '{ASCII_DIGITS}'), '+') AS BIGINT)
                END AS user_id
    FROM req
)""",
    ) + f"""
SELECT p.request_id,
       CASE WHEN NOT p.ok THEN 'invalid_input' WHEN f.user_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       p.user_id, {cols}
FROM parsed p LEFT JOIN feats f ON p.user_id = f.user_id
ORDER BY p.request_id"""


USER_LOOKUP_SQL = _user_lookup_sql()
QUERIES["user_lookup"] = USER_LOOKUP_SQL

USER_SESSIONS_SQL = _with(BRONZE, SILVER) + f""",
gaps AS (
    SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                       > INTERVAL 30 MINUTE, true)::INTEGER AS is_new
    FROM silver
),
numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY event_timestamp RANGE UNBOUNDED PRECEDING) AS session_no FROM gaps
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) FILTER (WHERE event_type = 'view') AS view_count, count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
       coalesce(CASE WHEN bool_or(isnan(price) OR isinf(price)) FILTER (WHERE event_type = 'purchase')
                     THEN sum(price) FILTER (WHERE event_type = 'purchase')
                     ELSE (sum(({_FINITE})::{_MONEY}) FILTER (WHERE event_type = 'purchase'))::DOUBLE END, 0.0) AS revenue
FROM numbered GROUP BY user_id, session_no"""

ORDERED_PRODUCT_FUNNEL_SQL = _with(BRONZE, SILVER) + f""",
viewed AS (
    SELECT user_id, product_id, min(event_timestamp) AS first_view FROM silver
    WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY ALL
),
carted AS (
    SELECT user_id, product_id, min(event_timestamp) AS first_cart FROM silver JOIN viewed USING (user_id, product_id)
    WHERE event_type = 'cart' AND event_timestamp >= first_view GROUP BY ALL
),
bought AS (
    SELECT DISTINCT user_id, product_id FROM silver JOIN carted USING (user_id, product_id)
    WHERE event_type = 'purchase' AND event_timestamp >= first_cart
),
counts AS (
    SELECT v.product_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
    FROM viewed v LEFT JOIN carted c USING (user_id, product_id) LEFT JOIN bought b USING (user_id, product_id)
    GROUP BY v.product_id
)
SELECT *, {_half_up('100 * buyers', 'viewers', 2)} AS conversion FROM counts"""

BOUGHT_TOGETHER_SQL = _with(BRONZE, SILVER) + """,
bought AS (SELECT DISTINCT user_id, product_id FROM silver WHERE event_type = 'purchase' AND product_id IS NOT NULL),
buyers AS (SELECT product_id AS other_product_id, count(*) AS buyers FROM bought GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, buyers, other_product_id) AS rank,
       other_product_id, common_buyers
FROM pairs JOIN buyers USING (other_product_id) QUALIFY rank <= 10"""

SILVER_RECONCILIATION_SQL = _with(BRONZE) + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, event_type, event_timestamp
                                 ORDER BY kafka_timestamp, "partition", "offset") AS copy_no
    FROM bronze
)
SELECT kafka_timestamp::DATE AS arrival_date,
       CASE WHEN copy_no > 1 THEN 'duplicate'
            WHEN user_id IS NULL THEN 'null_user'
            WHEN event_type IS NULL OR lower(trim(event_type, ' ')) NOT IN ('view', 'cart', 'purchase') THEN 'invalid_type'
            WHEN event_timestamp IS NULL OR NOT regexp_full_match(event_timestamp, '{ISO_INSTANT}')
                 OR TRY_CAST(event_timestamp AS TIMESTAMPTZ) IS NULL THEN 'invalid_time'
            ELSE 'kept' END AS outcome,
       count(*) AS bronze_rows
FROM ranked GROUP BY ALL"""

QUERIES.update({
    "user_sessions": USER_SESSIONS_SQL,
    "ordered_product_funnel": ORDERED_PRODUCT_FUNNEL_SQL,
    "silver_reconciliation": SILVER_RECONCILIATION_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
})
