import datetime as dt

import pytest

from helpers import GOLDEN, GOLDEN_AS_OF, silver_frame
from shoplake.operators import features, hourly, insights


@pytest.fixture(scope="module")
def golden(spark):
    return silver_frame(spark, GOLDEN)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_hourly_tables(golden):
    h10, h11, h9 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), dt.datetime(2024, 1, 2, 9)
    rev = hourly.revenue_per_hour(golden).collect()
    assert [r.hour for r in rev] == [h9, h10]
    assert tuple(rev[1])[1:] == (30.01, 2, 15.01)  # 30.01 / 2 = 15.005 rounds up
    assert tuple(rev[0])[1:] == (5.0, 1, 5.0)
    act = rows_by(hourly.active_users_per_hour(golden), "hour")
    assert tuple(act[h10])[1:] == (2, 5, 3) and tuple(act[h11])[1:] == (1, 1, 1) and tuple(act[h9])[1:] == (1, 1, 1)
    conv = rows_by(hourly.conversion_rate(golden), "hour")
    assert tuple(conv[h10])[1:] == (2, 1, 2, 2, 50.0, 200.0, 100.0)
    assert tuple(conv[h11])[1:] == (1, 0, 0, 1, 0.0, 0.0, 0.0)
    assert tuple(conv[h9])[1:] == (0, 0, 1, 1, 0.0, 0.0, 0.0)


def test_revenue_nulls_and_nan(spark):
    s = silver_frame(spark, [(1, 1, "purchase", None, "2024-01-01 10:00:00"),
                             (1, 1, "purchase", float("nan"), "2024-01-01 11:00:00"),
                             (1, 2, "purchase", 3.0, "2024-01-01 11:10:00"),
                             (1, 2, "purchase", None, "2024-01-01 12:00:00"),
                             (1, 2, "purchase", 1.0, "2024-01-01 12:10:00")])
    rev = rows_by(hourly.revenue_per_hour(s), "hour")
    r10 = rev[dt.datetime(2024, 1, 1, 10)]
    assert r10.total_revenue is None and r10.avg_order_value is None and r10.purchase_count == 1
    r11 = rev[dt.datetime(2024, 1, 1, 11)]
    assert r11.total_revenue != r11.total_revenue and r11.avg_order_value != r11.avg_order_value
    r12 = rev[dt.datetime(2024, 1, 1, 12)]
    assert (r12.total_revenue, r12.purchase_count, r12.avg_order_value) == (1.0, 2, 0.5)


def test_user_features_golden(golden):
    f = rows_by(features.build_user_features(golden, GOLDEN_AS_OF), "user_id")
    names = features.FEATURE_NAMES
    expect = {
        1: (1, 2, 30.01, 15.01, 20.01, 10.0, 4, 1, 1, 2, 0.5, 8.0, 1.0, 2.0, 2.0),
        2: (0, 0, 0.0, 0.0, 0.0, 0.0, 2, 2, 0, 1, 0.0, 2.0, 0.0, 0.0, 0.0),
        3: (1, 1, 5.0, 5.0, 5.0, 5.0, 1, 0, 0, 1, 0.0, 1.0, 0.0, 0.0, 0.0),
    }
    for user, values in expect.items():
        assert tuple(f[user][n] for n in names) == values, user
    assert [f[u].is_purchaser for u in (1, 2, 3)] == [1, 0, 1]
    assert all(f[u].feature_timestamp == GOLDEN_AS_OF for u in (1, 2, 3))
    assert f[1].first_activity == dt.datetime(2024, 1, 1, 10) and f[1].last_activity == dt.datetime(2024, 1, 1, 10, 30)


def test_features_ignore_later_events_and_label_looks_forward(golden):
    early = dt.datetime(2024, 1, 1, 10, 20)
    f = rows_by(features.build_user_features(golden, early), "user_id")
    assert set(f) == {1}
    assert f[1].total_purchases == 0 and f[1].total_events == 2
    labels = rows_by(features.forward_purchase_labels(golden, early, dt.timedelta(hours=1)), "user_id")
    assert set(labels) == {1} and labels[1].label == 1 and labels[1].is_purchaser == 0
    split = features.features_with_forward_label(golden, early, dt.timedelta(minutes=5))
    assert split.collect()[0].label == 0


def test_purchase_features_nan_rules(spark):
    s = silver_frame(spark, [(1, 1, "purchase", float("nan"), "2024-01-01 10:00:00"),
                             (1, 1, "purchase", 2.0, "2024-01-01 10:00:01"),
                             (2, 1, "purchase", float("nan"), "2024-01-01 10:00:00"),
                             (3, 1, "purchase", None, "2024-01-01 10:00:00")])
    f = rows_by(features.user_purchase_features(s, dt.datetime(2024, 1, 2)), "user_id")
    assert f[1].total_revenue != f[1].total_revenue and f[1].max_purchase_value != f[1].max_purchase_value
    assert f[1].min_purchase_value == 2.0
    assert f[2].min_purchase_value != f[2].min_purchase_value
    assert f[3].total_revenue is None and f[3].total_purchases == 1
    full = rows_by(features.build_user_features(s, dt.datetime(2024, 1, 2)), "user_id")
    assert (full[1].total_revenue, full[1].max_purchase_value, full[3].avg_order_value) == (0.0, 0.0, 0.0)


def test_features_plan_has_no_join(golden):
    plan = features.build_user_features(golden, GOLDEN_AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_top_lists_and_kpis(spark, golden):
    top = insights.top_products(golden, k=2).collect()
    assert [(r.rank, r.product_id, r.revenue) for r in top] == [(1, 11, 20.01), (2, 10, 10.0)]
    spend = insights.top_spenders(golden).collect()
    assert [(r.rank, r.user_id) for r in spend] == [(1, 1), (2, 3)]
    k = insights.overview_kpis(golden, hourly.revenue_per_hour(golden), hourly.active_users_per_hour(golden),
                               hourly.conversion_rate(golden)).collect()[0]
    assert k.total_revenue == pytest.approx(35.01)
    assert (k.active_user_hours, k.unique_users) == (4, 3)
    assert k.mean_hourly_conversion == pytest.approx(100 / 3)
    assert k.pooled_conversion == pytest.approx(100.0)
    assert k.mean_hourly_order_value == pytest.approx(10.005)
    assert k.pooled_order_value == pytest.approx(35.01 / 3)
    one_pass = insights.overview_kpis_from_silver(golden).collect()[0]
    assert tuple(one_pass) == pytest.approx(tuple(k))
    empty = insights.overview_kpis_from_silver(golden.limit(0)).collect()[0]
    assert tuple(empty) == (0.0, 0, 0, 0.0, 0.0, 0.0, 0.0)


def test_top_list_puts_nan_last(spark):
    s = silver_frame(spark, [(1, 1, "purchase", float("nan"), "2024-01-01 10:00:00"),
                             (2, 2, "purchase", 5.0, "2024-01-01 10:00:00"),
                             (3, 3, "purchase", 5.0, "2024-01-01 10:00:00"),
                             (4, None, "purchase", 9.0, "2024-01-01 10:00:00")])
    top = insights.top_products(s).collect()
    assert [r.product_id for r in top] == [2, 3, 1]


def test_slice_semi_join(spark, golden):
    seg = spark.createDataFrame([(1, " VIP"), (1, "vip"), (3, None), (2, "loyal")], "user_id bigint, segment string")
    out = insights.slice_events(golden, seg, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), ["view", "purchase"],
                                "vip").collect()
    assert sorted((r.user_id, r.event_type) for r in out) == [(1, "purchase"), (1, "purchase"), (1, "view")]
    assert insights.slice_events(golden, seg, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), [], "vip").count() == 0


def test_arrival_delay_buckets(spark):
    import datetime as _dt

    base = _dt.datetime(2026, 2, 2, 12, 0, 0)
    delays = [-5, 10, 59, 60, 3600, 5400, 5401, 72 * 3600 + 1]
    rows = [(base + _dt.timedelta(seconds=d), (base).strftime("%Y-%m-%dT%H:%M:%S") + "Z") for d in delays]
    rows.append((base, "nope"))
    bronze = spark.createDataFrame(rows, "kafka_timestamp timestamp, event_timestamp string")
    out = [(r.bucket, r.events, r.max_delay_seconds) for r in insights.arrival_delays(bronze).collect()]
    assert out == [("early", 1, -5.0), ("under_1_minute", 2, 59.0), ("up_to_90_minutes", 3, 5400.0),
                   ("up_to_72_hours", 1, 5401.0), ("over_72_hours", 1, 72 * 3600 + 1.0)]


def test_segment_funnel(spark, golden):
    seg = spark.createDataFrame([(1, " VIP"), (1, "vip"), (1, "new"), (2, "new"), (3, None), (9, "vip")],
                                "user_id bigint, segment string")
    out = {r.segment: r for r in insights.segment_funnel(golden, seg).collect()}
    assert set(out) == {"new", "vip"}
    assert (out["vip"].users, out["vip"].views, out["vip"].carts, out["vip"].purchases) == (1, 1, 1, 2)
    assert out["vip"].revenue == 30.01 and out["vip"].conversion_rate == 200.0
    assert (out["new"].users, out["new"].views, out["new"].purchases) == (2, 3, 2)


def test_gold_from_one_summary_equals_separate_tables(spark, odd_dir):
    from collections import Counter

    from shoplake.plans import queries

    silver = queries.clean_events(spark, odd_dir).cache()
    derived = hourly.gold_from_summary(hourly.hourly_summary(silver))
    separate = {"revenue_per_hour": hourly.revenue_per_hour(silver),
                "active_users_per_hour": hourly.active_users_per_hour(silver),
                "conversion_rate": hourly.conversion_rate(silver)}

    def bag(df):
        return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())

    for name, df in separate.items():
        assert derived[name].columns == df.columns
        assert bag(derived[name]) == bag(df), name
