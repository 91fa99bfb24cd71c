"""Features, rules and labels of the caller's own, and the model tested over time, on the dirty table."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators import features, model, quality
from shoplake.plans import jobs, queries


@pytest.fixture(scope="module")
def silver(spark, odd_dir):
    return queries.clean_events(spark, odd_dir).cache()


def test_added_features_leave_the_table_as_it_is(silver):
    table = features.build_user_features(silver, added=features.custom_features())
    plain = features.build_user_features(silver)
    assert table.columns == [*plain.columns, "active_days", "purchased_products"]
    assert table.drop("active_days", "purchased_products").exceptAll(plain).count() == 0
    assert table.filter("active_days < 1 or purchased_products > unique_products").count() == 0
    user = table.orderBy(F.desc("purchased_products"), "user_id").first()
    own = silver.filter(F.col("user_id") == user.user_id).filter("event_timestamp <= '2026-03-02'").collect()
    assert user.active_days == len({r.event_timestamp.date() for r in own})
    assert user.purchased_products == len({r.product_id for r in own if r.event_type == "purchase"} - {None}) > 0
    with pytest.raises(ValueError):
        features.build_user_features(silver, added={"total_events": F.count("*")})


def test_added_rules_count_beside_the_built_in_ones(spark, odd_dir):
    bronze = queries.decode_events(spark, odd_dir)
    plain = [tuple(r) for r in quality.quality_report(bronze).collect()]
    found = [tuple(r) for r in quality.quality_report(bronze, added=quality.custom_rules()).collect()]
    assert found[:5] == plain and [name for name, _ in found[5:]] == list(quality.custom_rules())
    assert dict(found)["null_event_type"] == bronze.filter("event_type is null").count()
    odd_name = {"it's `odd`": F.col("price") > 100}
    assert quality.quality_report(bronze, added=odd_name).collect()[5].rule == "it's `odd`"
    assert quality.quarantine_events(bronze, added=odd_name).filter("price > 100 and size(broken_rules) = 0").count() == 0
    with pytest.raises(ValueError):
        quality.quality_report(bronze, added={"null_user_id": F.lit(True)})


def test_forward_label_row_equals_the_plain_evaluation(spark, odd_dir):
    rows = {r.label_name: r for r in queries.training_label_comparison(spark, odd_dir).collect()}
    metrics = queries.classification_metrics(spark, odd_dir).first()
    for name in ("accuracy", "precision", "recall", "f1", "n_train", "n_test"):
        assert rows["forward"][name] == pytest.approx(metrics[name])
    assert rows["forward"].auc == pytest.approx(queries.roc_auc(spark, odd_dir).first().auc)
    assert rows["original"].auc > rows["forward"].auc


def test_snapshots_equal_single_feature_runs(silver):
    together = features.snapshot_features(silver, queries.BACKTEST_AS_OFS)
    for as_of in queries.BACKTEST_AS_OFS[::3]:
        alone = features.features_with_forward_label(silver, as_of)
        own = together.filter(F.col("as_of") == features.instant(as_of)).drop("as_of")
        assert alone.count() > 0 and own.exceptAll(alone).count() == 0 and alone.exceptAll(own).count() == 0


def test_backtest_rows_without_enough_to_train_on_stay(silver):
    matrix = model.training_matrix(features.snapshot_features(silver, queries.BACKTEST_AS_OFS), "label", "as_of").cache()
    found = jobs.purchase_model_backtest(matrix, queries.BACKTEST_AS_OFS).collect()
    assert [r.n_train for r in found[1:]] == [r.n_test for r in found[:-1]] and all(0 <= r.auc <= 1 for r in found)
    few = jobs.purchase_model_backtest(matrix.filter("user_id % 50 = 0"), queries.BACKTEST_AS_OFS).collect()
    assert len(few) == 3 and all(r.accuracy is None and r.auc is None for r in few)
