import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.operators import model


def test_metrics_fixture(spark):
    # Labels 1,1,1,0,0 with scores 0.9,0.6,0.3,0.6,0.1 at threshold 0.5.
    scored = spark.createDataFrame(
        [(1, 0.9), (1, 0.6), (1, 0.3), (0, 0.6), (0, 0.1)], "label int, probability double"
    ).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    m = model.classification_metrics(scored, 20, 3).collect()[0]
    assert m.accuracy == pytest.approx(0.6)
    assert (m.precision, m.recall, m.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert (m.n_train, m.n_test, m.n_features) == (20, 5, 3)
    cm = [(r.actual, r.predicted, r["count"]) for r in model.confusion_matrix(scored).collect()]
    assert cm == [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 2)]
    assert model.roc_auc(spark, scored).collect()[0].auc == pytest.approx(0.75)
    one = scored.filter("label = 1")
    assert model.roc_auc(spark, one).collect()[0].auc == 0.0
    assert [r["count"] for r in model.confusion_matrix(one).collect()] == [0, 0, 1, 2]


def numpy_logistic(x, y, w):
    """Minimise sum(w * log(1 + exp(-s (a + x b)))) + |b|^2 / 2 by Newton steps."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    s = 2 * y - 1
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(100):
        z = xa @ theta
        p = 1 / (1 + np.exp(-s * z))
        grad = -(xa.T @ (w * s * (1 - p))) + reg @ theta
        hess = (xa.T * (w * p * (1 - p))) @ xa + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_logistic_regression_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 3))
    x[:, 2] = x[:, 2] * 5 + 2
    y = ((x @ np.array([1.5, -2.0, 0.3]) + rng.normal(scale=1.0, size=n)) > 1.2).astype(int)
    names = ["purchases_last_24h", "total_purchases", "total_revenue"]
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(n)]
    train = spark.createDataFrame(rows, "user_id bigint, " + ", ".join(f"{c} double" for c in names) + ", label int")
    fitted = model.fit_purchase_model(train, names)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / scale
    counts = np.bincount(y)
    w = n / (2 * counts[y])
    theta = numpy_logistic(z, y, w)
    assert fitted.coefficients() == pytest.approx(list(theta[:3]), abs=1e-4)
    assert fitted.intercept() == pytest.approx(theta[3], abs=1e-4)
    scaling = model.standardize_features(train, names).collect()
    assert [r.mean for r in scaling] == pytest.approx(list(mean))
    assert [r.scale for r in scaling] == pytest.approx(list(scale))
    imp = model.feature_importance(spark, fitted).collect()
    assert [r.rank for r in imp] == [1, 2, 3]
    assert abs(imp[0].coefficient) >= abs(imp[1].coefficient) >= abs(imp[2].coefficient)


def test_training_matrix_cleans_non_finite(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan"), float("inf"), 1), (2, 3, float("-inf"), 2.5, 0)],
        "user_id bigint, total_events bigint, total_revenue double, events_per_hour double, label int",
    )
    m = model.training_matrix(df).collect()
    assert m[0].asDict() == {"user_id": 1, "total_revenue": 0.0, "total_events": 0.0, "events_per_hour": 0.0,
                             "label": 1}
    assert [c for c in model.training_matrix(df).columns] == ["user_id", "total_revenue", "total_events",
                                                               "events_per_hour", "label"]
    assert m[1].total_revenue == 0.0 and m[1].events_per_hour == 2.5


@pytest.mark.parametrize("n,ready", [(99, False), (100, True)])
def test_readiness_threshold(spark, n, ready):
    df = spark.createDataFrame([(i, i % 2) for i in range(n)], "user_id bigint, label int")
    r = model.training_readiness(df).collect()[0]
    assert (r.rows, r.classes, r.ready) == (n, 2, ready)
    one = spark.createDataFrame([(i, 1) for i in range(200)], "user_id bigint, label int")
    assert model.training_readiness(one).collect()[0].ready is False


def test_stratified_split_sizes_and_stability(spark):
    rows = [(i * 7 + 3, 1 if i % 5 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "user_id bigint, label int")
    a = {r.user_id: r.split for r in model.stratified_split(df).collect()}
    shuffled = df.repartition(5).orderBy(F.rand(3))
    b = {r.user_id: r.split for r in model.stratified_split(shuffled).collect()}
    assert a == b
    test = [u for u, s in a.items() if s == "test"]
    assert len(test) == math.ceil(0.2 * 1003)
    labels = dict(rows)
    for c in (0, 1):
        size = sum(1 for v in labels.values() if v == c)
        got = sum(1 for u in test if labels[u] == c)
        assert abs(got - 0.2 * size) <= 1
    other = {r.user_id: r.split for r in model.stratified_split(df, seed=7).collect()}
    assert other != a


def test_class_balance(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 0)], "user_id bigint, label int")
    out = [(r.label, r.users, r.percent) for r in model.class_balance(df).collect()]
    assert out == [(0, 3, 75.0), (1, 1, 25.0)]


def test_gate_rejects_missing_or_low_accuracy(spark):
    from shoplake.plans import jobs

    low = spark.createDataFrame([(0.4,)], "accuracy double")
    ok = spark.createDataFrame([(0.5,)], "accuracy double")
    assert model.model_gate(ok, spark).collect()[0].accepted is True
    for metrics in (low, None):
        with pytest.raises(jobs.ModelRejectedError):
            jobs.require_accepted(model.model_gate(metrics, spark))


def test_the_fit_runs_one_task_per_core(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("user_id"), *[F.rand(i).alias(name) for i, name in enumerate(("total_events", "view_count"))],
        (F.rand(9) > 0.5).cast("int").alias("label"),
    )
    spark.sparkContext.setJobGroup("fit", "fit of a table in many parts")
    model.fit_purchase_model(rows.repartition(40), ["total_events", "view_count"])
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("tests", "tests")
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("fit") for s in tracker.getJobInfo(job).stageIds]
    wide = [s for s in stages if s and s.numTasks >= 40 and s.numCompletedTasks]
    assert 10 < len(stages) <= 40 and len(wide) <= 8


def test_closely_related_features_need_few_passes(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=600)
    names = list(model.FEATURE_NAMES[:12])
    x = np.column_stack([base + rng.normal(scale=10.0 ** -(i % 4), size=600) for i in range(12)])
    y = (x[:, 3] + 30 * (x[:, 2] - x[:, 3]) + rng.normal(scale=0.1, size=600) > 0.5).astype(int)
    train = spark.createDataFrame([(*map(float, r), int(label)) for r, label in zip(x, y)],
                                  ", ".join(f"{n} double" for n in names) + ", label int")
    spark.sparkContext.setJobGroup("related", "fit of closely related features")
    fitted = model.fit_purchase_model(train, names)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("related")
    spark.sparkContext.setJobGroup("tests", "tests")
    want = numpy_logistic((x - x.mean(axis=0)) / x.std(axis=0), y, 600 / (2 * np.bincount(y)[y]))
    assert [*fitted.coefficients(), fitted.intercept()] == pytest.approx(list(want), abs=1e-7)
    assert len(jobs) < 30
