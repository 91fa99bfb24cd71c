"""The purchase model: training rows, stratified split, scaling, logistic regression, evaluation.

Everything runs on Spark: the split ranks rows by a seeded hash within
(label, bucket) windows, scaling constants are one aggregate, the fit takes a few
Newton steps of one distributed pass each, and the metrics are aggregates over the
scored test rows.  Only constants (15 means, 15 scales, 16 coefficients, and 153
sums per core and pass) and two class counts pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.features import FEATURE_NAMES

SEED = 42
TEST_FRACTION = 0.2
MIN_TRAINING_ROWS = 100
MIN_ACCURACY = 0.5
THRESHOLD = 0.5
# Hash buckets for ranking rows within a class in parallel.
SPLIT_BUCKETS = 256


def finite_or_zero(col: Column) -> Column:
    """The value as a double, with null, NaN and +-infinity replaced by 0.0."""
    d = col.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def model_features(table: DataFrame) -> list[str]:
    """The model features present in ``table``, in model input order."""
    return [n for n in FEATURE_NAMES if n in table.columns]


def training_matrix(labelled: DataFrame, label: str = "label", *keys: str) -> DataFrame:
    """Model-ready rows: ``keys``, user id, the present features as finite doubles, and the label.

    ``label`` names the 0/1 column to train on.
    """
    names = model_features(labelled)
    return labelled.select(*keys, "user_id", *[finite_or_zero(F.col(n)).alias(n) for n in names],
                           F.col(label).cast("int").alias("label"))


def class_balance(matrix: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per label."""
    w = Window.partitionBy()  # over the one row per label only
    return (
        matrix.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
        .withColumn("percent", F.col("users") * F.lit(100.0) / F.sum("users").over(w))
        .orderBy("label")
    )


def training_readiness(matrix: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Whether there are at least ``min_rows`` rows and both classes."""
    return matrix.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("label").alias("classes")).select(
        "rows", "classes", ((F.col("rows") >= min_rows) & (F.col("classes") == 2)).alias("ready")
    )


def _class_test_counts(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) in total, each class within 1 of its share."""
    n = sum(counts.values())
    total = math.ceil(fraction * n - 1e-9)
    shares = {c: fraction * k for c, k in counts.items()}
    out = {c: math.floor(s + 1e-9) for c, s in shares.items()}
    rest = total - sum(out.values())
    for c in sorted(counts, key=lambda c: (-(shares[c] - out[c]), c))[:max(rest, 0)]:
        out[c] += 1
    return out


def stratified_split(matrix: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Assign each row to 'train' or 'test', stratified by label, reproducibly from ``seed``.

    Rows are ordered within their class by a seeded hash of the user id, so the
    split does not depend on row order or partitioning.  The rank is taken
    within (label, bucket) windows plus the counts of earlier buckets, so no
    class is ranked in a single task.
    """
    h = F.xxhash64(F.lit(seed), F.col("user_id"))
    keyed = matrix.select("user_id", "label", h.alias("_h"),
                          F.pmod(F.shiftrightunsigned(h, 1), F.lit(SPLIT_BUCKETS)).alias("_b"))
    per_bucket = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most two labels times SPLIT_BUCKETS rows.
    offsets = per_bucket.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy("label").orderBy("_b")) - F.col("_n")
    ).drop("_n")
    counts = {r.label: r.n for r in matrix.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = _class_test_counts(counts, test_fraction)
    quota_col = F.lit(0)
    for c, q in quota.items():
        quota_col = F.when(F.col("label") == F.lit(c), F.lit(q)).otherwise(quota_col)
    ranked = keyed.join(F.broadcast(offsets), ["label", "_b"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "user_id")) - 1
    )
    return ranked.select("user_id", "label", F.when(F.col("_rank") < quota_col, "test").otherwise("train").alias("split"))


def standardize_features(train: DataFrame, names: list[str]) -> DataFrame:
    """Per feature, in order: train mean and population deviation (1.0 where it is 0)."""
    stats = train.agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
                      *[F.stddev_pop(n).alias(f"s{i}") for i, n in enumerate(names)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, n in enumerate(names)
    ])
    return stats.select(F.inline(rows)).orderBy("position")


def _scaling_sql(names: list[str], means: list[float], scales: list[float]) -> str:
    cols = []
    for n, m, s in zip(names, means, scales):
        cols.append(
            f"(CASE WHEN isnan(CAST(`{n}` AS DOUBLE)) OR abs(CAST(`{n}` AS DOUBLE)) = double('inf') "
            f"OR `{n}` IS NULL THEN 0D ELSE CAST(`{n}` AS DOUBLE) END - ({m!r}D)) / ({s!r}D) AS `_z_{n}`"
        )
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


@dataclass
class PurchaseModel:
    """A fitted purchase model: scaling, feature order and the logistic regression, as one pipeline."""

    names: list[str]
    pipeline: PipelineModel
    scaling: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    @property
    def lr(self):
        return self.pipeline.stages[-1]

    def coefficients(self) -> list[float]:
        return [float(x) for x in self.lr.coefficients.toArray()]

    def intercept(self) -> float:
        return float(self.lr.intercept)

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with ``probability`` (of label 1), ``predicted`` and ``confidence``."""
        out = self.pipeline.transform(rows)
        p = vector_to_array(F.col("probability"))[1]
        keep = [c for c in rows.columns]
        return out.select(*keep, p.alias("probability")).withColumn(
            "predicted", (F.col("probability") > THRESHOLD).cast("int")
        ).withColumn("confidence", F.greatest(F.col("probability"), 1 - F.col("probability")) * 100.0)

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, names: list[str]) -> "PurchaseModel":
        return cls(names=names, pipeline=PipelineModel.load(path))


def _newton_sums(batches: Iterator[pa.RecordBatch], theta: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Loss, gradient and second derivatives at ``theta``, summed over a task's rows of features, label and weight."""
    k = len(theta)
    total = np.zeros(1 + k + k * k)
    for batch in batches:
        *columns, y, w = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        x = np.column_stack([*columns, np.ones(len(y))])
        margin = x @ theta
        p = 0.5 * (1 + np.tanh(margin / 2))
        total += np.concatenate([
            [w @ (np.logaddexp(0, margin) - y * margin)], x.T @ (w * (p - y)), ((x.T * (w * p * (1 - p))) @ x).ravel()
        ])
    yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tolist()], pa.list_(pa.float64()))})


def _optimum(scaled: DataFrame, k: int, max_iter: int, tol: float) -> np.ndarray:
    """The ``k`` coefficients and the intercept that minimise the penalised loss over ``scaled`` rows.

    The error left after a Newton step is about the square of that step, so the
    last one may be as long as the root of ``tol``.  A step that does not lower
    the loss is halved.
    """
    theta, step, best = np.zeros(k + 1), np.zeros(k + 1), math.inf
    penalty = np.diag([1.0] * k + [0.0])
    for _ in range(max_iter):
        at = theta + step
        parts = scaled.mapInArrow(lambda batches: _newton_sums(batches, at), "sums array<double>").collect()
        sums = np.sum([r.sums for r in parts], axis=0)
        loss = sums[0] + at @ penalty @ at / 2
        if not loss <= best * (1 + 1e-12):
            step = step / 2
            continue
        theta, best = at, loss
        step = -np.linalg.solve(sums[k + 2:].reshape(k + 1, k + 1) + penalty, sums[1:k + 2] + penalty @ theta)
        if np.abs(step).max() <= math.sqrt(tol) * max(1.0, np.abs(theta).max()):
            return theta + step
    return theta


def fit_purchase_model(train: DataFrame, names: list[str], max_iter: int = 1000, tol: float = 1e-10) -> PurchaseModel:
    """Fit the class-balanced, L2-regularised logistic regression on scaled training rows.

    The objective is sum(weight * log-loss) + |b|^2 / 2 with weights
    n / (2 n_class).  MLlib's own search takes hundreds of passes over the rows,
    since the features are closely related; Newton steps take about ten.  Their
    optimum is then given to MLlib as both bounds of every coefficient, which
    makes it a model that can be saved and applied in a pipeline.  Standardisation
    is off because inputs are already scaled.
    """
    scaling = standardize_features(train, names)
    consts = scaling.collect()  # one row per feature
    means = [float(r["mean"]) for r in consts]
    scales = [float(r["scale"]) for r in consts]
    counts = {r.label: r.n for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most two classes
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, size in counts.items():
        weight = F.when(F.col("label") == F.lit(label), F.lit(n / (2.0 * size))).otherwise(weight)
    weighted = train.filter(F.col("label").isNotNull()).withColumn("_weight", weight)
    scaler = SQLTransformer(statement=_scaling_sql(names, means, scales))
    assembler = VectorAssembler(inputCols=[f"_z_{x}" for x in names], outputCol="features")
    scaled = scaler.transform(weighted.withColumn("label", F.col("label").cast("double")))
    # Each task of each pass reports to the driver.  One task per core does.
    scaled = scaled.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    found = _optimum(scaled.select(*[f"_z_{x}" for x in names], "label", "_weight"), len(names), max_iter, tol)
    coefficients, intercept = DenseMatrix(1, len(names), found[:-1].tolist()), DenseVector(found[-1:].tolist())
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="_weight", regParam=1.0 / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=0, family="binomial",
        lowerBoundsOnCoefficients=coefficients, upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercept, upperBoundsOnIntercepts=intercept,
    )
    fitted = lr.fit(assembler.transform(scaled))
    pipeline = PipelineModel(stages=[scaler, assembler, fitted])
    return PurchaseModel(names=names, pipeline=pipeline, scaling=scaling)


def coefficient_table(spark: SparkSession, model: PurchaseModel) -> DataFrame:
    rows = list(zip(model.names, model.coefficients())) + [("intercept", model.intercept())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def feature_importance(spark: SparkSession, model: PurchaseModel) -> DataFrame:
    """Features ranked by absolute coefficient, ties in model input order."""
    rows = [(n, c, i) for i, (n, c) in enumerate(zip(model.names, model.coefficients()))]
    df = spark.createDataFrame(rows, "feature string, coefficient double, _order int")
    w = Window.orderBy(F.abs("coefficient").desc(), "_order")  # one row per feature
    return df.select("feature", "coefficient", F.row_number().over(w).cast("int").alias("rank")).orderBy("rank")


def confusion_counts(scored: DataFrame) -> DataFrame:
    """One row of TP, FP, TN, FN and n over scored rows with ``label`` and ``predicted``."""
    y, p = F.col("label"), F.col("predicted")
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )


def _safe(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(scored_test: DataFrame, n_train: int, n_features: int) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 (0.0 when undefined), with sizes."""
    c = confusion_counts(scored_test)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    prec, rec = _safe(tp, tp + fp), _safe(tp, tp + fn)
    return c.select(
        _safe(tp + tn, n).alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
        F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec)).alias("f1"),
        F.lit(n_train).cast("bigint").alias("n_train"), n.alias("n_test"),
        F.lit(n_features).cast("bigint").alias("n_features"),
    )


def confusion_matrix(scored_test: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, count) in the order TN, FP, FN, TP, zeros included."""
    c = confusion_counts(scored_test)
    return c.selectExpr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint")
    )


def roc_auc(spark: SparkSession, scored_test: DataFrame) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; 0.0 with a single class.

    MLlib's evaluator with ``numBins=0`` groups equal scores and sums the curve
    over a distributed sort of the distinct scores.
    """
    classes = scored_test.select("label").distinct().count()
    if classes < 2:
        return spark.createDataFrame([(0.0,)], "auc double")
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    auc = ev.evaluate(scored_test.select(F.col("probability").cast("double"), F.col("label").cast("double")))
    return spark.createDataFrame([(float(auc),)], "auc double")


def model_gate(metrics: DataFrame | None, spark: SparkSession, min_accuracy: float = MIN_ACCURACY) -> DataFrame:
    """Accepted only when metrics exist and accuracy is at least ``min_accuracy``."""
    if metrics is None:
        return spark.createDataFrame([(None, False)], "accuracy double, accepted boolean")
    return metrics.select("accuracy", F.coalesce(F.col("accuracy") >= min_accuracy, F.lit(False)).alias("accepted"))
