"""Batch runs that write layer tables: silver, gold, features, the model, and their checks.

Each run writes under a folder given by the caller.  Checks that must stop a
run raise an exception, so a scheduler sees a failed task.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_instant
from shoplake.operators import clean, features, hourly, model, quality, segments
from shoplake.session import run_dir
from shoplake.sources.tables import overwrite_table, read_table, table_exists

log = logging.getLogger(__name__)

GOLD_TABLES = ("revenue_per_hour", "active_users_per_hour", "conversion_rate")


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rule_counts(bronze: DataFrame) -> dict[str, int]:
    """The five rule counts of a bronze frame, from one aggregate (five small numbers)."""
    return {r.rule: int(r.violations) for r in quality.quality_report(bronze).collect()}


def quarantine_undecodable(messages_df: DataFrame, path: str) -> int:
    """Write every message whose value is not a JSON object, with its raw text and reason, to a quarantine table."""
    from shoplake.sources.messages import undecodable_messages

    n = overwrite_table(undecodable_messages(messages_df), path)
    log.info("undecodable messages quarantined: %d", n)
    return n


def silver_refresh_strict(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Check all of bronze; write silver only when no rule is broken, else fail without writing."""
    counts = rule_counts(bronze)
    report = bronze.sparkSession.createDataFrame(list(counts.items()), "rule string, violations bigint")
    if any(counts.values()):
        raise quality.QualityError(counts)
    overwrite_table(clean.clean_events(bronze), silver_path)
    return report


def silver_refresh_report_only(bronze: DataFrame, silver_path: str) -> tuple[dict[str, int], int]:
    """Report the rule counts, then overwrite silver with the cleaned events of all bronze rows."""
    counts = rule_counts(bronze)
    log.info("quality rules: %s", counts)
    n = overwrite_table(clean.clean_events(bronze), silver_path)
    log.info("silver rows written: %d", n)
    return counts, n


def silver_refresh(bronze: DataFrame, silver_path: str, quarantine_path: str) -> tuple[dict[str, int], int, int]:
    """Quarantine mode: rows breaking a rule go to quarantine, the rest are cleaned into silver."""
    counts = rule_counts(bronze)
    log.info("quality rules: %s", counts)
    n_q = overwrite_table(quality.quarantine_events(bronze), quarantine_path)
    n_s = overwrite_table(clean.clean_events(quality.passing_rows(bronze)), silver_path)
    log.info("silver rows written: %d, quarantined: %d", n_s, n_q)
    return counts, n_s, n_q


def gold_refresh(silver: DataFrame, gold_dir: str) -> list[tuple[str, int]]:
    """Recompute and overwrite the three hourly tables; rows written per table.

    One aggregation of silver gives every hourly measure; it is stored once
    (one row per hour) and the three tables are projections of it, so silver is
    read once rather than three times.
    """
    spark = silver.sparkSession
    staging = os.path.join(gold_dir, "_hourly_summary")
    overwrite_table(hourly.hourly_summary(silver), staging)
    tables = hourly.gold_from_summary(read_table(spark, staging))
    return [(name, overwrite_table(df, os.path.join(gold_dir, name))) for name, df in tables.items()]


def report_alerts(levels: DataFrame, newest: int = 24) -> int:
    """Log how many hours have an alert, and the newest of them; returns their number."""
    alerts = levels.where("alert")
    n = alerts.count()
    for row in alerts.orderBy(F.desc("hour"), "metric").limit(newest).collect():
        log.warning("%s of %s: %s, usually %s", row.metric, row.hour, row.value, row.expected)
    log.info("hours with an alert: %d", n)
    return n


class EmptyTableError(RuntimeError):
    """A table that later steps need is missing or empty."""


def tables_nonempty(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Live row count per table, 0 when missing or unreadable, and whether it holds data."""
    rows = []
    for name, path in paths.items():
        n = 0
        if table_exists(spark, path):
            try:
                n = read_table(spark, path).count()
            except Exception:
                n = 0
        rows.append((name, n, n > 0))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, nonempty boolean")


def require_nonempty(check: DataFrame) -> None:
    empty = [r.table_name for r in check.collect() if not r.nonempty]
    if empty:
        raise EmptyTableError("empty or missing tables: " + ", ".join(empty))


def scheduled_refresh(bronze: DataFrame, out_dir: str) -> DataFrame:
    """Quarter-hourly run: quarantine-mode silver, then gold over it, then the non-empty check."""
    spark = bronze.sparkSession
    paths = {name: os.path.join(out_dir, name) for name in ("silver", "quarantine", *GOLD_TABLES)}
    _, n_s, n_q = silver_refresh(bronze, paths["silver"], paths["quarantine"])
    written = [("silver", n_s), ("quarantine", n_q)]
    written += gold_refresh(read_table(spark, paths["silver"]), out_dir)
    require_nonempty(tables_nonempty(spark, {n: paths[n] for n in GOLD_TABLES}))
    return counts_frame(spark, written)


class ModelRejectedError(RuntimeError):
    """The new model's metrics are missing or its test accuracy is below the gate."""


def require_accepted(gate: DataFrame) -> float:
    """Raise unless the gate row accepts the model; return its accuracy."""
    row = gate.collect()[0]
    if not row.accepted:
        raise ModelRejectedError(f"model rejected: accuracy {row.accuracy}")
    return row.accuracy


@dataclass
class TrainingOutcome:
    status: str  # "skipped", "rejected" or "accepted"
    metrics: DataFrame | None
    model: model.PurchaseModel | None = None
    split: DataFrame | None = None


def train_and_evaluate(matrix: DataFrame, seed: int = model.SEED) -> tuple[model.PurchaseModel, DataFrame, DataFrame]:
    """Split, fit and score: the model, the split and the scored test rows."""
    names = model.model_features(matrix)
    split = model.stratified_split(matrix, seed=seed)
    # Stored, since fitting and each metric read the rows again.  A merge join keeps the users off Spark's driver.
    path = run_dir(matrix.sparkSession, "split-rows")
    matrix.join(split.select("user_id", "split").hint("merge"), "user_id").write.parquet(path)
    rows = read_table(matrix.sparkSession, path)
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    fitted = model.fit_purchase_model(train, names)
    fitted.extra["n_train"] = train.count()
    scored = fitted.score(test)
    return fitted, split, scored


def model_training(matrix: DataFrame, model_dir: str, run_date: dt.date | None = None) -> tuple[TrainingOutcome, DataFrame]:
    """Daily training: readiness, split, scale, fit, evaluate, gate, then save model and metrics.

    Not ready: nothing is trained and the outcome is 'skipped'.  A model below
    the accuracy gate is not saved, so the previous one stays in place.
    """
    spark = matrix.sparkSession
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    schema = ("accuracy double, precision double, recall double, f1 double, auc double, n_train bigint, "
              "n_test bigint, n_features bigint, training_date date")
    ready = model.training_readiness(matrix).collect()[0]
    if not ready.ready:
        log.warning("training skipped: %d rows, %d classes", ready.rows, ready.classes)
        return TrainingOutcome("skipped", None), spark.createDataFrame([], schema)
    fitted, split, scored = train_and_evaluate(matrix)
    metrics = model.classification_metrics(scored, fitted.extra["n_train"], len(fitted.names))
    auc = model.roc_auc(spark, scored).collect()[0].auc
    result = metrics.select(
        "accuracy", "precision", "recall", "f1", F.lit(auc).alias("auc"), "n_train", "n_test", "n_features",
        F.lit(run_date).cast("date").alias("training_date"),
    )
    try:
        require_accepted(model.model_gate(metrics, spark))
    except ModelRejectedError as err:
        log.warning("%s; the previous model stays in place", err)
        return TrainingOutcome("rejected", result, fitted, split), result
    save_model(fitted, result, scored, model_dir)
    return TrainingOutcome("accepted", result, fitted, split), result


EVALUATION = ("accuracy", "precision", "recall", "f1", "auc")
_EVALUATION_SCHEMA = "n_train bigint, n_test bigint, " + ", ".join(f"{name} double" for name in EVALUATION)

# Labels to compare: whether the user buys after the snapshot, and whether they ever bought up to it.
# The second can be read off the features, so a model trained on it looks better than it is.
TRAINING_LABELS = {"forward": "label", "original": "is_purchaser"}


def evaluate(scored: DataFrame, fitted: model.PurchaseModel) -> tuple[float, ...]:
    """The values of EVALUATION over scored rows."""
    metrics = model.classification_metrics(scored, fitted.extra.get("n_train", 0), len(fitted.names)).collect()[0]
    auc = model.roc_auc(scored.sparkSession, scored).collect()[0].auc
    return (*(metrics[name] for name in EVALUATION[:-1]), auc)


def training_label_comparison(labelled: DataFrame, labels: dict[str, str] = TRAINING_LABELS) -> DataFrame:
    """Split, fit and evaluate once per label; ``labels`` maps a name to a 0/1 column.

    One row per label: ``label_name``, ``positives``, the sizes of the two
    parts and the test metrics, which are null where there is too little to
    train on.
    """
    rows = []
    for name, column in labels.items():
        matrix = model.training_matrix(labelled, column)
        sizes = [None, None]
        metrics: tuple[float | None, ...] = (None,) * len(EVALUATION)
        if model.training_readiness(matrix).collect()[0].ready:
            fitted, _, scored = train_and_evaluate(matrix)
            sizes, metrics = [fitted.extra["n_train"], scored.count()], evaluate(scored, fitted)
        rows.append((name, matrix.filter("label = 1").count(), *sizes, *metrics))
    return labelled.sparkSession.createDataFrame(rows, f"label_name string, positives bigint, {_EVALUATION_SCHEMA}")


def purchase_model_backtest(matrix: DataFrame, as_ofs: Sequence[dt.datetime]) -> DataFrame:
    """Fit the model on each snapshot and predict the next one, as it would have been used.

    ``matrix`` holds the training rows of every snapshot, told apart by
    ``as_of``.  One row per predicted snapshot with the rows fitted and
    predicted, the ``positives`` among the latter and their metrics, null where
    the snapshot before has too little to train on.
    """
    rows = []
    for before, as_of in itertools.pairwise(sorted(as_ofs)):
        train, test = (matrix.filter(F.col("as_of") == features.instant(x)).drop("as_of") for x in (before, as_of))
        metrics: tuple[float | None, ...] = (None,) * len(EVALUATION)
        if model.training_readiness(train).collect()[0].ready:
            fitted = model.fit_purchase_model(train, model.model_features(train))
            metrics = evaluate(fitted.score(test), fitted)
        rows.append((as_of.replace(tzinfo=dt.timezone.utc), train.count(), test.count(), test.filter("label = 1").count(), *metrics))
    schema = _EVALUATION_SCHEMA.replace("n_test bigint", "n_test bigint, positives bigint")
    return matrix.sparkSession.createDataFrame(rows, f"as_of timestamp, {schema}")


def save_model(fitted: model.PurchaseModel, metrics: DataFrame, scored_test: DataFrame, model_dir: str) -> None:
    """Save the pipeline (scaling, feature order, classifier) and the metrics tables."""
    spark = metrics.sparkSession
    fitted.save(os.path.join(model_dir, "pipeline"))
    overwrite_table(metrics, os.path.join(model_dir, "metrics"))
    overwrite_table(model.confusion_matrix(scored_test), os.path.join(model_dir, "confusion_matrix"))
    overwrite_table(model.feature_importance(spark, fitted), os.path.join(model_dir, "feature_importance"))
    overwrite_table(spark.createDataFrame([(i + 1, n) for i, n in enumerate(fitted.names)],
                                          "position int, feature string"), os.path.join(model_dir, "feature_order"))


def load_model(spark: SparkSession, model_dir: str) -> tuple[model.PurchaseModel, DataFrame]:
    order = read_table(spark, os.path.join(model_dir, "feature_order")).orderBy("position").collect()
    fitted = model.PurchaseModel.load(os.path.join(model_dir, "pipeline"), [r.feature for r in order])
    return fitted, read_table(spark, os.path.join(model_dir, "metrics"))


def build_user_features_job(silver: DataFrame, path: str, as_of=features.DEFAULT_AS_OF) -> int:
    """Overwrite the feature table and return the number of users written."""
    n = overwrite_table(features.build_user_features(silver, as_of), path)
    log.info("feature rows written: %d", n)
    return n


def behaviour_segments(feature_table: DataFrame, out_dir: str, k: int = segments.SEGMENTS) -> DataFrame:
    """Write each user's segment and the profile of every segment; returns the former as stored."""
    path = os.path.join(out_dir, "behaviour_segments")
    overwrite_table(segments.behaviour_segments(feature_table, k), path)
    stored = read_table(feature_table.sparkSession, path)
    overwrite_table(segments.segment_profile(feature_table, stored), os.path.join(out_dir, "segment_profile"))
    return stored


def silver_partition_refresh(bronze: DataFrame, since: dt.datetime, silver_path: str) -> DataFrame:
    """Rewrite the event dates of stored silver that bronze rows received from ``since`` on touch.

    ``silver_path`` holds silver partitioned by ``event_date``.  Copies of one
    event share their event date, so each touched date is cleaned anew from all
    its bronze rows, and other dates keep their files.  Running it again changes
    nothing.  Returns ``event_date`` and ``row_count`` per touched date, and no
    row when no new row passes the cleaning rules.
    """
    spark = bronze.sparkSession
    event_date = F.to_date("event_timestamp")
    new = clean.clean_events(bronze.filter(F.col("kafka_timestamp") >= F.lit(since)))
    # At most one date per calendar day in the new rows.
    dates = [r.event_date for r in new.select(event_date.alias("event_date")).distinct().collect()]
    if not dates:
        return spark.createDataFrame([], "event_date date, row_count bigint")
    touched = bronze.filter(F.to_date(parse_instant(F.col("event_timestamp"))).isin(dates))
    write_by_event_date(clean.clean_events(touched), silver_path)
    return (read_table(spark, silver_path).filter(F.col("event_date").isin(dates))
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count")).orderBy("event_date"))


def write_by_event_date(silver: DataFrame, path: str) -> None:
    """Store silver partitioned by event date, replacing only the dates that ``silver`` holds."""
    (silver.withColumn("event_date", F.to_date("event_timestamp")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def daily_run(spark: SparkSession, topic: str, out_dir: str, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> DataFrame:
    """The daily run in order: land new messages in bronze, refresh silver and gold, features, model.

    Bronze is appended by the streaming ingest, so a rerun adds only messages
    not landed before.  Features and model see the cleaned events of all
    bronze, also of users whose every event was quarantined.  ``options`` go to
    the topic's reader.  Each table step raises on failure and stops the run;
    a skipped or rejected model does not.  One row per table written.
    """
    from shoplake.streaming.ingest import bronze_ingest, read_bronze

    bronze_path = os.path.join(out_dir, "bronze")
    bronze_ingest(spark, topic, bronze_path, os.path.join(out_dir, "_checkpoints", "bronze"), fmt, options=options)
    bronze = read_bronze(spark, bronze_path)
    written = [("bronze", bronze.count())]
    written += [(r.table_name, r.row_count) for r in scheduled_refresh(bronze, out_dir).collect()]
    cleaned_path, matrix_path = (os.path.join(out_dir, n) for n in ("_cleaned_events", "_training_matrix"))
    overwrite_table(clean.clean_events(bronze), cleaned_path)
    cleaned = read_table(spark, cleaned_path)
    written.append(("user_features", build_user_features_job(cleaned, os.path.join(out_dir, "user_features"))))
    overwrite_table(model.training_matrix(features.features_with_forward_label(cleaned)), matrix_path)
    outcome, _ = model_training(read_table(spark, matrix_path), os.path.join(out_dir, "model"))
    log.info("model %s", outcome.status)
    return counts_frame(spark, written)
