"""Named queries over a folder of landed tables, each a function of (spark, data_dir).

These are the library's runnable reports and jobs.  They read
``event_messages`` (and where needed ``user_segments`` and
``lookup_requests``) from ``data_dir`` and return a DataFrame; jobs that write
tables do so under a fresh folder inside the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import (
    baskets, catalog, clean, features, hourly, insights, journeys, lookup, model, profile, quality, segments, trends,
)
from shoplake.plans import erasure, jobs, snapshots
from shoplake.plans.layers import bronze, build_layers, landed, silver, user_features
from shoplake.session import run_dir
from shoplake.sources import messages, tables

log = logging.getLogger(__name__)

# Weekly snapshots on which the purchase model is tested over time.
BACKTEST_AS_OFS = tuple(features.TRAINING_AS_OF - dt.timedelta(days=7 * k) for k in (3, 2, 1, 0))
# The daily run's feature snapshots, from which past lookups are answered.
DAILY_AS_OFS = tuple(dt.datetime(2026, 2, 2, 3) + dt.timedelta(days=k) for k in range(28))
# Messages received from here on are the new batch of the silver refresh by date.
NEW_SINCE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Accounts of the shop's own people, which are no customers.
ERASED_SEGMENT = "staff"

# ---- bronze -----------------------------------------------------------------


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir)


def decode_events_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_events_evolving(landed(spark, data_dir, "event_messages"))


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages, written to a quarantine table and read back from it."""
    path = os.path.join(run_dir(spark, "undecodable"), "undecodable_messages")
    jobs.quarantine_undecodable(landed(spark, data_dir, "event_messages"), path)
    return tables.read_table(spark, path)


def payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that producers send, and since when."""
    return messages.payload_field_report(landed(spark, data_dir, "event_messages"))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_events(silver(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.ingest_summary(bronze(spark, data_dir))


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.events_per_minute(bronze(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.latest_events(bronze(spark, data_dir))


# ---- quality and silver -----------------------------------------------------


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(bronze(spark, data_dir))


def custom_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in rules and three added ones, counted in one scan."""
    return quality.quality_report(bronze(spark, data_dir), added=quality.custom_rules())


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every bronze row, per arrival date."""
    return clean.silver_reconciliation(bronze(spark, data_dir))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_events(bronze(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_events(bronze(spark, data_dir))


def dedup_events_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_events_normalized(bronze(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir)


def _stored_bronze(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Bronze written under ``out``, for runs that read it several times."""
    path = os.path.join(out, "bronze")
    tables.overwrite_table(bronze(spark, data_dir), path)
    return tables.read_table(spark, path)


def _stored_silver(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Silver written under ``out``, for runs that read it several times."""
    path = os.path.join(out, "silver")
    tables.overwrite_table(silver(spark, data_dir), path)
    return tables.read_table(spark, path)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "silver-refresh")
    jobs.silver_refresh(_stored_bronze(spark, data_dir, out), os.path.join(out, "silver"), os.path.join(out, "quarantine"))
    return tables.read_table(spark, os.path.join(out, "silver"))


def silver_refresh_report_only(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "silver-report-only")
    jobs.silver_refresh_report_only(_stored_bronze(spark, data_dir, out), os.path.join(out, "silver"))
    return tables.read_table(spark, os.path.join(out, "silver"))


def silver_refresh_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict gate's rule counts; on broken rules the silver write is refused and the counts returned."""
    out = run_dir(spark, "silver-strict")
    try:
        return jobs.silver_refresh_strict(_stored_bronze(spark, data_dir, out), os.path.join(out, "silver"))
    except quality.QualityError as err:
        log.error("silver not written: %s", err)
        return spark.createDataFrame(list(err.counts.items()), "rule string, violations bigint")


def silver_partition_refresh(spark: SparkSession, data_dir: str, since: dt.datetime = NEW_SINCE) -> DataFrame:
    """Silver of the rows received before ``since``, brought up to date with the later ones."""
    out = run_dir(spark, "silver-by-date")
    stored = _stored_bronze(spark, data_dir, out)
    path = os.path.join(out, "silver")
    jobs.write_by_event_date(clean.clean_events(stored.filter(F.col("kafka_timestamp") < F.lit(since))), path)
    return jobs.silver_partition_refresh(stored, since, path)


# ---- gold -------------------------------------------------------------------


def revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.revenue_per_hour(silver(spark, data_dir))


def active_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.active_users_per_hour(silver(spark, data_dir))


def active_users_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.active_users_per_hour_approx(silver(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.conversion_rate(silver(spark, data_dir))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = jobs.gold_refresh(silver(spark, data_dir), run_dir(spark, "gold"))
    return jobs.counts_frame(spark, counts)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "scheduled")
    return jobs.scheduled_refresh(_stored_bronze(spark, data_dir, out), out)


def tables_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "checked")
    s = _stored_silver(spark, data_dir, out)
    jobs.gold_refresh(s, out)
    jobs.build_user_features_job(s, os.path.join(out, "user_features"))
    paths = {n: os.path.join(out, n) for n in jobs.GOLD_TABLES}
    paths["user_features"] = os.path.join(out, "user_features")
    check = jobs.tables_nonempty(spark, paths)
    jobs.require_nonempty(check)
    return check


# ---- dashboard --------------------------------------------------------------


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.overview_kpis_from_silver(silver(spark, data_dir))


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.metric_trend(revenue_per_hour(spark, data_dir), "total_revenue")


def peak_purchase_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.peak_purchase_hour(revenue_per_hour(spark, data_dir))


def events_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.events_by_hour_of_day(silver(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_products(silver(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_spenders(silver(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.event_type_counts(silver(spark, data_dir))


def event_type_counts_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.event_type_counts(bronze(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.arrival_delays(bronze(spark, data_dir))


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_funnel(silver(spark, data_dir), landed(spark, data_dir, "user_segments"))


def _slice(spark: SparkSession, data_dir: str, types) -> DataFrame:
    return insights.slice_events(silver(spark, data_dir), landed(spark, data_dir, "user_segments"), types=types)


def slice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slice(spark, data_dir, insights.SLICE_TYPES)


def sliced_revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.revenue_per_hour(_slice(spark, data_dir, ["purchase"]))


def sliced_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.conversion_rate(_slice(spark, data_dir, ["view", "cart", "purchase"]))


def sliced_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_products(_slice(spark, data_dir, ["purchase"]))


def sliced_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_spenders(_slice(spark, data_dir, ["purchase"]))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user, split where more than half an hour passes without an event."""
    return journeys.user_sessions(silver(spark, data_dir))


def ordered_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per product who viewed it, then put it in the cart, then bought it."""
    return journeys.ordered_product_funnel(silver(spark, data_dir))


def range_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the 1, 7 and 28 days ending with each date, from stored hourly summaries."""
    path = os.path.join(run_dir(spark, "user-sketches"), "hourly_users")
    tables.overwrite_table(journeys.hourly_user_sketches(silver(spark, data_dir)), path)
    sketches = tables.read_table(spark, path)
    return journeys.range_active_users(sketches, journeys.ranges_by_date(sketches))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products most often bought by the same users, to recommend on a product's page."""
    return baskets.bought_together(silver(spark, data_dir))


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by how they browse and buy, with a written profile of each segment."""
    return jobs.behaviour_segments(_stored_features(spark, data_dir), run_dir(spark, "segments"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen in a week come back in each later one."""
    return trends.weekly_retention(silver(spark, data_dir))


def hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and revenue per hour of arrival, with an alert where they depart from the week before; written once."""
    path = os.path.join(run_dir(spark, "alerts"), "hourly_levels")
    tables.overwrite_table(trends.hourly_levels(silver(spark, data_dir)), path)
    levels = tables.read_table(spark, path)
    jobs.report_alerts(levels)
    return levels


# ---- features ---------------------------------------------------------------


def user_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_purchase_features(silver(spark, data_dir))


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_activity_features(silver(spark, data_dir))


def user_conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.user_conversion_features(silver(spark, data_dir))


def build_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_dir(spark, "features"), "user_features")
    jobs.build_user_features_job(silver(spark, data_dir), path)
    return tables.read_table(spark, path)


def custom_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with two features added, written."""
    path = os.path.join(run_dir(spark, "custom-features"), "user_features")
    tables.overwrite_table(features.build_user_features(silver(spark, data_dir), added=features.custom_features()), path)
    return tables.read_table(spark, path)


def forward_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forward_purchase_labels(silver(spark, data_dir))


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.user_lookup(landed(spark, data_dir, "lookup_requests"), user_features(spark, data_dir))


def lookup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past lookups answered from the daily feature snapshots, each as it stood at the time."""
    path = os.path.join(run_dir(spark, "snapshots"), "user_features")
    snapshots.store_feature_snapshots(silver(spark, data_dir), DAILY_AS_OFS, path)
    return snapshots.lookup_replay(landed(spark, data_dir, "lookup_requests"), path)


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.preview_table(user_features(spark, data_dir), ["user_id"], 10)


# ---- erasure ----------------------------------------------------------------


def erase_users(spark: SparkSession, data_dir: str, segment: str = ERASED_SEGMENT) -> DataFrame:
    """All layers built and stored, then rewritten without the users of a segment."""
    out = run_dir(spark, "erasure")
    layers = build_layers(spark, data_dir, out)
    jobs.quarantine_undecodable(landed(spark, data_dir, "event_messages"), os.path.join(out, "undecodable"))
    tables.overwrite_table(quality.quarantine_events(layers["bronze"]), os.path.join(out, "quarantine"))
    users = insights.segment_members(landed(spark, data_dir, "user_segments"), segment)
    return erasure.erase_users(spark, out, users)


# ---- profiling and catalog --------------------------------------------------


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(bronze(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(bronze(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(bronze(spark, data_dir), approx=True)


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as written by the feature run, so profiling reads a stored table."""
    path = os.path.join(run_dir(spark, "features"), "user_features")
    jobs.build_user_features_job(silver(spark, data_dir), path)
    return tables.read_table(spark, path)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_stats(_stored_features(spark, data_dir))


def summary_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_stats(_stored_features(spark, data_dir), approx=True)


def _stored_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_layers(spark, data_dir, run_dir(spark, "layers"))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_listing(_stored_layers(spark, data_dir))


def table_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_dir(spark, "digest"), "revenue_per_hour")
    tables.overwrite_table(hourly.revenue_per_hour(silver(spark, data_dir)), path)
    return profile.table_digest(tables.read_table(spark, path), order=["hour"])


def adhoc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sql = ("SELECT hour, total_revenue, purchase_count FROM revenue_per_hour "
           "WHERE avg_order_value > 50 ORDER BY total_revenue DESC, hour")
    return catalog.adhoc_query(spark, sql, _stored_layers(spark, data_dir))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "layers")
    built = build_layers(spark, data_dir, out)
    time_cols = {"bronze": "kafka_timestamp", "silver": "ingestion_timestamp", "revenue_per_hour": "hour",
                 "active_users_per_hour": "hour", "conversion_rate": "hour", "user_features": "feature_timestamp"}
    return catalog.layer_freshness(spark, {n: (os.path.join(out, n), time_cols[n]) for n in built})


# ---- model ------------------------------------------------------------------


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.training_matrix(features.features_with_forward_label(silver(spark, data_dir)))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(spark, data_dir)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.class_balance(training_rows(spark, data_dir))


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.training_readiness(training_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.stratified_split(training_rows(spark, data_dir))


def _persisted_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows written once, so the split, fit and scoring reuse them instead of recomputing silver."""
    path = os.path.join(run_dir(spark, "training"), "matrix")
    tables.overwrite_table(training_rows(spark, data_dir), path)
    return tables.read_table(spark, path)


def _fitted(spark: SparkSession, data_dir: str):
    return jobs.train_and_evaluate(_persisted_training_rows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _persisted_training_rows(spark, data_dir)
    split = model.stratified_split(m)
    train = m.join(split.filter(F.col("split") == "train").select("user_id"), "user_id")
    return model.standardize_features(train, model.model_features(m))


def train_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, _ = _fitted(spark, data_dir)
    return model.coefficient_table(spark, fitted)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, scored = _fitted(spark, data_dir)
    return model.classification_metrics(scored, fitted.extra["n_train"], len(fitted.names))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scored = _fitted(spark, data_dir)
    return model.roc_auc(spark, scored)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scored = _fitted(spark, data_dir)
    return model.confusion_matrix(scored)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, _ = _fitted(spark, data_dir)
    return model.feature_importance(spark, fitted)


def training_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better the model looks when it is trained on purchases that its features already show."""
    path = os.path.join(run_dir(spark, "labels"), "labelled")
    tables.overwrite_table(features.features_with_forward_label(silver(spark, data_dir)), path)
    return jobs.training_label_comparison(tables.read_table(spark, path))


def purchase_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly snapshots, each predicted by the model fitted on the one before."""
    path = os.path.join(run_dir(spark, "backtest"), "snapshots")
    rows = features.snapshot_features(silver(spark, data_dir), BACKTEST_AS_OFS)
    tables.overwrite_table(model.training_matrix(rows, "label", "as_of"), path)
    return jobs.purchase_model_backtest(tables.read_table(spark, path), BACKTEST_AS_OFS)


def model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, scored = _fitted(spark, data_dir)
    gate = model.model_gate(model.classification_metrics(scored, fitted.extra["n_train"], len(fitted.names)), spark)
    jobs.require_accepted(gate)
    return gate


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = jobs.model_training(_persisted_training_rows(spark, data_dir), run_dir(spark, "model"))
    return result


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _persisted_training_rows(spark, data_dir)
    fitted, _, scored = jobs.train_and_evaluate(rows)
    metrics = model.classification_metrics(scored, fitted.extra["n_train"], len(fitted.names))
    folder = run_dir(spark, "model-roundtrip")
    jobs.save_model(fitted, metrics, scored, folder)
    reloaded, stored_metrics = jobs.load_model(spark, folder)
    if stored_metrics.collect() != metrics.collect():
        raise RuntimeError("the reloaded metrics differ from those of the saved model")
    a = fitted.score(rows).select("user_id", "probability")
    b = reloaded.score(rows).select("user_id", F.col("probability").alias("_reloaded"))
    return a.join(b.hint("merge"), "user_id").select("user_id", "probability",
                                       (F.col("probability") == F.col("_reloaded")).alias("same"))


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "scores")
    stored = _stored_silver(spark, data_dir, out)
    path = os.path.join(out, "matrix")
    tables.overwrite_table(model.training_matrix(features.features_with_forward_label(stored)), path)
    fitted, _, _ = jobs.train_and_evaluate(tables.read_table(spark, path))
    return fitted.score(features.build_user_features(stored)).select("user_id", "probability", "predicted", "confidence")


def user_prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.user_prediction_lookup(landed(spark, data_dir, "lookup_requests"), score_users(spark, data_dir))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze by streaming ingest of the landed topic, silver and gold, features, then training."""
    from shoplake.plans.layers import table_path

    return jobs.daily_run(spark, table_path(data_dir, "event_messages"), run_dir(spark, "daily"))
