"""Queries that train, apply and compare anomaly models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from clickmere.jobs import scoring
from clickmere.jobs.scoring import PINNED_VERSION
from clickmere.jobs.workflows import run_topic_to_gold
from clickmere.lakehouse import Lakehouse
from clickmere.operators.forest import with_features
from clickmere.operators.forest_reports import anomaly_causes, compare_versions
from clickmere.operators.isolation_trees import FEATURES
from clickmere.plans import views
from clickmere.plans.views import INGEST_TIME, RUN_TIME
from clickmere.schemas import EVENT_COLUMNS
from clickmere.sources.topic import stream_topic


def silver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly models' input feature vector for each valid Silver event."""
    events = with_features(views.silver(spark, data_dir))
    return events.select(
        "event_id", *FEATURES, array(*FEATURES).alias("features_array")
    )


def forest_train_register(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train an isolation forest on Silver and register it as the next model version.

    Return one row per tree node.
    """
    lake = views.seed_lakehouse(spark, data_dir, "forest_nodes")
    return scoring.train_and_register(lake, views.silver(spark, data_dir), run_time)


def gold_batch_inference(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    version: int = PINNED_VERSION,
) -> DataFrame:
    """Score Silver events with a registered forest and publish the anomaly scores and flags."""
    silver = views.silver(spark, data_dir)
    registry = views.table(spark, data_dir, "forest_nodes")
    lake = Lakehouse.for_queries(spark)
    return scoring.publish_predictions(lake, silver, registry, run_time, version)


def gold_recent_fit_score(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fit a forest on only the last day's events, label those events and record the run."""
    silver = views.silver(spark, data_dir)
    return scoring.label_recent_events(Lakehouse.for_queries(spark), silver, run_time)


def topic_to_gold_workflow(
    spark: SparkSession, data_dir: str, run_time: datetime = INGEST_TIME
) -> DataFrame:
    """Ingest the topic, rebuild Silver, train and register a forest, and publish its scores."""
    lake = views.seed_lakehouse(spark, data_dir, "bronze_events", "forest_nodes")
    return run_topic_to_gold(lake, stream_topic(spark, data_dir), run_time).select(
        *EVENT_COLUMNS,
        "timestamp_unix",
        "model_version",
        "anomaly_score",
        "anomaly_flag"
    )


def forest_per_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score events with a separate forest per event type.

    This avoids flagging purchases just because they have higher values than views.
    """
    return scoring.score_per_event_type(
        Lakehouse.for_queries(spark), views.silver(spark, data_dir)
    )


def model_version_comparison(
    spark: SparkSession, data_dir: str, pinned: int = PINNED_VERSION
) -> DataFrame:
    """Compare the pinned model's predictions with every other version's, per event type."""
    registry = views.table(spark, data_dir, "forest_nodes")
    return compare_versions(
        with_features(views.silver(spark, data_dir)), registry, pinned
    )


def anomaly_feature_causes(
    spark: SparkSession, data_dir: str, version: int = PINNED_VERSION
) -> DataFrame:
    """Attribute each anomaly to its value, its timestamp, either feature or both."""
    registry = views.table(spark, data_dir, "forest_nodes")
    return anomaly_causes(
        with_features(views.silver(spark, data_dir)), registry, version
    )


def anomaly_label_classifier(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Train on confirmed labels up to ``training_end`` and predict harm for later events."""
    current_scores = views.current(spark, data_dir)
    predictions = scoring.predict_harm(
        Lakehouse.for_queries(spark), current_scores, training_end
    )
    return predictions.select(
        "event_id", "true_label", "harm_probability", "predicted_label"
    )
