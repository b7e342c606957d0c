"""Queries on the history of scoring runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, unix_seconds

from clickmere.operators import distributions, labels, scores
from clickmere.operators.ranking import top_rows
from clickmere.plans import views
from clickmere.schemas import EVENT_COLUMNS, SCORED_COLUMNS
from clickmere.session import checkpoint


def top_anomalies(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most anomalous events, ranked by each event's latest score."""
    anomalies = views.anomalies(spark, data_dir).select(*SCORED_COLUMNS)
    return top_rows(anomalies, count, "anomaly_score", "event_id")


def latest_anomalies(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the latest anomalies by event time, with the run that flagged each one."""
    columns = [*EVENT_COLUMNS, "anomaly_score", "inference_ts", "run_id"]
    anomalies = views.anomalies(spark, data_dir).select(*columns)
    return top_rows(anomalies, count, desc("timestamp"), "event_id")


def latest_predictions(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the latest predictions by inference time, anomalous or not, to monitor scoring lag."""
    order_by = [desc("inference_ts"), desc("timestamp"), "run_id", "event_id"]
    return top_rows(
        scores.deduplicate_predictions(_read_scored_events(spark, data_dir)),
        count,
        *order_by
    )


def anomaly_flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous and normal predictions at both the stored-row and event level."""
    return scores.flag_distribution(_read_scored_events(spark, data_dir))


def daily_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored events and anomalies per inference date, newest first."""
    return scores.daily_trend(_read_scored_events(spark, data_dir))


def inference_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scoring run, newest first; the metrics also reveal duplicate appends."""
    return scores.run_metrics(_read_scored_events(spark, data_dir))


def rerun_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the initial anomaly flags changed by each rerun to measure prediction stability."""
    return scores.rerun_changes(_read_scored_events(spark, data_dir))


def anomaly_spike_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate incidents: consecutive hours with twice the expected anomaly rate."""
    return scores.spike_periods(views.current(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 confusion matrix of current anomaly flags against confirmed labels."""
    current_scores = views.current(spark, data_dir)
    predicted_label = scores.predicted_label(col("anomaly_flag"))
    return labels.confusion_counts(
        current_scores.withColumn("predicted_label", predicted_label)
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against confirmed labels at every possible score threshold."""
    return labels.threshold_sweep(views.current(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the current scores with 30 equal-width bins."""
    return distributions.histogram(views.current(spark, data_dir), "anomaly_score")


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of the current scores at 200 points."""
    return distributions.density(views.current(spark, data_dir), "anomaly_score")


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score thresholds per event type for 1%, 5%, 10% and 20% contamination."""
    return distributions.score_percentiles(
        views.current(spark, data_dir), [1, 5, 10, 20]
    )


def value_drift_daily(
    spark: SparkSession,
    data_dir: str,
    baseline_end: datetime = datetime(2025, 2, 24, tzinfo=UTC),
) -> DataFrame:
    """Measure daily drift in event values from a baseline period to signal when to retrain."""
    return distributions.daily_drift(views.current(spark, data_dir), baseline_end)


def score_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's predictions to its events on feature values to expose false matches."""
    scored = scores.deduplicate_predictions(_read_scored_events(spark, data_dir))
    join_keys = ["run_id", "value", unix_seconds("timestamp").alias("timestamp_unix")]
    scored = checkpoint(
        scored.select(*join_keys, "event_id", "anomaly_score", "anomaly_flag")
    )
    events = scored.drop("anomaly_score", "anomaly_flag")
    predictions = scored.withColumnRenamed("event_id", "matched_event_id")
    return scores.join_on_features(events, predictions).select(
        "run_id",
        "event_id",
        "matched_event_id",
        "value",
        "timestamp_unix",
        "anomaly_score",
        "anomaly_flag",
    )


def _read_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.table(spark, data_dir, "scored_events")
