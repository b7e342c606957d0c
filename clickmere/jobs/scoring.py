"""Jobs that train, register and apply the anomaly models."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import asdict
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from clickmere.errors import NoTrainingData
from clickmere.lakehouse import Lakehouse, constant_map, make_run_id
from clickmere.operators.cleansing import feature_counts, get_recent_or_latest_events
from clickmere.operators.forest import (
    ForestScorer,
    ForestSettings,
    fit_forests,
    load_scorer,
    get_latest_version,
    with_features,
)
from clickmere.operators.isolation_trees import FEATURES
from clickmere.operators.joins import small_lookup_join
from clickmere.operators.labels import (
    LABELS,
    area_under_roc,
    filter_confirmed_events,
    fit_harm_model,
)
from clickmere.operators.ranking import deduplicate_by_key
from clickmere.operators.scores import predicted_label
from clickmere.schemas import EVENT_COLUMNS, SCORED_COLUMNS
from clickmere.session import checkpoint

log = logging.getLogger(__name__)

# Default registered model version for batch inference.
PINNED_VERSION = 9


def train_and_register(
    lake: Lakehouse,
    silver: DataFrame,
    run_time: datetime,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit an isolation forest on Silver, register it as the next version and return its nodes."""
    run_id = make_run_id("training", run_time)
    if lake.forests.has_batch(run_id):
        version = get_latest_version(lake.forests.read_batch(run_id))
    else:
        latest_version = (
            get_latest_version(lake.forests.read()) if lake.forests.exists() else None
        )
        version = (latest_version or 0) + 1

    observation = Observation()
    silver = silver.select("event_id", "timestamp", "value").observe(
        observation, *feature_counts()
    )
    silver = checkpoint(silver.withColumn("model_version", lit(version).cast("bigint")))
    log.info("Feature audit before training: %s", observation.get)
    usable_rows = observation.get["usable_rows"]
    total_rows = observation.get["total_rows"]
    if not usable_rows:
        raise NoTrainingData(
            f"None of {total_rows} events has a time and a finite value."
        )

    if not lake.forests.has_batch(run_id):
        forest = fit_forests(
            with_features(silver), "model_version", lit(usable_rows), settings
        )
        lake.forests.append(forest, batch=run_id)
    parameters = {"model_version": version, **_get_run_params(settings)}
    lake.log_run(run_id, run_time, parameters, {"training_rows": usable_rows})
    return lake.forests.read_batch(run_id)


def publish_predictions(
    lake: Lakehouse,
    silver: DataFrame,
    registry: DataFrame,
    run_time: datetime,
    version: int = PINNED_VERSION,
) -> DataFrame:
    """Score Silver with a registered forest, overwrite the predictions table and return it."""
    score = load_scorer(registry, version)
    observation = Observation()
    scored = score(with_features(silver)).observe(
        observation, F.count("*").alias("scored_rows")
    )
    predictions = lake.predictions.replace(scored)
    parameters = {"model_version": version, "features": ",".join(FEATURES)}
    lake.log_run(
        make_run_id("inference", run_time), run_time, parameters, observation.get
    )
    return predictions


def record_predictions(
    lake: Lakehouse, predictions: DataFrame, run_time: datetime
) -> None:
    """Append published predictions to the scoring history under the run ID for ``run_time``."""
    run_id = make_run_id("inference", run_time)
    audit_columns = {"inference_ts": lit(run_time), "run_id": lit(run_id)}
    rows = predictions.select(*SCORED_COLUMNS).withColumns(audit_columns)
    lake.scored.append(rows, batch=run_id, new_columns=True)


def append_scores(lake: Lakehouse, scored: DataFrame) -> None:
    """Append predictions missing from the scoring history, allowing new columns."""
    keys = ["event_id", "run_id"]
    lake.scored.append_missing(deduplicate_by_key(scored, keys), keys, new_columns=True)


def label_recent_events(
    lake: Lakehouse,
    silver: DataFrame,
    run_time: datetime,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on only the last day's events, label them and return the stored rows.

    In this table ``anomaly_score`` is the label, -1.0 or 1.0, and ``true_label`` is 0 because no
    event has been confirmed harmful yet.
    """
    run_id = make_run_id("recent", run_time)
    if not lake.recent_labels.has_batch(run_id):
        recent = with_features(
            get_recent_or_latest_events(silver.withColumn("forest", lit(0)), run_time)
        )
        nodes = fit_forests(recent, "forest", lit(recent.count()), settings)
        scored = ForestScorer(nodes, "forest").score(recent)
        rows = scored.select(
            *EVENT_COLUMNS,
            array(*FEATURES).alias("features_array"),
            col("anomaly_flag").cast("double").alias("anomaly_score"),
            predicted_label(col("anomaly_flag")).alias("predicted_label"),
            lit(0).alias("true_label"),
            lit(run_time).alias("inference_ts"),
            lit(run_id).alias("run_id"),
        )
        lake.recent_labels.append(rows, batch=run_id, new_columns=True)

    labelled = lake.recent_labels.read_batch(run_id)
    _log_labelling_run(lake, labelled, run_time, settings)
    return labelled


def score_per_event_type(
    lake: Lakehouse, silver: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and store one forest per event type, and return the Silver events scored by them."""
    events = checkpoint(with_features(silver))
    type_counts = events.groupBy("event_type").agg(F.count("*").alias("training_rows"))
    events_with_counts = small_lookup_join(events, type_counts, ["event_type"])
    forests = fit_forests(
        events_with_counts, "event_type", col("training_rows"), settings
    )
    forests = forests.join(type_counts, "event_type")
    scorer = ForestScorer(lake.type_forests.replace(forests), "event_type")
    return scorer.score(events).select(*SCORED_COLUMNS)


def predict_harm(
    lake: Lakehouse, events: DataFrame, training_end: datetime
) -> DataFrame:
    """Train a harm model on events before ``training_end`` and return predictions for later ones.

    The model is stored with its evaluation metrics on held-out events that have a confirmed label.
    """
    events = checkpoint(events.select(*EVENT_COLUMNS, "anomaly_score", "true_label"))
    is_training = col("timestamp") < training_end
    model = fit_harm_model(events.filter(is_training))
    predictions = model.predict(events.filter(~is_training))

    roc_auc = area_under_roc(predictions, col("harm_probability"))
    error = col("harm_probability") - col("true_label")
    model_record = filter_confirmed_events(predictions).agg(
        lit(training_end).alias("training_end"),
        lit(model.training_rows).cast("bigint").alias("training_rows"),
        lit(model.base_rate).alias("base_rate"),
        lit(model.intercept).alias("intercept"),
        constant_map(model.weights, "double").alias("weights"),
        F.count("*").alias("held_out_rows"),
        lit(roc_auc).cast("double").alias("roc_area"),
        avg(error * error).alias("mean_squared_error"),
    )
    lake.harm_models.append(model_record, batch=make_run_id("harm", training_end))
    return predictions


def _log_labelling_run(
    lake: Lakehouse, labelled: DataFrame, run_time: datetime, settings: ForestSettings
) -> None:
    """Log the run and save its artifacts. All counts come from one aggregation by label pair."""
    run_id = make_run_id("recent", run_time)
    groups = (
        labelled.groupBy("anomaly_score", "true_label", "predicted_label")
        .count()
        .collect()
    )
    score_counts = Counter()
    label_counts = Counter(dict.fromkeys(product(LABELS, LABELS), 0))
    for score, actual, predicted, count in groups:
        score_counts[score] += count
        label_counts[actual, predicted] += count

    num_rows = score_counts.total()
    mean = (
        sum(score * count for score, count in score_counts.items()) / num_rows
        if num_rows
        else None
    )
    metrics = {"num_rows": num_rows, "avg_anomaly_score": mean}
    lake.log_run(run_id, run_time, _get_run_params(settings), metrics)
    artifacts = {
        "sample_predictions": labelled.orderBy("event_id")
        .limit(5)
        .toArrow()
        .to_pylist(),
        "confusion_matrix": [
            {"true_label": actual, "predicted_label": predicted, "event_count": count}
            for (actual, predicted), count in label_counts.items()
        ],
        "score_distribution": [
            {"anomaly_score": s, "count": n} for s, n in score_counts.items()
        ],
    }
    for name, records in artifacts.items():
        lake.save_artifact(run_id, name, records)


def _get_run_params(settings: ForestSettings) -> dict[str, object]:
    return {"features": ",".join(FEATURES), **asdict(settings)}
