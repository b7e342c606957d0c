"""Commands that train and apply the anomaly detection models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from clickmere.jobs import scoring as jobs
from clickmere.lakehouse import Lakehouse
from clickmere.operators.scores import current_scores


def train(lake: Lakehouse, run_time: datetime) -> DataFrame:
    """Train an isolation forest on Silver and register it as the next model version."""
    nodes = jobs.train_and_register(lake, lake.silver.read(), run_time)
    return nodes.groupBy("model_version", "max_samples", "score_offset").count()


def score(
    lake: Lakehouse, run_time: datetime, version: int = jobs.PINNED_VERSION
) -> None:
    """Score Silver with a registered isolation forest and append the run to the score history."""
    silver = lake.silver.read()
    registry = lake.forests.read()
    predictions = jobs.publish_predictions(lake, silver, registry, run_time, version)
    jobs.record_predictions(lake, predictions, run_time)


def score_recent(lake: Lakehouse, run_time: datetime) -> None:
    """Label the last day's events with an isolation forest trained only on those events."""
    jobs.label_recent_events(lake, lake.silver.read(), run_time)


def score_by_type(lake: Lakehouse) -> DataFrame:
    """Train and save an isolation forest per event type, and print the top anomalies."""
    return jobs.score_per_event_type(lake, lake.silver.read()).orderBy("anomaly_score")


def predict_harm(lake: Lakehouse, training_end: datetime) -> DataFrame:
    """Train on confirmed labels and print the later events with the highest harm probability."""
    predictions = jobs.predict_harm(
        lake, current_scores(lake.scored.read()), training_end
    )
    return predictions.orderBy(desc("harm_probability"))


COMMANDS = (train, score, score_recent, score_by_type, predict_harm)
