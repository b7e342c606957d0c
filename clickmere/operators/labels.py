"""Evaluate scores against analyst-confirmed labels and train a classifier on those labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    sin,
    struct,
    tanh,
    try_divide,
)

from clickmere.functions.numbers import is_finite
from clickmere.functions.times import utc_hour
from clickmere.operators.cleansing import EVENT_TYPES
from clickmere.operators.ordering import with_running_totals

HARMLESS, HARMFUL = 0, 1
LABELS = (HARMLESS, HARMFUL)

# Light L2 regularization keeps coefficients finite with constant features or perfect separation.
_RIDGE_PENALTY = 0.001


def filter_confirmed_events(events: DataFrame) -> DataFrame:
    """Keep events that have a confirmed label."""
    return events.filter(col("true_label").isin(*LABELS))


def confusion_counts(events: DataFrame) -> DataFrame:
    """Return the confusion matrix as four rows, one per ``true_label`` and ``predicted_label``."""

    def build_cell(actual: int, predicted: int) -> Column:
        in_cell = (col("true_label") == actual) & (col("predicted_label") == predicted)
        return struct(
            lit(actual).alias("true_label"),
            lit(predicted).alias("predicted_label"),
            count_if(in_cell).alias("event_count"),
        )

    cells = array(
        *(build_cell(actual, predicted) for actual in LABELS for predicted in LABELS)
    )
    return events.agg(cells.alias("cells")).select(inline("cells"))


def threshold_sweep(events: DataFrame) -> DataFrame:
    """Compute precision and recall per distinct score, predicting harmful if score <= threshold."""
    counts = _cumulative_label_counts(events, col("anomaly_score"))
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return counts.select(
        "threshold_no",
        "threshold",
        true_positives,
        false_positives,
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
        try_divide(true_positives, "all_true_positives").alias("recall_rate"),
        try_divide(false_positives, "all_false_positives").alias("false_positive_rate"),
    )


def area_under_roc(events: DataFrame, risk_score: Column) -> float | None:
    """Compute ROC AUC, where a higher ``risk_score`` means an event is more likely harmful."""
    concordant_pairs = col("harmless") * (col("true_positives") - col("harmful") / 2)
    total_pairs = col("all_true_positives").cast("double") * col("all_false_positives")
    return (
        _cumulative_label_counts(events, -risk_score)
        .agg(F.sum(try_divide(concordant_pairs, total_pairs)))
        .first()[0]
    )


@dataclass(frozen=True)
class HarmModel:
    """Logistic regression model that falls back to ``base_rate`` when it has no weights."""

    training_rows: int
    base_rate: float
    intercept: float
    weights: dict[str, float]

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``harm_probability`` and ``predicted_label`` (1 if the probability is >= 0.5)."""
        probability = lit(self.base_rate)
        if self.weights:
            features = _harm_features()
            terms = (features[name] * weight for name, weight in self.weights.items())
            probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return events.withColumn("harm_probability", probability).withColumn(
            "predicted_label", (col("harm_probability") >= 0.5).cast("int")
        )


def fit_harm_model(events: DataFrame) -> HarmModel:
    """Fit a logistic regression on confirmed events to predict the probability of harm."""
    labelled = filter_confirmed_events(events)
    row_count, base_rate = labelled.agg(count("*"), avg("true_label")).first()
    if base_rate in (None, 0, 1):
        return HarmModel(row_count, base_rate or 0.0, 0.0, {})
    features = _harm_features()
    feature_vector = array_to_vector(array(*features.values())).alias("features")
    # The IRLS solver converges in under ten passes, whereas gradient methods need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", labelCol="true_label", regParam=_RIDGE_PENALTY
    ).fit(labelled.select("true_label", feature_vector))
    # Round for reproducibility: the last digits depend on task completion order.
    weights = {
        name: round(float(w), 8) for name, w in zip(features, model.coefficients)
    }
    return HarmModel(row_count, base_rate, round(model.intercept, 8), weights)


def _harm_features() -> dict[str, Column]:
    """Build the model's feature columns.

    Values are log-scaled because they are long-tailed, and hour features capture the daily
    seasonality of harm. The date is excluded because it would not generalize.
    """
    value = col("value")
    hour = utc_hour(col("timestamp"))
    features = {
        "log_value": log1p(greatest(value, lit(0.0))),
        "is_not_positive": value <= 0,
        "anomaly_score": tanh(col("anomaly_score") * 10),
        "is_night": hour < 5,
        "hour_sine": sin(hour * (math.tau / 24)),
        "hour_cosine": cos(hour * (math.tau / 24)),
        **{f"is_{name}": col("event_type") == name for name in EVENT_TYPES},
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _cumulative_label_counts(events: DataFrame, score: Column) -> DataFrame:
    """Count events by label for each distinct score, with running totals in ascending order."""
    counts = (
        filter_confirmed_events(events)
        .filter(is_finite(score))
        .groupBy(score.alias("threshold"))
        .agg(
            count_if(col("true_label") == HARMFUL).alias("harmful"),
            count_if(col("true_label") == HARMLESS).alias("harmless"),
            lit(1).alias("one"),
        )
    )
    return with_running_totals(
        counts,
        "threshold",
        threshold_no="one",
        true_positives="harmful",
        false_positives="harmless",
    )
