"""Reports on the registered forests' predictions. ``events`` must have the feature columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
)

from clickmere.operators.forest import ForestScorer, load_scorer
from clickmere.operators.isolation_trees import FEATURES
from clickmere.operators.ordering import exact_quantiles
from clickmere.operators.scores import is_anomalous
from clickmere.schemas import EVENT_COLUMNS
from clickmere.session import checkpoint


def compare_versions(
    events: DataFrame, registry: DataFrame, pinned_version: int
) -> DataFrame:
    """Compare each other model version's flags and scores with the pinned one's, by event type."""
    key = "model_version"
    other_models = registry.filter(col(key) != pinned_version)
    pinned_scorer = load_scorer(registry, pinned_version)
    baseline = pinned_scorer(events).select(
        "event_type",
        *FEATURES,
        col("anomaly_score").alias("pinned_score"),
        other_models.agg(collect_set(key)).scalar().alias("versions"),
    )
    scored_events = ForestScorer(other_models, key).score(
        baseline.withColumn(key, explode("versions"))
    )
    flagged_by_pinned = col("pinned_score") < 0
    flagged_by_other = col("anomaly_score") < 0
    return scored_events.groupBy(key, "event_type").agg(
        count("*").alias("event_count"),
        count_if(flagged_by_pinned & flagged_by_other).alias("both_flagged"),
        count_if(flagged_by_pinned & ~flagged_by_other).alias("only_pinned"),
        count_if(~flagged_by_pinned & flagged_by_other).alias("only_other"),
        avg(F.abs(col("anomaly_score") - col("pinned_score"))).alias("mean_score_gap"),
    )


def anomaly_causes(events: DataFrame, registry: DataFrame, version: int) -> DataFrame:
    """Return each anomaly with a ``cause`` column attributing its flag to the features.

    Each anomaly is rescored with one feature at a time replaced by its median across all events.
    The cause is ``value`` or ``timestamp`` if only that replacement clears the flag, ``either``
    if each does, and ``both`` if neither is enough alone.
    """
    scorer = load_scorer(registry, version)
    events = checkpoint(events)
    feature_values = events.unpivot([], list(FEATURES), "feature", "reading")
    quantiles = exact_quantiles(feature_values, ["feature"], "reading", [0.5])
    medians = dict(quantiles.selectExpr("feature", "quantiles[0]").collect())

    anomalies = (
        scorer(events)
        .filter(is_anomalous())
        .withColumnRenamed("anomaly_score", "seen_score")
    )
    for feature, score_col in zip(
        FEATURES, ("score_at_usual_value", "score_at_usual_time")
    ):
        counterfactuals = anomalies.withColumns(
            {"seen": col(feature), feature: lit(medians.get(feature, 0))}
        )
        anomalies = scorer(counterfactuals).withColumn(feature, col("seen"))
        anomalies = anomalies.withColumnRenamed("anomaly_score", score_col)

    due_to_value = col("score_at_usual_value") >= 0
    due_to_time = col("score_at_usual_time") >= 0
    cause = (
        when(due_to_value & due_to_time, "either")
        .when(due_to_value, "value")
        .when(due_to_time, "timestamp")
    )
    return anomalies.select(
        *EVENT_COLUMNS,
        col("seen_score").alias("anomaly_score"),
        "score_at_usual_value",
        "score_at_usual_time",
        cause.otherwise("both").alias("cause"),
    )
