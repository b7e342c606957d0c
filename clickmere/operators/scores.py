"""Queries over scoring history: the latest prediction per event and run-level reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from clickmere.functions.times import floor_time, utc_date
from clickmere.operators.joins import lookup_join, small_lookup_join
from clickmere.operators.ranking import first_per_key, latest_per_key

ANOMALOUS, NORMAL = -1, 1

# Flags below this threshold map to the positive (harmful) label.
LABEL_THRESHOLD = -0.5

# Target number of events per salt bucket when joining on skewed feature values.
EVENTS_PER_SALT = 1_000


def is_anomalous() -> Column:
    """Return whether a scored row is flagged as anomalous."""
    return col("anomaly_flag") == ANOMALOUS


def predicted_label(flag: Column) -> Column:
    """Convert an anomaly flag to a binary label: 1 for harmful, 0 otherwise."""
    return (flag < LABEL_THRESHOLD).cast("int")


def current_scores(scored: DataFrame) -> DataFrame:
    """Return the latest prediction for each event."""
    return latest_per_key(scored, ["event_id"], "inference_ts", "run_id")


def current_anomalies(scored: DataFrame) -> DataFrame:
    """Return the events flagged as anomalous by their latest run."""
    return current_scores(scored).filter(is_anomalous())


def deduplicate_predictions(scored: DataFrame) -> DataFrame:
    """Keep one row per run and event, even if a run was appended more than once."""
    return scored.dropDuplicates(["run_id", "event_id"])


def flag_distribution(scored: DataFrame) -> DataFrame:
    """Return the stored row count and the current event count and share per anomaly flag."""
    flags = scored.selectExpr("anomaly_flag", "false AS is_current").unionByName(
        current_scores(scored).selectExpr("anomaly_flag", "true AS is_current")
    )
    counts = flags.groupBy("anomaly_flag").agg(
        count_if(~col("is_current")).alias("stored_rows"),
        count_if("is_current").alias("current_events"),
    )
    # An unpartitioned window is safe here: there is only one row per flag.
    total_events = F.sum("current_events").over(Window.partitionBy())
    return counts.withColumn("current_share", col("current_events") / total_events)


def daily_trend(scored: DataFrame) -> DataFrame:
    """Count predictions and anomalies per UTC inference date, newest first."""
    return (
        deduplicate_predictions(scored)
        .groupBy(utc_date(col("inference_ts")).alias("inference_date"))
        .agg(
            count("*").alias("total_events"),
            count_if(is_anomalous()).alias("anomalies"),
        )
        .orderBy(desc("inference_date"))
    )


def run_metrics(scored: DataFrame) -> DataFrame:
    """Return stored and distinct row counts, mean score and anomaly count per run, newest first."""
    predictions = scored.groupBy(
        "run_id", "event_id", "inference_ts", "anomaly_score", "anomaly_flag"
    ).count()
    return (
        predictions.groupBy("run_id")
        .agg(
            F.min("inference_ts").alias("inference_ts"),
            F.sum("count").alias("stored_rows"),
            count("*").alias("num_rows"),
            avg("anomaly_score").alias("avg_anomaly_score"),
            count_if(is_anomalous()).alias("anomalies"),
        )
        .orderBy(desc("inference_ts"), desc("run_id"))
    )


def rerun_changes(scored: DataFrame) -> DataFrame:
    """Summarise, per run, how rescored events differ from their first prediction."""
    first_predictions = first_per_key(
        scored, ["event_id"], "inference_ts", "run_id"
    ).select(
        "event_id",
        col("run_id").alias("first_run"),
        col("anomaly_score").alias("first_score"),
        is_anomalous().alias("was_anomalous"),
    )
    was_anomalous = col("was_anomalous")
    score_delta = col("anomaly_score") - col("first_score")
    return (
        lookup_join(deduplicate_predictions(scored), first_predictions, ["event_id"])
        .filter(col("run_id") != col("first_run"))
        .groupBy("run_id")
        .agg(
            count("*").alias("rescored_events"),
            count_if(is_anomalous() & ~was_anomalous).alias("newly_flagged"),
            count_if(~is_anomalous() & was_anomalous).alias("cleared"),
            avg(F.abs(score_delta)).alias("mean_score_change"),
        )
    )


def spike_periods(
    latest_scores: DataFrame, min_anomalies: int = 2, max_events_per_anomaly: int = 5
) -> DataFrame:
    """Find periods of consecutive hours with a high anomaly rate.

    An hour qualifies if it has at least ``min_anomalies`` anomalies and an anomaly rate of at
    least ``1 / max_events_per_anomaly``.
    """
    anomaly_struct = when(is_anomalous(), struct("anomaly_score", "event_id"))
    hourly_stats = latest_scores.groupBy(
        unix_seconds(floor_time(col("timestamp"), timedelta(hours=1))).alias("start")
    ).agg(
        count("*").alias("events"),
        count_if(is_anomalous()).alias("anomalies"),
        F.min(anomaly_struct).alias("worst"),
    )
    anomaly_count = col("anomalies")
    spikes = hourly_stats.filter(
        (anomaly_count >= min_anomalies)
        & (anomaly_count * max_events_per_anomaly >= col("events"))
    )
    # An unpartitioned window is safe here: at most one row per hour, regardless of event volume.
    period_id = col("start") / 3600 - row_number().over(Window.orderBy("start"))
    return (
        spikes.withColumn("period", period_id)
        .groupBy("period")
        .agg(
            timestamp_seconds(F.min("start")).alias("period_start"),
            timestamp_seconds(F.max("start") + 3600).alias("period_end"),
            F.sum("events").alias("event_count"),
            F.sum("anomalies").alias("anomalies"),
            F.min("worst")["event_id"].alias("worst_event_id"),
            F.min("worst")["anomaly_score"].alias("worst_score"),
        )
        .drop("period")
    )


def join_on_features(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join predictions that have no event ID to their events on run ID and feature values.

    The join key is not unique: k events with identical features each match k predictions.
    Skewed keys are salted to spread their join output across tasks.
    """
    join_keys = ["run_id", "value", "timestamp_unix"]
    skewed_keys = (
        events.groupBy(*join_keys)
        .agg(ceil(count("*") / EVENTS_PER_SALT).alias("salts"))
        .filter(col("salts") > 1)
    )
    if skewed_keys.isEmpty():
        return lookup_join(events, predictions, join_keys)
    num_salts = coalesce("salts", lit(1))
    events = small_lookup_join(events, skewed_keys, join_keys, "left").withColumn(
        "salts", pmod(xxhash64("event_id"), num_salts)
    )
    predictions = small_lookup_join(
        predictions, skewed_keys, join_keys, "left"
    ).withColumn("salts", explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(events, predictions, [*join_keys, "salts"]).drop("salts")
