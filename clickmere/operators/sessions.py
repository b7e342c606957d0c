"""Sessionisation by sender and view-to-purchase funnel metrics.

A *slot* is a time bucket as long as the session inactivity timeout, so no gap within a slot can
end a session. Actions are pre-aggregated per slot, and only those aggregates are sorted per
sender. This limits skew: even a very high-volume sender adds at most one row per slot to the sort.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    unix_micros,
    when,
)

from clickmere.functions.numbers import is_finite
from clickmere.functions.times import floor_time, to_micros, micros_between
from clickmere.operators.cleansing import deduplicate_by_key, filter_valid_events
from clickmere.operators.forest import with_features
from clickmere.operators.joins import lookup_join
from clickmere.schemas import EVENT_COLUMNS
from clickmere.session import checkpoint

SESSION_GAP = timedelta(minutes=30)
BASELINE_PERIOD = timedelta(hours=24)

_SLOT = ["msg_key", "slot"]
_SESSION = ["msg_key", "session_start"]
_EVENT_TYPE_BY_COUNT_COLUMN = {
    "views": "view",
    "clicks": "click",
    "purchases": "purchase",
}


def sender_actions(parsed: DataFrame) -> DataFrame:
    """Return valid events with a sender, deduplicated by sender, event ID and timestamp."""
    valid_events = filter_valid_events(parsed.filter("msg_key IS NOT NULL")).select(
        "msg_key", *EVENT_COLUMNS
    )
    return deduplicate_by_key(valid_events, ["msg_key", "event_id", "timestamp"])


def session_summaries(
    actions: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each session's time range, event type counts and anomaly metrics from ``score_fn``."""
    has_value = coalesce(is_finite(col("value")), lit(False))
    imputed_cols = {
        "has_value": has_value,
        "value": when(has_value, col("value")).otherwise(0.0),
    }
    scored = score_fn(with_features(actions.withColumns(imputed_cols)))
    valid_score = when(col("has_value"), col("anomaly_score"))

    counts = {
        name: count_if(col("event_type") == event_type)
        for name, event_type in _EVENT_TYPE_BY_COUNT_COLUMN.items()
    }
    counts["anomalies"] = count_if(valid_score < 0)
    slots = _aggregate_time_slots(scored, **counts, worst_score=F.min(valid_score))
    return slots.groupBy(*_SESSION).agg(
        F.max("last").alias("session_end"),
        *(F.sum(name).alias(name) for name in counts),
        F.min("worst_score").alias("worst_score"),
    )


def hourly_funnel(actions: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel step (view, click, purchase) by session start hour.

    A session converts if and only if it has a click strictly between its first view and its last
    purchase. ``baseline_rate`` is the conversion rate over the preceding 24 hours.
    """
    actions = checkpoint(actions.select("msg_key", "event_type", "timestamp"))
    session_window = Window.partitionBy(*_SESSION)
    slots = _aggregate_time_slots(
        actions,
        view=F.min(_timestamp_if_type("view")),
        purchase=F.max(_timestamp_if_type("purchase")),
    )
    slots = slots.select(
        *_SLOT,
        "session_start",
        F.min("view").over(session_window).alias("first_view"),
        F.max("purchase").over(session_window).alias("last_purchase"),
    )
    is_click_after_view = _timestamp_if_type("click") > col("first_view")
    steps = {
        "viewed": col("first_view").isNotNull(),
        "clicked": is_click_after_view,
        "purchased": is_click_after_view
        & (_timestamp_if_type("click") < col("last_purchase")),
    }
    hour_start = floor_time(col("session_start"), timedelta(hours=1)).alias(
        "hour_start"
    )
    hourly_counts = (
        lookup_join(_with_time_slot(actions), slots, _SLOT)
        .groupBy(*_SESSION)
        .agg(*(bool_or(condition).alias(name) for name, condition in steps.items()))
        .groupBy(hour_start)
        .agg(
            count("*").alias("sessions"),
            *(count_if(name).alias(name) for name in steps),
        )
    )
    baseline_window = Window.orderBy(unix_micros("hour_start")).rangeBetween(
        -to_micros(BASELINE_PERIOD), -1
    )
    baseline = try_divide(
        F.sum("purchased").over(baseline_window), F.sum("viewed").over(baseline_window)
    )
    rates = {
        "conversion_rate": try_divide("purchased", "viewed"),
        "baseline_rate": baseline,
    }
    return hourly_counts.withColumns(rates)


def _timestamp_if_type(event_type: str) -> Column:
    return when(col("event_type") == event_type, col("timestamp"))


def _with_time_slot(actions: DataFrame) -> DataFrame:
    return actions.withColumn("slot", floor_time(col("timestamp"), SESSION_GAP))


def _aggregate_time_slots(actions: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Compute ``agg_exprs``, the ``last`` timestamp and ``session_start`` per sender and slot."""
    agg_exprs |= {"first": F.min("timestamp"), "last": F.max("timestamp")}
    slots = (
        _with_time_slot(actions)
        .groupBy(*_SLOT)
        .agg(*(c.alias(name) for name, c in agg_exprs.items()))
    )
    sender_window = Window.partitionBy("msg_key").orderBy("slot")
    gap_micros = micros_between(lag("last").over(sender_window), col("first"))
    new_session_ts = when(
        gap_micros.isNull() | (gap_micros > to_micros(SESSION_GAP)), col("first")
    )
    slots = slots.withColumn("opening", new_session_ts)
    return slots.withColumn("session_start", F.max("opening").over(sender_window))
