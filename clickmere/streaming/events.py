"""Streaming jobs over the event topic. ``messages`` has the schema returned by ``stream_topic``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickmere.lakehouse import Lakehouse
from clickmere.operators.cleansing import cleanse, filter_valid_events
from clickmere.operators.forest import load_scorer, get_latest_version, with_features
from clickmere.operators.lateness import arrived_late, traffic_windows
from clickmere.operators.messages import parse_messages
from clickmere.operators.scores import is_anomalous
from clickmere.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from clickmere.session import checkpoint
from clickmere.streaming.runner import (
    insert_if_absent,
    start_stream,
    get_trigger_options,
)

log = logging.getLogger(__name__)

_DEDUP_KEYS = ["event_id", "timestamp"]


def start_bronze_ingest(
    lake: Lakehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Parse every message and append it to Bronze without filtering or deduplication."""

    def write_batch(df: DataFrame, batch_key: str) -> None:
        lake.bronze.append(df, batch_key, new_columns=True)

    return start_stream(
        lake, "bronze_ingest", _raw_events(messages), write_batch, interval
    )


def start_value_feed(
    lake: Lakehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append every message with a non-null value to the live feed."""
    return start_stream(
        lake,
        "value_feed",
        _events_with_value(messages),
        lake.value_feed.append,
        interval,
    )


def start_console_preview(
    messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Print the first rows of each micro-batch of the live feed without truncating values."""
    writer = _events_with_value(messages).writeStream.trigger(
        **get_trigger_options(interval)
    )
    return writer.start(format="console", truncate=False)


def start_silver_upsert(
    lake: Lakehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each event into Silver, regardless of arrival order."""

    def write_batch(df: DataFrame, batch_key: str) -> None:
        lake.silver.upsert(cleanse(df), batch_key)

    return start_stream(
        lake, "silver_upsert", _raw_events(messages), write_batch, interval
    )


def start_traffic_monitor(
    lake: Lakehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain message counts per event-time window.

    Each batch merges its partial counts into the table. Windows are never finalised, so
    arbitrarily late messages are counted, and the query is stateless.
    """

    def write_batch(df: DataFrame, batch_key: str) -> None:
        lake.traffic.upsert(traffic_windows(df), batch_key)

    parsed = parse_messages(messages).select(
        "event_type", "timestamp", "value", "broker_ts"
    )
    return start_stream(lake, "traffic_monitor", parsed, write_batch, interval)


def start_redelivery_filter(
    lake: Lakehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first on-time delivery of each event version; store late messages separately."""

    def write_batch(df: DataFrame, batch_key: str) -> None:
        df = checkpoint(df)
        on_time = df.filter(~arrived_late()).select(*EVENT_COLUMNS)
        insert_if_absent(
            lake.first_deliveries, on_time, _DEDUP_KEYS, "timestamp", batch_key
        )
        lake.late_messages.append(df.filter(arrived_late()), batch_key)
        late = lake.late_messages.read_batch(batch_key)
        log.info("Batch %s set %d late messages aside.", batch_key, late.count())

    events = filter_valid_events(parse_messages(messages))
    events = events.select(*POSITION_COLUMNS, *EVENT_COLUMNS, "broker_ts")
    return start_stream(lake, "redelivery_filter", events, write_batch, interval)


def start_anomaly_alerts(
    lake: Lakehouse,
    messages: DataFrame,
    registry: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each anomalous message, scored by the latest forest model at startup."""
    score = load_scorer(registry, get_latest_version(registry))

    def write_batch(df: DataFrame, batch_key: str) -> None:
        anomalies = score(df).filter(is_anomalous())
        alerts = anomalies.select(*POSITION_COLUMNS, *EVENT_COLUMNS, "anomaly_score")
        lake.anomaly_alerts.append(alerts, batch_key)

    events = with_features(filter_valid_events(_raw_events(messages)))
    return start_stream(lake, "anomaly_alerts", events, write_batch, interval)


def _raw_events(messages: DataFrame) -> DataFrame:
    return parse_messages(messages).select(*POSITION_COLUMNS, *EVENT_COLUMNS)


def _events_with_value(messages: DataFrame) -> DataFrame:
    return _raw_events(messages).filter(col("value").isNotNull())
