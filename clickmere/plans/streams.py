"""Streaming queries that process all available input and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from clickmere.lakehouse import Lakehouse
from clickmere.plans import views
from clickmere.sources.inputs import stream_input
from clickmere.sources.topic import stream_topic
from clickmere.streaming import answers, events
from clickmere.streaming.runner import await_termination


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into Bronze: one parsed row per message, exactly once."""
    lake = Lakehouse.for_queries(spark)
    await_termination(events.start_bronze_ingest(lake, stream_topic(spark, data_dir)))
    return lake.bronze.read()


def stream_value_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages with a non-null value into the value feed."""
    lake = Lakehouse.for_queries(spark)
    await_termination(events.start_value_feed(lake, stream_topic(spark, data_dir)))
    return lake.value_feed.read()


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time messages by event version and route late messages to a side table."""
    lake = Lakehouse.for_queries(spark)
    await_termination(
        events.start_redelivery_filter(lake, stream_topic(spark, data_dir))
    )
    return lake.first_deliveries.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch from the topic into the Silver table."""
    lake = Lakehouse.for_queries(spark)
    await_termination(events.start_silver_upsert(lake, stream_topic(spark, data_dir)))
    return lake.silver.read()


def stream_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and late arrivals by event type and five-minute event-time window."""
    lake = Lakehouse.for_queries(spark)
    await_termination(events.start_traffic_monitor(lake, stream_topic(spark, data_dir)))
    return lake.traffic.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each message flagged by the latest registered isolation forest."""
    lake = Lakehouse.for_queries(spark)
    registry = views.table(spark, data_dir, "forest_nodes")
    await_termination(
        events.start_anomaly_alerts(lake, stream_topic(spark, data_dir), registry)
    )
    return lake.anomaly_alerts.read()


def stream_review_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route risky RAG responses to the review queue as they arrive."""
    lake = Lakehouse.for_queries(spark)
    responses = stream_input(spark, data_dir, "insight_responses")
    await_termination(
        answers.start_review_routing(lake, responses, views.anomalies(spark, data_dir))
    )
    return lake.queue.read().select(
        "response_id",
        "review_id",
        "event_id",
        "risk_level",
        "confidence",
        "recommended_action",
        "enrichment_ts",
        "review_status",
        "review_priority",
    )


def stream_hallucination_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each verdict that flags a hallucination within 24 hours of the response."""
    lake = Lakehouse.for_queries(spark)
    responses = stream_input(spark, data_dir, "insight_responses")
    verdicts = stream_input(spark, data_dir, "judge_responses")
    await_termination(answers.start_hallucination_alerts(lake, responses, verdicts))
    return lake.hallucination_alerts.read()
