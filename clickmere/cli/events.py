"""Commands that ingest topic events into Bronze and Silver and run streaming queries."""

from datetime import datetime

from pyspark.sql import DataFrame

from clickmere.cli.choices import get_choice
from clickmere.jobs import events as jobs
from clickmere.jobs.workflows import run_hourly_ingest, run_topic_to_gold
from clickmere.lakehouse import Lakehouse
from clickmere.operators.messages import parse_messages
from clickmere.operators.scores import current_anomalies
from clickmere.sources.inputs import read_input, stream_input
from clickmere.sources.topic import stream_topic
from clickmere.streaming import answers as answer_streams
from clickmere.streaming import events as event_streams
from clickmere.streaming.runner import await_termination


def hourly_ingest(lake: Lakehouse, data: str, run_time: datetime) -> DataFrame:
    """Ingest the topic into Bronze, rebuild Silver, and print the monitor log."""
    run_hourly_ingest(lake, stream_topic(lake.spark, data), run_time)
    return jobs.read_monitor_history(lake)


def topic_to_gold(lake: Lakehouse, data: str, run_time: datetime) -> DataFrame:
    """Ingest the topic, rebuild Silver, train an isolation forest, and print the top anomalies."""
    predictions = run_topic_to_gold(lake, stream_topic(lake.spark, data), run_time)
    return predictions.orderBy("anomaly_score")


def merge_messages(lake: Lakehouse, data: str) -> DataFrame:
    """Upsert archived messages into Silver and print the number of changed events per action."""
    messages = read_input(lake.spark, data, "topic_messages")
    return (
        jobs.merge_into_silver(lake, parse_messages(messages)).groupBy("action").count()
    )


def quarantine(lake: Lakehouse, data: str) -> DataFrame:
    """Accept or quarantine archived messages and print counts by rejection reason."""
    jobs.route_messages(lake, read_input(lake.spark, data, "topic_messages"))
    return lake.quarantined_messages.read().groupBy("reason").count()


def backfill_monitor(
    lake: Lakehouse, data: str, first_run: datetime, runs: int
) -> DataFrame:
    """Backfill hourly monitor log entries from archived messages and print the log."""
    jobs.backfill_monitor_log(
        lake, read_input(lake.spark, data, "topic_messages"), first_run, runs
    )
    return jobs.read_monitor_history(lake)


def stream(lake: Lakehouse, name: str, data: str, interval: str | None = None) -> None:
    """Run a streaming query over available data, or until stopped if an interval is given."""

    def topic_stream() -> DataFrame:
        return stream_topic(lake.spark, data)

    def input_stream(table_name: str) -> DataFrame:
        return stream_input(lake.spark, data, table_name)

    launchers = {
        "bronze": lambda: event_streams.start_bronze_ingest(
            lake, topic_stream(), interval
        ),
        "silver": lambda: event_streams.start_silver_upsert(
            lake, topic_stream(), interval
        ),
        "values": lambda: event_streams.start_value_feed(
            lake, topic_stream(), interval
        ),
        "preview": lambda: event_streams.start_console_preview(
            topic_stream(), interval
        ),
        "traffic": lambda: event_streams.start_traffic_monitor(
            lake, topic_stream(), interval
        ),
        "redeliveries": lambda: event_streams.start_redelivery_filter(
            lake, topic_stream(), interval
        ),
        "anomalies": lambda: event_streams.start_anomaly_alerts(
            lake, topic_stream(), lake.forests.read(), interval
        ),
        "reviews": lambda: answer_streams.start_review_routing(
            lake,
            input_stream("insight_responses"),
            current_anomalies(lake.scored.read()),
            interval,
        ),
        "hallucinations": lambda: answer_streams.start_hallucination_alerts(
            lake,
            input_stream("insight_responses"),
            input_stream("judge_responses"),
            interval,
        ),
    }
    await_termination(get_choice(launchers, name)())


COMMANDS = (
    hourly_ingest,
    topic_to_gold,
    merge_messages,
    quarantine,
    backfill_monitor,
    stream,
)
