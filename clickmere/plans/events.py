"""Queries for the ingestion pipeline from the topic through Bronze to Silver."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, length, lit

from clickmere.functions.numbers import read_double
from clickmere.jobs import events as jobs
from clickmere.jobs.workflows import run_hourly_ingest
from clickmere.lakehouse import Lakehouse
from clickmere.operators import cleansing, duplication, lateness, offsets
from clickmere.operators.messages import schema_drift
from clickmere.operators.ranking import top_rows
from clickmere.plans import views
from clickmere.plans.views import INGEST_TIME, RUN_TIME
from clickmere.session import checkpoint
from clickmere.sources.topic import stream_topic


def bronze_newest_events(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the latest raw Bronze events to check ingestion freshness."""
    tie_breakers = map(asc_nulls_last, ("event_id", "event_type", "value"))
    bronze = views.table(spark, data_dir, "bronze_events")
    return top_rows(bronze, count, desc("timestamp"), *tie_breakers)


def silver_cleanse(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the Silver table from the latest valid version of each Bronze event."""
    bronze = views.table(spark, data_dir, "bronze_events")
    return jobs.rebuild_silver(Lakehouse.for_queries(spark), bronze, run_time)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into Silver and return each event with its merge ``action``."""
    lake = Lakehouse.for_queries(spark)
    lake.silver.replace(views.silver(spark, data_dir))
    changes = jobs.merge_into_silver(lake, views.parsed_messages(spark, data_dir))
    merged = lake.silver.read().join(
        changes.select("event_id", "action"), "event_id", "left"
    )
    return merged.fillna("unchanged", "action")


def silver_late_monitor(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count Silver events older than five minutes and return the monitor log."""
    lake = Lakehouse.for_queries(spark)
    jobs.monitor_silver(lake, views.silver(spark, data_dir), run_time)
    return jobs.read_monitor_history(lake)


def hourly_ingest_workflow(
    spark: SparkSession, data_dir: str, run_time: datetime = INGEST_TIME
) -> DataFrame:
    """Run one hourly ingest on top of existing Bronze rows; return Silver with an ``is_late`` flag."""
    lake = views.seed_lakehouse(spark, data_dir, "bronze_events")
    silver = run_hourly_ingest(lake, stream_topic(spark, data_dir), run_time)
    return silver.withColumn("is_late", lateness.is_stale(run_time))


def silver_newest_events(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest Silver events to check the freshness of cleansed data."""
    return top_rows(views.silver(spark, data_dir), count, desc("timestamp"), "event_id")


def silver_recent_clicks(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 4, 1, tzinfo=UTC),
    count: int = 50,
) -> DataFrame:
    """Write Silver and return the latest clicks since a date, scanning only the click partition."""
    silver = Lakehouse.for_queries(spark).silver.replace(views.silver(spark, data_dir))
    clicks = silver.filter((col("event_type") == "click") & (col("timestamp") >= since))
    return top_rows(clicks, count, desc("timestamp"), "event_id")


def silver_recent_or_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring inputs for an on-time run (last day) and a much later run (latest events)."""
    silver = checkpoint(views.silver(spark, data_dir))
    recent_events, fallback_events = (
        cleansing.get_recent_or_latest_events(silver, run_time).select(
            lit(run_time).alias("run_time"), "*"
        )
        for run_time in (RUN_TIME, datetime(2030, 1, 1, tzinfo=UTC))
    )
    return recent_events.unionByName(fallback_events)


def bronze_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and return each event version with the time it was superseded."""
    return cleansing.build_version_history(
        views.table(spark, data_dir, "bronze_events")
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze with Silver by counting the rows removed by each cleansing rule."""
    return cleansing.summarize_cleansing(views.table(spark, data_dir, "bronze_events"))


def feature_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with missing model features in Bronze and Silver."""
    bronze = views.table(spark, data_dir, "bronze_events")
    layers = {
        "bronze": bronze.withColumn("value", read_double(col("value"))),
        "silver": cleansing.cleanse(bronze),
    }
    bronze_counts, silver_counts = (
        cleansing.count_missing_features(events).select(lit(layer).alias("layer"), "*")
        for layer, events in layers.items()
    )
    return bronze_counts.unionByName(silver_counts)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Bronze rows with approximate distinct IDs per day and trailing week to track duplicates."""
    return duplication.distinct_events_by_day(
        views.table(spark, data_dir, "bronze_events")
    )


def approx_hot_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with at least 0.1% of Bronze rows; Silver deduplicates each to one row."""
    return duplication.hot_event_ids(views.table(spark, data_dir, "bronze_events"))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each message and return the quarantined rows with their reasons."""
    lake = Lakehouse.for_queries(spark)
    jobs.route_messages(lake, views.messages(spark, data_dir))
    size = length("payload").cast("bigint")
    return (
        lake.quarantined_messages.read()
        .withColumn("payload_bytes", size)
        .drop("payload")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed payload keys and JSON types with their first-seen and last-seen timestamps."""
    return schema_drift(views.messages(spark, data_dir))


def sender_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sender that cleansing drops as unidentified, redelivered or superseded."""
    rules = {"unidentified": col("event_id").isNull() | col("timestamp").isNull()}
    report = cleansing.reconcile_row_counts(
        views.parsed_messages(spark, data_dir), ["msg_key"], rules
    )
    return report.selectExpr(
        "msg_key",
        "all_rows AS messages",
        *rules,
        "distinct_events",
        "redelivered",
        "superseded"
    )


def ingest_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from event time to broker arrival per hour."""
    return lateness.hourly_delays(views.parsed_messages(spark, data_dir))


def lateness_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic partition that watermark delays of 1 to 120 minutes would drop."""
    return offsets.count_watermark_drops(
        views.parsed_messages(spark, data_dir), [1, 5, 30, 120]
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps per topic partition, which may indicate data loss before ingestion."""
    return offsets.offset_gaps(views.table(spark, data_dir, "topic_messages"))


def monitor_history_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 4, 8, 0, 30, 15, tzinfo=UTC),
    runs: int = 72,
) -> DataFrame:
    """Backfill the hourly monitor log from the messages available as of each past run."""
    lake = Lakehouse.for_queries(spark)
    jobs.backfill_monitor_log(lake, views.messages(spark, data_dir), first_run, runs)
    return lake.monitor_log.read().drop("healthy")
