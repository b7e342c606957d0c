"""Multi-job workflows to be run by a scheduler.

A failing step raises an exception, which stops the workflow. Every step is idempotent, so a
workflow can be resumed by rerunning it.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickmere.jobs.enrichment import enrich_with_context
from clickmere.jobs.events import monitor_silver, rebuild_silver
from clickmere.jobs.knowledge import (
    publish_embeddings,
    publish_tfidf_index,
    refresh_knowledge_base,
)
from clickmere.jobs.reviews import auto_decide, rebuild_review_queue, publish_impact
from clickmere.jobs.scoring import publish_predictions, train_and_register
from clickmere.lakehouse import Lakehouse
from clickmere.operators.forest import get_latest_version
from clickmere.operators.knowledge import drop_stale_embeddings
from clickmere.streaming.events import start_bronze_ingest
from clickmere.streaming.runner import await_termination


def run_hourly_ingest(
    lake: Lakehouse, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Ingest available messages, rebuild Silver from all of Bronze, monitor it and return it."""
    await_termination(start_bronze_ingest(lake, messages))
    silver = rebuild_silver(lake, lake.bronze.read(), run_time)
    monitor_silver(lake, silver, run_time)
    return silver


def run_topic_to_gold(
    lake: Lakehouse, messages: DataFrame, run_time: datetime
) -> DataFrame:
    """Ingest messages, rebuild Silver, train and register a forest, and return its predictions."""
    await_termination(start_bronze_ingest(lake, messages))
    silver = rebuild_silver(lake, lake.bronze.read(), run_time)
    forest = train_and_register(lake, silver, run_time)
    version = get_latest_version(forest)
    predictions = publish_predictions(lake, silver, forest, run_time, version)
    return predictions.withColumn("model_version", lit(version).cast("bigint"))


def run_knowledge_refresh(
    lake: Lakehouse, files: DataFrame, embeddings: DataFrame | None, run_time: datetime
) -> None:
    """Merge ``files`` into the chunks table and refresh the TF-IDF and embedding tables.

    If existing ``embeddings`` are provided, those of changed or deleted chunks are dropped.
    Changed and new chunks are then recorded as needing an embedding.
    """
    refresh_knowledge_base(lake, files, run_time)
    chunks = lake.chunks.read()
    publish_tfidf_index(lake, chunks)
    if embeddings is not None:
        publish_embeddings(lake, chunks, drop_stale_embeddings(chunks, embeddings))


def run_answers_to_impact(
    lake: Lakehouse, responses: DataFrame, anomalies: DataFrame, run_time: datetime
) -> DataFrame:
    """Validate answers, enqueue and auto-resolve risky ones, and return their business impact."""
    rag_insights = enrich_with_context(lake, responses, anomalies)
    rebuild_review_queue(lake, rag_insights, run_time)
    return publish_impact(lake, auto_decide(lake, run_time), run_time)
