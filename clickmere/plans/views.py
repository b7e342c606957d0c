"""Views derived from the input tables and shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmere.lakehouse import Lakehouse
from clickmere.operators import enrichment
from clickmere.operators.cleansing import cleanse
from clickmere.operators.impact import with_impact
from clickmere.operators.knowledge import (
    EMBEDDING_DIMENSIONS,
    join_chunk_embeddings,
    filter_valid_embeddings,
)
from clickmere.operators.messages import parse_messages
from clickmere.operators.scores import current_anomalies, current_scores
from clickmere.schemas import INPUT_SCHEMAS
from clickmere.sources.inputs import read_input, spread

# Default run timestamp, fixed so that query results are reproducible.
RUN_TIME = datetime(2025, 4, 8, tzinfo=UTC)
# Fixed run timestamp for queries that ingest the topic first.
INGEST_TIME = datetime(2025, 4, 11, tzinfo=UTC)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema from a lakehouse or a plain directory."""
    lake_table = Lakehouse(spark, data_dir).tables().get(name)
    if lake_table and lake_table.exists():
        return lake_table.read().to(StructType.fromDDL(INPUT_SCHEMAS[name]))
    return read_input(spark, data_dir, name)


def seed_lakehouse(spark: SparkSession, data_dir: str, *table_names: str) -> Lakehouse:
    """Return the query lakehouse, seeding each named table from its input table if missing."""
    lake = Lakehouse.for_queries(spark)
    for name in table_names:
        if not lake.tables()[name].exists():
            lake.tables()[name].append(table(spark, data_dir, name))
    return lake


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages, repartitioning if needed for parallel parsing."""
    return spread(table(spark, data_dir, "topic_messages"))


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic messages with their parsed event fields."""
    return parse_messages(messages(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver table if it exists; otherwise cleanse the Bronze events on the fly."""
    silver_table = Lakehouse(spark, data_dir).silver
    return (
        silver_table.read()
        if silver_table.exists()
        else cleanse(table(spark, data_dir, "bronze_events"))
    )


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored event's record from its latest inference run."""
    return current_scores(table(spark, data_dir, "scored_events"))


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events flagged as anomalous by their latest inference run."""
    return current_anomalies(table(spark, data_dir, "scored_events"))


def chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the knowledge chunks, repartitioning if needed for parallel text processing."""
    return spread(table(spark, data_dir, "knowledge_chunks"))


def embedded(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Join knowledge chunks to valid embeddings of the given size, dropping unmatched chunks."""
    embeddings = table(spark, data_dir, "embedding_responses")
    return join_chunk_embeddings(
        table(spark, data_dir, "knowledge_chunks"), embeddings, dimensions
    )


def embedded_questions(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return the saved questions that have a valid embedding of the given size."""
    return filter_valid_embeddings(
        table(spark, data_dir, "search_questions"), dimensions
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw LLM responses for events."""
    return spread(table(spark, data_dir, "insight_responses"))


def judge_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw LLM judge responses."""
    return spread(table(spark, data_dir, "judge_responses"))


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-RAG insights for anomalies, including those that failed validation."""
    return enrichment.to_insights(_anomaly_answers(spark, data_dir, "insight"))


def rag_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid RAG insights for anomalies."""
    return enrichment.to_rag_insights(_anomaly_answers(spark, data_dir, "rag"))


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid judge verdicts, regardless of which response they evaluate."""
    return enrichment.score_valid_verdicts(
        enrichment.validate_verdicts(judge_responses(spark, data_dir))
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality scores from valid verdicts on valid RAG insights for anomalies."""
    raw_verdicts_df = judge_responses(spark, data_dir)
    insights_df = rag_insights(spark, data_dir)
    return enrichment.to_quality_scores(
        enrichment.join_verdicts_to_insights(raw_verdicts_df, insights_df)
    )


def impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews with their business impact."""
    return with_impact(table(spark, data_dir, "review_queue"), RUN_TIME)


def _anomaly_answers(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return enrichment.join_responses_to_anomalies(
        responses(spark, data_dir), anomalies(spark, data_dir), task
    )
