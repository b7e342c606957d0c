"""Join LLM responses to their anomalies, and judge verdicts to the responses they evaluate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, lit, when

from clickmere.functions.numbers import rounded_ratio
from clickmere.operators.answers import (
    INSIGHT_SCHEMA,
    RAG_SCHEMA,
    TASK_SCHEMAS,
    VERDICT_SCHEMA,
    is_valid,
    validate,
)
from clickmere.operators.joins import lookup_join
from clickmere.operators.ranking import latest_per_key, deduplicate_by_key
from clickmere.schemas import SCORED_COLUMNS

GRADES = ("relevance_score", "groundedness_score", "completeness_score")


def validate_responses(responses: DataFrame, task: str) -> DataFrame:
    """Validate a task's responses against its schema and deduplicate by ``response_id``."""
    task_responses = responses.filter(col("task") == task)
    return deduplicate_by_key(
        validate(task_responses, TASK_SCHEMAS[task]), ["response_id"]
    )


def join_responses_to_anomalies(
    responses: DataFrame, anomalies: DataFrame, task: str
) -> DataFrame:
    """Validate responses and inner join them to ``anomalies``, keeping invalid responses."""
    events = anomalies.select(*SCORED_COLUMNS)
    return lookup_join(validate_responses(responses, task), events, ["event_id"])


def to_insights(answers: DataFrame) -> DataFrame:
    """Project non-RAG answers to the enriched table schema, with an error message if invalid."""
    error_message = when(~is_valid(), concat(lit("invalid answer: "), "outcome"))
    return answers.select(
        "response_id",
        *SCORED_COLUMNS,
        *INSIGHT_SCHEMA,
        is_valid().alias("structured_output_valid"),
        error_message.alias("error_message"),
        "raw_response",
        "llm_model",
        "prompt_version",
        "enrichment_ts",
    )


def to_rag_insights(answers: DataFrame) -> DataFrame:
    """Project valid RAG answers to the RAG enriched table schema."""
    return answers.filter(is_valid()).select(
        "response_id",
        *SCORED_COLUMNS,
        *RAG_SCHEMA,
        "llm_model",
        "prompt_version",
        "rag_context",
        "raw_response",
        lit(True).alias("structured_output_valid"),
        lit("").alias("error_message"),
        "enrichment_ts",
    )


def rejected_answers(answers: DataFrame) -> DataFrame:
    """Return invalid answers with their rejection ``reason`` and raw response."""
    metadata_cols = [
        "response_id",
        "event_id",
        "llm_model",
        "prompt_version",
        "enrichment_ts",
    ]
    return answers.filter(~is_valid()).selectExpr(
        *metadata_cols, "outcome AS reason", "raw_response"
    )


def validate_verdicts(judge_responses: DataFrame) -> DataFrame:
    """Validate judge responses against the verdict schema and deduplicate by ``judge_id``."""
    return deduplicate_by_key(validate(judge_responses, VERDICT_SCHEMA), ["judge_id"])


def join_verdicts_to_insights(
    judge_responses: DataFrame, rag_insights: DataFrame
) -> DataFrame:
    """Validate verdicts and inner join them to ``rag_insights``, keeping invalid verdicts."""
    insights = rag_insights.select(
        "response_id", "event_id", "source_document", "related_incident", "risk_level"
    )
    return lookup_join(validate_verdicts(judge_responses), insights, ["response_id"])


def score_valid_verdicts(verdicts: DataFrame) -> DataFrame:
    """Filter to valid verdicts and add their mean grade as ``overall_quality_score``."""
    overall_score = rounded_ratio(sum(map(col, GRADES)), lit(len(GRADES)))
    return verdicts.filter(is_valid()).withColumn(
        "overall_quality_score", overall_score
    )


def to_quality_scores(verdicts: DataFrame) -> DataFrame:
    """Score valid verdicts and project them to the quality table schema."""
    return score_valid_verdicts(verdicts).select(
        "judge_id",
        "response_id",
        "event_id",
        "source_document",
        "related_incident",
        "risk_level",
        *GRADES,
        "overall_quality_score",
        *(name for name in VERDICT_SCHEMA if name not in GRADES),
        "judge_model",
        "eval_version",
        "evaluation_ts",
    )


def rejected_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return invalid verdicts with their rejection ``reason`` and raw response."""
    metadata_cols = [
        "judge_id",
        "response_id",
        "judge_model",
        "eval_version",
        "evaluation_ts",
    ]
    return verdicts.filter(~is_valid()).selectExpr(
        *metadata_cols, "outcome AS reason", "raw_response"
    )


def latest_answers(insights: DataFrame) -> DataFrame:
    """Return the latest answer for each event."""
    return latest_per_key(insights, ["event_id"], "enrichment_ts", "response_id")


def find_unenriched_anomalies(
    responses: DataFrame, anomalies: DataFrame, task: str
) -> DataFrame:
    """Return anomalies that have no valid answer for ``task``, with their failed attempt count."""
    attempts = (
        validate_responses(responses, task)
        .groupBy("event_id")
        .agg(
            bool_or(is_valid()).alias("answered"),
            count("*").alias("failed_attempts"),
            F.max("enrichment_ts").alias("last_attempt_ts"),
        )
    )
    return (
        anomalies.join(attempts, "event_id", "left")
        .filter("answered IS NOT TRUE")
        .fillna(0, "failed_attempts")
        .drop("answered")
    )
