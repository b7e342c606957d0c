"""Evaluation reports on LLM response quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    rint,
    size,
    when,
)

from clickmere.functions.numbers import rounded_ratio
from clickmere.operators.answers import INSIGHT_SCHEMA, RISK_LEVELS
from clickmere.operators.context import extract_source_documents
from clickmere.operators.enrichment import GRADES, validate_responses, latest_answers
from clickmere.operators.joins import lookup_join
from clickmere.operators.ranking import latest_per_key


def validity_rate(insights: DataFrame) -> DataFrame:
    """Return a single row with the percentage of answers flagged as valid."""
    total_count = count("*")
    valid_count = count_if("structured_output_valid")
    return insights.agg(
        total_count.alias("total_rows"),
        valid_count.alias("valid_outputs"),
        rounded_ratio(valid_count * 100, total_count).alias(
            "structured_output_validity_pct"
        ),
    )


def enrichment_metrics(insights: DataFrame) -> DataFrame:
    """Aggregate validity and confidence metrics by model and prompt version.

    Validity is recomputed from the answer fields to cross-check the stored flag.
    """
    is_valid = col("risk_level").isin(*RISK_LEVELS) & col("confidence").between(0, 1)
    for name in INSIGHT_SCHEMA:
        is_valid &= col(name).isNotNull()
    total_count = count("*")
    valid_count = count_if(is_valid)
    metrics = insights.groupBy("llm_model", "prompt_version").agg(
        total_count.alias("total_rows"),
        valid_count.alias("valid_outputs"),
        (total_count - valid_count).alias("invalid_outputs"),
        (100 * valid_count / total_count).alias("structured_output_validity_pct"),
        avg("confidence").alias("avg_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )
    return metrics.fillna(0.0)


def failure_reasons(responses: DataFrame) -> DataFrame:
    """Count total and code-fenced responses by task, model, prompt version and outcome."""
    group_cols = ["task", "llm_model", "prompt_version", "outcome"]
    plain_responses, rag_responses = (
        validate_responses(responses, task).select(*group_cols, "fenced")
        for task in ("insight", "rag")
    )
    return (
        plain_responses.unionByName(rag_responses)
        .groupBy(*group_cols)
        .agg(count("*").alias("responses"), count_if("fenced").alias("fenced"))
    )


def risk_shift(insights: DataFrame, rag_insights: DataFrame) -> DataFrame:
    """Cross-tabulate the risk levels of each event's latest valid non-RAG and RAG answers."""

    def get_latest_risk(answers: DataFrame, prefix: str) -> DataFrame:
        return latest_answers(answers).selectExpr(
            "event_id",
            f"risk_level AS {prefix}_risk",
            f"confidence AS {prefix}_confidence",
        )

    return (
        get_latest_risk(insights.filter("structured_output_valid"), "plain")
        .join(get_latest_risk(rag_insights, "rag"), "event_id")
        .groupBy("plain_risk", "rag_risk")
        .agg(
            count("*").alias("event_count"),
            avg("plain_confidence").alias("avg_plain_confidence"),
            avg("rag_confidence").alias("avg_rag_confidence"),
        )
    )


def check_citations(rag_insights: DataFrame, chunks: DataFrame) -> DataFrame:
    """Classify each answer's cited document as retrieved, known but not retrieved, or unknown."""
    citations = rag_insights.withColumn(
        "shown", extract_source_documents(col("rag_context"))
    )
    known_docs = chunks.selectExpr(
        "source_doc AS source_document", "true AS is_known"
    ).distinct()
    verdict = (
        when(array_contains("shown", col("source_document")), "shown")
        .when(col("is_known"), "known_not_shown")
        .otherwise("unknown")
    )
    return lookup_join(citations, known_docs, ["source_document"], "left").select(
        "response_id",
        "event_id",
        "source_document",
        size("shown").alias("shown_docs"),
        verdict.alias("verdict"),
    )


def document_usage(rag_insights: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per document of the knowledge base, how many answers were shown it and how many cite it."""
    referenced_docs = array_union("shown", array("source_document"))
    is_cited = col("source_doc") == col("source_document")
    usage = (
        rag_insights.withColumn("shown", extract_source_documents(col("rag_context")))
        .withColumn("source_doc", explode(referenced_docs))
        .groupBy("source_doc")
        .agg(
            count_if(array_contains("shown", col("source_doc"))).alias("times_shown"),
            count_if(is_cited).alias("times_cited"),
            F.max(when(is_cited, col("enrichment_ts"))).alias("last_cited_ts"),
        )
    )
    documents = chunks.groupBy("source_doc").agg(count("*").alias("chunks"))
    return documents.join(usage, "source_doc", "left").fillna(0)


def quality_summary(quality_scores: DataFrame) -> DataFrame:
    """Return a single row with the mean grades and hallucination count across all verdicts."""
    verdict_count = count("*")
    score_sum_hundredths = F.sum(
        rint(col("overall_quality_score") * 100).cast("bigint")
    )
    return quality_scores.agg(
        verdict_count.alias("evaluated_outputs"),
        *(
            rounded_ratio(F.sum(name), verdict_count).alias(f"avg_{name}")
            for name in GRADES
        ),
        rounded_ratio(score_sum_hundredths, verdict_count * 100).alias(
            "avg_overall_quality_score"
        ),
        count_if("hallucination_detected").alias("hallucination_flags"),
    )


def quality_by_document(quality_scores: DataFrame) -> DataFrame:
    """Aggregate quality metrics by cited document, using each answer's latest verdict."""
    latest_verdicts = _latest_verdicts(quality_scores)
    return latest_verdicts.groupBy("source_document").agg(
        count("*").alias("judged_answers"),
        count_distinct("event_id").alias("event_count"),
        avg("groundedness_score").alias("avg_groundedness"),
        *_quality_aggregates(),
    )


def regrading_consistency(verdicts: DataFrame) -> DataFrame:
    """Measure each judge model's consistency on answers it graded more than once."""
    quality_score = col("overall_quality_score")
    has_hallucination = col("hallucination_detected")
    answer_stats = verdicts.groupBy("judge_model", "response_id").agg(
        count("*").alias("verdicts"),
        (F.max(quality_score) - F.min(quality_score)).alias("spread"),
        (bool_or(has_hallucination) == bool_and(has_hallucination)).alias(
            "is_unanimous"
        ),
    )
    return (
        answer_stats.filter(col("verdicts") > 1)
        .groupBy("judge_model")
        .agg(
            count("*").alias("regraded_answers"),
            avg("spread").alias("avg_quality_spread"),
            F.max("spread").alias("max_quality_spread"),
            avg(col("is_unanimous").cast("int")).alias("hallucination_agreement"),
        )
    )


def calibration(rag_insights: DataFrame, quality_scores: DataFrame) -> DataFrame:
    """Aggregate the latest verdicts by model and self-reported confidence, in bins of width 0.1."""
    bin_edges = lit([i / 10 for i in range(1, 10)])
    bin_index = size(F.filter(bin_edges, lambda edge: edge <= col("confidence")))
    verdicts = _latest_verdicts(quality_scores).select(
        "response_id", "judge_id", "overall_quality_score", "hallucination_detected"
    )
    return (
        rag_insights.select(
            "response_id", "llm_model", "confidence", bin_index.alias("confidence_band")
        )
        .join(verdicts, "response_id", "left")
        .groupBy("llm_model", "confidence_band")
        .agg(
            count("*").alias("answers"),
            avg("confidence").alias("avg_confidence"),
            count("judge_id").alias("judged_answers"),
            *_quality_aggregates(),
        )
    )


def _latest_verdicts(quality_scores: DataFrame) -> DataFrame:
    return latest_per_key(quality_scores, ["response_id"], "evaluation_ts", "judge_id")


def _quality_aggregates() -> list[Column]:
    return [
        avg("overall_quality_score").alias("avg_overall_quality"),
        avg(col("hallucination_detected").cast("int")).alias("hallucination_rate"),
    ]
