"""Queries for LLM prompts, responses and response quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from clickmere.jobs import enrichment as jobs
from clickmere.lakehouse import Lakehouse
from clickmere.operators import evaluation, prompts
from clickmere.operators.enrichment import find_unenriched_anomalies
from clickmere.operators.keywords import build_event_contexts, build_keyword_context
from clickmere.operators.ranking import top_rows
from clickmere.plans import views
from clickmere.plans.views import RUN_TIME
from clickmere.schemas import SCORED_COLUMNS


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt requesting an explanation for each anomaly."""
    return prompts.build_insight_prompts(views.anomalies(spark, data_dir))


def rag_prompts(
    spark: SparkSession, data_dir: str, keyword: str = prompts.CONTEXT_KEYWORD
) -> DataFrame:
    """Build a RAG prompt for each anomaly, using context retrieved by a single keyword."""
    context = build_keyword_context(
        views.table(spark, data_dir, "knowledge_chunks"), keyword
    )
    return prompts.build_rag_prompts(views.anomalies(spark, data_dir), lit(context))


def incident_rag_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a RAG prompt for each anomaly from the documents with the most matching terms."""
    anomalies = views.anomalies(spark, data_dir)
    chunks = views.chunks(spark, data_dir)
    with_context = build_event_contexts(
        anomalies, chunks, SCORED_COLUMNS, most_terms_first=True
    )
    return prompts.build_rag_prompts(with_context, col("rag_context"))


def judge_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM judge prompt for each valid RAG answer."""
    return prompts.build_judge_prompts(views.rag_insights(spark, data_dir))


def anomaly_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate non-RAG anomaly insights and publish both valid and invalid rows."""
    responses = views.responses(spark, data_dir)
    anomalies = views.anomalies(spark, data_dir)
    return jobs.enrich_anomalies(Lakehouse.for_queries(spark), responses, anomalies)


def rag_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate RAG anomaly insights and publish only the valid rows."""
    responses = views.responses(spark, data_dir)
    anomalies = views.anomalies(spark, data_dir)
    return jobs.enrich_with_context(Lakehouse.for_queries(spark), responses, anomalies)


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalies without a valid insight; the next run only needs to request these."""
    anomalies = views.anomalies(spark, data_dir).select("event_id", "anomaly_score")
    return find_unenriched_anomalies(
        views.responses(spark, data_dir), anomalies, "insight"
    )


def latest_enriched(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the latest non-RAG insights, including invalid ones."""
    insights = views.insights(spark, data_dir).select(
        "response_id",
        "event_id",
        "anomaly_score",
        "event_summary",
        "risk_level",
        "confidence",
        "structured_output_valid",
        "enrichment_ts",
    )
    return top_rows(insights, count, desc("enrichment_ts"), desc("response_id"))


def enrichment_validity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of non-RAG insights that passed validation."""
    return evaluation.validity_rate(views.insights(spark, data_dir))


def enrichment_eval_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute and log validity and confidence metrics per model and prompt version."""
    insights = views.insights(spark, data_dir)
    entries = jobs.log_evaluation(Lakehouse.for_queries(spark), insights, run_time)
    return entries.drop("total_runtime_seconds", "notes")


def response_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by validation outcome, task, model and prompt version."""
    return evaluation.failure_reasons(views.responses(spark, data_dir))


def rag_risk_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk level and confidence for the same anomalies with and without RAG."""
    baseline = views.insights(spark, data_dir)
    rag_insights = views.rag_insights(spark, data_dir)
    return evaluation.risk_shift(baseline, rag_insights)


def rag_citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each RAG answer cites a document from its retrieved context."""
    chunks = views.table(spark, data_dir, "knowledge_chunks")
    return evaluation.check_citations(views.rag_insights(spark, data_dir), chunks)


def knowledge_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retrievals and citations per document to identify unused documents."""
    chunks = views.table(spark, data_dir, "knowledge_chunks")
    return evaluation.document_usage(views.rag_insights(spark, data_dir), chunks)


def judge_quality_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate judge verdicts and publish them with an overall score, highest first."""
    verdicts = views.judge_responses(spark, data_dir)
    answers = views.rag_insights(spark, data_dir)
    return jobs.publish_quality(Lakehouse.for_queries(spark), verdicts, answers)


def judge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean judge scores and the number of flagged hallucinations."""
    return evaluation.quality_summary(views.quality(spark, data_dir))


def judge_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each judge model's reliability across repeated evaluations of the same answer."""
    return evaluation.regrading_consistency(views.verdicts(spark, data_dir))


def quality_by_source_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate judge scores by cited document to trace low-quality or hallucinated answers."""
    return evaluation.quality_by_document(views.quality(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's self-reported confidence with the judge's quality scores."""
    answers = views.rag_insights(spark, data_dir)
    verdicts = views.verdicts(spark, data_dir)
    return evaluation.calibration(answers, verdicts)
