"""Queries on the review queue and the business impact of the reviewed anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickmere.jobs import reviews as jobs
from clickmere.jobs.workflows import run_answers_to_impact
from clickmere.lakehouse import Lakehouse
from clickmere.operators import review_reports as reports
from clickmere.operators.impact import incident_totals
from clickmere.plans import views
from clickmere.plans.views import RUN_TIME

DEFAULT_QUESTION = (
    "Which anomalies should we look at first, and what should we do about them?"
)

_FINDING = ("event_id", "risk_level", "confidence", "related_incident")
_REVIEW = (
    "review_status",
    "review_priority",
    "reviewer_notes",
    "reviewed_by",
    "review_created_ts",
    "reviewed_ts",
)
_IMPACT = (
    "estimated_revenue_at_risk",
    "affected_sessions_estimate",
    "priority_score",
    "recommended_escalation",
    "impact_simulation_ts",
)


def review_queue_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the queue with a pending review for each medium- or high-risk RAG insight."""
    insights = views.rag_insights(spark, data_dir)
    queue = jobs.rebuild_review_queue(Lakehouse.for_queries(spark), insights, run_time)
    return queue.select(
        "response_id", "review_id", *_FINDING, "recommended_action", *_REVIEW
    )


def review_queue_top_up(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Enqueue medium- and high-risk anomalies not yet in the queue and return the new reviews."""
    insights = views.rag_insights(spark, data_dir)
    lake = views.seed_lakehouse(spark, data_dir, "review_queue")
    new_reviews = jobs.enqueue_new_reviews(lake, insights, run_time)
    id_cols = ["event_id", "response_id", "review_id"]
    return new_reviews.select(*id_cols, "risk_level", "confidence", *_REVIEW)


def review_auto_decide(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Escalate pending high-risk reviews, approve medium-risk ones and return the full queue."""
    queue = jobs.auto_decide(
        views.seed_lakehouse(spark, data_dir, "review_queue"), run_time
    )
    return queue.select("review_id", *_FINDING, "recommended_action", *_REVIEW)


def review_decisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge analyst decisions into the stored queue and return the full queue."""
    decisions = views.table(spark, data_dir, "review_decisions")
    merged = jobs.merge_decisions(
        views.seed_lakehouse(spark, data_dir, "review_queue"), decisions
    )
    return merged.select("review_id", "event_id", *_REVIEW, "applied_decision_id")


def pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending reviews with their queue position: urgent first, then oldest first."""
    detail_cols = [
        *_FINDING,
        "recommended_action",
        "review_priority",
        "review_created_ts",
    ]
    queue = _load_review_queue(spark, data_dir).select(
        "review_id", "review_status", *detail_cols
    )
    return reports.rank_pending_reviews(queue).select(
        "review_id", "queue_position", *detail_cols
    )


def review_turnaround(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute review turnaround percentiles by priority and status.

    Pending reviews are measured up to ``run_time``.
    """
    return reports.turnaround_percentiles(_load_review_queue(spark, data_dir), run_time)


def review_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and outstanding reviews per day and priority to track the backlog."""
    return reports.daily_backlog(_load_review_queue(spark, data_dir))


def outdated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending reviews that analysts can skip because the event is no longer anomalous."""
    return reports.find_outdated_reviews(
        _load_review_queue(spark, data_dir), views.current(spark, data_dir)
    )


def auto_decision_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure analyst agreement with the auto-decision rule to show where it is reliable."""
    return reports.agreement_with_rule(_load_review_queue(spark, data_dir))


def review_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related reviews into cases so that an analyst handles each incident once."""
    return reports.case_groups(_load_review_queue(spark, data_dir))


def anomaly_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row per anomaly, covering scoring, explanation, judging and review."""
    table_names = (
        "scored_events",
        "insight_responses",
        "judge_responses",
        "review_queue",
    )
    return reports.audit_trail(
        *(views.table(spark, data_dir, name) for name in table_names)
    )


def business_impact_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish each review's revenue and sessions at risk, priority and recommended escalation."""
    impact = jobs.publish_impact(
        Lakehouse.for_queries(spark), _load_review_queue(spark, data_dir), run_time
    )
    return impact.select("review_id", *_FINDING, "review_status", *_IMPACT)


def impact_by_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue at risk and escalations by related incident to prioritize response."""
    return incident_totals(views.impact(spark, data_dir))


def ops_assistant_context(
    spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION
) -> DataFrame:
    """Return the impact report in pages of 50 reviews and publish each page with its prompt."""
    impact = views.impact(spark, data_dir)
    pages = jobs.publish_ops_prompts(Lakehouse.for_queries(spark), impact, question)
    return pages.drop("question", "prompt")


def anomaly_to_impact_workflow(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the review queue from raw LLM responses, apply decisions and build the impact table."""
    responses = views.responses(spark, data_dir)
    anomalies = views.anomalies(spark, data_dir)
    impact = run_answers_to_impact(
        Lakehouse.for_queries(spark), responses, anomalies, run_time
    )
    return impact.select(
        "response_id", *_FINDING, "review_status", "review_priority", *_IMPACT
    )


def _load_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.table(spark, data_dir, "review_queue")
