"""Business impact estimates and escalation recommendations for reviewed anomalies."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    struct,
    trim,
    when,
)

from clickmere.functions.text import format_fixed_point, format_labelled_values
from clickmere.operators.ordering import concat_page_text, paginate
from clickmere.operators.reviews import map_risk_level

# Planning estimates per risk level; "other" is the default for any unlisted or null level.
REVENUE_BY_RISK_LEVEL = {"high": 5000.0, "medium": 1500.0, "other": 250.0}
AFFECTED_SESSIONS = {"high": 250, "medium": 75, "other": 10}
PRIORITY_BONUS = {"high": 50, "medium": 25, "other": 5}
ESCALATION_RECOMMENDATIONS = {
    "high": "escalate_to_operations",
    "medium": "monitor_and_review",
    "other": "log_only",
}

# Reviews at or above this priority score are escalated regardless of risk level.
ESCALATION_THRESHOLD = 100

REVIEWS_PER_PAGE = 50


def with_impact(review_queue: DataFrame, run_time: datetime) -> DataFrame:
    """Add revenue at risk, affected sessions, priority score and recommended escalation."""
    priority = col("confidence") * 100 + _map_risk_with_default(PRIORITY_BONUS)
    recommendation = when(
        priority >= ESCALATION_THRESHOLD, ESCALATION_RECOMMENDATIONS["high"]
    ).otherwise(_map_risk_with_default(ESCALATION_RECOMMENDATIONS))
    return review_queue.withColumns(
        {
            "estimated_revenue_at_risk": _map_risk_with_default(REVENUE_BY_RISK_LEVEL),
            "affected_sessions_estimate": _map_risk_with_default(AFFECTED_SESSIONS),
            "priority_score": priority,
            "recommended_escalation": recommendation,
            "impact_simulation_ts": lit(run_time),
        }
    )


def incident_totals(impact: DataFrame) -> DataFrame:
    """Aggregate impact by trimmed, lowercased incident, including its highest-priority review."""
    incident = lower(trim(coalesce("related_incident", lit(""))))
    return impact.groupBy(incident.alias("incident")).agg(
        count("*").alias("reviews"),
        count_distinct("event_id").alias("event_count"),
        F.sum("estimated_revenue_at_risk").alias("revenue_at_risk"),
        F.sum("affected_sessions_estimate").alias("affected_sessions"),
        count_if(
            col("recommended_escalation") == ESCALATION_RECOMMENDATIONS["high"]
        ).alias("escalations"),
        F.min(struct(*_priority_sort_keys()))["review_id"].alias("top_review_id"),
    )


def build_context_pages(
    impact: DataFrame, page_size: int = REVIEWS_PER_PAGE
) -> DataFrame:
    """Format impact rows as prompt context, paginated per recommendation in priority order."""
    fields = {
        "Event ID": col("event_id"),
        "Risk Level": col("risk_level"),
        "Confidence": format_fixed_point(col("confidence"), 2),
        "Related Incident": col("related_incident"),
        "Review Status": col("review_status"),
        "Estimated Revenue at Risk": format_fixed_point(
            col("estimated_revenue_at_risk"), 2
        ),
        "Affected Sessions Estimate": col("affected_sessions_estimate"),
        "Priority Score": format_fixed_point(col("priority_score"), 2),
        "Recommended Escalation": col("recommended_escalation"),
    }
    review_text = concat(
        lit("\n"),
        format_labelled_values(fields, after_label=": ", between="\n"),
        lit("\n"),
    )
    formatted_reviews = impact.select(
        "recommended_escalation",
        "priority_score",
        "review_id",
        review_text.alias("block"),
    )
    return paginate(
        formatted_reviews, ["recommended_escalation"], page_size, *_priority_sort_keys()
    ).agg(
        count("*").alias("reviews"),
        concat_page_text(col("block"), "\n").alias("ops_context"),
    )


def _map_risk_with_default(values_by_risk: dict[str, object]) -> Column:
    return coalesce(map_risk_level(values_by_risk), lit(values_by_risk["other"]))


def _priority_sort_keys() -> list[Column]:
    """Return ascending sort keys: highest priority first, nulls last, ties broken by review ID."""
    score = col("priority_score")
    return [score.isNull(), -score, col("review_id")]
