"""Review queue where analysts approve, escalate or dismiss risky anomalies."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, struct, when

from clickmere.operators.joins import lookup_join
from clickmere.operators.ranking import latest_per_key

PENDING = "pending"
DECISIONS = ("approved", "escalated", "dismissed")
DECISION_COLUMNS = ("review_status", "reviewer_notes", "reviewed_by", "reviewed_ts")

# Maps each risk level that requires review to its priority.
PRIORITIES = {"high": "urgent", "medium": "normal"}

# Values written by automatic decisions: status and note per risk level, and the reviewer name.
AUTO_STATUSES = {"high": "escalated", "medium": "approved"}
AUTO_NOTES = {
    "high": "Escalated due to high AI-assessed risk and related incident context.",
    "medium": "Approved for monitoring. AI recommendation reviewed and accepted.",
}
AUTO_ANALYST = "portfolio_demo_analyst"


def map_risk_level(mapping: dict[str, object]) -> Column:
    """Look up ``risk_level`` in ``mapping``, returning null for unmapped levels."""
    risk = col("risk_level")
    return coalesce(*(when(risk == level, value) for level, value in mapping.items()))


def open_reviews(rag_insights: DataFrame, run_time: datetime) -> DataFrame:
    """Create a pending review for each high- or medium-risk answer.

    ``review_id`` is a hash of the response and event IDs, so it is stable across task retries
    and reruns.
    """
    return rag_insights.filter(col("risk_level").isin(*PRIORITIES)).withColumns(
        {
            "review_id": sha2(concat_ws(":", "response_id", "event_id"), 256),
            "review_status": lit(PENDING),
            "review_priority": map_risk_level(PRIORITIES),
            "reviewer_notes": lit(""),
            "reviewed_by": lit(""),
            "review_created_ts": lit(run_time),
            "reviewed_ts": lit(None).cast("timestamp"),
        }
    )


def decide_by_risk(
    queue: DataFrame, run_time: datetime, analyst: str = AUTO_ANALYST
) -> DataFrame:
    """Automatically approve or escalate pending reviews based on their risk level.

    Previously decided reviews are also affected: ``reviewer_notes`` is overwritten on every high-
    or medium-risk review, and ``reviewed_by`` and ``reviewed_ts`` on every approved or escalated
    review.
    """
    auto_status = when(col("review_status") == PENDING, map_risk_level(AUTO_STATUSES))
    is_approved_or_escalated = coalesce(auto_status, "review_status").isin(
        *AUTO_STATUSES.values()
    )
    updates = {
        "review_status": auto_status,
        "reviewer_notes": map_risk_level(AUTO_NOTES),
        "reviewed_by": when(is_approved_or_escalated, analyst),
        "reviewed_ts": when(is_approved_or_escalated, run_time),
    }
    return queue.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )


def with_decision_rejection_reason(decisions: DataFrame, queue: DataFrame) -> DataFrame:
    """Validate decisions against the queue and add a rejection ``reason`` (null if valid)."""
    known_ids = queue.select("review_id", lit(True).alias("is_known"))
    reason = coalesce(
        _decision_validation_error(), when(col("is_known").isNull(), "unknown_review")
    )
    joined = lookup_join(decisions, known_ids, ["review_id"], "left")
    return joined.select(*decisions.columns, reason.alias("reason"))


def apply_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update each review with its latest valid decision, if newer than the stored one.

    ``applied_decision_id`` identifies the decision that updated the row, or is null if none did.
    """
    valid_decisions = decisions.filter(_decision_validation_error().isNull())
    latest_decisions = latest_per_key(
        valid_decisions, ["review_id"], "reviewed_ts", "decision_id"
    ).select("review_id", struct("decision_id", *DECISION_COLUMNS).alias("decision"))
    stored_ts = col("reviewed_ts")
    should_update = col("decision").isNotNull() & (
        stored_ts.isNull() | (stored_ts < col("decision.reviewed_ts"))
    )
    updates = {
        name: when(should_update, col("decision")[name]).otherwise(col(name))
        for name in DECISION_COLUMNS
    }
    updates["applied_decision_id"] = when(should_update, col("decision.decision_id"))
    merged = queue.join(latest_decisions, "review_id", "left").withColumns(updates)
    return merged.select(*queue.columns, "applied_decision_id")


def _decision_validation_error() -> Column:
    """Return an error code for an invalid status or missing timestamp, otherwise null."""
    status = col("review_status")
    return when(status.isNull() | ~status.isin(*DECISIONS), "bad_status").when(
        col("reviewed_ts").isNull(), "missing_time"
    )
