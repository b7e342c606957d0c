"""Jobs that maintain the review queue and derive business impact metrics from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmere.lakehouse import Lakehouse
from clickmere.operators.enrichment import latest_answers
from clickmere.operators.impact import build_context_pages, with_impact
from clickmere.operators.prompts import build_operator_prompts
from clickmere.operators.reviews import (
    AUTO_ANALYST,
    AUTO_STATUSES,
    PENDING,
    apply_decisions,
    decide_by_risk,
    open_reviews,
    with_decision_rejection_reason,
)
from clickmere.session import checkpoint


def rebuild_review_queue(
    lake: Lakehouse, rag_insights: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the queue with a pending review for each risky answer and return it."""
    return lake.queue.replace(open_reviews(rag_insights, run_time), keep_schema=True)


def enqueue_new_reviews(
    lake: Lakehouse, rag_insights: DataFrame, run_time: datetime
) -> DataFrame:
    """Enqueue events with a risky latest answer and no existing review, and return the new rows."""
    reviews = open_reviews(latest_answers(rag_insights), run_time)
    if not lake.queue.exists():
        return lake.queue.replace(reviews)
    queue = lake.queue.read()
    unqueued = reviews.join(
        queue.select("event_id").distinct(), "event_id", "left_anti"
    )
    new_reviews = checkpoint(
        unqueued.select(*dict.fromkeys([*queue.columns, "response_id"]))
    )
    lake.queue.append(new_reviews, new_columns=True)
    return new_reviews


def auto_decide(
    lake: Lakehouse, run_time: datetime, analyst: str = AUTO_ANALYST
) -> DataFrame:
    """Resolve pending reviews by risk level, overwrite the queue and return the stored result."""
    decided = decide_by_risk(lake.queue.read(), run_time, analyst)
    queue = lake.queue.replace(decided, keep_schema=True)
    is_undecided = (col("review_status") == PENDING) & col("risk_level").isin(
        *AUTO_STATUSES
    )
    if not queue.filter(is_undecided).isEmpty():
        raise RuntimeError(f"Risky reviews are still pending in {lake.queue.path}.")
    return queue


def merge_decisions(lake: Lakehouse, decisions: DataFrame) -> DataFrame:
    """Apply analysts' decisions to the queue and quarantine those that cannot be applied.

    Returns the merged queue with this run's ``applied_decision_id``.
    """
    queue = lake.queue.read()
    validated = with_decision_rejection_reason(decisions, queue)
    rejected = validated.filter(col("reason").isNotNull()).dropDuplicates(
        ["decision_id"]
    )
    lake.quarantined_decisions.append_missing(rejected, ["decision_id"])
    merged = checkpoint(apply_decisions(queue, decisions))
    lake.queue.replace(merged.drop("applied_decision_id"), keep_schema=True)
    return merged


def publish_impact(lake: Lakehouse, queue: DataFrame, run_time: datetime) -> DataFrame:
    """Overwrite the impact table with the queue and its impact metrics, and return it."""
    return lake.impact.replace(with_impact(queue, run_time))


def publish_ops_prompts(lake: Lakehouse, impact: DataFrame, question: str) -> DataFrame:
    """Store and return the pages of the impact report, each with a prompt for ``question``."""
    return lake.ops_prompts.replace(
        build_operator_prompts(build_context_pages(impact), question)
    )
