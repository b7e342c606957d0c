"""Work lists and reports derived from the review queue."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from clickmere.functions.numbers import integer_divide
from clickmere.functions.times import micros_between, utc_date
from clickmere.operators.components import connected_components
from clickmere.operators.joins import lookup_join
from clickmere.operators.ordering import exact_quantiles, with_position
from clickmere.operators.reviews import (
    AUTO_ANALYST,
    AUTO_STATUSES,
    DECISIONS,
    PENDING,
    map_risk_level,
)
from clickmere.operators.scores import deduplicate_predictions, is_anomalous
from clickmere.session import checkpoint


def rank_pending_reviews(queue: DataFrame) -> DataFrame:
    """Return pending reviews with a ``queue_position``, ranked urgent first, then oldest first."""
    pending = queue.filter(col("review_status") == PENDING)
    is_not_urgent = ~col("review_priority").eqNullSafe("urgent")
    ranked = with_position(pending, [], is_not_urgent, "review_created_ts", "review_id")
    return ranked.withColumnRenamed("position", "queue_position")


def turnaround_percentiles(queue: DataFrame, run_time: datetime) -> DataFrame:
    """Compute exact turnaround percentiles, in seconds, per priority and status.

    Pending reviews are measured up to ``run_time``.
    """
    end_ts = when(col("review_status") == PENDING, run_time).otherwise(
        col("reviewed_ts")
    )
    wait_micros = micros_between(col("review_created_ts"), end_ts)
    wait_times = queue.withColumn(
        "seconds", when(wait_micros >= 0, integer_divide(wait_micros, 1_000_000))
    )
    group_keys = ["review_priority", "review_status"]
    return exact_quantiles(wait_times, group_keys, "seconds", [0.5, 0.9, 1]).selectExpr(
        *group_keys,
        "row_count AS reviews",
        "value_count AS timed_reviews",
        "quantiles[0] AS median_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS max_seconds",
    )


def daily_backlog(queue: DataFrame) -> DataFrame:
    """Count opened, closed and outstanding reviews per priority and UTC day with activity.

    A decided review counts as closed on its creation date if its decision timestamp is null or
    earlier than its creation timestamp.
    """
    is_decided = col("review_status") != PENDING
    closed_ts = when(is_decided, greatest("review_created_ts", "reviewed_ts"))
    # Window partitions stay small: each has at most one row per day.
    cumulative_window = Window.partitionBy("review_priority").orderBy("queue_date")
    return (
        queue.withColumn("closed_ts", closed_ts)
        .unpivot(
            "review_priority", ["review_created_ts", "closed_ts"], "change", "time"
        )
        .filter(col("time").isNotNull())
        .groupBy("review_priority", utc_date(col("time")).alias("queue_date"))
        .agg(
            count_if(col("change") == "review_created_ts").alias("opened"),
            count_if(col("change") == "closed_ts").alias("closed"),
        )
        .withColumn(
            "open_reviews", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def find_outdated_reviews(queue: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Return pending reviews of events not flagged by their latest run, with that run's details."""
    pending = queue.filter(col("review_status") == PENDING).selectExpr(
        "review_id", "event_id", "review_priority", "anomaly_score AS queued_score"
    )
    run_cols = ["anomaly_score", "run_id", "inference_ts"]
    unflagged = latest_scores.filter(~is_anomalous()).select("event_id", *run_cols)
    return lookup_join(pending, unflagged, ["event_id"]).select(
        *pending.columns, *run_cols
    )


def agreement_with_rule(queue: DataFrame) -> DataFrame:
    """Report analyst decision counts and agreement with the automatic rule.

    Results are grouped by model and risk level.
    """
    status = col("review_status")
    is_manual_decision = status.isin(*DECISIONS) & ~col("reviewed_by").eqNullSafe(
        AUTO_ANALYST
    )
    return (
        queue.filter(is_manual_decision & col("risk_level").isin(*AUTO_STATUSES))
        .groupBy("llm_model", "risk_level")
        .agg(
            count("*").alias("decided_reviews"),
            *(count_if(status == decision).alias(decision) for decision in DECISIONS),
            avg((status == map_risk_level(AUTO_STATUSES)).cast("int")).alias(
                "agreement_rate"
            ),
        )
    )


def case_groups(queue: DataFrame) -> DataFrame:
    """Group reviews into cases using connected components.

    Reviews are connected if they share an event or cite the same document on the same UTC day.
    Each (document, day) pair is collapsed into one node up front, so even a frequently cited
    document adds few edges. Only events whose reviews span multiple nodes produce edges.
    """
    has_citation = col("source_document") != ""
    citation_key = concat_ws(" ", utc_date(col("review_created_ts")), "source_document")
    node = when(has_citation, citation_key).otherwise(concat(lit("event "), "event_id"))
    reviews = queue.select("review_id", "event_id", node.alias("node"))

    node_bounds = reviews.groupBy("event_id").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    edges = lookup_join(
        reviews, node_bounds.filter("first != last"), ["event_id"]
    ).select("node", "first")
    with_roots = lookup_join(reviews, connected_components(edges), ["node"], "left")
    members = checkpoint(
        with_roots.select("review_id", coalesce("root", "node").alias("root"))
    )
    cases = members.groupBy("root").agg(
        F.min("review_id").alias("case_id"), count("*").alias("case_size")
    )
    return lookup_join(members, cases, ["root"]).select(
        "review_id", "case_id", "case_size"
    )


def audit_trail(
    scored: DataFrame,
    responses: DataFrame,
    judge_responses: DataFrame,
    queue: DataFrame,
) -> DataFrame:
    """Count the scoring runs, model calls and reviews for each current anomaly.

    Each source is aggregated to one row per event before the final joins to avoid fan-out.
    """
    latest_run = F.max(
        struct("inference_ts", "run_id", "anomaly_score", "anomaly_flag")
    )
    anomalies = (
        deduplicate_predictions(scored)
        .groupBy("event_id")
        .agg(latest_run.alias("run"), count("*").alias("scoring_runs"))
        .select("event_id", "run.*", "scoring_runs")
        .filter(is_anomalous())
        .drop("inference_ts", "anomaly_flag")
    )
    verdict_counts = judge_responses.groupBy("response_id").agg(
        count_distinct("judge_id").alias("verdicts")
    )
    is_rag = col("task") == "rag"
    call_counts = (
        responses.dropDuplicates(["response_id"])
        .join(verdict_counts, "response_id", "left")
        .groupBy("event_id")
        .agg(
            count_if(col("task") == "insight").alias("insight_calls"),
            count_if(is_rag).alias("rag_calls"),
            F.sum(when(is_rag, col("verdicts"))).alias("judge_calls"),
        )
    )
    latest_status = max_by("review_status", struct("review_created_ts", "review_id"))
    review_stats = queue.groupBy("event_id").agg(
        count("*").alias("reviews"), latest_status.alias("review_status")
    )
    joined = anomalies.join(call_counts, "event_id", "left").join(
        review_stats, "event_id", "left"
    )
    return joined.fillna(0, ["insight_calls", "rag_calls", "judge_calls", "reviews"])
