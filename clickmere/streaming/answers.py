"""Streaming jobs over raw LLM responses."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickmere.functions.times import to_micros, micros_between
from clickmere.lakehouse import Lakehouse
from clickmere.operators.answers import VERDICT_SCHEMA, validate
from clickmere.operators.enrichment import (
    join_responses_to_anomalies,
    to_rag_insights,
    rejected_answers,
)
from clickmere.operators.joins import lookup_join, small_lookup_join
from clickmere.operators.reviews import open_reviews
from clickmere.schemas import SCORED_COLUMNS
from clickmere.session import checkpoint
from clickmere.streaming.runner import (
    insert_if_absent,
    start_stream,
    read_overlapping_time_range,
)

# Maximum delay from an answer to its verdict for the verdict to trigger an alert.
ALERT_WINDOW = timedelta(hours=24)

_ANSWER_COLUMNS = ("response_id", "event_id", "llm_model", "enrichment_ts")
_VERDICT_COLUMNS = ("evaluation_ts", "hallucination_risk", "hallucination_detected")


def start_review_routing(
    lake: Lakehouse,
    responses: DataFrame,
    anomalies: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Queue risky RAG answers for review as they arrive, and quarantine invalid ones.

    ``anomalies`` is a static DataFrame, snapshotted when the stream starts.
    """
    anomalies = checkpoint(anomalies.select(*SCORED_COLUMNS))

    def write_batch(df: DataFrame, batch_key: str) -> None:
        # A batch references few anomalies, so filter to those first to avoid shuffling the rest.
        matched = small_lookup_join(
            anomalies, df.select("event_id").distinct(), ["event_id"]
        )
        answers = checkpoint(join_responses_to_anomalies(df, matched, "rag"))
        rejected = rejected_answers(answers)
        insert_if_absent(
            lake.quarantined_answers,
            rejected,
            ["response_id"],
            "enrichment_ts",
            batch_key,
        )
        reviews = open_reviews(to_rag_insights(answers), datetime.now(UTC))
        insert_if_absent(lake.queue, reviews, ["review_id"], "enrichment_ts", batch_key)

    return start_stream(
        lake, "review_routing", responses.filter("task = 'rag'"), write_batch, interval
    )


def start_hallucination_alerts(
    lake: Lakehouse,
    responses: DataFrame,
    judge_responses: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert once both an answer and a verdict flagging it as hallucinated have arrived.

    Either side may arrive first, with unbounded delay. A stream-stream join would have to drop
    late data or keep unbounded state. Instead, both sides are persisted to narrow tables, and each
    batch is joined against the matching time range of the other side.
    """

    def write_batch(df: DataFrame, batch_key: str) -> None:
        df = checkpoint(df)
        answers = df.filter("judge_id IS NULL").select(*_ANSWER_COLUMNS)
        verdicts = df.filter("judge_id IS NOT NULL").select(
            "judge_id", "response_id", *_VERDICT_COLUMNS
        )
        insert_if_absent(
            lake.seen_answers, answers, ["response_id"], "enrichment_ts", batch_key
        )
        insert_if_absent(
            lake.seen_verdicts, verdicts, ["judge_id"], "evaluation_ts", batch_key
        )
        lake.hallucination_alerts.append(
            _join_new_answer_verdict_pairs(lake, batch_key), batch_key
        )

    answers = responses.filter("task = 'rag'").select(*_ANSWER_COLUMNS)
    verdicts = (
        validate(judge_responses, VERDICT_SCHEMA)
        .filter("hallucination_detected OR hallucination_risk = 'high'")
        .select("judge_id", "response_id", *_VERDICT_COLUMNS)
    )
    combined = answers.unionByName(verdicts, allowMissingColumns=True)
    return start_stream(lake, "hallucination_alerts", combined, write_batch, interval)


def _join_new_answer_verdict_pairs(lake: Lakehouse, batch_key: str) -> DataFrame:
    """Return answer-verdict pairs within ``ALERT_WINDOW`` with at least one side in this batch."""
    new_answers = lake.seen_answers.read_batch(batch_key)
    new_verdicts = lake.seen_verdicts.read_batch(batch_key)
    answer_ts = "enrichment_ts"
    verdict_ts = "evaluation_ts"
    answers = read_overlapping_time_range(
        lake.seen_answers, answer_ts, new_verdicts, verdict_ts, ALERT_WINDOW
    )
    verdicts = read_overlapping_time_range(
        lake.seen_verdicts, verdict_ts, new_answers, answer_ts, ALERT_WINDOW
    )
    pairs = lookup_join(new_verdicts, answers, ["response_id"]).unionByName(
        lookup_join(verdicts, new_answers, ["response_id"])
    )
    delay_micros = micros_between(col("enrichment_ts"), col("evaluation_ts"))
    pairs_in_window = pairs.filter(delay_micros.between(0, to_micros(ALERT_WINDOW)))
    return pairs_in_window.select(
        "judge_id", *_ANSWER_COLUMNS, *_VERDICT_COLUMNS
    ).distinct()
