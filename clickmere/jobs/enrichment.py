"""Jobs that validate raw LLM responses and publish them along with quality metrics."""

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from clickmere.lakehouse import Lakehouse, make_run_id
from clickmere.operators.enrichment import (
    join_responses_to_anomalies,
    join_verdicts_to_insights,
    to_insights,
    to_quality_scores,
    to_rag_insights,
    rejected_answers,
    rejected_verdicts,
)
from clickmere.operators.evaluation import enrichment_metrics
from clickmere.session import checkpoint


def enrich_anomalies(
    lake: Lakehouse, responses: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Append new non-RAG answers, valid or not, to the insights table and return the table."""
    insights = to_insights(join_responses_to_anomalies(responses, anomalies, "insight"))
    lake.insights.append_missing(insights, ["response_id"], new_columns=True)
    return lake.insights.read()


def enrich_with_context(
    lake: Lakehouse, responses: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Append new valid RAG answers to the RAG insights table and return the table.

    Invalid answers are quarantined and do not fail the run.
    """
    answers = checkpoint(join_responses_to_anomalies(responses, anomalies, "rag"))
    lake.quarantined_answers.append_missing(rejected_answers(answers), ["response_id"])
    lake.rag_insights.append_missing(to_rag_insights(answers), ["response_id"])
    return lake.rag_insights.read()


def log_evaluation(
    lake: Lakehouse,
    insights: DataFrame,
    run_time: datetime,
    notes: str = "Validity and confidence of the anomaly explanations.",
) -> DataFrame:
    """Compute enrichment metrics, append them to the evaluation log and return them."""
    run_id = make_run_id("evaluation", run_time)
    start_time = time.perf_counter()
    metrics = checkpoint(enrichment_metrics(insights))
    entries = metrics.select(
        lit(run_id).alias("run_id"),
        lit(run_time).alias("run_timestamp"),
        "*",
        lit(time.perf_counter() - start_time).alias("total_runtime_seconds"),
        lit(notes).alias("notes"),
    )
    lake.evaluation_log.append(entries, batch=run_id)
    lake.save_artifact(run_id, "enrichment_metrics", entries.toArrow().to_pylist())
    return lake.evaluation_log.read_batch(run_id)


def publish_quality(
    lake: Lakehouse, judge_responses: DataFrame, rag_insights: DataFrame
) -> DataFrame:
    """Overwrite the quality and verdict quarantine tables; return quality scores, highest first."""
    verdicts = checkpoint(join_verdicts_to_insights(judge_responses, rag_insights))
    lake.quarantined_verdicts.replace(rejected_verdicts(verdicts))
    quality_scores = lake.quality.replace(to_quality_scores(verdicts))
    return quality_scores.orderBy(desc("overall_quality_score"), "judge_id")
