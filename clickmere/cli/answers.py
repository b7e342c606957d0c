"""Commands that generate and grade anomaly explanations and queue them for analyst review."""

from datetime import datetime

from pyspark.sql import DataFrame

from clickmere.jobs import enrichment, requests, reviews
from clickmere.jobs.workflows import run_answers_to_impact
from clickmere.lakehouse import Lakehouse
from clickmere.operators.impact import build_context_pages
from clickmere.operators.model_calls import answer_from_pages
from clickmere.operators.scores import current_anomalies
from clickmere.session import checkpoint
from clickmere.sources.inputs import read_input
from clickmere.sources.models import HostedModel


def explain(lake: Lakehouse, run_time: datetime) -> DataFrame:
    """Request missing anomaly explanations, publish them, and print their evaluation metrics."""
    model = HostedModel.from_settings(lake.spark, "chat")
    anomalies = checkpoint(current_anomalies(lake.scored.read()))
    requests.request_insights(lake, anomalies, model, run_time)
    requests.request_rag_insights(lake, anomalies, lake.chunks.read(), model, run_time)
    responses = lake.insight_responses.read()
    enrichment.enrich_with_context(lake, responses, anomalies)
    insights = enrichment.enrich_anomalies(lake, responses, anomalies)
    return enrichment.log_evaluation(lake, insights, run_time)


def grade(lake: Lakehouse, run_time: datetime) -> DataFrame:
    """Run the LLM judge on ungraded answers and publish the quality table."""
    rag_insights = lake.rag_insights.read()
    model = HostedModel.from_settings(lake.spark, "chat")
    requests.request_verdicts(lake, rag_insights, model, run_time)
    return enrichment.publish_quality(lake, lake.judge_responses.read(), rag_insights)


def answers_to_impact(lake: Lakehouse, run_time: datetime) -> DataFrame:
    """Rebuild the queue from stored answers, apply risk-based decisions, and publish impact."""
    responses = lake.insight_responses.read()
    anomalies = current_anomalies(lake.scored.read())
    return run_answers_to_impact(lake, responses, anomalies, run_time)


def update_queue(lake: Lakehouse, data: str, run_time: datetime) -> DataFrame:
    """Enqueue new risky anomalies, merge analyst decisions, and publish the impact table."""
    reviews.enqueue_new_reviews(lake, lake.rag_insights.read(), run_time)
    reviews.merge_decisions(lake, read_input(lake.spark, data, "review_decisions"))
    return reviews.publish_impact(lake, lake.queue.read(), run_time)


def ask(lake: Lakehouse, text: str) -> DataFrame:
    """Answer an operator's question using the impact table as context."""
    model = HostedModel.from_settings(lake.spark, "chat")
    return answer_from_pages(build_context_pages(lake.impact.read()), text, model)


COMMANDS = (explain, grade, answers_to_impact, update_queue, ask)
