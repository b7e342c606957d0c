"""Queries that call hosted models, defaulting to the models configured in the settings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickmere.jobs import requests
from clickmere.lakehouse import Lakehouse
from clickmere.operators.impact import build_context_pages
from clickmere.operators.knowledge import EMBEDDING_DIMENSIONS
from clickmere.operators.model_calls import answer_from_pages
from clickmere.plans import views
from clickmere.plans.reviews import DEFAULT_QUESTION
from clickmere.plans.views import RUN_TIME
from clickmere.session import checkpoint
from clickmere.sources.models import ChatModel, EmbeddingModel, HostedModel


def model_prompt_calls(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Send all insight, RAG and judge prompts and return one row per stored raw response."""
    model = model or HostedModel.from_settings(spark, "chat")
    lake = Lakehouse.for_queries(spark)
    anomalies = checkpoint(views.anomalies(spark, data_dir))
    chunks = views.table(spark, data_dir, "knowledge_chunks")
    requests.request_insights(lake, anomalies, model, run_time)
    requests.request_rag_insights(lake, anomalies, chunks, model, run_time)
    requests.request_verdicts(
        lake, views.rag_insights(spark, data_dir), model, run_time
    )

    response_cols = ["raw_response", "call_error"]
    answers = lake.insight_responses.read().selectExpr(
        "task", "event_id AS subject_id", "llm_model", "prompt_version", *response_cols
    )
    verdicts = lake.judge_responses.read().selectExpr(
        "'judge'", "string(response_id)", "judge_model", "eval_version", *response_cols
    )
    return answers.union(verdicts)


def chunk_embedding_calls(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel | None = None,
    run_time: datetime = RUN_TIME,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Embed all knowledge chunks and saved questions and return one row per stored vector."""
    model = model or HostedModel.from_settings(spark, "embedding")
    lake = Lakehouse.for_queries(spark)
    questions = views.table(spark, data_dir, "search_questions")
    chunks = views.table(spark, data_dir, "knowledge_chunks")
    requests.request_chunk_embeddings(lake, chunks, model, run_time, dimensions)
    questions = requests.request_question_embeddings(lake, questions, model)

    response_cols = ["embedding", "call_error"]
    chunk_embeddings = lake.embedding_responses.read()
    return chunk_embeddings.selectExpr(
        "'chunk' AS subject", "chunk_id AS subject_id", *response_cols
    ).union(questions.selectExpr("'question'", "string(question_id)", *response_cols))


def ops_assistant_answer(
    spark: SparkSession,
    data_dir: str,
    model: ChatModel | None = None,
    question: str = DEFAULT_QUESTION,
) -> DataFrame:
    """Answer an operator's question using the full business impact report; return a single row."""
    model = model or HostedModel.from_settings(spark, "chat")
    return answer_from_pages(
        build_context_pages(views.impact(spark, data_dir)), question, model
    )
