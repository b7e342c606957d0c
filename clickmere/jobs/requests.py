"""Jobs that call hosted models for unprocessed records and store the raw responses.

Model calls cost money, so responses are written in batches and an interruption loses only the
current batch. A run never repeats a request, even when resumed; failures are retried next run.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from clickmere.functions.vectors import is_valid_vector
from clickmere.lakehouse import Lakehouse
from clickmere.operators import prompts
from clickmere.operators.answers import is_valid
from clickmere.operators.enrichment import validate_responses, validate_verdicts
from clickmere.operators.keywords import build_keyword_context
from clickmere.operators.knowledge import EMBEDDING_DIMENSIONS
from clickmere.operators.model_calls import with_model_responses, with_embeddings
from clickmere.session import checkpoint
from clickmere.sources.models import ChatModel, EmbeddingModel
from clickmere.sources.tables import Table

REPLIES_PER_PART = 20_000


def request_insights(
    lake: Lakehouse, anomalies: DataFrame, model: ChatModel, run_time: datetime
) -> None:
    """Request a plain explanation for each anomaly that has no valid one yet."""

    def call_model(batch_df: DataFrame) -> DataFrame:
        prompts_df = prompts.build_insight_prompts(batch_df).selectExpr(
            "event_id", "string(NULL) AS rag_context", "user_prompt AS prompt"
        )
        responses = with_model_responses(
            prompts_df, model, prompts.INSIGHT_SYSTEM_PROMPT
        )
        return _to_response_records(responses, "insight", model, run_time)

    pending = _get_unexplained_anomalies(lake, anomalies, "insight", run_time)
    _request_in_batches(
        lake.insight_responses, "response_id", pending, "event_id", call_model
    )


def request_rag_insights(
    lake: Lakehouse,
    anomalies: DataFrame,
    chunks: DataFrame,
    model: ChatModel,
    run_time: datetime,
) -> None:
    """Request an incident-aware RAG explanation for each anomaly that has no valid one yet."""
    context = lit(build_keyword_context(chunks, prompts.CONTEXT_KEYWORD))

    def call_model(batch_df: DataFrame) -> DataFrame:
        responses = with_model_responses(
            prompts.build_rag_prompts(batch_df, context), model
        )
        return _to_response_records(responses, "rag", model, run_time)

    pending = _get_unexplained_anomalies(lake, anomalies, "rag", run_time)
    _request_in_batches(
        lake.insight_responses, "response_id", pending, "event_id", call_model
    )


def request_verdicts(
    lake: Lakehouse, rag_insights: DataFrame, model: ChatModel, run_time: datetime
) -> None:
    """Request a verdict from the judge model for each RAG answer that has no valid one yet."""

    def call_model(batch_df: DataFrame) -> DataFrame:
        return with_model_responses(
            prompts.build_judge_prompts(batch_df), model
        ).select(
            "response_id",
            lit(model.name).alias("judge_model"),
            lit(prompts.PROMPT_VERSIONS["judge"]).alias("eval_version"),
            "raw_response",
            lit(run_time).alias("evaluation_ts"),
            "call_error",
        )

    table = lake.judge_responses
    pending = rag_insights
    if table.exists():
        is_processed = is_valid() | (col("evaluation_ts") == run_time)
        pending = _anti_join(
            pending, validate_verdicts(table.read()).filter(is_processed), "response_id"
        )
    _request_in_batches(table, "judge_id", pending, "response_id", call_model)


def request_chunk_embeddings(
    lake: Lakehouse,
    chunks: DataFrame,
    model: EmbeddingModel,
    run_time: datetime,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> None:
    """Embed each chunk that has no valid embedding for its current text."""

    def call_model(batch_df: DataFrame) -> DataFrame:
        return with_embeddings(batch_df, "chunk_text", model).select(
            "chunk_id", "embedding", lit(run_time).alias("received_ts"), "call_error"
        )

    table, pending = lake.embedding_responses, chunks
    if table.exists():
        received_ts = col("received_ts")
        call_status = (
            table.read()
            .groupBy("chunk_id")
            .agg(
                F.max(
                    when(is_valid_vector(col("embedding"), dimensions), received_ts)
                ).alias("embedded_ts"),
                bool_or(received_ts == run_time).alias("in_this_run"),
            )
        )
        pending = chunks.join(call_status, "chunk_id", "left").filter(
            "(in_this_run OR embedded_ts >= created_at) IS NOT TRUE"
        )
    _request_in_batches(table, "call_id", pending, "chunk_id", call_model)


def request_question_embeddings(
    lake: Lakehouse, questions: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Embed the questions, overwrite the questions table and return it."""
    texts = questions.select("question_id", "query_text")
    return lake.questions.replace(with_embeddings(texts, "query_text", model))


def _get_unexplained_anomalies(
    lake: Lakehouse, anomalies: DataFrame, task: str, run_time: datetime
) -> DataFrame:
    if not lake.insight_responses.exists():
        return anomalies
    responses = validate_responses(lake.insight_responses.read(), task)
    is_processed = is_valid() | (col("enrichment_ts") == run_time)
    return _anti_join(anomalies, responses.filter(is_processed), "event_id")


def _anti_join(rows: DataFrame, processed: DataFrame, key: str) -> DataFrame:
    return rows.join(processed.select(key).distinct(), key, "left_anti")


def _to_response_records(
    responses: DataFrame, task: str, model: ChatModel, run_time: datetime
) -> DataFrame:
    return responses.select(
        "event_id",
        lit(task).alias("task"),
        lit(model.name).alias("llm_model"),
        lit(prompts.PROMPT_VERSIONS[task]).alias("prompt_version"),
        "rag_context",
        "raw_response",
        lit(run_time).alias("enrichment_ts"),
        "call_error",
    )


def _request_in_batches(
    table: Table,
    id_col: str,
    pending: DataFrame,
    key: str,
    call_model: Callable[[DataFrame], DataFrame],
) -> None:
    """Append responses for ``pending`` rows in batches, assigning IDs above the table's maximum."""
    pending = checkpoint(pending)
    num_batches = pending.count() // REPLIES_PER_PART + 1
    max_id = (
        table.read().agg(F.max(id_col)).first()[0] if table.exists() else None
    ) or 0
    for batch_index in range(num_batches):
        new_id = monotonically_increasing_id() + max_id + 1
        observation = Observation()
        responses = call_model(
            pending.filter(pmod(xxhash64(key), lit(num_batches)) == batch_index)
        )
        responses = responses.select(new_id.alias(id_col), "*")
        table.append(
            responses.observe(observation, F.max(id_col).alias("id")), new_columns=True
        )
        max_id = observation.get["id"] or max_id
