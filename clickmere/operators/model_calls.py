"""Call hosted models from the executors, with concurrent requests in each task.

Calls are billed and nondeterministic, so write or checkpoint a result before reusing it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, struct, when

from clickmere.operators.ordering import concat_page_text, paginate
from clickmere.operators.prompts import OPS_MERGE_TEMPLATE, build_operator_prompts
from clickmere.session import checkpoint, get_setting
from clickmere.sources.models import (
    ModelCallError,
    RequestRejectedError,
    ChatModel,
    EmbeddingModel,
)

REQUESTS_PER_TASK = 8
TEXTS_PER_REQUEST = 64
NOTES_PER_PROMPT = 20


def with_model_responses(
    prompts: DataFrame, model: ChatModel, system_prompt: str | None = None
) -> DataFrame:
    """Add the model's ``raw_response`` for each ``prompt``, or ``call_error`` on failure."""

    def send_prompt(prompt: str) -> tuple[str | None, str | None]:
        try:
            return model.chat(prompt, system_prompt), None
        except ModelCallError as error:
            return None, str(error)

    @pandas_udf("raw_response string, call_error string")
    def chat_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                yield pd.DataFrame(
                    pool.map(send_prompt, batch), columns=["raw_response", "call_error"]
                )

    return _with_model_call(prompts, chat_udf.asNondeterministic()("prompt"))


def with_embeddings(df: DataFrame, text: str, model: EmbeddingModel) -> DataFrame:
    """Add an ``embedding`` of each row's full ``text`` value, or ``call_error`` on failure."""

    def embed_texts(
        texts: Sequence[str],
    ) -> list[tuple[list[float] | None, str | None]]:
        try:
            return [(vector, None) for vector in model.embed(texts)]
        except ModelCallError as error:
            if len(texts) == 1 or not isinstance(error, RequestRejectedError):
                return [(None, str(error))] * len(texts)
            # Bisect and retry so that one rejected text does not fail the whole batch.
            return embed_texts(texts[: len(texts) // 2]) + embed_texts(
                texts[len(texts) // 2 :]
            )

    @pandas_udf("embedding array<float>, call_error string")
    def embed_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                offsets = range(0, len(batch), TEXTS_PER_REQUEST)
                request_batches = (
                    batch.iloc[i : i + TEXTS_PER_REQUEST].tolist() for i in offsets
                )
                responses = chain.from_iterable(pool.map(embed_texts, request_batches))
                yield pd.DataFrame(responses, columns=["embedding", "call_error"])

    return _with_model_call(df, embed_udf.asNondeterministic()(text))


def answer_from_pages(pages: DataFrame, question: str, model: ChatModel) -> DataFrame:
    """Answer ``question`` by map-reduce over ``pages``, returning one row, or none if it is empty.

    Each page is answered independently. The answers are then merged in batches until one remains,
    so prompt size does not grow with the report. ``reviews`` counts the rows that contributed to
    the answer, and ``failed_calls`` counts the prompts that got no response at any stage.
    """

    def run_prompts(prompts: DataFrame) -> DataFrame:
        call_failed = col("raw_response").isNull()
        answers = with_model_responses(prompts, model).withColumns(
            {
                "reviews": when(call_failed, 0).otherwise(col("reviews")),
                "failed_calls": col("failed_calls") + call_failed.cast("bigint"),
            }
        )
        return checkpoint(
            answers.select("order", "raw_response", "reviews", "failed_calls")
        )

    sort_key = struct("recommended_escalation", "page_no")
    pages = pages.withColumns({"order": sort_key, "failed_calls": lit(0)})
    answers = run_prompts(build_operator_prompts(pages, question))
    while answers.count() > 1:
        answer_batches = paginate(answers, [], NOTES_PER_PROMPT, "order").agg(
            concat_page_text(col("raw_response"), "\n\n").alias("notes"),
            F.sum("reviews").alias("reviews"),
            F.sum("failed_calls").alias("failed_calls"),
        )
        answer_batches = answer_batches.withColumnRenamed("page_no", "order")
        answers = run_prompts(
            build_operator_prompts(answer_batches, question, OPS_MERGE_TEMPLATE)
        )
    return answers.select(
        lit(question).alias("question"),
        col("raw_response").alias("answer"),
        "reviews",
        "failed_calls",
    )


def _with_model_call(rows: DataFrame, response: Column) -> DataFrame:
    """Repartition ``rows`` and append the fields of the ``response`` struct.

    The partition count is explicit because model calls are slow regardless of row size.
    """
    spark = rows.sparkSession
    num_partitions = int(
        get_setting(spark, "model.tasks") or spark.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_partitions)
        .withColumn("reply", response)
        .select(*rows.columns, "reply.*")
    )
