"""Tests for hosted model calls, using fake models, responses and credentials."""

import io
import json
import re
import urllib.request
from urllib.error import HTTPError

import pytest

from clickmere.jobs import requests
from clickmere.jobs.enrichment import enrich_with_context
from clickmere.operators import model_calls
from clickmere.operators.scores import current_anomalies
from clickmere.plans import hosted, views
from clickmere.sources.inputs import read_input
from clickmere.sources.models import ModelCallError, HostedModel
from tests.fakes import FakeChatModel
from tests.rows import (
    NOW,
    answer,
    timestamp_at,
    chunk,
    prediction,
    collect_sorted_tuples,
    verdict,
)

HOSTED_MODEL = HostedModel(
    "small", "https://models.invalid/v1/", "made-up", 3, first_pause_seconds=0
)


@pytest.fixture
def endpoint(monkeypatch):
    """Mock ``urlopen`` with a sequence of HTTP error statuses and response bodies."""

    def mock_responses(*responses):
        sent_requests, pending = [], list(responses)

        def urlopen(request, timeout):
            sent_requests.append(request)
            response = pending.pop(0)
            if isinstance(response, int):
                raise HTTPError(request.full_url, response, "status", {}, None)
            return io.BytesIO(json.dumps(response).encode())

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return sent_requests

    return mock_responses


def test_throttled_request_is_retried(endpoint):
    sent_requests = endpoint(429, 503, {"choices": [{"message": {"content": "hello"}}]})
    assert HOSTED_MODEL.chat("question", "briefing") == "hello"
    assert sent_requests[-1].full_url == "https://models.invalid/v1/chat/completions"
    assert [
        message["role"] for message in json.loads(sent_requests[-1].data)["messages"]
    ] == ["system", "user"]
    assert HOSTED_MODEL.token not in repr(HOSTED_MODEL)


@pytest.mark.parametrize(
    "statuses, error",
    [([429] * 3, ModelCallError), ([400], ModelCallError), ([401], HTTPError)],
)
def test_only_fatal_http_errors_propagate_unwrapped(endpoint, statuses, error):
    sent_requests = endpoint(*statuses)
    with pytest.raises(error):
        HOSTED_MODEL.chat("question")
    assert len(sent_requests) == len(statuses)


def test_incomplete_response_raises_model_call_error(endpoint):
    endpoint({"choices": []}, {"data": [{"index": 0, "embedding": [1.0]}]})
    with pytest.raises(ModelCallError):
        HOSTED_MODEL.chat("question")
    with pytest.raises(ModelCallError):
        HOSTED_MODEL.embed(["first", "second"])


def test_embeddings_preserve_input_order(endpoint):
    endpoint(
        {"data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]}
    )
    assert HOSTED_MODEL.embed(["first", "second"]) == [[1.0], [2.0]]


def test_rerun_requests_only_missing_responses(frame, lake):
    anomalies = current_anomalies(
        frame("scored_events", map(prediction, ["easy", "tricky"]))
    )
    chunks = frame("knowledge_chunks", [chunk("a.md", 0, "Click")])
    requests.request_rag_insights(
        lake, anomalies, chunks, FakeChatModel(answer(), "tricky"), NOW
    )
    requests.request_rag_insights(
        lake, anomalies, chunks, FakeChatModel(answer()), timestamp_at(hours=1)
    )

    stored = lake.insight_responses.read()
    assert collect_sorted_tuples(stored, "event_id", "enrichment_ts", "call_error") == [
        ("easy", NOW, None),
        ("tricky", NOW, "refused"),
        ("tricky", timestamp_at(hours=1), None),
    ]
    assert len(set(collect_sorted_tuples(stored, "response_id"))) == 3

    enriched = enrich_with_context(lake, stored, anomalies)
    assert (
        collect_sorted_tuples(enriched, "rag_context") == [("Source: a.md\nClick",)] * 2
    )
    for run_time in (NOW, timestamp_at(hours=1)):
        requests.request_verdicts(lake, enriched, FakeChatModel(verdict()), run_time)
    assert collect_sorted_tuples(
        lake.judge_responses.read(), "response_id"
    ) == collect_sorted_tuples(enriched, "response_id")


def test_interrupted_run_resumes_after_committed_batches(frame, lake, monkeypatch):
    monkeypatch.setattr(requests, "REPLIES_PER_PART", 10)
    anomalies = frame("scored_events", [prediction(f"e{n}") for n in range(25)])
    table = lake.insight_responses
    model = FakeChatModel("never valid")
    original_append = table.append

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "append", append_then_fail)
        requests.request_insights(lake, anomalies, model, NOW)
    assert 0 < table.read().count() < 25

    requests.request_insights(lake, anomalies, model, NOW)
    assert collect_sorted_tuples(table.read(), "event_id") == collect_sorted_tuples(
        anomalies, "event_id"
    )
    assert len(set(collect_sorted_tuples(table.read(), "response_id"))) == 25


def test_rerun_embeds_rejected_and_updated_chunks(frame, lake, configure):
    # Use a single task so the rejected text is batched into the same request as the others.
    configure({"spark.clickmere.model.tasks": "1"})
    rows = [
        chunk("a.md", index, text)
        for index, text in enumerate(["one", "tricky", "three"])
    ]
    chunks = frame("knowledge_chunks", rows)
    requests.request_chunk_embeddings(
        lake, chunks, FakeChatModel(refused="tricky"), NOW, dimensions=1
    )
    rows[2] = (*rows[2][:-2], "3", timestamp_at(hours=1))
    updated_chunks = frame("knowledge_chunks", rows)
    requests.request_chunk_embeddings(
        lake, updated_chunks, FakeChatModel(), timestamp_at(hours=2), dimensions=1
    )

    assert collect_sorted_tuples(
        lake.embedding_responses.read(), "received_ts", "chunk_id", "embedding"
    ) == [
        (NOW, "a_0", [3.0]),
        (NOW, "a_1", None),
        (NOW, "a_2", [5.0]),
        (timestamp_at(hours=2), "a_1", [6.0]),
        (timestamp_at(hours=2), "a_2", [1.0]),
    ]


def test_embedding_with_wrong_dimensions_is_requested_again(frame, lake):
    chunks = frame(
        "knowledge_chunks", [chunk("a.md", index, "text") for index in range(2)]
    )
    existing_rows = [(1, "a_0", [1.0], NOW), (2, "a_1", [1.0, 2.0], NOW)]
    lake.embedding_responses.append(frame("embedding_responses", existing_rows))
    requests.request_chunk_embeddings(
        lake, chunks, FakeChatModel(), timestamp_at(hours=1), dimensions=2
    )
    assert collect_sorted_tuples(
        lake.embedding_responses.read().filter("call_id > 2"), "chunk_id"
    ) == [("a_0",)]


def test_outage_does_not_split_embedding_batch(frame, configure):
    class UnreachableModel:
        def embed(self, texts):
            raise ModelCallError(f"no answer for {len(texts)} texts")

    configure({"spark.clickmere.model.tasks": "1"})
    responses = model_calls.with_embeddings(
        frame("text string", [("a",)] * 8), "text", UnreachableModel()
    )
    assert (
        collect_sorted_tuples(responses, "embedding", "call_error")
        == [(None, "no answer for 8 texts")] * 8
    )


def test_final_answer_includes_successful_pages_in_order(frame, monkeypatch):
    monkeypatch.setattr(model_calls, "NOTES_PER_PROMPT", 4)
    schema = (
        "recommended_escalation string, page_no long, reviews long, ops_context string"
    )
    pages = frame(schema, [("log_only", n, 50, f"<{n}>") for n in range(1, 12)])
    ((question, answer_text, review_count, failed_count),) = collect_sorted_tuples(
        model_calls.answer_from_pages(
            pages, "What {now}?", FakeChatModel(refused="<3>")
        )
    )
    assert re.findall(r"<(\d+)>", answer_text) == [
        str(n) for n in range(1, 12) if n != 3
    ]
    assert (question, review_count, failed_count) == ("What {now}?", 500, 1)


def test_hosted_queries_process_all_input_rows(spark, data_dir):
    calls = hosted.model_prompt_calls(spark, data_dir, FakeChatModel("reply"))
    anomalies = views.anomalies(spark, data_dir)
    answers = views.rag_insights(spark, data_dir)
    assert collect_sorted_tuples(calls.groupBy("task", "raw_response").count()) == [
        ("insight", "reply", anomalies.count()),
        ("judge", "reply", answers.count()),
        ("rag", "reply", anomalies.count()),
    ]

    embeddings = hosted.chunk_embedding_calls(spark, data_dir, FakeChatModel())
    questions = read_input(spark, data_dir, "search_questions")
    texts = views.chunks(spark, data_dir).select("chunk_id", "chunk_text")
    texts = texts.union(questions.selectExpr("string(question_id)", "query_text"))
    expected = [
        (subject_id, [len(text)]) for subject_id, text in collect_sorted_tuples(texts)
    ]
    assert collect_sorted_tuples(embeddings, "subject_id", "embedding") == expected

    response = hosted.ops_assistant_answer(spark, data_dir, FakeChatModel()).first()
    assert response.answer.count("Event ID: ") == response.reviews
    assert response.reviews == views.impact(spark, data_dir).count()
