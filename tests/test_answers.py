"""Test validation and publishing of model answers. All answers are synthetic."""

import json

from clickmere.jobs import enrichment as jobs
from clickmere.operators import answers, enrichment, evaluation, prompts
from clickmere.operators.scores import current_anomalies
from tests.rows import (
    ENVELOPE_ENDINGS,
    NOW,
    answer,
    timestamp_at,
    chunk,
    judgement,
    prediction,
    response,
    collect_sorted_tuples,
    verdict,
)


def get_validation_outcomes(frame, schema, texts, *columns):
    responses_df = frame("n int, raw_response string", enumerate(texts))
    results = collect_sorted_tuples(
        answers.validate(responses_df, schema), "n", "outcome", *columns
    )
    return dict(
        zip(texts, (row[1:] if columns else row[1] for row in results), strict=True)
    )


def anomalies(frame, *event_ids):
    return current_anomalies(frame("scored_events", map(prediction, event_ids)))


def test_invalid_answer_reports_first_validation_error(frame):
    valid_json = answer()
    non_objects = [
        valid_json + " Done.",
        f"Here: {valid_json}",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json + "]",
        "null",
    ]
    non_objects += [
        valid_json[:-1],
        valid_json[:-1] + ",}",
        valid_json.replace('"', "'"),
        f"```JSON\n{valid_json}\n```",
    ]
    non_objects += [
        answer(confidence=float("nan")),
        valid_json.replace("why", "line\nbreak"),
    ]
    non_objects += [valid_json + suffix for suffix in ENVELOPE_ENDINGS]
    cases = {
        **dict.fromkeys([None, "", " \n", "```json\n```"], "empty"),
        **dict.fromkeys(non_objects, "not_an_object"),
        "{}": "missing_field",
        answer(source_document=None, user_intent=1): "missing_field",
        answer(source_document=7, risk_level="severe"): "bad_text",
        answer(user_intent=["a"]): "bad_text",
        answer(risk_level="High", confidence=2): "bad_risk_level",
        **{
            answer(confidence=c): "bad_confidence"
            for c in (1.5, -0.1, "fair", "NaN", True, [1])
        },
    }
    actual = get_validation_outcomes(
        frame, answers.RAG_SCHEMA, list(cases), "event_summary", "confidence"
    )
    assert actual == {text: (outcome, None, None) for text, outcome in cases.items()}


def test_code_fences_extra_keys_and_numeric_strings_are_accepted(frame):
    cases = {
        f" ```json\n{answer(confidence=0)}\n```\n": ("valid", 0.0, "summary", True),
        f"```{answer(confidence='0.25')}": ("valid", 0.25, "summary", True),
        f"\t{answer(confidence=1, notes={'a': None})}\r\n": (
            "valid",
            1.0,
            "summary",
            False,
        ),
        answer(event_summary=" ``` ü ", confidence=1e-7): (
            "valid",
            1e-7,
            " ``` ü ",
            False,
        ),
        answer(event_summary="", source_document=7): ("valid", 0.5, "", False),
        answer(event_summary="12"): ("valid", 0.5, "12", False),
    }
    columns = ("confidence", "event_summary", "fenced")
    assert (
        get_validation_outcomes(frame, answers.INSIGHT_SCHEMA, list(cases), *columns)
        == cases
    )


def test_scores_must_be_integers_and_flags_must_be_json_booleans(frame):
    cases = {
        **{verdict(relevance_score=score): ("valid", 4) for score in (4, 4.0, "4")},
        **{
            verdict(relevance_score=score): ("bad_score", None)
            for score in (0, 6, 3.5, True)
        },
        **{
            verdict(hallucination_detected=flag): ("bad_flag", None)
            for flag in ("true", 1)
        },
    }
    assert (
        get_validation_outcomes(
            frame, answers.VERDICT_SCHEMA, list(cases), "relevance_score"
        )
        == cases
    )


def test_prompts_list_all_required_schema_fields():
    for template, schema in (
        (prompts.INSIGHT_SYSTEM_PROMPT, answers.INSIGHT_SCHEMA),
        (prompts.RAG_TEMPLATE, answers.RAG_SCHEMA),
        (prompts.JUDGE_TEMPLATE, answers.VERDICT_SCHEMA),
    ):
        assert "raw JSON" in template
        assert all(f"- {name}: " in template for name in schema)


def test_enrichment_is_idempotent_and_retains_invalid_answers(frame, lake):
    rows = [
        response(1, answer(), task="insight"),
        response(2, "prose", task="insight"),
        response(3, answer()),
        response(4, None),
        response(5, answer(), event_id="no anomaly"),
    ]
    responses_df = frame("insight_responses", rows * 2)
    for _ in range(2):
        insights_df = jobs.enrich_anomalies(lake, responses_df, anomalies(frame, "e"))
        rag_insights_df = jobs.enrich_with_context(
            lake, responses_df, anomalies(frame, "e")
        )

    assert collect_sorted_tuples(
        insights_df, "response_id", "structured_output_valid", "error_message"
    ) == [
        (1, True, None),
        (2, False, "invalid answer: not_an_object"),
    ]
    assert collect_sorted_tuples(rag_insights_df, "response_id", "rag_context") == [
        (3, None)
    ]
    assert collect_sorted_tuples(
        lake.quarantined_answers.read(), "response_id", "reason"
    ) == [(4, "empty")]


def test_any_valid_response_removes_anomaly_from_backlog(frame):
    rows = [
        response(1, answer(), "done", "insight"),
        response(2, "prose", "done", "insight", timestamp_at(hours=1)),
        *[response(3, None, "failing", "insight")] * 2,
        response(4, answer(), "other task", "rag"),
    ]
    anomalies_df = anomalies(frame, "done", "failing", "other task")
    backlog_df = enrichment.find_unenriched_anomalies(
        frame("insight_responses", rows), anomalies_df, "insight"
    )
    assert collect_sorted_tuples(
        backlog_df, "event_id", "failed_attempts", "last_attempt_ts"
    ) == [
        ("failing", 1, NOW),
        ("other task", 0, None),
    ]


def test_evaluation_runs_append_to_log_and_write_json_metrics(spark, frame, lake):
    responses_df = frame("insight_responses", [response(1, "prose", task="insight")])
    insights_df = jobs.enrich_anomalies(lake, responses_df, anomalies(frame, "e"))
    for run_time in (NOW, timestamp_at(days=1), timestamp_at(days=1)):
        run_id = jobs.log_evaluation(lake, insights_df, run_time).first().run_id

    log_df = lake.evaluation_log.read()
    log_rows = collect_sorted_tuples(
        log_df, "run_timestamp", "invalid_outputs", "avg_confidence"
    )
    assert log_rows == [(NOW, 1, 0.0), (timestamp_at(days=1), 1, 0.0)]
    ((metrics_json,),) = collect_sorted_tuples(
        spark.read.text(lake.artifact_path(run_id, "enrichment_metrics"))
    )
    assert json.loads(metrics_json)["structured_output_validity_pct"] == 0


def test_publish_quality_quarantines_invalid_verdicts_and_sorts_by_score_desc(
    frame, lake
):
    responses_df = frame("insight_responses", [response(1, answer())])
    rag_insights_df = jobs.enrich_with_context(
        lake, responses_df, anomalies(frame, "e")
    )
    rows = [
        judgement(1, 1, verdict()),
        judgement(2, 1, verdict(relevance_score=5)),
        judgement(3, 1, "prose"),
        judgement(4, 99, verdict()),
    ]
    quality_df = jobs.publish_quality(
        lake, frame("judge_responses", rows * 2), rag_insights_df
    )
    actual = [(row.judge_id, row.overall_quality_score) for row in quality_df.collect()]
    assert actual == [(2, 4.67), (1, 4.33)]
    assert collect_sorted_tuples(
        lake.quarantined_verdicts.read(), "judge_id", "raw_response"
    ) == [(3, "prose")]


def test_citation_must_match_entire_source_line(frame):
    contexts = [
        "Source: a.md\ntext\n\nSource: b.md\nSource: a.md",
        "Source: a.md\r\nsee Source: a.md\nSource: a.md.bak Source: a.md",
        None,
    ]
    rows = [(i, "e", "a.md", text) for i, text in enumerate(contexts)] + [
        (3, "e", "A.md", "")
    ]
    schema = (
        "response_id int, event_id string, source_document string, rag_context string"
    )
    citations_df = frame(schema, rows)
    chunks_df = frame("knowledge_chunks", [chunk("a.md", 0, ""), chunk("a.md", 1, "")])
    result_df = evaluation.check_citations(citations_df, chunks_df)
    assert collect_sorted_tuples(result_df, "response_id", "shown_docs", "verdict") == [
        (0, 2, "shown"),
        (1, 2, "known_not_shown"),
        (2, 0, "known_not_shown"),
        (3, 0, "unknown"),
    ]
