"""Tests for the review queue and business impact scoring."""

import pytest

from clickmere.jobs import reviews as jobs
from clickmere.jobs import workflows
from clickmere.jobs.enrichment import enrich_with_context
from clickmere.operators import impact, review_reports, reviews
from clickmere.operators.scores import current_anomalies, current_scores
from tests.rows import (
    NOW,
    answer,
    timestamp_at,
    prediction,
    response,
    collect_sorted_tuples,
)


def review(review_id, **columns):
    defaults = {
        "event_id": review_id,
        "review_status": "pending",
        "review_created_ts": NOW,
    }
    return {"review_id": review_id, "review_priority": "normal", **defaults, **columns}


def test_auto_decide_updates_only_risky_or_already_reviewed_rows(frame, lake):
    rows = [
        review("1", risk_level="high"),
        review("2", risk_level="medium"),
        review("3", risk_level="High", reviewer_notes="kept"),
        review("4", risk_level="high", review_status="dismissed", reviewed_by="ana"),
        review("5", review_status="approved", reviewer_notes="kept", reviewed_by="ana"),
    ]
    columns = lake.queue.replace(frame("review_queue", rows)).columns
    first_result = jobs.auto_decide(lake, NOW, "robot")
    assert collect_sorted_tuples(
        first_result, "review_id", *reviews.DECISION_COLUMNS
    ) == [
        ("1", "escalated", reviews.AUTO_NOTES["high"], "robot", NOW),
        ("2", "approved", reviews.AUTO_NOTES["medium"], "robot", NOW),
        ("3", "pending", "kept", None, None),
        ("4", "dismissed", reviews.AUTO_NOTES["high"], "ana", None),
        ("5", "approved", "kept", "robot", NOW),
    ]
    assert first_result.columns == columns
    assert collect_sorted_tuples(
        jobs.auto_decide(lake, NOW, "robot")
    ) == collect_sorted_tuples(first_result)


def test_merge_applies_latest_valid_decision_once(frame, lake):
    approved_review = review("decided", review_status="approved", reviewed_ts=NOW)
    lake.queue.replace(
        frame("review_queue", [review("open", reviewer_notes="old"), approved_review])
    )
    rows = [
        (1, "open", "approved", "note", "ana", NOW),
        (2, "open", "dismissed", None, None, NOW),
        (3, "open", "Approved", "", "ana", timestamp_at(days=1)),
        (4, "open", "approved", "", "ana", None),
        (5, "gone", "approved", "", "ana", NOW),
        (6, "decided", "dismissed", "", "ana", NOW),
    ]
    decisions = frame("review_decisions", rows * 2)
    columns = ("review_id", "review_status", "reviewer_notes", "applied_decision_id")
    for expected_decision_id in (2, None):
        assert collect_sorted_tuples(
            jobs.merge_decisions(lake, decisions), *columns
        ) == [
            ("decided", "approved", None, None),
            ("open", "dismissed", None, expected_decision_id),
        ]
    assert collect_sorted_tuples(
        lake.quarantined_decisions.read(), "decision_id", "reason"
    ) == [
        (3, "bad_status"),
        (4, "missing_time"),
        (5, "unknown_review"),
    ]


def test_enqueue_adds_only_unqueued_events_whose_latest_valid_answer_is_risky(
    frame, lake
):
    dismissed = review("queued", review_status="dismissed")
    stored = lake.queue.replace(frame("review_queue", [dismissed]))
    rows = [
        response(1, answer(), "queued"),
        response(2, answer(), "calmed"),
        response(3, answer(risk_level="low"), "calmed"),
        response(4, answer(risk_level="medium"), "new"),
        response(5, "prose", "new"),
    ]
    scored = frame("scored_events", map(prediction, ["queued", "calmed", "new"]))
    responses = frame("insight_responses", rows)
    insights = enrich_with_context(lake, responses, current_anomalies(scored))

    enqueued = jobs.enqueue_new_reviews(lake, insights, NOW)
    assert collect_sorted_tuples(
        enqueued, "event_id", "response_id", "review_priority"
    ) == [("new", 4, "normal")]
    assert jobs.enqueue_new_reviews(lake, insights, NOW).isEmpty()
    expected = collect_sorted_tuples(stored.union(enqueued.select(*stored.columns)))
    assert collect_sorted_tuples(lake.queue.read(), *stored.columns) == expected


def test_impact_workflow_stops_on_failure_and_resumes(frame, lake, monkeypatch):
    rows = [
        response(1, answer()),
        response(2, answer(risk_level="low")),
        response(3, "prose"),
    ]
    anomalies = current_anomalies(frame("scored_events", [prediction("e")]))
    inputs = frame("insight_responses", rows), anomalies

    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(workflows, "auto_decide", fail)
        workflows.run_answers_to_impact(lake, *inputs, NOW)
    assert not lake.impact.exists()

    result = workflows.run_answers_to_impact(lake, *inputs, NOW)
    decisions = collect_sorted_tuples(
        result, "response_id", "review_status", "priority_score"
    )
    assert decisions == [(1, "escalated", 100)]
    assert (
        lake.rag_insights.read().count(),
        lake.quarantined_answers.read().count(),
    ) == (2, 1)


def test_escalation_follows_risk_level_unless_priority_reaches_one_hundred(frame):
    cases = [
        ("high", None, "escalate_to_operations"),
        ("medium", 0.75, "escalate_to_operations"),
        ("medium", 0.74, "monitor_and_review"),
        ("medium", None, "monitor_and_review"),
        (None, 0.95, "escalate_to_operations"),
        ("HIGH", 0.94, "log_only"),
    ]
    rows = [
        review(str(i), risk_level=r, confidence=c) for i, (r, c, _) in enumerate(cases)
    ]
    result = impact.with_impact(frame("review_queue", rows), NOW)
    recommendations = collect_sorted_tuples(
        result, "review_id", "risk_level", "confidence", "recommended_escalation"
    )
    assert [row[1:] for row in recommendations] == cases


def test_case_groups_link_transitively_by_event_and_same_day_citation(
    frame, many_partitions
):
    rows = [
        review("d", event_id="1", source_document="x.md"),
        review(
            "c",
            event_id="2",
            source_document="x.md",
            review_created_ts=timestamp_at(hours=23),
        ),
        review("b", event_id="2", source_document="y.md"),
        review("a", event_id="3", source_document="y.md"),
        review("e", event_id="3"),
        review(
            "next day", source_document="x.md", review_created_ts=timestamp_at(hours=24)
        ),
        review("empty 1", source_document=""),
        review("empty 2", source_document=""),
    ]
    connected = [(review_id, "a", 5) for review_id in "abcde"]
    singletons = [
        (review_id, review_id, 1) for review_id in ("empty 1", "empty 2", "next day")
    ]
    assert (
        collect_sorted_tuples(review_reports.case_groups(frame("review_queue", rows)))
        == connected + singletons
    )


def test_backlog_close_date_never_precedes_open_date(frame):
    rows = [
        review("waiting", reviewed_ts=timestamp_at(days=1)),
        review("decided", review_status="approved", reviewed_ts=timestamp_at(days=3)),
        review("undated", review_status="dismissed"),
        review("misdated", review_status="approved", reviewed_ts=timestamp_at(days=-5)),
    ]
    result = review_reports.daily_backlog(frame("review_queue", rows))
    assert collect_sorted_tuples(
        result, "queue_date", "opened", "closed", "open_reviews"
    ) == [
        (NOW.date(), 4, 2, 2),
        (timestamp_at(days=3).date(), 0, 1, 1),
    ]


def test_pending_review_is_outdated_only_when_rescored_as_normal(frame):
    scored = [
        prediction("cleared"),
        prediction("cleared", 0.2, run=1),
        prediction("flagged"),
    ]
    rows = [review(review_id) for review_id in ("cleared", "flagged", "never scored")]
    rows += [review("decided", event_id="cleared", review_status="approved")]
    latest_scores = current_scores(frame("scored_events", scored))
    result = review_reports.find_outdated_reviews(
        frame("review_queue", rows), latest_scores
    )
    assert collect_sorted_tuples(result, "review_id", "anomaly_score", "run_id") == [
        ("cleared", 0.2, "run-1")
    ]


def test_agreement_rate_excludes_automatic_decisions(frame):
    decisions = [
        ("escalated", None),
        ("dismissed", "ana"),
        ("escalated", reviews.AUTO_ANALYST),
    ]
    rows = [
        review(str(i), risk_level="high", review_status=status, reviewed_by=analyst)
        for i, (status, analyst) in enumerate([*decisions, ("pending", "")])
    ]
    result = review_reports.agreement_with_rule(frame("review_queue", rows))
    assert collect_sorted_tuples(result, "decided_reviews", "agreement_rate") == [
        (2, 0.5)
    ]


def test_enqueue_creates_queue_if_missing(frame, lake):
    anomalies = current_anomalies(frame("scored_events", [prediction("e")]))
    responses = frame(
        "insight_responses", [response(1, answer()), response(2, answer())]
    )
    insights = enrich_with_context(lake, responses, anomalies)
    enqueued = [
        collect_sorted_tuples(
            jobs.enqueue_new_reviews(lake, insights, NOW), "response_id"
        )
        for _ in range(2)
    ]
    assert enqueued == [[(2,)], []]
