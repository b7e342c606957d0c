"""Check report boundary conditions against hand-calculated results on small synthetic inputs."""

import math
from datetime import date

import pytest

from clickmere.plans import (
    enrichment,
    events,
    knowledge,
    models,
    reviews,
    scores,
    sessions,
)
from tests.odd_tables import write_tables
from tests.rows import (
    NOW,
    answer,
    timestamp_at,
    chunk,
    judgement,
    message,
    payload,
    prediction,
    collect_dicts,
    response,
    collect_sorted_tuples,
    verdict,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a named query on the given tables, leaving all other input tables empty."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path_factory.mktemp("in"), tables)
    )


def make_stump_forest(version, threshold):
    """Build a single-stump forest that flags exactly the values above ``threshold``."""
    nodes = [
        ("value", threshold, 1, 2, 100),
        ("leaf", 0.0, -1, -1, 99),
        ("leaf", 0.0, -1, -1, 1),
    ]
    return [
        (version, 0, node_id, *node, 100, -0.6) for node_id, node in enumerate(nodes)
    ]


def review(review_id, **overrides):
    defaults = {
        "event_id": "e",
        "review_status": "pending",
        "review_priority": "normal",
    }
    return {"review_id": review_id, "review_created_ts": NOW, **defaults, **overrides}


def vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (64 - len(leading_values))]


def test_delay_of_exactly_five_minutes_is_not_late(run):
    delays = [-1, 0, 300_000_000, 300_000_001]
    rows = [
        message(i, payload(timestamp=timestamp_at(microseconds=-d)))
        for i, d in enumerate(delays)
    ]
    rows += [message(8, payload(), timestamp_at(hours=1)), message(9, b"{}")]
    assert collect_sorted_tuples(
        run(events.ingest_delay_hourly, topic_messages=rows)
    ) == [
        (NOW, 4, 1, 1, 0, 300_000_001, 300_000_001),
        (timestamp_at(hours=1), 1, 1, 0, *[3_600_000_000] * 3),
    ]


def test_bronze_rows_are_counted_under_first_failed_rule(run):
    rows = [(None, None, None, None), ("a", "odd", None, None), ("a", "odd", NOW, None)]
    rows += [
        ("a", "view", NOW, None),
        ("a", "view", NOW, "1"),
        ("a", "click", NOW, "2"),
    ]
    rows += [
        ("a", "view", timestamp_at(days=1), "x"),
        ("b", "view", NOW, "inf"),
        ("c", "view", NOW, "3"),
    ]
    assert collect_sorted_tuples(run(events.layer_row_counts, bronze_events=rows)) == [
        (9, 1, 1, 1, 1, 1, 1, 3)
    ]
    audit = collect_sorted_tuples(run(events.feature_null_audit, bronze_events=rows))
    assert audit == [("bronze", 9, 5, 2, 3), ("silver", 3, 1, 0, 1)]


def test_redeliveries_are_counted_per_sender(run):
    bodies = [
        payload(),
        payload(value="2"),
        payload(timestamp=timestamp_at(days=1)),
        None,
    ]
    rows = [message(i, body, sender="web") for i, body in enumerate(bodies)]
    result = run(
        events.sender_redelivery_report, topic_messages=[*rows, message(9, payload())]
    )
    assert collect_sorted_tuples(result) == [
        (None, 1, 0, 1, 0, 0),
        ("web", 4, 1, 1, 1, 1),
    ]


def test_model_versions_are_compared_per_event(run):
    rows = [(str(value), "click", NOW, str(value)) for value in (5, 10, 15, 20, 25, 35)]
    registry = (
        make_stump_forest(8, 10.0)
        + make_stump_forest(9, 20.0)
        + make_stump_forest(10, 30.0)
    )
    result = run(
        models.model_version_comparison, bronze_events=rows, forest_nodes=registry
    )
    counts = collect_sorted_tuples(
        result, "model_version", "both_flagged", "only_pinned", "only_other"
    )
    assert counts == [(8, 2, 0, 2), (10, 1, 1, 0)]


def test_run_reports_sort_newest_first_and_deduplicate_predictions(run):
    rows = [prediction("a", -0.5, day) for day in (3, 0, 9, 9)]
    rows += [prediction("b", 0.25, 9), prediction("b", -0.5, 0)]
    trend = collect_dicts(run(scores.daily_anomaly_trend, scored_events=rows))
    assert [tuple(row.values()) for row in trend] == [
        (date(2025, 4, 17), 2, 1),
        (date(2025, 4, 11), 1, 1),
        (date(2025, 4, 8), 2, 2),
    ]
    metrics = collect_dicts(run(scores.inference_run_metrics, scored_events=rows))
    assert [tuple(row.values()) for row in metrics] == [
        ("run-9", timestamp_at(days=9), 3, 2, -0.125, 1),
        ("run-3", timestamp_at(days=3), 1, 1, -0.5, 1),
        ("run-0", NOW, 2, 2, -0.5, 2),
    ]
    flags = collect_sorted_tuples(
        run(scores.anomaly_flag_distribution, scored_events=rows)
    )
    assert flags == [(-1, 5, 1, 0.5), (1, 1, 1, 0.5)]


def test_daily_psi_measures_drift_from_baseline(run):
    def make_predictions(prefix, event_time, values):
        return [
            prediction(f"{prefix}{i}", time=event_time, value=float(v))
            for i, v in enumerate(values)
        ]

    rows = make_predictions(
        "base", timestamp_at(days=-300), range(10)
    ) + make_predictions("same", NOW, range(10))
    rows += make_predictions("high", timestamp_at(days=1), [99] * 10)
    shifted_psi = 9 * (0.5 - 1.5) / 15 * math.log(1 / 3) + (10.5 - 1.5) / 15 * math.log(
        7
    )
    result = collect_sorted_tuples(
        run(scores.value_drift_daily, scored_events=rows), "event_date", "psi"
    )
    assert [psi for _, psi in result] == pytest.approx([0, shifted_psi])


def test_value_of_exactly_sixty_adds_high_value_search_terms(run):
    rows = [prediction("high", value=60.0), prediction("calm", 0.1, value=59.0)]
    chunks = [
        chunk("a.md", 0, "CLICKS"),
        chunk("a.md", 1, "fraud"),
        chunk("b.md", 0, "anomaly"),
    ]
    assert collect_sorted_tuples(
        run(knowledge.retrieval_terms, scored_events=rows, knowledge_chunks=chunks)
    ) == [
        ("calm", ["click"], 1, 1),
        ("high", ["click", "anomaly", "high", "suspicious", "fraud", "repeated"], 3, 2),
    ]


def test_semantic_retrieval_and_overlap_with_keyword_search(run):
    chunk_specs = [("a.md", 0, "red"), ("a.md", 1, "green"), ("b.md", 0, "blue")]
    embeddings = {"a_0": vector(3, 4), "a_1": vector(1), "b_0": vector(0, 1)}
    tables = {
        "knowledge_chunks": [chunk(*spec) for spec in chunk_specs],
        "embedding_responses": [
            (i, *entry, NOW) for i, entry in enumerate(embeddings.items())
        ],
        "search_questions": [(1, "Red", vector(2))],
    }
    context = run(knowledge.semantic_context_retrieve, **tables)
    assert collect_sorted_tuples(
        context, "chunk_ids", "best_similarity", "rag_context"
    ) == [(["a_1", "b_0"], 1.0, "Source: a.md\ngreen\n\nSource: b.md\nblue")]
    assert collect_sorted_tuples(run(knowledge.search_method_overlap, **tables)) == [
        (1, 1, 3, 1, 1, False)
    ]


def test_enrichment_and_judge_report_metrics(run):
    low_score_verdict = verdict(
        relevance_score=1, groundedness_score=1, completeness_score=1
    )
    hallucination_verdict = verdict(groundedness_score=3, hallucination_detected=True)
    tables = {
        "scored_events": [prediction("e")],
        "knowledge_chunks": [chunk("guide.md", 0, "x"), chunk("unused.md", 0, "x")],
        "insight_responses": [
            response(1, answer(confidence=0.7), context="Source: guide.md\nx"),
            response(
                2,
                answer(confidence=0.69, risk_level="medium"),
                time=timestamp_at(hours=1),
            ),
            response(3, answer(confidence=1, source_document="made-up.md")),
            response(4, answer(confidence=0.25, risk_level="low"), task="insight"),
            response(5, "prose", task="insight", time=timestamp_at(hours=1)),
            response(6, None, task="insight"),
        ],
        "judge_responses": [
            judgement(10, 1, low_score_verdict),
            judgement(11, 1, verdict(), timestamp_at(hours=1)),
            judgement(12, 3, hallucination_verdict),
        ],
    }
    expected = {
        enrichment.enrichment_validity_rate: [(3, 1, 33.33)],
        enrichment.rag_risk_shift: [("low", "medium", 1, 0.25, 0.69)],
        enrichment.knowledge_usage: [
            ("guide.md", 1, 1, 2, timestamp_at(hours=1)),
            ("unused.md", 1, 0, 0, None),
        ],
        enrichment.judge_summary: [(3, 3.0, 2.67, 3.67, 3.11, 1)],
        enrichment.judge_consistency: [("model", 1, 3.33, 3.33, 1.0)],
        enrichment.quality_by_source_document: [
            ("guide.md", 1, 1, 4.0, 4.33, 0.0),
            ("made-up.md", 1, 1, 3.0, 4.0, 1.0),
        ],
        enrichment.confidence_calibration: [
            ("model", 6, 1, 0.69, 0, None, None),
            ("model", 7, 1, 0.7, 1, 4.33, 0.0),
            ("model", 9, 1, 1.0, 1, 4.0, 1.0),
        ],
    }
    assert {
        query: collect_sorted_tuples(run(query, **tables)) for query in expected
    } == expected


def test_prompts_render_event_and_answer_in_fixed_format(run):
    tables = {
        "scored_events": [
            prediction("e", -0.0000005, time=timestamp_at(seconds=1.25), value=7.0)
        ],
        "insight_responses": [response(1, answer())],
    }
    assert run(enrichment.insight_prompts, **tables).first().event_block == (
        "event_id: e\nevent_type: click\ntimestamp: 2025-04-08 00:00:01.250000\n"
        "value: 7.000000\nanomaly_score: -0.000001\nanomaly_flag: -1"
    )
    answer_block = run(enrichment.judge_prompts, **tables).first().answer_block
    assert answer_block.startswith(
        "Event summary:\nsummary\n\nRisk explanation:\nwhy\n\n"
    )
    assert answer_block.endswith(
        f"Retrieved RAG context:\nNone\n\nRaw model response:\n{answer()}"
    )


def test_audit_trail_joins_all_tables_without_counting_duplicates(run):
    tables = {
        "scored_events": [
            prediction("e", 0.1),
            *[prediction("e", -0.5, 1)] * 2,
            prediction("new"),
        ],
        "insight_responses": [response(1, None), response(2, None, task="insight")] * 2,
        "judge_responses": [
            judgement(7, 1, None),
            judgement(8, 1, None),
            judgement(9, 2, None),
        ],
        "review_queue": [review("a"), review("b", review_status="dismissed")],
    }
    assert collect_sorted_tuples(run(reviews.anomaly_audit_trail, **tables)) == [
        ("e", "run-1", -0.5, 2, 1, 1, 2, 2, "dismissed"),
        ("new", "run-0", -0.1, 1, 0, 0, 0, 0, None),
    ]


def test_urgent_reviews_rank_first_and_wait_times_truncate_to_seconds(run):
    approved_fields = {
        "review_status": "approved",
        "review_created_ts": timestamp_at(days=-1),
    }
    queue = [
        review("old", review_created_ts=timestamp_at(seconds=-90.9)),
        review(
            "urgent",
            review_priority="urgent",
            review_created_ts=timestamp_at(seconds=1),
        ),
        review("new b"),
        review("new a"),
        review("timed", **approved_fields, reviewed_ts=timestamp_at(hours=-23)),
        review("untimed", **approved_fields),
    ]
    pending = run(reviews.pending_reviews, review_queue=queue)
    expected_order = ["urgent", "old", "new a", "new b"]
    assert collect_sorted_tuples(pending, "queue_position", "review_id") == list(
        enumerate(expected_order, 1)
    )
    assert collect_sorted_tuples(
        run(reviews.review_turnaround, review_queue=queue)
    ) == [
        ("normal", "approved", 2, 1, 3_600, 3_600, 3_600),
        ("normal", "pending", 3, 3, 0, 90, 90),
        ("urgent", "pending", 1, 0, None, None, None),
    ]


def test_priority_of_exactly_one_hundred_escalates(run):
    queue = [
        review(
            "edge", related_incident=" Outage", risk_level="medium", confidence=0.75
        ),
        review(
            "below", related_incident="outage ", risk_level="medium", confidence=0.74
        ),
        review("blank", related_incident=None, risk_level="High"),
    ]
    assert collect_sorted_tuples(
        run(reviews.impact_by_incident, review_queue=queue)
    ) == [
        ("", 1, 1, 250.0, 10, 0, "blank"),
        ("outage", 2, 1, 3_000.0, 150, 1, "edge"),
    ]


def test_ops_context_paginates_at_fifty_reviews(run):
    queue = [review(f"r{i}", event_id=f"e{i}", confidence=i / 100) for i in range(51)]
    pages = run(reviews.ops_assistant_context, review_queue=queue)
    first_page, second_page = collect_sorted_tuples(
        pages, "page_no", "reviews", "ops_context"
    )
    assert first_page[:2] == (1, 50) and first_page[2].startswith(
        "\nEvent ID: e50\nRisk Level: None\n"
    )
    assert second_page[:2] == (2, 1) and second_page[2].startswith("\nEvent ID: e0\n")


def test_gap_of_exactly_thirty_minutes_does_not_split_session(run):
    event_specs = [
        ("web", "view", NOW, "1"),
        ("web", "view", NOW, "1"),
        ("web", "click", timestamp_at(minutes=30), "99"),
        ("web", "purchase", timestamp_at(minutes=59), "unreadable"),
        ("web", "purchase", timestamp_at(minutes=89, microseconds=1), "1"),
        ("app", "view", timestamp_at(hours=24), "1"),
        ("app", "click", timestamp_at(hours=24), "1"),
        ("app", "purchase", timestamp_at(hours=24, minutes=1), "1"),
        ("app", "click", timestamp_at(hours=24, minutes=1), "1"),
        ("tv", "view", timestamp_at(hours=25), "NaN"),
        (None, "view", NOW, "1"),
    ]
    rows = [
        message(
            offset, payload(event_type, event_type, event_time, value), sender=sender
        )
        for offset, (sender, event_type, event_time, value) in enumerate(event_specs)
    ]
    result = collect_sorted_tuples(
        run(
            sessions.sender_sessions,
            topic_messages=rows,
            forest_nodes=make_stump_forest(1, 50.0),
        )
    )
    assert [(*row[:-1], row[-1] and row[-1] < 0) for row in result] == [
        (
            "app",
            timestamp_at(hours=24),
            timestamp_at(hours=24, minutes=1),
            1,
            2,
            1,
            0,
            False,
        ),
        ("tv", timestamp_at(hours=25), timestamp_at(hours=25), 1, 0, 0, 0, None),
        ("web", NOW, timestamp_at(minutes=59), 1, 1, 1, 1, True),
        ("web", *[timestamp_at(minutes=89, microseconds=1)] * 2, 0, 0, 1, 0, False),
    ]
    assert collect_sorted_tuples(
        run(sessions.checkout_funnel, topic_messages=rows)
    ) == [
        (NOW, 1, 1, 1, 1, 1.0, None),
        (timestamp_at(hours=1), 1, 0, 0, 0, None, 1.0),
        (timestamp_at(hours=24), 1, 1, 1, 0, 0.0, 1.0),
        (timestamp_at(hours=25), 1, 1, 0, 0, 0.0, 0.0),
    ]
