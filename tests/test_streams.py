"""Tests that streaming output is independent of arrival order, micro-batching and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickmere.jobs.workflows import run_hourly_ingest
from clickmere.operators.cleansing import filter_valid_events
from clickmere.operators.forest import UnknownModel
from clickmere.operators.scores import current_anomalies
from clickmere.plans import streams, streams_sql, views
from clickmere.schemas import EVENT_COLUMNS
from clickmere.sources.inputs import read_input, stream_input
from clickmere.streaming import answers, events
from clickmere.streaming.runner import await_termination, stop_all
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    NOW,
    answer,
    timestamp_at,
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
def arrive(spark, frame, tmp_path):
    """Provide a helper that appends one file to an input table and returns it as a stream."""

    def append_and_stream(table_name, rows):
        path = tmp_path / "inputs" / f"{table_name}.parquet"
        frame(table_name, rows).coalesce(1).write.parquet(str(path), mode="append")
        return stream_input(spark, str(path.parent), table_name)

    return append_and_stream


@pytest.fixture
def crash_after_write(monkeypatch):
    """Provide a helper that runs a query and fails it between a table write and batch commit."""

    def run_with_failure(table, start_query):
        original_append = table.append

        def append_then_fail(*args, **kwargs):
            original_append(*args, **kwargs)
            raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(table, "append", append_then_fail)
            await_termination(start_query())

    return run_with_failure


def test_bronze_ingest_is_exactly_once_after_crash(
    lake, arrive, crash_after_write, configure
):
    configure({"spark.clickmere.stream.max_files": "1"})
    arrive("topic_messages", [message(0, payload()), message(1, None)])
    stream_df = arrive("topic_messages", [message(2, payload())])
    crash_after_write(lake.bronze, lambda: events.start_bronze_ingest(lake, stream_df))
    await_termination(events.start_bronze_ingest(lake, stream_df))

    assert collect_sorted_tuples(lake.bronze.read(), "msg_offset", "event_id") == [
        (0, "e"),
        (1, None),
        (2, "e"),
    ]
    assert len(list(Path(lake.bronze.path).glob("write=*"))) == 2


def test_hourly_ingest_is_idempotent(lake, frame, arrive):
    existing_rows = [
        ("old", "view", NOW, "1"),
        ("corrected", "view", timestamp_at(days=-2), "1"),
    ]
    lake.bronze.append(frame("bronze_events", existing_rows))
    stream_df = arrive(
        "topic_messages",
        [message(0, payload("corrected", timestamp=timestamp_at(days=-1)))],
    )
    for _ in range(2):
        silver_df = run_hourly_ingest(lake, stream_df, NOW)
        assert collect_sorted_tuples(silver_df, "event_id", "event_type") == [
            ("corrected", "click"),
            ("old", "view"),
        ]
    assert lake.bronze.read().count() == 3
    assert collect_sorted_tuples(lake.monitor_log.read(), "late_events") == [(1,)]


def test_value_feed_processes_available_data_before_stopping(spark, lake, arrive):
    rows = [message(0, payload(value="")), message(1, payload(value=None))]
    stream_df = arrive("topic_messages", rows)
    events.start_value_feed(lake, stream_df, interval="100 milliseconds")
    arrive("topic_messages", [message(2, b'{"value":"x"}')])
    stop_all(spark)
    assert collect_sorted_tuples(lake.value_feed.read(), "msg_offset", "value") == [
        (0, ""),
        (2, "x"),
    ]
    assert not spark.streams.active


def test_silver_upsert_ignores_late_arriving_stale_version(
    lake, arrive, crash_after_write
):
    stream_df = arrive(
        "topic_messages", [message(0, payload("a")), message(1, payload("b"))]
    )
    crash_after_write(lake.silver, lambda: events.start_silver_upsert(lake, stream_df))
    older = payload("a", "view", timestamp_at(days=-9))
    newer = payload("b", "view", timestamp_at(days=1), "?")
    stream_df = arrive("topic_messages", [message(2, older), message(3, newer)])
    await_termination(events.start_silver_upsert(lake, stream_df))
    assert collect_sorted_tuples(lake.silver.read()) == [
        ("a", "click", NOW, 1.0),
        ("b", "view", timestamp_at(days=1), None),
    ]


def test_traffic_monitor_counts_late_messages_in_event_time_window(
    lake, arrive, crash_after_write
):
    future_payload = payload(timestamp=timestamp_at(days=9), value="x")
    first_batch = [
        message(0, payload(), timestamp_at(minutes=5)),
        message(1, future_payload),
    ]
    stream_df = arrive("topic_messages", first_batch)
    crash_after_write(
        lake.traffic, lambda: events.start_traffic_monitor(lake, stream_df)
    )
    late_message = message(
        2,
        payload(timestamp=timestamp_at(seconds=299), value="7"),
        timestamp_at(days=30),
    )
    await_termination(
        events.start_traffic_monitor(lake, arrive("topic_messages", [late_message]))
    )
    windows = collect_sorted_tuples(lake.traffic.read())
    assert windows == [
        (NOW, "click", 2, 1, 7.0),
        (timestamp_at(days=9), "click", 1, 0, None),
    ]


def test_redelivery_filter_deduplicates_across_batches(lake, arrive, crash_after_write):
    future_payload = payload("ahead", timestamp=timestamp_at(days=400))
    past_ts = timestamp_at(days=-50)
    first_batch = [
        message(0, payload()),
        message(1, future_payload),
        message(2, payload("late"), timestamp_at(seconds=301)),
    ]
    stream_df = arrive("topic_messages", first_batch)
    crash_after_write(
        lake.first_deliveries, lambda: events.start_redelivery_filter(lake, stream_df)
    )
    second_batch = [
        message(3, payload(), timestamp_at(minutes=5)),
        message(4, future_payload, timestamp_at(days=100)),
        message(5, payload(timestamp=past_ts), past_ts),
    ]
    await_termination(
        events.start_redelivery_filter(lake, arrive("topic_messages", second_batch))
    )

    first_deliveries = collect_sorted_tuples(
        lake.first_deliveries.read(), "event_id", "timestamp"
    )
    assert first_deliveries == [
        ("ahead", timestamp_at(days=400)),
        ("e", past_ts),
        ("e", NOW),
    ]
    assert collect_sorted_tuples(lake.late_messages.read(), "msg_offset") == [(2,)]


@pytest.fixture(scope="module")
def in_four_files(spark, data_dir, tmp_path_factory):
    """Repartition the sample messages into four files, each spanning the full time range."""
    input_dir = tmp_path_factory.mktemp("four")
    messages_df = read_input(spark, data_dir, "topic_messages")
    messages_df.repartition(4).write.parquet(str(input_dir / "topic_messages.parquet"))
    return str(input_dir)


@pytest.mark.parametrize("files_per_batch", ["1", "4"])
def test_deduplication_keeps_one_source_message_per_version(
    spark, in_four_files, configure, files_per_batch
):
    configure({"spark.clickmere.stream.max_files": files_per_batch})
    on_time_rows = {
        tuple(row[column] for column in EVENT_COLUMNS)
        for row in collect_dicts(
            filter_valid_events(views.parsed_messages(spark, in_four_files))
        )
        if (row["broker_ts"] - row["timestamp"]).total_seconds() <= 300
    }
    deduplicated_rows = collect_sorted_tuples(
        streams.stream_redelivery_dedup(spark, in_four_files)
    )
    assert set(deduplicated_rows) <= on_time_rows
    assert sorted(row[::2] for row in deduplicated_rows) == sorted(
        {row[::2] for row in on_time_rows}
    )


@pytest.mark.parametrize(
    "query", [streams.stream_silver_upsert, streams.stream_late_windows]
)
def test_incremental_merge_matches_batch_sql(spark, in_four_files, configure, query):
    configure({"spark.clickmere.stream.max_files": "1"})
    reference_sql = getattr(streams_sql, query.__name__.upper())
    assert_same_rows(query(spark, in_four_files), run_sql(reference_sql, in_four_files))


def test_anomaly_alerts_require_model_and_use_latest_version(
    lake, frame, arrive, crash_after_write
):
    def make_stump(version, split_value):
        return [
            (version, 0, 0, "value", split_value, 1, 2, 100, 100, -0.6),
            (version, 0, 1, "leaf", 0.0, -1, -1, 99, 100, -0.6),
            (version, 0, 2, "leaf", 0.0, -1, -1, 1, 100, -0.6),
        ]

    values = ["50", "51", "51", "Infinity"]
    stream_df = arrive(
        "topic_messages", [message(i, payload(value=v)) for i, v in enumerate(values)]
    )
    with pytest.raises(UnknownModel):
        events.start_anomaly_alerts(lake, stream_df, frame("forest_nodes", []))

    registry_df = frame("forest_nodes", make_stump(1, 0.0) + make_stump(2, 50.0))
    crash_after_write(
        lake.anomaly_alerts,
        lambda: events.start_anomaly_alerts(lake, stream_df, registry_df),
    )
    await_termination(events.start_anomaly_alerts(lake, stream_df, registry_df))
    assert collect_sorted_tuples(lake.anomaly_alerts.read(), "msg_offset") == [
        (1,),
        (2,),
    ]


def test_review_routing_deduplicates_redelivered_responses(
    lake, frame, arrive, crash_after_write
):
    anomalies_df = current_anomalies(frame("scored_events", [prediction("e")]))
    first_batch = [
        response(1, answer()),
        response(2, "prose"),
        response(3, answer(risk_level="low")),
    ]
    stream_df = arrive("insight_responses", first_batch * 2)
    crash_after_write(
        lake.queue, lambda: answers.start_review_routing(lake, stream_df, anomalies_df)
    )
    new_response = response(4, answer(risk_level="medium"), time=timestamp_at(days=90))
    redelivered_df = arrive("insight_responses", [new_response, *first_batch])
    await_termination(answers.start_review_routing(lake, redelivered_df, anomalies_df))

    queued_reviews = collect_sorted_tuples(
        lake.queue.read(), "response_id", "review_priority"
    )
    assert queued_reviews == [(1, "urgent"), (4, "normal")]
    assert collect_sorted_tuples(
        lake.quarantined_answers.read(), "response_id", "raw_response"
    ) == [(2, "prose")]


def test_joins_responses_and_judgements_regardless_of_arrival_order(
    lake, arrive, crash_after_write
):
    detected_verdict = verdict(hallucination_detected=True)
    high_risk_verdict = verdict(hallucination_risk="high")

    def start_query(responses, judgements):
        input_streams = arrive("insight_responses", responses), arrive(
            "judge_responses", judgements
        )
        return answers.start_hallucination_alerts(lake, *input_streams)

    initial_responses = [response(1, None), response(3, None, task="insight")]
    initial_responses += [response(4, None, time=timestamp_at(days=60))]
    crash_after_write(
        lake.seen_answers,
        lambda: start_query(initial_responses, [judgement(20, 2, high_risk_verdict)]),
    )
    later_judgements = [
        judgement(10, 1, detected_verdict, timestamp_at(hours=24)),
        judgement(11, 1, detected_verdict, timestamp_at(hours=24, microseconds=1)),
        judgement(12, 1, detected_verdict, timestamp_at(microseconds=-1)),
        judgement(13, 1, verdict()),
        judgement(30, 3, detected_verdict),
    ]
    await_termination(start_query([], later_judgements))
    assert collect_sorted_tuples(lake.hallucination_alerts.read(), "judge_id") == [
        (10,)
    ]
    await_termination(
        start_query([response(2, None), *initial_responses], later_judgements)
    )
    assert collect_sorted_tuples(lake.hallucination_alerts.read(), "judge_id") == [
        (10,),
        (20,),
    ]
