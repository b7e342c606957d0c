"""Tests for event cleansing, Silver jobs, and late-data and duplicate metrics."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from clickmere.jobs import events as jobs
from clickmere.operators import cleansing, duplication, offsets
from clickmere.operators.messages import parse_messages
from tests.comparison import assert_same_rows
from tests.rows import (
    NOW,
    timestamp_at,
    message,
    payload,
    collect_dicts,
    collect_sorted_tuples,
)

SILVER_SCHEMA = "event_id string, event_type string, timestamp timestamp, value double"


def test_cleanse_keeps_latest_valid_version_regardless_of_row_order(frame):
    raw_rows = [
        ("newer", "view", NOW, "1"),
        ("newer", "view", timestamp_at(seconds=1), "hello world"),
        ("invalid newer", "view", NOW, "2"),
        ("invalid newer", "signup", timestamp_at(seconds=1), "3"),
        ("type", "view", NOW, "9"),
        ("type", "click", NOW, ""),
        ("", "click", NOW, "n/a"),
        ("", "click", NOW, "-5"),
        ("nan", "click", NOW, "Infinity"),
        ("nan", "click", NOW, "NaN"),
        (None, "click", NOW, "1"),
        ("no time", "click", None, "1"),
        ("no value", "click", NOW, None),
        (None, None, None, None),
    ]
    expected = [
        ("newer", "view", timestamp_at(seconds=1), None),
        ("invalid newer", "view", NOW, 2.0),
        ("type", "click", NOW, None),
        ("", "click", NOW, -5.0),
        ("nan", "click", NOW, math.nan),
    ]
    for rows in (raw_rows, raw_rows[::-1] * 2):
        assert_same_rows(
            cleansing.cleanse(frame("bronze_events", rows)),
            frame(SILVER_SCHEMA, expected),
        )


def test_version_history_links_hot_key_versions_across_minutes(frame, many_partitions):
    rng = random.Random(1)
    counts_by_second = Counter(
        rng.randrange(-900, 900) ** 3 // 10**5 for _ in range(600)
    )
    raw_rows = [
        ("stuck", "click", timestamp_at(seconds=s), "1")
        for s in counts_by_second.elements()
    ]
    history_df = cleansing.build_version_history(
        frame("bronze_events", raw_rows + [("z", "view", NOW, "1")])
    )

    seconds = sorted(counts_by_second)
    next_timestamps = [timestamp_at(seconds=s) for s in seconds[1:]] + [None]
    expected = [
        ("stuck", timestamp_at(seconds=s), counts_by_second[s], next_ts)
        for s, next_ts in zip(seconds, next_timestamps)
    ]
    actual = collect_sorted_tuples(
        history_df, "event_id", "timestamp", "copies", "replaced_ts"
    )
    assert actual == expected + [("z", NOW, 1, None)]


def test_rebuild_silver_overwrites_table_and_logs_benchmark_per_run(
    frame, lake, caplog
):
    bronze_df = frame("bronze_events", [("a", "click", NOW, "1")] * 3)
    with caplog.at_level("INFO", "clickmere"):
        for _ in range(2):
            jobs.rebuild_silver(lake, bronze_df, NOW)

    assert collect_sorted_tuples(lake.silver.read()) == [("a", "click", NOW, 1.0)]
    assert (
        collect_sorted_tuples(lake.benchmark_log.read(), "task", "run_time")
        == [("silver_write", NOW)] * 2
    )
    assert "3 Bronze rows into 1 Silver rows" in caplog.text


def test_merge_upserts_only_new_or_superseding_rows_and_is_idempotent(frame, lake):
    lake.silver.replace(
        frame(SILVER_SCHEMA, [(event_id, "view", NOW, 1.0) for event_id in "abc"])
    )
    raw_rows = [
        ("a", "click", NOW, "?"),
        ("b", "view", NOW, "1"),
        ("c", "click", timestamp_at(days=-1), "9"),
        ("d", "view", NOW, "4"),
    ]
    changes_df = jobs.merge_into_silver(lake, frame("bronze_events", raw_rows))
    assert collect_sorted_tuples(changes_df, "event_id", "action") == [
        ("a", "updated"),
        ("d", "inserted"),
    ]
    assert collect_sorted_tuples(
        lake.silver.read(), "event_id", "event_type", "value"
    ) == [
        ("a", "click", None),
        ("b", "view", 1.0),
        ("c", "view", 1.0),
        ("d", "view", 4.0),
    ]

    files_before_replay = set(lake.silver.read().inputFiles())
    assert jobs.merge_into_silver(lake, frame("bronze_events", raw_rows)).isEmpty()
    assert set(lake.silver.read().inputFiles()) == files_before_replay


def test_monitor_logs_each_run_once_and_lists_latest_first(frame, lake):
    silver_df = frame(SILVER_SCHEMA, [("a", "view", timestamp_at(minutes=-5), None)])
    for run_time in (NOW, timestamp_at(seconds=1), NOW):
        jobs.monitor_silver(lake, silver_df, run_time)
    history = [
        tuple(entry.values())
        for entry in collect_dicts(jobs.read_monitor_history(lake))
    ]
    assert history == [(timestamp_at(seconds=1), 1, 1, False), (NOW, 0, 1, True)]


def test_falls_back_to_latest_events_when_none_are_recent(frame):
    silver_df = frame(
        SILVER_SCHEMA,
        [(event_id, "view", timestamp_at(days=-1), None) for event_id in "cab"],
    )
    recent_df = cleansing.get_recent_or_latest_events(silver_df, NOW, fallback_rows=2)
    assert collect_sorted_tuples(recent_df, "event_id", "used_fallback") == [
        (event_id, False) for event_id in "abc"
    ]
    fallback_df = cleansing.get_recent_or_latest_events(
        silver_df, timestamp_at(microseconds=1), fallback_rows=2
    )
    assert collect_sorted_tuples(fallback_df, "event_id", "used_fallback") == [
        ("a", True),
        ("b", True),
    ]


def test_monitor_backfill_matches_replaying_each_run(frame, lake):
    rng = random.Random(2)

    def random_timestamp():
        return timestamp_at(minutes=5 * rng.randrange(1, 80))

    events = [
        (str(rng.randrange(40)), random_timestamp(), random_timestamp())
        for _ in range(200)
    ]
    rows = [
        message(i, payload(event_id, timestamp=ts), arrival_ts)
        for i, (event_id, ts, arrival_ts) in enumerate(events)
    ]
    for num_runs in (3, 6):
        jobs.backfill_monitor_log(lake, frame("topic_messages", rows), NOW, num_runs)

    expected = []
    for run_time in (timestamp_at(hours=hour) for hour in range(6)):
        latest_ts_by_id = {
            event_id: ts
            for event_id, ts, arrival_ts in sorted(events)
            if arrival_ts <= run_time
        }
        event_times = latest_ts_by_id.values()
        late_count = sum(ts < run_time - timedelta(minutes=5) for ts in event_times)
        expected.append(
            (
                run_time,
                len(event_times),
                late_count,
                max(event_times, default=None),
                late_count == 0,
            )
        )
    assert collect_sorted_tuples(lake.monitor_log.read()) == expected


def test_watermark_propagates_across_offset_blocks(frame, monkeypatch):
    monkeypatch.setattr(offsets, "OFFSETS_PER_BLOCK", 16)
    rng = random.Random(3)
    minutes = [i + rng.choice([0, 0, 0, -2, -6, 9]) for i in range(120)]
    rows = [
        message(i * 3, payload(timestamp=timestamp_at(minutes=m)))
        for i, m in enumerate(minutes)
    ]
    rows += [message(0, payload(), partition=1), message(1, None, partition=2)]
    drops_df = offsets.count_watermark_drops(
        parse_messages(frame("topic_messages", rows)), [1, 5]
    )

    def count_dropped(delay_minutes):
        return sum(
            m < max(minutes[: i + 1]) - delay_minutes for i, m in enumerate(minutes)
        )

    expected_partition_0 = [
        (0, 1, 120, count_dropped(1)),
        (0, 5, 120, count_dropped(5)),
    ]
    expected_partition_1 = [(1, 1, 1, 0), (1, 5, 1, 0)]
    assert (
        collect_sorted_tuples(drops_df) == expected_partition_0 + expected_partition_1
    )


def test_detects_offset_gaps_within_and_between_blocks(frame, monkeypatch):
    monkeypatch.setattr(offsets, "OFFSETS_PER_BLOCK", 4)
    rows = [message(offset, None) for offset in (2, 3, 4, 6, 7, 21)]
    gaps_df = offsets.offset_gaps(
        frame("topic_messages", rows + [message(9, None, partition=1)])
    )
    assert collect_sorted_tuples(gaps_df) == [
        (0, 6, 2, 21, 14, 2, 13),
        (1, 1, 9, 9, 0, 0, 0),
    ]


def test_approx_distinct_id_counts_are_within_five_percent(spark):
    days = [0, 1, 2, 7, 8, 20]
    events_df = spark.range(60_000).selectExpr(
        "if(id % 7 = 0, '', string(id div 4)) AS event_id",
        f"timestamp_seconds(array{tuple(days)}[int(id % 6)] * 86400) AS timestamp",
    )
    ids_by_day = {day: set() for day in days}
    for row in collect_dicts(events_df):
        ids_by_day[row["timestamp"].timestamp() // 86400].add(row["event_id"])

    actual = collect_sorted_tuples(duplication.distinct_events_by_day(events_df))
    for day, (_, row_count, daily_distinct, weekly_distinct) in zip(
        days, actual, strict=True
    ):
        weekly_ids = set().union(
            *(
                ids_by_day[other_day]
                for other_day in days
                if day - 6 <= other_day <= day
            )
        )
        assert row_count == 10_000
        assert (daily_distinct, weekly_distinct) == pytest.approx(
            (len(ids_by_day[day]), len(weekly_ids)), rel=0.05
        )


def test_detects_hot_event_ids_in_high_cardinality_data(spark):
    events_df = spark.range(400_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 1000 = 0 THEN '' WHEN id % 2100 = 1 THEN 'rare' WHEN id % 3 = 0
           THEN 'stuck' WHEN id % 50 = 2 THEN NULL ELSE string(id) END AS event_id"""
    )
    counts = Counter(events_df.dropna().toArrow()["event_id"].to_pylist())
    actual = dict(collect_sorted_tuples(duplication.hot_event_ids(events_df)))
    expected = {event_id: counts[event_id] for event_id in ("", "stuck")}
    assert actual == pytest.approx(expected, abs=counts.total() / 2000)


def test_hot_event_ids_is_empty_when_all_ids_are_null(frame):
    assert duplication.hot_event_ids(frame("bronze_events", [{}])).collect() == []
