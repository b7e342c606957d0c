"""Tests for atomic and idempotent table writes, schema checks, upserts, cleanup and publishing."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickmere.errors import ConcurrentWriteError, SchemaMismatchError
from clickmere.sources import tables
from clickmere.sources.tables import (
    DatePartitionedTable,
    StringPartitionedTable,
    KeyedTable,
    Table,
)
from clickmere.streaming.runner import read_overlapping_time_range
from tests.comparison import final_plan
from tests.rows import NOW, timestamp_at, collect_sorted_tuples

COUNTS_SCHEMA = "key string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), partition_by=["key"])


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, str(tmp_path / "totals"), ["key"], sum_by_key)


def test_replace_accepts_dataframe_derived_from_same_table(table, frame):
    original_df = table.replace(frame(COUNTS_SCHEMA, [("01", 1), ("b", 2)]))
    table.replace(original_df.withColumn("n", col("n") * 10))

    assert collect_sorted_tuples(table.read()) == [("01", 10), ("b", 20)]
    assert collect_sorted_tuples(original_df) == [("01", 1), ("b", 2)]
    assert Path(table.path, "write=2", "key=b").is_dir()


def test_failed_write_preserves_existing_data(table, frame):
    original_df = table.replace(frame(COUNTS_SCHEMA, [("a", 1), ("b", 0)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(original_df.selectExpr("key", "1 div n AS n"))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 0)]


@pytest.mark.parametrize("stopped_file", ["_batches", "_pointer"])
def test_uncommitted_writes_are_not_visible(table, frame, monkeypatch, stopped_file):
    table.append(frame(COUNTS_SCHEMA, [("a", 1)]))
    original_write = tables.FileStore.write

    def write_partially_then_fail(file_store, name, text):
        original_write(
            file_store,
            name,
            text[: len(text) // 2] if name.startswith(stopped_file) else text,
        )
        if name.startswith(stopped_file):
            raise OSError("stopped")

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(tables.FileStore, "write", write_partially_then_fail)
            table.append(frame(COUNTS_SCHEMA, [("b", 2)]), batch="second")
        assert collect_sorted_tuples(table.read()) == [("a", 1)]

    table.append(frame(COUNTS_SCHEMA, [("c", 3)]))
    for _ in range(2):
        table.append(frame(COUNTS_SCHEMA, [("b", 2)]), batch="second")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert collect_sorted_tuples(table.read_batch("second")) == [("b", 2)]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "write=2",
        "write=3",
    ]


def test_append_does_not_scan_write_history(table, frame, monkeypatch):
    table.append(frame(COUNTS_SCHEMA, [("a", 1)]))
    (pointer_file,) = Path(table.path).glob("_pointer.*")
    pointer_file.write_text(
        json.dumps(json.loads(pointer_file.read_text()) | {"last": 10_001})
    )
    exists_calls = []
    original_exists = tables.FileStore.exists
    monkeypatch.delattr(tables.FileStore, "names")
    monkeypatch.setattr(
        tables.FileStore,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )

    table.append(frame(COUNTS_SCHEMA, [("b", 2)]), batch="next")
    assert len(exists_calls) < 10
    assert (
        max(file.stat().st_size for file in Path(table.path).glob("_pointer.*")) < 400
    )
    assert collect_sorted_tuples(table.read_batch("next")) == [("b", 2)]


def test_cleanup_deletes_only_superseded_writes_from_current_run(
    spark, table, frame, monkeypatch
):
    Table(spark, table.path, ["key"]).replace(
        frame(COUNTS_SCHEMA, [("earlier run", 0)])
    )
    for n, grace_seconds in enumerate([3_600, 3_600, 3_600, 0]):
        assert len(table.unused_folders()) == n
        monkeypatch.setattr(tables, "GRACE_SECONDS", grace_seconds)
        table.replace(frame(COUNTS_SCHEMA, [("a", n)]))
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "write=1",
        "write=4",
    ]
    assert collect_sorted_tuples(table.read()) == [("a", 3)]


def test_missing_table_raises_and_empty_table_preserves_schema(table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    stored_df = table.replace(frame(COUNTS_SCHEMA, []))
    assert stored_df.dtypes == [("key", "string"), ("n", "bigint")]
    assert stored_df.isEmpty()


def test_schema_is_enforced_unless_evolution_is_allowed(table, frame):
    table.replace(frame(COUNTS_SCHEMA, [("a", 1)]))
    extra_column_df = frame(
        f"{COUNTS_SCHEMA}, note string", [("a", 5, "old key"), ("b", 2, "new key")]
    )
    with pytest.raises(SchemaMismatchError, match="note"):
        table.append(extra_column_df)
    with pytest.raises(SchemaMismatchError, match="note"):
        table.replace(extra_column_df, keep_schema=True)
    with pytest.raises(SchemaMismatchError, match="'n'"):
        table.append(frame("key string, n string", []), new_columns=True)

    table.append_missing(extra_column_df, ["key"], new_columns=True)
    assert collect_sorted_tuples(table.read()) == [("a", 1, None), ("b", 2, "new key")]
    assert table.replace(extra_column_df.drop("n")).columns == ["key", "note"]


def test_upsert_is_idempotent_per_batch(totals, frame):
    for batch_id in ("0", "1", "1", "2", "2", "3", "0"):
        totals.upsert(frame(COUNTS_SCHEMA, [("all", 1), (batch_id, 1)]), batch_id)
    assert collect_sorted_tuples(totals.read()) == [
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("3", 1),
        ("all", 4),
    ]
    assert "Exchange" not in final_plan(totals.read())


def test_upsert_rewrites_only_buckets_with_matched_keys(
    spark, totals, frame, configure
):
    totals.replace(spark.range(800).selectExpr("string(id) AS key", "1L AS n"))
    configure({"spark.sql.shuffle.partitions": "3"})
    totals.upsert(frame(COUNTS_SCHEMA, [("new", 1), ("newer", 1)]))
    totals.upsert(frame(COUNTS_SCHEMA, [("7", 1), ("newest", 1)]))

    inserted_count, rewritten_count = (
        pq.read_table(f"{totals.path}/write={n}").num_rows for n in (2, 3)
    )
    assert inserted_count == 2 and 50 < rewritten_count < 150
    summary_df = totals.read().selectExpr("count(*)", "sum(n)", "max_by(key, n)")
    assert summary_df.first() == (803, 804, "7")


def test_read_between_prunes_date_partitions(spark, tmp_path, frame):
    daily_table = DatePartitionedTable(spark, str(tmp_path / "daily"), "time")
    daily_table.append(
        frame(
            "time timestamp",
            [(None,), (timestamp_at(seconds=-1),), (NOW,), (timestamp_at(hours=25),)],
        )
    )
    result_df = daily_table.read_between("time", lit(NOW), lit(timestamp_at(hours=1)))
    assert (
        collect_sorted_tuples(result_df) == [(NOW,)] and daily_table.read().count() == 4
    )
    assert "(epoch_day" in final_plan(result_df).partition("PartitionFilters")[2]


def test_streaming_duplicate_lookup_prunes_queue_partitions(lake, frame):
    review_schema = "review_id string, enrichment_ts timestamp"
    lake.queue.append(
        frame(
            review_schema,
            [("old", timestamp_at(hours=-72)), ("new", NOW), ("undated", None)],
        )
    )
    batch_df = frame(review_schema, [("new", NOW)])
    overlapping_df = read_overlapping_time_range(
        lake.queue, "enrichment_ts", batch_df, "enrichment_ts"
    )
    assert collect_sorted_tuples(overlapping_df) == [("new", NOW)]
    assert "(epoch_day" in final_plan(overlapping_df).partition("PartitionFilters")[2]


def test_sql_on_published_table_reflects_later_writes_across_runs(
    spark, tmp_path, frame, totals
):
    def open_table():
        return StringPartitionedTable(
            spark, str(tmp_path / "it's 100%"), partition_by=["key"]
        )

    reader_session = spark.newSession()
    open_table().append(frame(COUNTS_SCHEMA, []))
    open_table().publish("shown.counts")
    assert collect_sorted_tuples(reader_session.sql("SELECT * FROM shown.counts")) == []
    open_table().append(
        frame(f"{COUNTS_SCHEMA}, note int", [("01", 1, 5), ("", 2, 6)]),
        new_columns=True,
    )
    assert collect_sorted_tuples(reader_session.sql("SELECT * FROM shown.counts")) == [
        ("", 2, 6),
        ("01", 1, 5),
    ]
    open_table().replace(frame("note int, key string", [(7, None)]))
    assert collect_sorted_tuples(reader_session.sql("SELECT * FROM shown.counts")) == [
        (7, None)
    ]

    totals.upsert(frame(COUNTS_SCHEMA, [("a", 1), ("b", 1)]))
    totals.publish("shown.totals")
    totals.upsert(frame(COUNTS_SCHEMA, [("a", 1)]))
    assert collect_sorted_tuples(reader_session.sql("SELECT * FROM shown.totals")) == [
        ("a", 2),
        ("b", 1),
    ]
    assert reader_session.sql("SHOW TABLES IN shown").count() == 4


def test_concurrent_write_conflict_raises_and_preserves_committed_rows(
    spark, table, frame, monkeypatch
):
    table.append(frame(COUNTS_SCHEMA, [("a", 1)]))
    write_parquet = DataFrameWriter.parquet

    def write_with_concurrent_append(writer, path):
        monkeypatch.undo()
        Table(spark, table.path, ["key"]).append(frame(COUNTS_SCHEMA, [("b", 2)]))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.replace(table.read())
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_timestamp_columns_have_parquet_statistics_for_data_skipping(table, frame):
    table.append(frame("key string, time timestamp", [("a", NOW)]))
    (parquet_file,) = Path(table.path).glob("*/key=a/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).statistics.max == NOW
