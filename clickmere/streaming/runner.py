"""Helpers for running streaming queries with exactly-once semantics.

After a restart, Spark replays the last uncommitted micro-batch with the same rows and batch ID.
Each table tracks its committed batches and skips replays, which makes writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from clickmere.functions.times import to_micros
from clickmere.lakehouse import Lakehouse
from clickmere.operators.ranking import deduplicate_by_key
from clickmere.sources.tables import Table


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its idempotency key."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint; the new query ID keeps the key unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{name}/{query_id}/{batch_id}")

    writer = stream_df.writeStream.option(
        "checkpointLocation", lake.stream_checkpoint(name)
    )
    return (
        writer.foreachBatch(process_batch)
        .trigger(**get_trigger_options(interval))
        .start()
    )


def get_trigger_options(interval: str | None) -> dict[str, str | bool]:
    """Return a processing-time trigger for ``interval`` (e.g. ``"1 minute"``), or available-now."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise its exception if it failed."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stop_all(spark: SparkSession) -> None:
    """Stop every active query in the session after it has processed all available data."""
    for query in spark.streams.active:
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def read_overlapping_time_range(
    table: Table,
    table_ts_col: str,
    df: DataFrame,
    ts_col: str,
    margin: timedelta = timedelta(),
) -> DataFrame:
    """Read rows whose ``table_ts_col`` is within ``margin`` of the ``ts_col`` range of ``df``."""
    min_ts, max_ts = df.agg(
        unix_micros(F.min(ts_col)), unix_micros(F.max(ts_col))
    ).first()
    if min_ts is None:
        return table.read().limit(0)
    bounds = (min_ts - to_micros(margin), max_ts + to_micros(margin))
    return table.read_between(
        table_ts_col, *(timestamp_micros(lit(bound)) for bound in bounds)
    )


def insert_if_absent(
    table: Table, df: DataFrame, keys: Sequence[str], ts_col: str, batch_key: str
) -> None:
    """Append one row per key not yet in the table. Duplicates must have the same ``ts_col`` value.

    The table serves as the deduplication state. Unlike watermarked state it never expires, so
    duplicates are detected no matter how late they arrive.
    """
    new_rows = deduplicate_by_key(df, keys)
    if table.exists():
        existing_rows = read_overlapping_time_range(table, ts_col, df, ts_col)
        new_rows = new_rows.join(existing_rows, list(keys), "left_anti").select(
            *df.columns
        )
    table.append(new_rows.sortWithinPartitions(ts_col), batch_key, new_columns=True)
