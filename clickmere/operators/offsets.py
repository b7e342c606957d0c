"""Audits that process each topic partition in offset order.

A skewed partition may hold most of the topic, so no partition is sorted in a single task. Offsets
are bucketed into blocks, and only one summary row per block is propagated to later blocks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    unix_micros,
)

from clickmere.functions.compose import named_struct
from clickmere.functions.numbers import integer_divide
from clickmere.functions.times import to_micros
from clickmere.session import checkpoint

OFFSETS_PER_BLOCK = 2**16

# Sparse offsets produce nearly one block per message, so blocks are bucketed recursively.
_BLOCK_LEVELS = 2


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Report the offset range and offset gaps for each topic partition."""
    offsets = _with_high_watermark(
        messages.select("msg_partition", "msg_offset"), "msg_offset"
    )
    gap_size = coalesce(col("msg_offset") - col("high_mark") - 1, lit(0))
    return offsets.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        count_if(gap_size > 0).alias("gaps"),
        F.max(gap_size).alias("longest_gap"),
    )


def count_watermark_drops(
    parsed: DataFrame, limits_in_minutes: Sequence[int]
) -> DataFrame:
    """Count the messages a watermark would drop, per topic partition and lateness limit.

    A message counts as dropped if it lags the maximum event time at earlier offsets in its
    partition by more than the limit.
    """
    event_times = parsed.filter(col("timestamp").isNotNull()).select(
        "msg_partition", "msg_offset", unix_micros("timestamp").alias("time")
    )
    lateness_us = col("high_mark") - col("time")

    def count_drops(minutes: int) -> Column:
        drop_count = count_if(lateness_us > to_micros(timedelta(minutes=minutes)))
        return named_struct(
            limit_minutes=lit(minutes), messages=count("*"), lost_messages=drop_count
        )

    return (
        _with_high_watermark(checkpoint(event_times), "time")
        .groupBy("msg_partition")
        .agg(array(*map(count_drops, limits_in_minutes)).alias("limits"))
        .select("msg_partition", inline("limits"))
    )


def _with_high_watermark(
    rows: DataFrame, column: str, levels: int = _BLOCK_LEVELS
) -> DataFrame:
    """Add ``high_mark``: the maximum of ``column`` over earlier offsets in the same partition."""

    def preceding_max(*group_cols: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy("msg_offset")
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not levels:
        return rows.withColumn("high_mark", preceding_max("msg_partition"))
    block_keys = ["msg_partition", "block"]
    rows = rows.withColumn(
        "block", integer_divide(col("msg_offset"), OFFSETS_PER_BLOCK)
    )
    block_maxima = (
        rows.groupBy(*block_keys)
        .agg(F.max(column))
        .toDF("msg_partition", "msg_offset", "maximum")
    )
    block_watermarks = _with_high_watermark(
        block_maxima, "maximum", levels - 1
    ).selectExpr("msg_partition", "msg_offset AS block", "high_mark AS carried")
    high_watermark = greatest("carried", preceding_max(*block_keys))
    return (
        rows.join(block_watermarks, block_keys)
        .withColumn("high_mark", high_watermark)
        .drop("block", "carried")
    )
