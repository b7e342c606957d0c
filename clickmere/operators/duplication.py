"""Cheap estimates of event id duplication. Only sketches are shuffled, never the ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from clickmere.functions.times import utc_date

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_PRECISION_BITS = 14

# Frequency sketches are merged in this many groups first, so that no task merges all of them.
_MERGE_GROUPS = 256


def distinct_events_by_day(raw: DataFrame) -> DataFrame:
    """Count rows per UTC day and estimate distinct ids for the day and its trailing 7 days."""
    # Hash ids first: the sketch would otherwise skip the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("event_id"), _PRECISION_BITS)
    daily_sketches = (
        raw.dropna(subset=["event_id", "timestamp"])
        .groupBy(utc_date(col("timestamp")).alias("day"))
        .agg(count("*").alias("rows"), sketch.alias("ids"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("ids"))).alias("day_events"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("week_events"),
        )
        .filter(col("row_count").isNotNull())
    )


def hot_event_ids(raw: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find heavy hitters in a single pass: all ids in at least ``1 / inverse_support`` of rows.

    Counts are never underestimated, and are overestimated by less than half of that threshold.
    """
    max_items_tracked = 10 * inverse_support
    partial_sketches = (
        raw.filter(col("event_id").isNotNull())
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(event_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Combining sketches fails on empty input; grouping by a constant skips the combine in that case.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.selectExpr(
            "rows", f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))"
        )
        .filter(col("count") * inverse_support >= col("rows"))
        .selectExpr("item AS event_id", "count AS estimated_rows")
    )
