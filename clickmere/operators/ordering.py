"""Row numbers, running totals and exact quantiles for groups of any size.

A window function sorts each group in a single task. To avoid that skew, these operators
range-partition the rows evenly, regardless of group boundaries, and aggregate each partition to
one row per group. Only those aggregates go through a per-group window. The totals of preceding
partitions are then joined back so that each partition can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from clickmere.functions.numbers import integer_divide
from clickmere.operators.joins import small_lookup_join
from clickmere.session import checkpoint

# Join key for one group within one range partition. It is a struct so null group keys also match.
_PARTITION_COLUMN = "_part"


def with_position(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. ``order_by`` must not tie."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned_df = _materialize_range_partitions(
        sorted_df.withColumn("_row", monotonically_increasing_id()), group_cols
    )
    partition_stats = partitioned_df.groupBy(_PARTITION_COLUMN).agg(
        count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    offset = _sum_preceding_partitions("_rows", group_cols) - col("_first") + 1
    return (
        small_lookup_join(
            partitioned_df,
            partition_stats.select(_PARTITION_COLUMN, offset.alias("_shift")),
            [_PARTITION_COLUMN],
        )
        .withColumn("position", col("_row") + col("_shift"))
        .drop(_PARTITION_COLUMN, "_row", "_shift")
    )


def paginate(
    df: DataFrame, group_cols: Sequence[str], page_size: int, *order_by: Column | str
) -> GroupedData:
    """Group rows into pages of ``page_size``, with a 1-based ``page_no`` within each group."""
    page_no = integer_divide(col("position") + (page_size - 1), page_size).alias(
        "page_no"
    )
    return with_position(df, group_cols, *order_by).groupBy(*group_cols, page_no)


def concat_page_text(text: Column, separator: str) -> Column:
    """Concatenate ``text`` in row order for each page from ``paginate``, skipping nulls."""
    sorted_rows = sort_array(collect_list(struct("position", text.alias("text"))))
    return array_join(sorted_rows["text"], separator)


def with_running_totals(df: DataFrame, order_by: str, **totals: str) -> DataFrame:
    """For each ``total=column``, add a table-wide running sum that includes the current row.

    ``all_<total>`` holds the grand total. The ``order_by`` column must be unique.
    """
    partitioned_df = _materialize_range_partitions(df.repartitionByRange(order_by), [])
    partition_stats = partitioned_df.groupBy(_PARTITION_COLUMN).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    partition_offsets = partition_stats.select(
        _PARTITION_COLUMN,
        *(_sum_preceding_partitions(name, []).alias(name) for name in totals),
        *(F.sum(name).over(_group_window([])).alias(f"all_{name}") for name in totals),
    )
    window = _cumulative_window(order_by)
    return (
        small_lookup_join(partitioned_df, partition_offsets, [_PARTITION_COLUMN])
        .withColumns(
            {name: col(name) + F.sum(c).over(window) for name, c in totals.items()}
        )
        .drop(_PARTITION_COLUMN)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    **conditions: Column,
) -> DataFrame:
    """Compute exact nearest-rank quantiles of the non-null values in each group.

    Returns the group columns, ``row_count``, the non-null ``value_count``, and a ``quantiles``
    array with the value at rank ``ceil(value_count * p)`` for each ``p`` in ``probabilities``.
    Each ``name=condition`` on the value column adds a count of matching rows, without another
    pass over ``df``.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("_rows"))
    value_counts = value_counts.withColumn(
        "_values", col("_rows") * col(value_col).isNotNull().cast("int")
    )
    value_counts = _materialize_range_partitions(
        value_counts.repartitionByRange(*group_cols, value_col), group_cols
    )

    partition_stats = value_counts.groupBy(_PARTITION_COLUMN).agg(
        F.sum("_values").alias("_values")
    )
    partition_stats = partition_stats.select(
        _PARTITION_COLUMN,
        _sum_preceding_partitions("_values", group_cols).alias("_before"),
        F.sum("_values").over(_group_window(group_cols)).alias("value_count"),
    )
    ranked_df = small_lookup_join(
        value_counts, partition_stats, [_PARTITION_COLUMN]
    ).withColumn(
        "_place", col("_before") + F.sum("_values").over(_cumulative_window(value_col))
    )

    def quantile_at(probability: float) -> Column:
        numerator, denominator = Fraction(str(probability)).as_integer_ratio()
        rank = integer_divide(
            col("value_count") * numerator + (denominator - 1), denominator
        )
        return F.min(when(col("_place") >= rank, col(value_col)))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("_rows")).otherwise(0))

    return ranked_df.groupBy(*group_cols, "value_count").agg(
        F.sum("_rows").alias("row_count"),
        array(*map(quantile_at, probabilities)).alias("quantiles"),
        *(count_where(condition).alias(name) for name, condition in conditions.items()),
    )


def _materialize_range_partitions(
    partitioned_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the partition key and checkpoint, since range bounds are resampled on every execution."""
    partition_key = struct(spark_partition_id().alias("_slice"), *group_cols)
    return checkpoint(partitioned_df.withColumn(_PARTITION_COLUMN, partition_key))


def _group_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(col(_PARTITION_COLUMN)[name] for name in group_cols))


def _sum_preceding_partitions(column: str, group_cols: Sequence[str]) -> Column:
    return F.sum(column).over(
        _group_window(group_cols).orderBy(col(_PARTITION_COLUMN)["_slice"])
    ) - col(column)


def _cumulative_window(order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(_PARTITION_COLUMN)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
