"""Top-N selection, globally or per key, and deduplication by key.

Spark applies a window group limit both before and after the shuffle. Each task shuffles only
its local top rows per key, so a heavily skewed key does not overload any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return top_per_key(df, keys, 1, *order_by).drop("rank_no")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Faster than ``dropDuplicates`` with string columns."""
    return first_per_key(df, keys, *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], *recency_cols: str) -> DataFrame:
    """Return the latest row per key by ``recency_cols``, e.g. a timestamp and a tie-breaking ID."""
    return first_per_key(df, keys, *map(desc, recency_cols))


def top_per_key(
    df: DataFrame, keys: Sequence[str], count: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order_by``, with a 1-based ``rank_no``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def top_rows(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, prepending a 1-based ``rank_no`` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(rank.alias("rank_no"), "*")
