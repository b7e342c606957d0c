"""Join strategies that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    map_entries,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from clickmere.session import checkpoint

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
BITMAP_WORDS = 2**18
TASK_BYTES = 16 * 2**20

_SLOT_BYTES = 8


class SizedCheckpoint(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    table: DataFrame
    rows: int
    bytes: int

    def fits_a_broadcast(self) -> bool:
        return self.rows <= MAX_BROADCAST_ROWS and self.bytes <= MAX_BROADCAST_BYTES


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint ``df``, collecting its row count and estimated size in the same pass."""
    observation = Observation()
    metrics = count("*").alias("rows"), F.sum(_estimate_row_bytes(df)).alias("bytes")
    table = checkpoint(df.observe(observation, *metrics))
    return SizedCheckpoint(
        table, observation.get["rows"], observation.get["bytes"] or 0
    )


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint a frequently read DataFrame and coalesce its partitions based on its size."""
    table, _, size_bytes = checkpoint_with_size(df)
    return table.coalesce(
        max(size_bytes // TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism)
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` if it is within ``max_rows`` and the broadcast size limit, or return ``None``.

    Collection stops at the first row that exceeds either limit.
    """
    row_bytes = col("_bytes")
    running_window = (
        Window.partitionBy(row_bytes >= 0)
        .orderBy(row_bytes)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    head = df.limit(max_rows + 1).withColumn("_bytes", _estimate_row_bytes(df))
    head = head.withColumn("_before", F.sum(row_bytes).over(running_window) - row_bytes)
    table = head.filter(col("_before") <= MAX_BROADCAST_BYTES).toArrow()
    within_limits = (
        len(table) <= max_rows
        and table["_bytes"].to_numpy().sum() <= MAX_BROADCAST_BYTES
    )
    return table.select(df.columns) if within_limits else None


def collect_in_blocks(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    """Collect ``df`` in broadcast-sized blocks, keeping rows with the same ``keys`` together."""
    if (table := collect_if_small(df, max_rows)) is not None:
        yield table
        return
    checkpointed = checkpoint_with_size(df)
    num_blocks = (
        max(checkpointed.rows // max_rows, checkpointed.bytes // MAX_BROADCAST_BYTES)
        + 1
    )
    for block_index in range(num_blocks):
        yield checkpointed.table.filter(
            pmod(xxhash64(*keys), lit(num_blocks)) == block_index
        ).toArrow()


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension of any size, letting Spark split the hot keys of ``facts``.

    Adaptive query execution (AQE) splits a skewed partition only if the join does not share its
    shuffle with an upstream or downstream aggregation on the same key. The redundant hash column
    forces a separate shuffle. Spark then also sees the actual size of the dimension, and
    broadcasts it if it is small.
    """
    left, right = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (facts, dimension)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def sparse_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with a bitmap pre-filter, for wide ``facts`` with few matching rows.

    The dimension's keys are hashed into a bitmap of at most ``BITMAP_WORDS`` 64-bit words, which
    is broadcast. Only facts whose bit is set are shuffled. A denser bitmap gives more false
    positives but does not affect the result. Left and anti joins scan ``facts`` twice.
    """
    dimension = checkpoint(dimension)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = broadcast(
        dimension.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)

    joined = lookup_join(
        facts.join(bitmap, is_bit_set, "left_semi"), dimension, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        facts.join(bitmap, is_bit_set, "left_anti"), allowMissingColumns=True
    )


def small_lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a dimension that is usually small, falling back to ``lookup_join``.

    The dimension is checkpointed and measured first, and broadcast only if it is within the
    limits. This avoids the shuffle of ``facts`` that Spark would start before knowing that size.
    """
    checkpointed = checkpoint_with_size(dimension)
    if checkpointed.fits_a_broadcast():
        return facts.join(broadcast(checkpointed.table), list(keys), how)
    return lookup_join(facts, checkpointed.table, keys, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return _estimate_value_bytes(struct("*"), df.schema)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    zero = lit(0).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                (_estimate_value_bytes(value[f.name], f.dataType) for f in kind), zero
            )
        case ArrayType(elementType=NumericType()):
            payload_bytes = array_size(value) * _SLOT_BYTES
        case ArrayType(elementType=element_type):
            payload_bytes = aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            payload_bytes = _estimate_value_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, zero) + _SLOT_BYTES
