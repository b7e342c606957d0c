"""Helpers for vectorized processing of text columns in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema for the batches that tasks return."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], dict], ddl: str
) -> DataFrame:
    """Add the columns in ``ddl``, which ``compute`` returns as a dict for each slice of ``text``.

    Only the text leaves the JVM, and there is no shuffle. Columns with the same names are replaced.
    """
    schema = arrow_schema(ddl)

    @arrow_udf(ddl)
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[rows]), schema) for rows in iter_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so it is evaluated once, however many filters use its output.
    return docs.drop(*schema.names).select(
        "*", inline(array(text_udf(text_or_empty("text"))))
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``SLICE_BYTES``, not counting the first text of each slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    yield from runs(end_offsets // SLICE_BYTES)
    # Workers are reused across tasks and would otherwise retain peak memory in all later stages.
    pa.default_memory_pool().release_unused()


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying ``iter_slices`` to its ``text`` column."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            yield batch[rows]


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes`` for any numeric dtype. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
