"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Only the length histogram is collected to the driver. ``packing_plan`` turns it into numbered slots
for each length, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from clickmere.llm.batches import (
    arrow_schema,
    to_binary_array,
    split_batches,
    expand_counts,
    text_or_empty,
)
from clickmere.llm.packing_plan import SequenceGroup, plan_sequences
from clickmere.llm.tokenizing import TextEncoder
from clickmere.operators.ordering import with_position
from clickmere.session import checkpoint

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_COLUMNS = """
    length long, first_rank long, n_pieces long, per_sequence long, first_sequence long,
    first_offset long"""


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids into pieces that fit a sequence.

    Returns ``PIECE_COLUMNS``. Pieces are numbered from 0, and all but the first have exactly
    ``capacity`` tokens. ``start`` is the piece's token offset in the document, and ``ids`` holds
    unsigned 32-bit little-endian integers. A null or empty text produces only ``end_id``. Every row
    produces its own pieces, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    schema = arrow_schema(PIECE_COLUMNS)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            rows, piece_indices = expand_counts(-(-token_counts // capacity))
            ends = (token_counts[rows] - 1) % capacity + 1 + piece_indices * capacity
            starts = np.maximum(ends - capacity, 0)
            id_bytes = to_binary_array(ids, np.append(offsets[rows] + starts, len(ids)))
            columns = [
                batch["doc_id"].take(rows),
                piece_indices,
                starts,
                ends - starts,
                id_bytes,
            ]
            yield pa.record_batch(columns, schema=schema)

    return docs.select("doc_id", text_or_empty("text")).mapInArrow(
        tokenize_batches, PIECE_COLUMNS
    )


def pack_pieces(pieces: DataFrame, capacity: int, max_depth: int = 3) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Fitted patterns hold up to
    ``max_depth`` pieces; residual pieces are not subject to that limit. Pieces of equal length are
    assigned in order of ``doc_id`` (nulls first) and ``piece``, and each duplicate row gets its
    own slot. Empty input produces empty output. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        when(col("length").between(1, capacity), col("length").cast("long")).alias(
            "length"
        ),
        monotonically_increasing_id().alias("copy"),
    )
    rows = checkpoint(rows)
    histogram = dict(rows.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan = _build_placement_table(plan_sequences(histogram, capacity, max_depth))
    placements = pieces.sparkSession.createDataFrame(plan, PLACEMENT_COLUMNS)
    return (
        with_position(rows, ["length"], "row.doc_id", "row.piece", "copy")
        .join(broadcast(placements), "length")
        .withColumn("index", col("position") - col("first_rank"))
        .filter("index >= 0 AND index < n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + index div per_sequence AS sequence_id",
            "first_offset + index % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded token ``ids`` and ``pieces`` metadata."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _build_placement_table(groups: list[SequenceGroup]) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per group and length."""
    schema = arrow_schema(PLACEMENT_COLUMNS)
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for group in groups:
        offset = 0
        for length, per_sequence in group.contents.items():
            row = (
                length,
                assigned_counts[length] + 1,
                per_sequence * group.count,
                per_sequence,
                sequence_id,
                offset,
            )
            placements.append(dict(zip(schema.names, row)))
            assigned_counts[length] += per_sequence * group.count
            offset += per_sequence * length
        sequence_id += group.count
    return pa.Table.from_pylist(placements, schema)
