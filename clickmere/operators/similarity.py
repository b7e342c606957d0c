"""Nearest-neighbour search by cosine similarity, using matrix multiplication within tasks.

The question-chunk cross join is never materialised: each task multiplies a block of questions by
a batch of chunks and emits only the top-k matches per question. Questions are compared only with
chunks in the same ``cell``. Exact search uses a single cell; indexed search uses many.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, from_json, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmere.functions.vectors import (
    SIMILARITY_SCALE,
    similarity_sort_order,
    cosine_similarity,
)
from clickmere.operators.joins import collect_if_small, small_lookup_join
from clickmere.operators.ranking import first_per_key, top_per_key
from clickmere.session import checkpoint

MAX_BROADCAST_QUESTIONS = 50_000

# Maximum rows and approximate maximum columns of a similarity matrix computed by a task.
QUESTIONS_PER_BLOCK = 512
CHUNKS_PER_BLOCK = 10_000

MATCH_SCHEMA = (
    "question_id bigint, chunk_id string, unit string, cosine_similarity double"
)


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix and L2-normalise its non-zero rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def with_similarity(
    embedded_chunks: DataFrame, query_vector: Sequence[float]
) -> DataFrame:
    """Replace each chunk's embedding with its ``cosine_similarity`` to ``query_vector``."""
    query_embedding = from_json(lit(json.dumps(list(query_vector))), "array<double>")
    similarity = cosine_similarity(col("embedding"), query_embedding)
    return embedded_chunks.withColumn("cosine_similarity", similarity).drop("embedding")


def rank_by_vector(
    embedded_chunks: DataFrame, query_vector: Sequence[float]
) -> DataFrame:
    """Apply ``with_similarity`` and sort by descending similarity."""
    return with_similarity(embedded_chunks, query_vector).orderBy(
        *similarity_sort_order()
    )


def nearest_chunks(
    questions: DataFrame, chunks: DataFrame, count: int, one_per: str = "chunk_id"
) -> DataFrame:
    """Return the exact ``count`` nearest chunks per question, with ``rank_no`` and similarity.

    With ``one_per="source_doc"``, only the most similar chunk of each document is considered.
    """
    single_cell_inputs = [df.withColumn("cell", lit(0)) for df in (questions, chunks)]
    return nearest_within_cells(*single_cell_inputs, count, one_per)


def nearest_within_cells(
    questions: DataFrame, chunks: DataFrame, count: int, one_per: str = "chunk_id"
) -> DataFrame:
    """Like ``nearest_chunks``, but each question has one input row per ``cell`` to search."""
    questions = questions.select("cell", "question_id", "embedding")
    chunks = chunks.select("cell", "chunk_id", col(one_per).alias("unit"), "embedding")
    collected_questions = collect_if_small(questions, MAX_BROADCAST_QUESTIONS)
    if collected_questions is None:
        matches = _match_by_tiles(questions, chunks, count)
    else:
        matches = _match_by_broadcast(collected_questions, chunks, count)
    if one_per != "chunk_id":
        matches = first_per_key(
            matches, ["question_id", "unit"], *similarity_sort_order()
        )
    top_matches = top_per_key(matches, ["question_id"], count, *similarity_sort_order())
    return top_matches.select("question_id", "rank_no", "chunk_id", "cosine_similarity")


def select_top_matches(
    similarity: np.ndarray,
    question_ids: pa.Array | pa.ChunkedArray,
    chunks: pa.Table,
    count: int,
) -> pa.Table:
    """Select the top ``count`` chunks per question, at most one per ``unit``.

    The returned table follows ``MATCH_SCHEMA``.
    """
    id_order = pc.array_sort_indices(chunks["chunk_id"], order="descending").to_numpy()
    # Pack the similarity and the chunk ID tie-breaker into one integer sort key, from which the
    # chunk index can be recovered.
    quantized = np.rint(similarity * SIMILARITY_SCALE).astype(np.int64)
    sort_keys = quantized * len(chunks) + id_order.argsort()

    unit_codes = chunks["unit"].combine_chunks().dictionary_encode().indices.to_numpy()
    unit_order = np.argsort(unit_codes)
    unit_offsets = np.flatnonzero(np.diff(unit_codes[unit_order], prepend=-1))
    if len(unit_offsets) < len(chunks):
        sort_keys = np.maximum.reduceat(sort_keys[:, unit_order], unit_offsets, axis=1)

    k = min(count, sort_keys.shape[1])
    col_indices = id_order[
        np.partition(sort_keys, -k, axis=1)[:, -k:].ravel() % len(chunks)
    ]
    row_indices = np.arange(len(question_ids)).repeat(k)
    return pa.table(
        {
            "question_id": question_ids.take(row_indices),
            "chunk_id": chunks["chunk_id"].take(col_indices),
            "unit": chunks["unit"].take(col_indices),
            "cosine_similarity": similarity[row_indices, col_indices],
        }
    )


def _match_by_broadcast(
    questions: pa.Table, chunks: DataFrame, count: int
) -> DataFrame:
    """Find matches by broadcasting the questions, which avoids shuffling the chunks."""
    questions_by_cell = dict(_split_by_cell(questions))
    broadcast_questions = chunks.sparkSession.sparkContext.broadcast(questions_by_cell)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, cell_chunks in _split_by_cell(pa.table(batch)):
                cell_questions = broadcast_questions.value[cell]
                for start in range(0, len(cell_questions), QUESTIONS_PER_BLOCK):
                    block = cell_questions.slice(start, QUESTIONS_PER_BLOCK)
                    yield from _best_matches(block, cell_chunks, count).to_batches()

    return chunks.where(col("cell").isin(list(questions_by_cell))).mapInArrow(
        match_partition, MATCH_SCHEMA
    )


def _match_by_tiles(questions: DataFrame, chunks: DataFrame, count: int) -> DataFrame:
    """Hash each cell's questions and chunks into blocks, then cogroup and match each block pair."""
    block_counts = _blocks_per_cell(questions, QUESTIONS_PER_BLOCK, "question_blocks")
    block_counts = checkpoint(
        block_counts.join(_blocks_per_cell(chunks, CHUNKS_PER_BLOCK, "blocks"), "cell")
    )
    questions, chunks = (
        small_lookup_join(df, block_counts, ["cell"]) for df in (questions, chunks)
    )
    num_question_blocks = col("question_blocks")
    num_chunk_blocks = col("blocks")

    def hash_to_block(num_blocks: Column, key: str) -> Column:
        return pmod(F.hash(key), num_blocks)

    def explode_block_ids(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    def match_tile(tile_questions: pa.Table, tile_chunks: pa.Table) -> pa.Table:
        if not len(tile_questions) or not len(tile_chunks):
            return empty_matches
        return _best_matches(tile_questions, tile_chunks, count)

    empty_matches = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA)).empty_table()
    tile_keys = ["cell", "question_block", "chunk_block"]
    questions = questions.withColumn(
        "question_block", hash_to_block(num_question_blocks, "question_id")
    )
    chunks = chunks.withColumn(
        "chunk_block", hash_to_block(num_chunk_blocks, "chunk_id")
    )
    left = questions.withColumn(
        "chunk_block", explode_block_ids(num_chunk_blocks)
    ).groupBy(*tile_keys)
    right = chunks.withColumn(
        "question_block", explode_block_ids(num_question_blocks)
    ).groupBy(*tile_keys)
    return left.cogroup(right).applyInArrow(match_tile, MATCH_SCHEMA)


def _blocks_per_cell(
    rows: DataFrame, rows_per_block: int, output_col: str
) -> DataFrame:
    return rows.groupBy("cell").agg(
        ceil(F.count("*") / rows_per_block).alias(output_col)
    )


def _split_by_cell(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    cells = rows["cell"].to_numpy()
    for cell in np.unique(cells).tolist():
        yield cell, rows.filter(cells == cell)


def _best_matches(questions: pa.Table, chunks: pa.Table, count: int) -> pa.Table:
    similarity = (
        normalize_rows(questions["embedding"]) @ normalize_rows(chunks["embedding"]).T
        + 0.0
    )
    return select_top_matches(similarity, questions["question_id"], chunks, count)
