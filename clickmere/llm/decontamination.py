"""Detect benchmark items in documents, even if reformatted or lightly edited.

The benchmark is hash-partitioned into blocks of bounded size, based on its total text length.
Each block is broadcast and matched in one pass over all documents, so no document text is shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clickmere.llm.batches import arrow_schema, split_batches, text_or_empty
from clickmere.llm.edit_matching import ItemMatcher
from clickmere.operators.joins import lookup_join, sparse_lookup_join

LEAK_COLUMNS = "doc_id long, item_id long, distance int, item_chars int"


def normalise(text: str) -> str:
    """Lowercase ``text`` and collapse its whitespace for comparison."""
    return " ".join(text.lower().split())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_chars: int = 30,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return ``LEAK_COLUMNS`` for each row of ``docs`` and each benchmark item in its ``text``.

    An item (``item_id``, ``text``) matches if, after ``normalise``, its edit distance to some
    substring of the document is at most ``error_percent`` of the item's length. ``distance`` is
    the minimum number of character insertions, deletions and substitutions; the search is exact.

    Null items and items shorter than ``min_chars`` are ignored, as they would match by chance. A
    null document matches nothing. Items are deduplicated, documents are not, and null ids are
    preserved. Other columns are ignored. If either table is empty, so is the result.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99.")
    doc_texts = docs.select(col("doc_id").cast("long"), text_or_empty("text"))
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text")
    ).distinct()
    n_blocks = (items.select(F.sum(length("text"))).first()[0] or 0) // block_chars + 1

    block_leaks = []
    for block_id in range(n_blocks):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        block = [(item_id, normalise(text)) for item_id, text in rows.collect()]
        block = [
            (item_id, text) for item_id, text in block if len(text) >= max(min_chars, 1)
        ]
        block_leaks.append(
            _search_benchmark_block(
                doc_texts if block else doc_texts.limit(0), block, error_percent
            )
        )
    return reduce(DataFrame.union, block_leaks)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **limits: int
) -> DataFrame:
    """Report whether each row's ``doc_id`` is ``contaminated`` according to ``find_leaks``.

    ``n_items`` counts the matched items and ``min_distance`` is null if there are none. Rows with
    the same id, including a null id, are treated as one document.
    """
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    leaks_by_doc = find_leaks(docs, benchmark, **limits).groupBy(join_key)
    leak_stats = leaks_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min("distance").alias("min_distance"),
    )
    return lookup_join(docs.select(join_key), leak_stats, ["key"], "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "min_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **limits: int
) -> DataFrame:
    """Drop rows whose own text is flagged by ``find_leaks``, leaving the columns unchanged."""
    row_id = xxhash64("doc_id", "text").alias("doc_id")
    leaks = (
        find_leaks(docs.select(row_id, "text"), benchmark, **limits)
        .select("doc_id")
        .distinct()
    )
    keyed_docs = docs.select(row_id, struct("*").alias("row"))
    return sparse_lookup_join(keyed_docs, leaks, ["doc_id"], "left_anti").select(
        "row.*"
    )


def _search_benchmark_block(
    docs: DataFrame, block: list[tuple[int, str]], error_percent: int
) -> DataFrame:
    block_bc = docs.sparkSession.sparkContext.broadcast(block)
    schema = arrow_schema(LEAK_COLUMNS)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, items = zip(*block_bc.value)
        matcher = ItemMatcher(
            items, [len(item) * error_percent // 100 for item in items]
        )
        for batch in split_batches(batches):
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            leaks = [
                (doc_ids[row], item_ids[item_idx], distance, len(items[item_idx]))
                for row, item_idx, distance in matcher.search(
                    list(map(normalise, texts))
                )
            ]
            if leaks:
                yield pa.record_batch(list(map(list, zip(*leaks))), schema=schema)

    return docs.mapInArrow(search_partition, LEAK_COLUMNS)
