"""Flat token files: concatenated token IDs with a separator after each document and no index.

To count tokens, tasks scan file blocks for the separator. A document can span many blocks, so a
prefix scan over one summary row per block gives each block the start offset of its first document
and the number of preceding documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
)

from clickmere.llm.batches import arrow_schema, split_batches, text_or_empty
from clickmere.llm.shards import plan_byte_ranges, open_file, write_shards
from clickmere.llm.tokenizing import TextEncoder
from clickmere.session import checkpoint

BLOCK_COLUMNS = "file string, block long, file_tokens long, ends array<long>"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    separator: int,
    id_type: str = "<u2",
) -> DataFrame:
    """Tokenize each ``text`` and write the IDs to new files in ``output_dir`` as NumPy ``id_type``.

    Returns each row's location: ``doc_id``, ``doc_index`` and ``file_name``. Null or empty text is
    written as just a separator, and rows are not deduplicated. Raises ``ValueError`` if the
    separator could occur in encoded text or any ID does not fit in ``id_type``.
    """
    is_reserved = encoder.literal_specials and separator in encoder.special_ids.values()
    if separator < encoder.n_ids and not is_reserved:
        raise ValueError(
            f"The separator {separator} could also occur within a document."
        )
    if max(separator, encoder.n_ids - 1) > np.iinfo(id_type).max:
        raise ValueError(f"The ids do not fit the type {id_type}.")

    def write(
        batches: Iterator[pa.RecordBatch], file: pa.NativeFile
    ) -> Iterator[pa.RecordBatch]:
        n_written = 0
        for batch in split_batches(batches):
            file.write(
                encoder.encode(batch["text"], separator)[0].astype(id_type).tobytes()
            )
            doc_indices = np.arange(n_written, n_written + batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "doc_index": doc_indices})
            n_written += batch.num_rows

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text"))
    return write_shards(
        texts, output_dir, ".tokens", write, "doc_id long, doc_index long"
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = 2**23,
) -> DataFrame:
    """Count the tokens in the files at ``path``, returning one row per document.

    The columns are ``file``, ``doc_index`` (zero-based per file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit an
    empty document. IDs after a file's last separator form an unterminated document. Empty files
    and directories produce no rows, and a file that ends with a truncated ID fails the job.
    """
    id_bytes = np.dtype(id_type).itemsize
    schema = arrow_schema(BLOCK_COLUMNS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ends = _find_document_ends(
                    **block, separator=separator, id_type=np.dtype(id_type)
                )
                row = block["file"], block["start"], block["size"] // id_bytes, ends
                yield pa.record_batch([[value] for value in row], schema=schema)

    blocks = plan_byte_ranges(spark, path, block_tokens * id_bytes).mapInArrow(
        scan, BLOCK_COLUMNS
    )
    blocks = checkpoint(blocks.filter("size(ends) > 0"))

    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "file", "block", "size(ends) AS n", "array_max(ends) AS last"
    )
    block_offsets = summaries.select(
        "file",
        "block",
        coalesce(F.sum("n").over(preceding), lit(0)).alias("docs_before"),
        coalesce(F.max("last").over(preceding), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, F.size("ends"))
    bounds = arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    return (
        blocks.join(block_offsets, ["file", "block"])
        .select(
            "file",
            "file_tokens",
            "docs_before",
            posexplode(bounds).alias("place", "bounds"),
        )
        .selectExpr(
            "file",
            "docs_before + place AS doc_index",
            "bounds.previous + 1 AS start",
            "bounds.end - bounds.previous - 1 AS n_tokens",
            "bounds.end < file_tokens AS terminated",
        )
    )


def _find_document_ends(
    file: str, start: int, stop: int, size: int, separator: int, id_type: np.dtype
) -> np.ndarray:
    """Return the token offsets of separators in a byte range; EOF ends an unterminated document."""
    if size % id_type.itemsize:
        raise ValueError(f"{file} ends within an id.")
    with open_file(file) as stream:
        ids = np.frombuffer(stream.read_at(stop - start, start), id_type)
    ends = np.flatnonzero(ids == separator)
    if stop == size and ids[-1] != separator:
        ends = np.append(ends, len(ids))
    return ends + start // id_type.itemsize
