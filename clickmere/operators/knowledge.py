"""The knowledge base: incident reports and playbooks, cut into chunks and given embeddings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    posexplode,
    regexp_replace,
    split_part,
    struct,
    when,
)

from clickmere.functions.text import chunk_by_paragraph
from clickmere.functions.vectors import is_valid_vector
from clickmere.operators.joins import lookup_join
from clickmere.operators.ranking import first_per_key, latest_per_key

# Maps each source folder to its document type.
DOC_TYPES = {"incidents": "incident", "playbooks": "playbook"}

MAX_CHUNK_CHARS = 900
EMBEDDING_DIMENSIONS = 64

CHUNK_COLUMNS = (
    "chunk_id",
    "source_doc",
    "doc_type",
    "chunk_index",
    "chunk_text",
    "created_at",
)


def select_documents(files: DataFrame) -> DataFrame:
    """Select Markdown files in the ``DOC_TYPES`` folders, keeping the latest per file name."""
    folder, file_name = (
        split_part("file_path", lit("/"), lit(index)) for index in (-2, -1)
    )
    doc_type = coalesce(
        *(when(folder == key, value) for key, value in DOC_TYPES.items())
    )
    documents = files.withColumns(
        {"source_doc": file_name, "doc_type": doc_type}
    ).filter(col("file_path").endswith(".md") & col("doc_type").isNotNull())
    latest = first_per_key(documents, ["source_doc"], desc("modified_ts"), "file_path")
    return latest.select("source_doc", "doc_type", "file_text")


def chunk_documents(
    documents: DataFrame, run_time: datetime, max_chars: int = MAX_CHUNK_CHARS
) -> DataFrame:
    """Split documents into one row per paragraph chunk, keyed by document name and chunk index."""
    chunks = chunk_by_paragraph(col("file_text"), max_chars)
    stem = regexp_replace("source_doc", r"\.md\z", "")
    return (
        documents.select("*", posexplode(chunks).alias("chunk_index", "chunk_text"))
        .withColumn("chunk_id", concat_ws("_", stem, "chunk_index"))
        .withColumn("created_at", lit(run_time))
        .select(*CHUNK_COLUMNS)
    )


def chunk_changes(
    stored_chunks: DataFrame, documents: DataFrame, run_time: datetime
) -> DataFrame:
    """Diff the chunks of ``documents`` against ``stored_chunks``, returning all with an ``action``.

    Deleted chunks keep only their key columns. Unchanged chunks keep their ``created_at``.
    """
    join_keys = ["source_doc", "chunk_index"]
    content = struct("chunk_id", "doc_type", "chunk_text", "created_at")
    revised_docs = documents.select("source_doc", lit(True).alias("is_revised"))
    old_chunks = lookup_join(
        stored_chunks.select(*join_keys, content.alias("old")),
        revised_docs,
        ["source_doc"],
        "left",
    )
    new_chunks = chunk_documents(documents, run_time).select(
        *join_keys, content.alias("new")
    )

    has_changed = expr(
        "old.chunk_text != new.chunk_text OR old.doc_type != new.doc_type"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull() & col("is_revised"), "deleted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    current = when(col("action") == "unchanged", col("old")).otherwise(col("new"))
    return (
        old_chunks.join(new_chunks, join_keys, "full")
        .withColumn("action", action)
        .withColumns(
            {name: current[name] for name in ("doc_type", "chunk_text", "created_at")}
        )
        .withColumn("chunk_id", coalesce("old.chunk_id", "new.chunk_id"))
        .select(*CHUNK_COLUMNS, "action")
    )


def filter_valid_embeddings(
    df: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Keep rows whose ``embedding`` has the expected dimensions and only finite values."""
    return df.filter(is_valid_vector(col("embedding"), dimensions))


def get_latest_embeddings(
    responses: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return the latest valid ``embedding`` and its ``call_id`` for each ``chunk_id``."""
    valid_responses = filter_valid_embeddings(responses, dimensions)
    latest = latest_per_key(valid_responses, ["chunk_id"], "received_ts", "call_id")
    return latest.select("chunk_id", "embedding", "call_id")


def join_chunk_embeddings(
    chunks: DataFrame, responses: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Join each chunk to its latest valid embedding, dropping chunks that have none."""
    chunk_details = chunks.select("chunk_id", "source_doc", "doc_type", "chunk_text")
    return chunk_details.join(get_latest_embeddings(responses, dimensions), "chunk_id")


def drop_stale_embeddings(chunks: DataFrame, chunk_embeddings: DataFrame) -> DataFrame:
    """Keep rows from ``join_chunk_embeddings`` whose text still exactly matches ``chunks``."""
    vectors = chunk_embeddings.select("chunk_id", "chunk_text", "embedding", "call_id")
    return chunks.join(vectors, ["chunk_id", "chunk_text"]).select(
        *chunk_embeddings.columns
    )
