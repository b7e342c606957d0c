"""Jobs that keep the knowledge base and its search indexes."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickmere.functions.vectors import similarity_sort_order
from clickmere.lakehouse import Lakehouse
from clickmere.operators import semantic, tfidf
from clickmere.operators.knowledge import (
    EMBEDDING_DIMENSIONS,
    chunk_changes,
    chunk_documents,
    select_documents,
    filter_valid_embeddings,
)
from clickmere.operators.similarity import with_similarity
from clickmere.operators.vector_index import IndexSettings, VectorIndex, build_index
from clickmere.session import checkpoint

log = logging.getLogger(__name__)


def build_knowledge_base(
    lake: Lakehouse, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Chunk ``files``, overwrite the chunk table and return it."""
    chunks = chunk_documents(select_documents(files), run_time)
    stored_chunks = lake.chunks.replace(chunks, keep_schema=True)
    log.info("The knowledge base now has %d chunks.", stored_chunks.count())
    return stored_chunks


def refresh_knowledge_base(
    lake: Lakehouse, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge new and updated ``files`` into the chunk table.

    Returns every chunk with its ``action``. Inserted and updated chunks need a new embedding.
    """
    documents = checkpoint(select_documents(files))
    changes = lake.chunk_changes.replace(
        chunk_changes(lake.chunks.read(), documents, run_time)
    )
    active_chunks = changes.filter(col("action") != "deleted").drop("action")
    lake.chunks.replace(active_chunks, keep_schema=True)
    return changes


def publish_tfidf_index(lake: Lakehouse, chunks: DataFrame) -> DataFrame:
    """Overwrite the table of hashed TF-IDF vectors and return it.

    The fitted IDF weights are stored as column metadata so they stay in sync with the vectors.
    """
    vectors, idf_weights = tfidf.build_hashed_index(chunks.drop("created_at"))
    return lake.chunk_vectors.replace(
        vectors.withMetadata("normalized_features", {"idf": idf_weights})
    )


def search_tfidf_index(lake: Lakehouse, query: str) -> DataFrame:
    """Rank all chunks in the published TF-IDF index by descending similarity to ``query``."""
    vectors = lake.chunk_vectors.read()
    idf_weights = vectors.schema["normalized_features"].metadata["idf"]
    return tfidf.rank_by_text(tfidf.HashedTfidfIndex(vectors, idf_weights), query)


def publish_embeddings(
    lake: Lakehouse, chunks: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Overwrite the embedding and unembedded chunk tables, and return the embeddings."""
    embeddings = lake.embeddings.replace(embeddings)
    unembedded_chunks = chunks.select("chunk_id", "source_doc").join(
        embeddings, "chunk_id", "left_anti"
    )
    lake.unembedded_chunks.replace(unembedded_chunks)
    return embeddings


def publish_ranking(
    lake: Lakehouse, query: str, query_vector: Sequence[float], embeddings: DataFrame
) -> DataFrame:
    """Score all chunks against a query, overwrite the search results and return them best first."""
    scores = with_similarity(embeddings, query_vector).drop("call_id")
    results = lake.search_results.replace(
        scores.select(lit(query).alias("query_text"), "*")
    )
    return results.orderBy(*similarity_sort_order())


def publish_search_results(
    lake: Lakehouse,
    questions: DataFrame,
    embeddings: DataFrame,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Overwrite the search results with each saved question's nearest chunks and return them."""
    valid_questions = filter_valid_embeddings(questions, dimensions)
    return lake.search_results.replace(semantic.search(valid_questions, embeddings))


def publish_vector_index(
    lake: Lakehouse, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> None:
    """Build and write the approximate nearest neighbor index.

    Members are range-partitioned by cell so reads can skip cells that are not probed. All index
    levels are partitions of one table, so readers never see a partial rebuild.
    """
    index = build_index(embeddings, settings)
    members = index.members.repartitionByRange("cell", "chunk_id")
    index_df = members.withColumn("level", lit("members"))
    for level, level_df in (("cells", index.cells), ("regions", index.regions)):
        index_df = index_df.unionByName(
            level_df.withColumn("level", lit(level)), allowMissingColumns=True
        )
    search_params = {"reach": index.reach, "open_cells": index.open_cells}
    lake.vector_index.replace(index_df.withMetadata("embedding", search_params))
    log.info("A search of the vector index will open %d cells.", index.open_cells)


def load_vector_index(lake: Lakehouse) -> VectorIndex:
    """Load the published vector index."""
    index_df = lake.vector_index.read()
    levels = (
        index_df.filter(col("level") == name)
        for name in ("regions", "cells", "members")
    )
    return VectorIndex(*levels, **index_df.schema["embedding"].metadata)
