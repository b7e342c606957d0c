"""TF-IDF search using either compact hashed vectors or an interpretable term index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    ln,
    octet_length,
    sqrt,
    struct,
    try_divide,
)

from clickmere.functions.text import words
from clickmere.functions.vectors import similarity_sort_order
from clickmere.operators.joins import (
    SizedCheckpoint,
    collect_in_blocks,
    lookup_join,
    checkpoint_with_size,
)
from clickmere.operators.ranking import top_per_key
from clickmere.operators.similarity import (
    MATCH_SCHEMA,
    QUESTIONS_PER_BLOCK,
    select_top_matches,
)
from clickmere.session import checkpoint

HASH_BUCKETS = 256
ASKED_TERMS_PER_BLOCK = 500_000

# If the vocabulary is too large to broadcast, only its most frequent terms are broadcast, subject
# to these limits on term count and term length in bytes.
COMMON_TERMS = 100_000
COMMON_TERM_BYTES = 64


class HashedTfidfIndex(NamedTuple):
    """Chunks with their ``normalized_features``, and the IDF weight of each hash bucket."""

    vectors: DataFrame
    bucket_weights: list[float]


def build_hashed_index(chunks: DataFrame) -> HashedTfidfIndex:
    """Build an index with an L2-normalised, hashed TF-IDF vector for each ``chunk_text``."""
    bucket_counts = checkpoint(_with_bucket_counts(chunks))
    if bucket_counts.isEmpty():
        idf_weights = [0.0] * HASH_BUCKETS
    else:
        idf_weights = IDF(inputCol="counts").fit(bucket_counts).idf.toArray().tolist()
    return HashedTfidfIndex(_with_unit_vectors(bucket_counts, idf_weights), idf_weights)


def rank_by_text(index: HashedTfidfIndex, query: str) -> DataFrame:
    """Rank all indexed chunks by descending ``cosine_similarity`` to ``query``.

    The dot product uses only the query's non-zero buckets, with their weights inlined as literals.
    """
    single_row = index.vectors.sparkSession.range(1, numPartitions=1)
    query_counts = _with_bucket_counts(single_row.withColumn("chunk_text", lit(query)))
    query_weights = (
        _with_unit_vectors(query_counts, index.bucket_weights)
        .first()
        .normalized_features
    )
    products = (
        col("normalized_features")[i] * w for i, w in enumerate(query_weights) if w
    )
    similarity = least(sum(products, lit(0.0)), lit(1.0))
    return index.vectors.select(
        "chunk_id",
        "source_doc",
        "doc_type",
        "chunk_text",
        similarity.alias("cosine_similarity"),
    ).orderBy(desc("cosine_similarity"), "chunk_id")


def vocabulary(chunks: DataFrame) -> SizedCheckpoint:
    """Return each ``term`` with its document frequency ``df`` (counted in chunks) and ``idf``."""
    terms = chunks.select(
        explode(array_distinct(words(col("chunk_text")))).alias("term")
    )
    idf = ln((chunks.count() + 1) / (F.count("*") + 1))
    return checkpoint_with_size(
        terms.groupBy("term").agg(F.count("*").alias("df"), idf.alias("idf"))
    )


def term_weights(
    texts: DataFrame, keys: Sequence[str], text: str, vocab: SizedCheckpoint
) -> DataFrame:
    """Return ``tf``, ``df`` and the L2-normalised TF-IDF ``weight`` per text and vocabulary term.

    Texts are repartitioned and sorted by key before exploding, which is much cheaper than
    shuffling and sorting their tokens. Both the aggregation and the normalisation window reuse
    that partitioning.
    """
    term_counts = (
        texts.select(*keys, text)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .select(*keys, explode(words(col(text))).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("tf"))
    )
    tfidf = col("tf") * col("idf")
    norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keys)))
    weight = coalesce(try_divide(tfidf, norm), lit(0.0))
    return _with_document_frequency(term_counts, vocab).select(
        *keys, "term", "tf", "df", weight.alias("weight")
    )


def search_by_tfidf(questions: DataFrame, chunks: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` chunks per question, among those that share a term with it.

    Query term weights are broadcast in blocks of bounded size. Each task scores its chunks against
    a block and emits only the top matches per question, so the cross join is never materialised.
    """
    vocab = vocabulary(chunks)
    query_weights = term_weights(
        questions, ["question_id"], "query_text", vocab
    ).filter("weight > 0")
    blocks = collect_in_blocks(query_weights, ["question_id"], ASKED_TERMS_PER_BLOCK)
    broadcast_blocks = list(map(chunks.sparkSession.sparkContext.broadcast, blocks))

    chunk_keys = ["chunk_id", "source_doc"]
    vectors = term_weights(chunks, chunk_keys, "chunk_text", vocab).groupBy(*chunk_keys)
    vectors = vectors.agg(collect_list(struct("term", "weight")).alias("weights"))
    vectors = checkpoint(vectors) if len(broadcast_blocks) > 1 else vectors
    matches = reduce(
        DataFrame.union,
        (
            _top_matches_per_partition(vectors, block, count)
            for block in broadcast_blocks
        ),
    )
    matches = matches.filter("cosine_similarity > 0")
    top_matches = top_per_key(matches, ["question_id"], count, *similarity_sort_order())
    return top_matches.select(
        "question_id", "rank_no", *chunk_keys, "cosine_similarity"
    )


def _with_document_frequency(
    term_counts: DataFrame, vocab: SizedCheckpoint
) -> DataFrame:
    """Join term counts to the vocabulary, broadcasting it if it is small enough.

    Otherwise, broadcast just the common terms so that only rows with rare terms are shuffled.
    """
    if vocab.fits_a_broadcast():
        return term_counts.join(broadcast(vocab.table), "term")
    short_terms = vocab.table.filter(octet_length("term") <= COMMON_TERM_BYTES)
    common_terms = broadcast(
        checkpoint(short_terms.orderBy(desc("df"), "term").limit(COMMON_TERMS))
    )
    rare_term_counts = lookup_join(
        term_counts.join(common_terms, "term", "left_anti"), vocab.table, ["term"]
    )
    return term_counts.join(common_terms, "term").unionByName(rare_term_counts)


def _top_matches_per_partition(
    vectors: DataFrame, query_weights: Broadcast, count: int
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        question_ids = query_weights.value["question_id"].unique()
        for batch in batches:
            chunks = pa.table(
                {"chunk_id": batch["chunk_id"], "unit": batch["chunk_id"]}
            )
            for start in range(0, len(question_ids), QUESTIONS_PER_BLOCK):
                block_question_ids = question_ids.slice(start, QUESTIONS_PER_BLOCK)
                similarity = _dot_products(
                    block_question_ids, query_weights.value, batch["weights"]
                )
                top_matches = select_top_matches(
                    similarity, block_question_ids, chunks, count
                )
                source_docs = batch["source_doc"].take(
                    pc.index_in(top_matches["chunk_id"], batch["chunk_id"])
                )
                yield from top_matches.append_column(
                    "source_doc", source_docs
                ).to_batches()

    return vectors.mapInArrow(match_partition, f"{MATCH_SCHEMA}, source_doc string")


def _dot_products(
    question_ids: pa.Array, query_weights: pa.Table, vectors: pa.Array
) -> np.ndarray:
    """Compute a question-by-vector dot product matrix from each query term's postings."""
    query_weights = query_weights.filter(
        pc.is_in(query_weights["question_id"], question_ids)
    )
    query_terms = query_weights["term"].combine_chunks().dictionary_encode()
    postings = vectors.flatten()
    posting_term_ids = (
        pc.index_in(postings.field("term"), query_terms.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    term_order = np.argsort(posting_term_ids)
    term_offsets = np.searchsorted(
        posting_term_ids[term_order], np.arange(len(query_terms.dictionary) + 1)
    )
    col_indices = np.repeat(np.arange(len(vectors)), vectors.value_lengths())[
        term_order
    ]
    posting_weights = postings.field("weight").to_numpy()[term_order]

    products = np.zeros((len(question_ids), len(vectors)))
    row_indices = pc.index_in(query_weights["question_id"], question_ids).to_pylist()
    for row, term_id, weight in zip(
        row_indices,
        query_terms.indices.to_pylist(),
        query_weights["weight"].to_pylist(),
    ):
        term_slice = slice(term_offsets[term_id], term_offsets[term_id + 1])
        products[row, col_indices[term_slice]] += weight * posting_weights[term_slice]
    return products


def _with_bucket_counts(chunks: DataFrame) -> DataFrame:
    tokenizer = Tokenizer(inputCol="chunk_text", outputCol="tokens")
    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, inputCol="tokens", outputCol="counts"
    )
    return PipelineModel([tokenizer, hashing_tf]).transform(chunks).drop("tokens")


def _with_unit_vectors(
    bucket_counts: DataFrame, bucket_weights: Sequence[float]
) -> DataFrame:
    idf_scaler = ElementwiseProduct(
        scalingVec=bucket_weights, inputCol="counts", outputCol="weighted"
    )
    normalizer = Normalizer(inputCol="weighted", outputCol="unit")
    return (
        PipelineModel([idf_scaler, normalizer])
        .transform(bucket_counts)
        .withColumn("normalized_features", vector_to_array("unit"))
        .drop("counts", "weighted", "unit")
    )
