"""Semantic search: exact retrieval, prompt context, and comparison and fusion with TF-IDF."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    desc,
    expr,
    lit,
    min_by,
    struct,
)

from clickmere.operators.context import (
    CONTEXT_CHUNKS,
    aggregate_context,
    collect_in_rank_order,
)
from clickmere.operators.joins import small_lookup_join
from clickmere.operators.ranking import top_per_key
from clickmere.operators.similarity import nearest_chunks

RESULTS_PER_QUESTION = 10

# Added to each rank in reciprocal rank fusion (RRF), so that a top rank from one method does not
# outweigh agreement between both.
_RRF_RANK_CONSTANT = 60


def search(
    questions: DataFrame, embedded_chunks: DataFrame, count: int = RESULTS_PER_QUESTION
) -> DataFrame:
    """Return the ``count`` nearest chunks per question, including the query and chunk text."""
    top_matches = nearest_chunks(questions, embedded_chunks, count).join(
        questions.select("question_id", "query_text"), "question_id"
    )
    return small_lookup_join(embedded_chunks, top_matches, ["chunk_id"]).select(
        "question_id",
        "rank_no",
        "query_text",
        "chunk_id",
        "source_doc",
        "doc_type",
        "chunk_text",
        "cosine_similarity",
    )


def build_question_contexts(
    questions: DataFrame, embedded_chunks: DataFrame
) -> DataFrame:
    """Build prompt context per question from the top chunk of each of its nearest documents."""
    top_matches = nearest_chunks(
        questions, embedded_chunks, CONTEXT_CHUNKS, one_per="source_doc"
    )
    return (
        small_lookup_join(embedded_chunks, top_matches, ["chunk_id"])
        .groupBy("question_id")
        .agg(
            collect_in_rank_order(col("chunk_id")).alias("chunk_ids"),
            min_by("cosine_similarity", "rank_no").alias("best_similarity"),
            aggregate_context(),
        )
    )


def method_overlap(
    questions: DataFrame, tfidf_results: DataFrame, embedding_results: DataFrame
) -> DataFrame:
    """Measure the overlap between the top TF-IDF and embedding results for each question."""

    def collect_hits(results: DataFrame, output_col: str) -> DataFrame:
        hits = collect_in_rank_order(struct("chunk_id", "source_doc"))
        return results.groupBy("question_id").agg(hits.alias(output_col))

    def count_overlap(field: str) -> Column:
        return array_size(array_intersect(f"tfidf.{field}", f"embedding.{field}"))

    return (
        questions.select("question_id")
        .join(collect_hits(tfidf_results, "tfidf"), "question_id", "left")
        .join(collect_hits(embedding_results, "embedding"), "question_id", "left")
        .select(
            "question_id",
            array_size("tfidf").cast("bigint").alias("tfidf_hits"),
            array_size("embedding").cast("bigint").alias("embedding_hits"),
            count_overlap("chunk_id").cast("bigint").alias("shared_chunks"),
            count_overlap("source_doc").cast("bigint").alias("shared_docs"),
            expr("tfidf[0].chunk_id = embedding[0].chunk_id").alias("same_top_chunk"),
        )
        .fillna(0)
    )


def fuse_rankings(
    tfidf_results: DataFrame,
    embedding_results: DataFrame,
    count: int = RESULTS_PER_QUESTION,
) -> DataFrame:
    """Merge both result sets using reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).

    Unlike similarity scores, ranks need no normalisation to a common scale. Chunks retrieved by
    both methods rank first.
    """
    join_keys = ["question_id", "chunk_id", "source_doc"]
    rank_cols = ["word_rank", "meaning_rank"]
    tfidf_ranks, embedding_ranks = (
        results.select(*join_keys, col("rank_no").alias(name))
        for results, name in zip((tfidf_results, embedding_results), rank_cols)
    )
    score = sum(
        coalesce(1 / (_RRF_RANK_CONSTANT + col(name)), lit(0.0)) for name in rank_cols
    )
    fused = tfidf_ranks.join(embedding_ranks, join_keys, "full").withColumn(
        "fusion_score", score
    )
    top_matches = top_per_key(
        fused, ["question_id"], count, desc("fusion_score"), "chunk_id"
    )
    return top_matches.select(
        "question_id", "rank_no", "chunk_id", "source_doc", *rank_cols, "fusion_score"
    )
