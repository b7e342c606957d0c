"""Queries that build the knowledge base and search it by keywords, words and meaning."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, size

from clickmere.functions.text import words
from clickmere.functions.vectors import is_valid_vector
from clickmere.jobs import knowledge as jobs
from clickmere.jobs.workflows import run_knowledge_refresh
from clickmere.lakehouse import Lakehouse
from clickmere.operators import keywords, semantic, tfidf
from clickmere.operators.clustering import cluster_by_topic
from clickmere.operators.knowledge import EMBEDDING_DIMENSIONS
from clickmere.operators.ranking import first_per_key
from clickmere.operators.similarity import rank_by_vector
from clickmere.operators.vector_index import search_index
from clickmere.plans import views
from clickmere.plans.views import RUN_TIME
from clickmere.session import checkpoint

DEFAULT_SEARCH = "suspicious high value click activity with possible fraud"

_RANKINGS_SCHEMA = """
    embedding_length int, query_text string, chunk_id string, source_doc string, doc_type string,
    chunk_text string, cosine_similarity double"""


def knowledge_base_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Split incident reports and playbooks into paragraph chunks and publish the chunk table."""
    files = views.table(spark, data_dir, "knowledge_files")
    return jobs.build_knowledge_base(Lakehouse.for_queries(spark), files, run_time)


def knowledge_chunks_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge new and updated files into the chunk table; ``action`` shows what to re-embed."""
    lake = views.seed_lakehouse(spark, data_dir, "knowledge_chunks")
    files = views.table(spark, data_dir, "knowledge_files")
    changes = jobs.refresh_knowledge_base(lake, files, run_time)
    return changes.select(
        "source_doc", "chunk_index", "doc_type", "chunk_text", "action"
    )


def knowledge_refresh_workflow(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    query: str = DEFAULT_SEARCH,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Merge files into the chunk table and refresh the TF-IDF and embedding tables.

    Return each chunk with its embedding status and its TF-IDF similarity to ``query``.
    """
    lake = views.seed_lakehouse(spark, data_dir, "knowledge_chunks")
    files = views.table(spark, data_dir, "knowledge_files")
    run_knowledge_refresh(
        lake, files, views.embedded(spark, data_dir, dimensions), run_time
    )

    ranking = jobs.search_tfidf_index(lake, query).select(
        "chunk_id", "cosine_similarity"
    )
    call_ids = lake.embeddings.read().select("chunk_id", "call_id")
    chunks = (
        lake.chunks.read().join(ranking, "chunk_id").join(call_ids, "chunk_id", "left")
    )
    return chunks.selectExpr(
        *("source_doc", "chunk_index", "chunk_id", "doc_type", "chunk_text"),
        "call_id AS embedding_call_id",
        "call_id IS NULL AS needs_embedding",
        "cosine_similarity",
    )


def retrieval_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search terms of every scored event, and how much of the knowledge base they reach."""
    return keywords.count_term_matches(
        views.current(spark, data_dir), views.chunks(spark, data_dir)
    )


def incident_context_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve incident and playbook context for each high-value anomaly by keyword search."""
    high_value = views.anomalies(spark, data_dir).filter(
        col("value") >= keywords.HIGH_VALUE
    )
    return keywords.build_event_contexts(
        high_value, views.table(spark, data_dir, "knowledge_chunks")
    )


def keyword_chunk_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved question, return the documents that contain any of its terms."""
    questions = views.table(spark, data_dir, "search_questions")
    queries = questions.select(
        "question_id", words(col("query_text")).alias("query_terms")
    )
    return keywords.find_matching_documents(
        views.chunks(spark, data_dir), queries, "question_id"
    )


def tfidf_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an L2-normalized, hashed TF-IDF vector for each chunk."""
    vectors = jobs.publish_tfidf_index(
        Lakehouse.for_queries(spark), views.chunks(spark, data_dir)
    )
    return vectors.drop("chunk_text")


def tfidf_search(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_SEARCH
) -> DataFrame:
    """The whole knowledge base ranked against one text by hashed TF-IDF cosine, best first."""
    return tfidf.rank_by_text(
        tfidf.build_hashed_index(views.chunks(spark, data_dir)), query
    )


def tfidf_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable TF-IDF index with the weight of each term in each chunk."""
    chunks = views.chunks(spark, data_dir)
    return tfidf.term_weights(
        chunks, ["chunk_id"], "chunk_text", tfidf.vocabulary(chunks)
    )


def tfidf_batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 chunks for each saved question by TF-IDF cosine similarity."""
    questions = views.table(spark, data_dir, "search_questions")
    chunks = views.chunks(spark, data_dir)
    return tfidf.search_by_tfidf(questions, chunks, semantic.RESULTS_PER_QUESTION)


def embedding_table_build(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Publish each chunk with its latest valid embedding."""
    chunks = views.table(spark, data_dir, "knowledge_chunks")
    embeddings = views.embedded(spark, data_dir, dimensions)
    return jobs.publish_embeddings(
        Lakehouse.for_queries(spark), chunks, embeddings
    ).drop("call_id")


def embedding_search(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Publish the top 10 chunks for each saved question by embedding similarity."""
    lake = Lakehouse.for_queries(spark)
    questions = views.table(spark, data_dir, "search_questions")
    embeddings = views.embedded(spark, data_dir, dimensions)
    return jobs.publish_search_results(lake, questions, embeddings, dimensions)


def adhoc_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a full chunk ranking for the first question of each embedding size."""
    lake = Lakehouse.for_queries(spark)
    questions = views.table(spark, data_dir, "search_questions")
    length = size("embedding")
    valid_df = questions.filter(
        (length > 0) & is_valid_vector(col("embedding"), length)
    )
    rankings = [spark.createDataFrame([], _RANKINGS_SCHEMA)]
    for question in first_per_key(
        valid_df.withColumn("n", length), ["n"], "question_id"
    ).collect():
        embeddings = views.embedded(spark, data_dir, question.n)
        ranking = jobs.publish_ranking(
            lake, question.query_text, question.embedding, embeddings
        )
        # Checkpoint the results because the next search overwrites the table.
        rankings.append(checkpoint(ranking.select(lit(question.n), "*")))
    return reduce(DataFrame.union, rankings)


def embedding_full_ranking(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """The whole knowledge base ranked by meaning against the question saved last, best first."""
    questions = views.embedded_questions(spark, data_dir, dimensions)
    question = questions.orderBy(desc("question_id")).first()
    text, vector = (question.query_text, question.embedding) if question else ("", [])
    ranking = rank_by_vector(
        views.embedded(spark, data_dir, dimensions).drop("call_id"), vector
    )
    return ranking.select(lit(text).alias("query_text"), "*").filter(
        lit(question is not None)
    )


def approx_embedding_search(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Search the vector index for each saved question, publishing the index first if missing."""
    lake = Lakehouse.for_queries(spark)
    if not lake.vector_index.exists():
        jobs.publish_vector_index(lake, views.embedded(spark, data_dir, dimensions))
    questions = views.embedded_questions(spark, data_dir, dimensions)
    return search_index(questions, jobs.load_vector_index(lake))


def semantic_context_retrieve(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Build prompt context for each saved question from its top 3 documents in semantic search."""
    return semantic.build_question_contexts(
        *_load_question_and_chunk_embeddings(spark, data_dir, dimensions)
    )


def search_method_overlap(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Measure the overlap between TF-IDF and semantic search results for each question."""
    questions = views.table(spark, data_dir, "search_questions")
    semantic_hits = semantic.search(
        *_load_question_and_chunk_embeddings(spark, data_dir, dimensions)
    )
    return semantic.method_overlap(
        questions, tfidf_batch_search(spark, data_dir), semantic_hits
    )


def hybrid_search(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Return the top 10 chunks for each saved question by fusing TF-IDF and semantic rankings."""
    semantic_hits = semantic.search(
        *_load_question_and_chunk_embeddings(spark, data_dir, dimensions)
    )
    return semantic.fuse_rankings(tfidf_batch_search(spark, data_dir), semantic_hits)


def embedding_topic_clusters(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Cluster chunk embeddings into 16 topics for browsing and narrowing searches."""
    return cluster_by_topic(views.embedded(spark, data_dir, dimensions))


def _load_question_and_chunk_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    questions = views.embedded_questions(spark, data_dir, dimensions)
    return questions, views.embedded(spark, data_dir, dimensions)
