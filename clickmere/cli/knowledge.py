"""Commands that build and search the knowledge base."""

from datetime import datetime

from pyspark.sql import DataFrame

from clickmere.jobs import knowledge as jobs
from clickmere.jobs import requests
from clickmere.jobs.workflows import run_knowledge_refresh
from clickmere.lakehouse import Lakehouse
from clickmere.operators.knowledge import EMBEDDING_DIMENSIONS, join_chunk_embeddings
from clickmere.sources.documents import read_document_tree
from clickmere.sources.models import HostedModel


def chunk(lake: Lakehouse, documents: str, run_time: datetime) -> None:
    """Build the knowledge base from a tree of Markdown files, or merge them into it."""
    files = read_document_tree(lake.spark, documents)
    if lake.chunks.exists():
        embeddings = lake.embeddings.read() if lake.embeddings.exists() else None
        run_knowledge_refresh(lake, files, embeddings, run_time)
    else:
        jobs.publish_tfidf_index(lake, jobs.build_knowledge_base(lake, files, run_time))


def embed(
    lake: Lakehouse, run_time: datetime, dimensions: int = EMBEDDING_DIMENSIONS
) -> None:
    """Embed new and changed chunks, then publish the embedding table and the vector index."""
    chunks = lake.chunks.read()
    model = HostedModel.from_settings(lake.spark, "embedding")
    requests.request_chunk_embeddings(lake, chunks, model, run_time, dimensions)
    embeddings = join_chunk_embeddings(
        chunks, lake.embedding_responses.read(), dimensions
    )
    jobs.publish_vector_index(lake, jobs.publish_embeddings(lake, chunks, embeddings))


def search_words(lake: Lakehouse, text: str) -> DataFrame:
    """Rank the knowledge base against a text by TF-IDF."""
    return jobs.search_tfidf_index(lake, text)


def search_meaning(lake: Lakehouse, text: str) -> DataFrame:
    """Rank the knowledge base against a text by embedding, and store the results."""
    (query_vector,) = HostedModel.from_settings(lake.spark, "embedding").embed([text])
    return jobs.publish_ranking(lake, text, query_vector, lake.embeddings.read())


def search_saved(lake: Lakehouse, dimensions: int = EMBEDDING_DIMENSIONS) -> DataFrame:
    """Embed the saved questions and publish the most similar chunks for each."""
    model = HostedModel.from_settings(lake.spark, "embedding")
    questions = requests.request_question_embeddings(lake, lake.questions.read(), model)
    return jobs.publish_search_results(
        lake, questions, lake.embeddings.read(), dimensions
    )


COMMANDS = (chunk, embed, search_words, search_meaning, search_saved)
