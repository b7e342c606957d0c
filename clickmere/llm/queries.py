"""Queries that run the operators with production settings, each taking ``(spark, data_dir)``.

``data_dir`` is the directory containing the input ``tables``. Each table is processed in full.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from clickmere.llm.decontamination import contamination_report
from clickmere.llm.html_text import default_block_tree, extract_main_text
from clickmere.llm.language_id import fit_language_model, identify_languages
from clickmere.llm.near_duplicates import near_duplicate_groups
from clickmere.llm.packing import tokenize_into_pieces, pack_pieces
from clickmere.llm.quality import fit_language_references, evaluate_quality
from clickmere.llm.shards import create_temp_dir
from clickmere.llm.tables import read_table
from clickmere.llm.tokenizing import TextEncoder
from clickmere.llm.warc import describe_captures, read_warc, write_warc
from clickmere.sources.inputs import spread

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT_ID = 0
NUM_FOLDS = 5


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then describe the captures read back."""
    archive_dir = create_temp_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return describe_captures(read_warc(spark, archive_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using references fitted on the corpus."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return evaluate_quality(
        docs.select("doc_id", "text"), fit_language_references(docs)
    ).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return sequence_layout(spread(read_table(spark, data_dir, "documents")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = spread(read_table(spark, data_dir, "pages"))
    return extract_main_text(pages, default_block_tree(spark)).drop("html")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with up to 10% of it edited."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(
        spread(docs.select("doc_id", "held_out", "text")), model
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with word-bigram Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        spread(read_table(spark, data_dir, "documents")), shingle_words=2
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token IDs with a checksum."""
    pieces = tokenize_into_pieces(
        docs, TextEncoder(docs.sparkSession), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    """Return the holdout flag. A null ``doc_id`` gives null, so it is excluded from training too."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
