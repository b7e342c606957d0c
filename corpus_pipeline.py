"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
The four filters return rows of ``docs`` unchanged, including extra columns. The first stage drops
null and empty texts, the third drops duplicate rows, and every stage accepts empty input.
See the operators in ``clickmere.llm`` for details.
"""

from pyspark.sql import DataFrame, SparkSession

from clickmere.llm.decontamination import drop_contaminated
from clickmere.llm.language_id import filter_by_language_score, fit_language_model
from clickmere.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from clickmere.llm.quality import drop_low_quality, fit_language_references
from clickmere.llm.queries import sequence_layout
from clickmere.llm.shards import create_temp_dir
from clickmere.llm.tables import read_table
from clickmere.sources.inputs import spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike any language in the corpus."""
    docs = spread(docs)
    return drop_low_quality(docs, fit_language_references(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one of the languages labelled in ``docs``."""
    return filter_by_language_score(spread(docs), fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs, near_duplicate_groups(spread(docs)))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence of 2,048 tokens."""
    return sequence_layout(spread(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    output_dir = create_temp_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
