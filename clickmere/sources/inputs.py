"""Readers for input tables stored as ``<data_dir>/<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from clickmere.schemas import INPUT_SCHEMAS
from clickmere.session import get_setting

BATCH_BYTES_PER_CORE = 2**30


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, oldest files first.

    Micro-batches are capped in bytes to limit how much of a backlog is reprocessed after a
    failure. Set ``stream.max_files`` to cap them by file count instead.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files := get_setting(spark, "stream.max_files"):
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    stream = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    if _is_underpartitioned(read_input(spark, data_dir, name)):
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scanned table, if needed, before expensive per-row processing.

    A table with too few input splits to use the available cores is repartitioned to the default
    parallelism. Larger tables are returned unchanged to avoid a shuffle.
    """
    if _is_underpartitioned(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def _is_underpartitioned(df: DataFrame) -> bool:
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
