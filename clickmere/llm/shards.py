"""Task-level reading and writing of file formats that have no Spark data source.

Spark lists the files and tasks open them with PyArrow, so the directory must be on a file system
that both support: HDFS, S3, Google Cloud Storage, Azure, or a path mounted on every node.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from clickmere.session import checkpoint, get_shared_dir
from clickmere.sources.files import FileStore, resolve_arrow_location

WRITE_BUFFER_BYTES = 2**20

ShardWriter = Callable[
    [Iterator[pa.RecordBatch], pa.NativeFile], Iterator[pa.RecordBatch]
]


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that all executors can access for the lifetime of the application."""
    return FileStore(spark, get_shared_dir(spark)).make_temporary_folder(prefix)


def plan_byte_ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Split the files at ``path`` into ranges: ``file``, ``start``, ``stop`` and file ``size``.

    File contents are not read. Each task gets about ``range_bytes``, regardless of file sizes.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "length AS size")
    )
    total_bytes = files.select(F.sum("size")).first()[0] or 0
    starts = sequence(lit(0), col("size") - 1, lit(range_bytes))
    return (
        files.filter("size > 0")
        .withColumn("start", explode(starts))
        .withColumn("stop", least(col("start") + range_bytes, "size"))
        .repartition(
            max(-(-total_bytes // range_bytes), spark.sparkContext.defaultParallelism)
        )
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a ``file`` returned by ``plan_byte_ranges`` for random access."""
    fs, path = resolve_arrow_location(uri)
    return fs.open_input_file(path)


def write_shards(
    df: DataFrame, output_dir: str, suffix: str, writer: ShardWriter, report_schema: str
) -> DataFrame:
    """Add one file per partition to ``output_dir``; return the writer's reports with ``file_name``.

    Each task attempt writes its own hidden staging file. Only files from attempts that Spark
    accepted are committed by renaming, so failed and speculative attempts leave no visible output.
    """
    root = FileStore(df.sparkSession, output_dir).encoded_uri()

    def stage_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        (fs, path), name = resolve_arrow_location(root), f"part-{uuid4().hex}{suffix}"
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/_{name}", None, WRITE_BUFFER_BYTES
        ) as staging_file:
            for report in writer(chain([first], batches), staging_file):
                yield report.append_column(
                    "file_name", pa.repeat(name, report.num_rows)
                )

    def commit_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_arrow_location(root)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                if fs.get_file_info(f"{path}/{name}").type == FileType.NotFound:
                    fs.move(f"{path}/_{name}", f"{path}/{name}")
            yield batch

    reports = checkpoint(
        df.mapInArrow(stage_shard, f"{report_schema}, file_name string")
    )
    names = reports.select("file_name").distinct()
    names = names.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    names.mapInArrow(commit_shards, names.schema).write.format("noop").mode(
        "append"
    ).save()
    return reports
