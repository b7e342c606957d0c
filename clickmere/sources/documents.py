"""Read Markdown documents from a directory tree."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from clickmere.sources.files import FileStore, resolve_arrow_location

FILES_PER_BATCH = 64

_FILE_LISTING_SCHEMA = "file_path string, modified_ts timestamp"


def read_document_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each ``.md`` file under ``root`` into one row with the ``knowledge_files`` schema.

    Spark's file sources skip empty files and names that start with a dot or an underscore, which
    would leave an emptied document searchable. Instead, a single task lists the files with
    PyArrow, and the listing is repartitioned to read them in parallel.
    """
    root_uri = FileStore(spark, root).encoded_uri()

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_arrow_location(root_uri)
        entries = fs.get_file_info(FileSelector(root_path, recursive=True))
        files = [file for file in entries if file.is_file and file.path.endswith(".md")]
        paths = pa.array(
            [file.path.removeprefix(f"{root_path}/") for file in files], pa.string()
        )
        mtimes = pa.array(
            [file.mtime_ns // 1_000 for file in files], pa.timestamp("us", "UTC")
        )
        yield pa.record_batch({"file_path": paths, "modified_ts": mtimes})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_arrow_location(root_uri)

        def read_text(path: str) -> str:
            with fs.open_input_stream(f"{root_path}/{path}") as stream:
                return stream.read().decode(errors="replace")

        for batch in batches:
            for row_indices in batched(range(batch.num_rows), FILES_PER_BATCH):
                files = batch.take(list(row_indices))
                texts = map(read_text, files["file_path"].to_pylist())
                yield files.append_column("file_text", pa.array(texts, pa.string()))

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_files, _FILE_LISTING_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
        .mapInArrow(read_files, f"{_FILE_LISTING_SCHEMA}, file_text string")
        .select("file_path", "file_text", "modified_ts")
    )
