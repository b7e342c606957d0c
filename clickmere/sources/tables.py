"""Parquet tables with atomic, idempotent writes.

Plain ``mode("overwrite")`` deletes a table before its replacement exists, and cannot read the
table that it replaces. Here every write goes to a new numbered directory and is committed by
updating a small pointer file. Readers see plain Parquet, and writes do not scan earlier
directories. A table supports one writer at a time; a write that detects a concurrent commit fails.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_date, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from clickmere.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    SchemaMismatchError,
)
from clickmere.functions.times import utc_date
from clickmere.operators.joins import sparse_lookup_join
from clickmere.session import checkpoint
from clickmere.sources.catalog import publish_view, quoted
from clickmere.sources.files import FileStore

# How long a superseded write directory is retained for in-flight readers.
GRACE_SECONDS = 3_600

_POINTER_FILES = ("_pointer.0.json", "_pointer.1.json")
_WRITE = StructField("write", IntegerType())


class CommitPointer(NamedTuple):
    """A table snapshot: writes from ``starts`` (one per bucket) to ``last``, except ``failed``."""

    schema: dict | None = None
    starts: Sequence[int] = (1,)
    last: int = 0
    failed: Sequence[int] = ()
    view: str | None = None

    def writes(self) -> list[int]:
        return sorted(set(range(min(self.starts), self.last + 1)) - set(self.failed))


class Table:
    """A Parquet table stored at ``path``.

    ``batch`` is an idempotency key for a run or micro-batch: writing the same batch again is a
    no-op. ``sort_by`` sorts each file to enable data skipping for filters on those columns.
    """

    # Internal layout columns: partition columns, and columns stored in the data files.
    _own_folders: Sequence[StructField] = ()
    _own_columns: Sequence[StructField] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._partition_by = [
            *(field.name for field in self._own_folders),
            *partition_by,
        ]
        self._sort_by = list(sort_by)
        self._last_used: dict[int, float] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self._pointer().last > 0

    def has_batch(self, batch: str | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and self._write_of(batch) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._pointer())

    def read_between(self, column: str, first: Column, last: Column) -> DataFrame:
        """Read rows whose timestamp ``column`` is between two literal bounds, inclusive."""
        return self.read().filter(F.col(column).between(first, last))

    def read_batch(self, batch: str) -> DataFrame:
        """Read only the rows appended by ``batch``."""
        if (number := self._write_of(batch)) is None:
            raise TableNotFoundError(
                f"The table at {self.path} has no batch {batch!r}."
            )
        return self._scan(self._pointer()._replace(starts=[number], last=number))

    def replace(self, rows: DataFrame, keep_schema: bool = False) -> DataFrame:
        """Overwrite the table and return the new snapshot; ``rows`` may derive from the table."""
        before = self._pointer()
        if keep_schema:
            self._widened_schema(before, rows, new_columns=False)
        self._write(before, rows, rows.schema, [None] * self._fresh_buckets())
        return self.read()

    def append(
        self, rows: DataFrame, batch: str | None = None, new_columns: bool = False
    ) -> None:
        """Append rows. ``new_columns`` enables schema evolution; missing columns read as null."""
        if not self.has_batch(batch):
            before = self._pointer()
            starts = before.starts if before.last else [None] * self._fresh_buckets()
            schema = self._widened_schema(before, rows, new_columns)
            self._write(before, rows, schema, starts, batch)

    def append_missing(
        self, rows: DataFrame, keys: Sequence[str], new_columns: bool = False
    ) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. Expects one row per key."""
        if self.exists():
            rows = rows.join(self.read(), list(keys), "left_anti").select(*rows.columns)
        self.append(rows, new_columns=new_columns)

    def publish(self, view: str) -> None:
        """Publish the table as the SQL view ``database.name``, refreshed on every later write."""
        pointer = self._existing(self._pointer())._replace(view=view)
        self._write(pointer, self.read().limit(0), self.read().schema, pointer.starts)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, which can be deleted.

        A run cleans up its own after ``GRACE_SECONDS``, but never those of another run.
        """
        pointer = self._pointer()
        unused = set(map(_write_dir_name, range(1, pointer.last))) - set(
            map(_write_dir_name, pointer.writes())
        )
        return [
            f"{self.path}/{name}"
            for name in self._files.names("write=*")
            if name in unused
        ]

    @cached_property
    def _files(self) -> FileStore:
        return FileStore(self.spark, self.path)

    def _fresh_buckets(self) -> int:
        return 1

    def _laid_out(self, rows: DataFrame, pointer: CommitPointer) -> DataFrame:
        """Return ``rows`` with any internal layout columns added."""
        return rows

    def _selection(self, pointer: CommitPointer) -> list[tuple[str, list[str]]]:
        """Return SQL (predicate, projection) pairs over all writes whose union is the snapshot."""
        is_live = f"write BETWEEN {min(pointer.starts)} AND {pointer.last}"
        is_live += "".join(f" AND write != {number}" for number in pointer.failed)
        return [
            (is_live, [quoted(field["name"]) for field in pointer.schema["fields"]])
        ]

    def _file_schema(self, pointer: CommitPointer) -> StructType:
        internal_fields = [*self._own_columns, _WRITE, *self._own_folders]
        return StructType([*StructType.fromJson(pointer.schema), *internal_fields])

    def _scan(
        self, pointer: CommitPointer, partition_filter: Column | str = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(self._file_schema(self._existing(pointer)))
        write_dirs = (
            f"{self.path}/{_write_dir_name(number)}" for number in pointer.writes()
        )
        raw_df = (
            reader.option("basePath", self.path)
            .parquet(*write_dirs)
            .filter(partition_filter)
        )
        df, *rest = (
            raw_df.filter(p).selectExpr(*exprs) for p, exprs in self._selection(pointer)
        )
        return df.union(*rest) if rest else df

    def _pointer(self) -> CommitPointer:
        """Load the latest pointer. Commits alternate between two files so one survives a crash."""
        candidates = [CommitPointer()]
        for name in filter(self._files.exists, _POINTER_FILES):
            with suppress(json.JSONDecodeError):
                candidates.append(CommitPointer(**json.loads(self._files.read(name))))
        return max(candidates, key=lambda pointer: pointer.last)

    def _existing(self, pointer: CommitPointer) -> CommitPointer:
        if not pointer.last:
            raise TableNotFoundError(f"No table has been written to {self.path}.")
        return pointer

    def _write_of(self, batch: str) -> int | None:
        if not self._files.exists(_batch_marker_path(batch)):
            return None
        number = int(self._files.read(_batch_marker_path(batch)) or 0)
        pointer = self._pointer()
        return (
            number
            if 0 < number <= pointer.last and number not in pointer.failed
            else None
        )

    def _widened_schema(
        self, pointer: CommitPointer, rows: DataFrame, new_columns: bool
    ) -> StructType:
        """Merge the stored schema with that of ``rows``, raising if they are incompatible."""
        if not pointer.last:
            return rows.schema
        stored = StructType.fromJson(pointer.schema)
        old = _column_types(stored)
        new = _column_types(rows.schema)
        to_check = old.keys() & new.keys() if new_columns else old.keys() | new.keys()
        if changed := sorted(
            name for name in to_check if old.get(name) != new.get(name)
        ):
            raise SchemaMismatchError(
                f"Columns {changed} do not match the table at {self.path}."
            )
        return StructType(
            stored.fields + [f for f in rows.schema.fields if f.name not in old]
        )

    def _write(
        self,
        before: CommitPointer,
        rows: DataFrame,
        schema: StructType,
        starts: Sequence[int | None],
        batch: str | None = None,
    ) -> None:
        """Commit ``rows`` as the next write, overwriting buckets whose start is ``None``."""
        number = before.last + 1
        while self._files.exists(_write_dir_name(number)):
            number += 1
        self._files.make_folder(_write_dir_name(number))
        failed = [*before.failed, *range(before.last + 1, number)]
        starts = [start or number for start in starts]
        after = CommitPointer(schema.jsonValue(), starts, number, failed, before.view)

        rows = self._laid_out(rows, after)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
        writer = rows.write.mode("append").partitionBy(*self._partition_by)
        writer.parquet(f"{self.path}/{_write_dir_name(number)}")
        if self._pointer().last != before.last:
            raise ConcurrentWriteError(
                f"The table at {self.path} changed during this write."
            )
        if batch is not None:
            self._files.write(_batch_marker_path(batch), str(number))
        self._files.write(
            _POINTER_FILES[(number - len(failed)) % 2], json.dumps(after._asdict())
        )

        if after.view:
            layout = self._file_schema(after), [_WRITE.name, *self._partition_by]
            publish_view(
                self.spark, after.view, self.path, *layout, self._selection(after)
            )
        self._retire_own_writes(before, after)

    def _retire_own_writes(self, before: CommitPointer, after: CommitPointer) -> None:
        now = time.monotonic()
        oldest_live_write = min(before.starts)
        for number in [*self._last_used, after.last]:
            if number >= oldest_live_write:
                self._last_used[number] = now
            elif now - self._last_used[number] >= GRACE_SECONDS:
                self._files.remove_folder(_write_dir_name(number))
                del self._last_used[number]


class KeyedTable(Table):
    """A table that is unique on ``keys``, using ``combine`` to merge rows with the same key.

    Rows are hash-bucketed by key. An overwrite creates up to one bucket per core, with the count
    chosen so that each shuffle partition of ``combine`` maps to a single bucket.
    """

    _own_folders = [StructField("key_bucket", IntegerType())]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        **layout: Sequence[str],
    ):
        super().__init__(spark, path, **layout)
        self._keys = list(keys)
        self._combine = combine

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Upsert ``rows`` (one per key): append new keys and rewrite buckets with matched keys."""
        before = self._pointer()
        if not before.last:
            self.append(rows, batch)
        elif not self.has_batch(batch):
            rows = checkpoint(rows)
            key_dfs = [df.select(*self._keys) for df in (self._scan(before), rows)]
            matched = sparse_lookup_join(*key_dfs, self._keys, "left_semi")
            affected = {
                row[0]
                for row in matched.select(self._bucket(before)).distinct().collect()
            }
            merged = self._scan(before, F.col("key_bucket").isin(affected)).unionByName(
                rows
            )
            starts = [
                None if bucket in affected else n
                for bucket, n in enumerate(before.starts)
            ]
            schema = self._widened_schema(before, rows, new_columns=False)
            self._write(before, self._combine(merged), schema, starts, batch)

    def _fresh_buckets(self) -> int:
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_cores = self.spark.sparkContext.defaultParallelism
        return max(
            count for count in range(1, num_cores + 1) if num_partitions % count == 0
        )

    def _bucket(self, pointer: CommitPointer) -> Column:
        return pmod(F.hash(*self._keys), lit(len(pointer.starts)))

    def _laid_out(self, rows: DataFrame, pointer: CommitPointer) -> DataFrame:
        return rows.withColumn("key_bucket", self._bucket(pointer))

    def _selection(self, pointer: CommitPointer) -> list[tuple[str, list[str]]]:
        ((is_live, columns),) = super()._selection(pointer)
        if len(set(pointer.starts)) > 1:
            is_live += f" AND write >= get(array{tuple(pointer.starts)}, key_bucket)"
        return [(is_live, columns)]


class DatePartitionedTable(Table):
    """A table partitioned by the UTC date of ``time_column``, so range scans prune partitions."""

    _own_folders = [StructField("epoch_day", IntegerType())]

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        super().__init__(spark, path, sort_by=[time_column])
        self._time_column = time_column

    def read_between(self, column: str, first: Column, last: Column) -> DataFrame:
        """Read rows whose timestamp ``column`` is between two literal bounds, inclusive."""
        day_filter = F.col("epoch_day").between(_epoch_day(first), _epoch_day(last))
        df = self._scan(
            self._pointer(), day_filter if column == self._time_column else "true"
        )
        return df.filter(F.col(column).between(first, last))

    def _laid_out(self, rows: DataFrame, pointer: CommitPointer) -> DataFrame:
        return rows.withColumn("epoch_day", _epoch_day(F.col(self._time_column)))


class StringPartitionedTable(Table):
    """A table partitioned by a single column that may hold arbitrary strings.

    Values that are unsafe as directory names, such as empty or very long strings, go to the null
    partition and are stored in a hidden column. Filters on the column still prune partitions.
    """

    _own_columns = [StructField("_partition_text", StringType())]

    def _laid_out(self, rows: DataFrame, pointer: CommitPointer) -> DataFrame:
        (name,) = self._partition_by
        col = F.col(name)
        safe = col.rlike(r"\A[\w-]{1,64}\z") & ~col.startswith("_")
        return rows.withColumns(
            {name: when(safe, col), "_partition_text": when(~safe, col)}
        )

    def _selection(self, pointer: CommitPointer) -> list[tuple[str, list[str]]]:
        ((is_live, columns),), name = super()._selection(pointer), quoted(
            *self._partition_by
        )
        restored_columns = [
            f"_partition_text AS {c}" if c == name else c for c in columns
        ]
        return [
            (f"{is_live} AND {name} IS NOT NULL", columns),
            (f"{is_live} AND {name} IS NULL", restored_columns),
        ]


def _write_dir_name(number: int) -> str:
    return f"write={number}"


def _batch_marker_path(batch: str) -> str:
    return f"_batches/{sha256(batch.encode()).hexdigest()}"


def _epoch_day(timestamp: Column) -> Column:
    return unix_date(utc_date(timestamp))


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema.fields}
