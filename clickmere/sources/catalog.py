"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickmere.sources.files import FileStore


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def publish_view(
    spark: SparkSession,
    view: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    selections: Sequence[tuple[str, Sequence[str]]],
) -> None:
    """Create or update the view ``database.name`` over the Parquet files at ``path``.

    The view unions one SELECT per (predicate, columns) pair in ``selections``. Its backing
    external table is recreated on each call, so that no session uses a stale file listing.
    Dropping the previous external table does not delete any data.
    """
    database, name = view.lower().split(".")
    location = FileStore(spark, path).root_uri()
    # Defer partition discovery to read time, so that publishing does not have to list partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    db_location = _to_sql_literal(f"{location.rpartition('/')[0]}/_{database}.db")
    session.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {db_location}"
    )
    session.catalog.setCurrentDatabase(quoted(database))

    previous_tables = session.catalog.listTables(pattern=f"{name}__files_*")
    backing_table = quoted(f"{name}__files_{uuid4().hex}")
    session.sql(
        f"""CREATE EXTERNAL TABLE {backing_table} ({schema.toNullable().toDDL()}) USING parquet
        PARTITIONED BY ({", ".join(map(quoted, partition_by))}) LOCATION {_to_sql_literal(location)}"""
    )
    selects = (
        f"SELECT {', '.join(cols)} FROM {backing_table} WHERE {predicate}"
        for predicate, cols in selections
    )
    command = "ALTER" if session.catalog.tableExists(quoted(name)) else "CREATE"
    session.sql(f"{command} VIEW {quoted(name)} AS {' UNION ALL '.join(selects)}")
    for table in previous_tables:
        if table.tableType == "EXTERNAL":
            session.sql(f"DROP TABLE {quoted(table.name)}")


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
