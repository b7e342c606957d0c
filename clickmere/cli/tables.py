"""Commands that run named queries and load, inspect and maintain a lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from clickmere.cli.choices import get_choice
from clickmere.lakehouse import Lakehouse
from clickmere.plans.catalog import named_queries
from clickmere.schemas import INPUT_SCHEMAS
from clickmere.sources.files import FileStore
from clickmere.sources.inputs import read_input


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    keep: str | None = None,
) -> DataFrame | None:
    """Run a named query and print the result or write it to a new Parquet directory."""
    if keep:
        spark = spark.newSession()
        spark.conf.set("spark.clickmere.query.lakehouse", keep)
    result = get_choice(named_queries(), name)(spark, data)
    if output is None:
        return result
    result.write.parquet(output)
    return None


def load(lake: Lakehouse, data: str) -> None:
    """Bootstrap the lakehouse from the input tables present in the data directory."""
    input_store = FileStore(lake.spark, data)
    for name, table in lake.tables().items():
        if name in INPUT_SCHEMAS and input_store.exists(f"{name}.parquet"):
            table.append(
                read_input(lake.spark, data, name),
                batch=f"load {input_store.root_uri()}",
            )


def show(lake: Lakehouse, name: str, newest_by: str | None = None) -> DataFrame:
    """Print a lakehouse table."""
    df = get_choice(lake.tables(), name).read()
    return df.orderBy(desc(newest_by)) if newest_by else df


def publish(lake: Lakehouse, database: str) -> None:
    """Register all existing tables in a Spark catalog database; later writes keep it in sync."""
    for name, table in lake.tables().items():
        if table.exists():
            table.publish(f"{database}.{name}")


def sql(lake: Lakehouse, statement: str) -> DataFrame:
    """Run a SQL query on the existing tables and print the result. No catalog is required."""
    session = lake.spark.newSession()
    for name, table in Lakehouse(session, lake.root).tables().items():
        if name in statement.lower() and table.exists():
            table.read().createTempView(name)
    return session.sql(statement)


def unused(lake: Lakehouse) -> None:
    """List the directories left by superseded or failed writes, which can be deleted."""
    for table in lake.tables().values():
        for folder in table.unused_folders():
            print(folder)


COMMANDS = (query, load, show, publish, sql, unused)
