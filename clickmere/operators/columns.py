"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline

from clickmere.functions.compose import named_struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are computed once per row, even if they are filtered on later.

    Predicate pushdown inlines projected expressions into filters, which would reparse a JSON
    string for every condition. Wrapping the columns in a generator blocks this pushdown.
    """
    computed = df.withColumn("_once", named_struct(**columns))
    return computed.select("*", inline(array("_once"))).drop("_once")
