"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform


def named_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(field.alias(name) for name, field in fields.items()))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
