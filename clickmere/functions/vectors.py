"""Embedding validation and similarity functions, computed in double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exists,
    forall,
    format_string,
    lit,
    raise_error,
    rint,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from clickmere.functions.numbers import is_finite

# Similarities are rounded to 1e-9 for ranking; smaller differences are floating-point noise.
SIMILARITY_SCALE = 1e9


def is_valid_vector(vector: Column, dimensions: Column | int) -> Column:
    """Check whether ``vector`` has exactly ``dimensions`` elements, all non-null and finite."""
    return (size(vector) == dimensions) & forall(vector, is_finite)


def is_nonzero(vector: Column) -> Column:
    """Check whether ``vector`` has at least one nonzero element."""
    return exists(vector, lambda element: element != 0)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal length."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two vectors, returning 0 if either is a zero vector.

    A dimension mismatch means the vectors come from different models, and fails the job.
    """
    sizes = size(left), size(right)
    error_message = format_string(
        "Cannot compare vectors of the lengths %d and %d.", *sizes
    )
    norm_product = sqrt(dot(left, left)) * sqrt(dot(right, right))
    return when(sizes[0] != sizes[1], raise_error(error_message)).otherwise(
        coalesce(try_divide(dot(left, right), norm_product), lit(0.0))
    )


def similarity_sort_order() -> list[Column]:
    """Return sort keys for search results: ``cosine_similarity`` descending, then ``chunk_id``."""
    return [rint(col("cosine_similarity") * SIMILARITY_SCALE).desc(), col("chunk_id")]
