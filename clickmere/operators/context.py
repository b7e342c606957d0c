"""Build RAG prompt context by concatenating the top-ranked retrieved chunks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

CONTEXT_CHUNKS = 3

_SOURCE_LABEL = "Source: "


def collect_in_rank_order(value: Column) -> Column:
    """Collect a small group's values into an array sorted by ``rank_no``, skipping null ranks."""
    ranked = when(col("rank_no").isNotNull(), struct("rank_no", value.alias("value")))
    return sort_array(collect_list(ranked))["value"]


def aggregate_context() -> Column:
    """Concatenate top-ranked chunks into ``rag_context``, each prefixed with a source line."""
    labelled_chunk = concat(lit(_SOURCE_LABEL), "source_doc", lit("\n"), "chunk_text")
    return array_join(collect_in_rank_order(labelled_chunk), "\n\n").alias(
        "rag_context"
    )


def extract_source_documents(context: Column) -> Column:
    """Return the distinct source document names in a context, or an empty array if it is null."""
    pattern = lit(rf"(?dm)^{_SOURCE_LABEL}(.*)")
    return array_distinct(regexp_extract_all(coalesce(context, lit("")), pattern, 1))
