"""Keyword retrieval: match search terms against chunks as literal substrings."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_count,
    bit_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from clickmere.functions.text import words
from clickmere.operators.columns import with_columns_once
from clickmere.operators.context import (
    CONTEXT_CHUNKS,
    aggregate_context,
    collect_in_rank_order,
)
from clickmere.operators.joins import collect_if_small, small_lookup_join
from clickmere.operators.ranking import top_per_key, top_rows
from clickmere.operators.scores import is_anomalous
from clickmere.session import checkpoint

# Events with a value at or above this threshold get the additional search terms below.
HIGH_VALUE = 60
HIGH_VALUE_TERMS = ["high", "suspicious", "fraud", "repeated"]

# Up to this many terms across all searches, scanning every chunk for each term is cheapest.
MAX_SCANNED_TERMS = 1_024

# Approximate upper bound on the (search, chunk) pairs aggregated by one task.
PAIRS_PER_TASK = 250_000

# Documents are partitioned in sections of this many chunks to avoid skew from long documents.
_SECTION_CHUNKS = 16

# Maximum length of the character n-grams used to join terms to the vocabulary.
_FRAGMENT_CHARS = 8

_PLACE = ["source_doc", "chunk_index"]


def find_matching_documents(
    chunks: DataFrame, searches: DataFrame, key: str
) -> DataFrame:
    """For each search, find the documents with a chunk containing any of its ``query_terms``.

    ``searches`` must have one row per ``key`` and lowercase terms. Returns one row per search
    and document, with the first matching chunk and the counts of matching chunks and terms.
    """
    max_terms = searches.agg(F.max(size("query_terms"))).first()[0] or 0
    matches = _match_terms_to_chunks(chunks, searches, key, by_section=True)
    # Including the section in the grouping keys avoids a shuffle of the many matches per chunk.
    per_chunk = matches.groupBy(key, "chunk_id", *_PLACE, _section_index())
    bitmasks = _term_bitmasks(max_terms)
    per_chunk = per_chunk.agg(
        *(bit_or(mask).alias(name) for name, mask in bitmasks.items())
    )
    return per_chunk.groupBy(key, "source_doc").agg(
        _first_chunk_id().alias("first_chunk_id"),
        count("*").alias("matching_chunks"),
        _count_terms(bitmasks).alias("matched_terms"),
    )


def count_term_matches(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each event's search terms with the counts of matching chunks and documents."""
    events, searches = _build_search_profiles(events, ["event_id"])
    counts = (
        _match_terms_to_chunks(chunks, searches, "profile")
        .dropDuplicates(["profile", "chunk_id", "source_doc"])
        .groupBy("profile")
        .agg(
            count("*").alias("chunks"), count_distinct("source_doc").alias("documents")
        )
    )
    return small_lookup_join(
        events, searches.join(counts, "profile", "left"), ["profile"]
    ).selectExpr(
        "event_id",
        "query_terms",
        "coalesce(chunks, 0) AS matching_chunks",
        "coalesce(documents, 0) AS matching_docs",
    )


def build_event_contexts(
    events: DataFrame,
    chunks: DataFrame,
    keep: Sequence[str] = ("event_id",),
    most_terms_first: bool = False,
) -> DataFrame:
    """Build each event's prompt context from the first matching chunk of each top document.

    Documents are ranked by name or, with ``most_terms_first``, by matched term count and then
    by name. ``keep`` lists the event columns to include in the result.
    """
    events, searches = _build_search_profiles(events, keep)
    term_count = _count_terms(_term_bitmasks(len(HIGH_VALUE_TERMS) + 2).values())
    documents = _match_terms_to_chunks(chunks, searches, "profile").groupBy(
        "profile", "source_doc"
    )
    documents = checkpoint(
        documents.agg(_first_chunk_id().alias("chunk_id"), term_count.alias("terms"))
    )
    order_by = [desc("terms"), "source_doc"] if most_terms_first else ["source_doc"]
    top_docs = top_per_key(documents, ["profile"], CONTEXT_CHUNKS, *order_by)
    contexts = (
        small_lookup_join(
            chunks, top_docs.select("profile", "rank_no", "chunk_id"), ["chunk_id"]
        )
        .unionByName(documents.select("profile"), allowMissingColumns=True)
        .groupBy("profile")
        .agg(
            count_if(col("rank_no").isNull()).alias("count"),
            collect_in_rank_order(col("source_doc")).alias("source_docs"),
            aggregate_context(),
        )
    )
    return small_lookup_join(events, contexts, ["profile"], "left").selectExpr(
        *keep,
        "coalesce(count, 0) AS matching_docs",
        "coalesce(source_docs, array()) AS source_docs",
        "coalesce(rag_context, '') AS rag_context",
    )


def build_keyword_context(chunks: DataFrame, keyword: str) -> str:
    """Build prompt context from the first chunks containing ``keyword``; empty if none match."""
    matches = chunks.filter(lower("chunk_text").contains(keyword.lower()))
    top_chunks = top_rows(matches, CONTEXT_CHUNKS, *_PLACE, "chunk_id")
    return top_chunks.agg(aggregate_context()).first().rag_context


def _build_search_profiles(
    events: DataFrame, keep: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the events with their ``profile``, and the search terms for each profile.

    The terms are the event type plus keywords for anomalous or high-value events. There are only
    a few distinct profiles, so the search runs once per profile rather than once per event.
    """
    profile = struct(
        lower("event_type").alias("event_type"),
        is_anomalous().alias("is_anomalous"),
        (col("value") >= HIGH_VALUE).alias("is_high"),
    )
    empty_array = array().cast("array<string>")
    terms = concat(
        array("profile.event_type"),
        when(col("profile.is_anomalous"), lit(["anomaly"])).otherwise(empty_array),
        when(col("profile.is_high"), lit(HIGH_VALUE_TERMS)).otherwise(empty_array),
    )
    event_profiles = checkpoint(events.select(*keep, profile.alias("profile")))
    searches = (
        event_profiles.select("profile").distinct().withColumn("query_terms", terms)
    )
    return event_profiles, searches


def _term_bitmasks(max_terms: int) -> dict[str, Column]:
    """Encode each search term as a bit, so matches can be aggregated without collecting lists."""
    return {
        f"terms_{i}": expr(f"if(term_no div 64 = {i}, shiftleft(1L, term_no), 0)")
        for i in range(max_terms // 64 + 1)
    }


def _count_terms(bitmasks: Iterable[Column | str]) -> Column:
    return sum(bit_count(bit_or(mask)) for mask in bitmasks).cast("bigint")


def _first_chunk_id() -> Column:
    return F.min(struct("chunk_index", "chunk_id"))["chunk_id"]


def _section_index() -> Column:
    return expr(f"chunk_index div {_SECTION_CHUNKS}")


def _repartition_by_section(rows: DataFrame, max_pairs: int) -> DataFrame:
    """Repartition by document section, sized for up to ``max_pairs`` (search, chunk) pairs.

    By default, Spark sizes partitions by shuffle bytes, which do not reflect the downstream
    fan-out of the rows.
    """
    num_partitions = max(
        max_pairs // PAIRS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, "source_doc", _section_index())


def _match_terms_to_chunks(
    chunks: DataFrame, searches: DataFrame, key: str, by_section: bool = False
) -> DataFrame:
    """Return one row per search, search term (``term_no``) and chunk containing that term.

    With ``by_section``, rows are partitioned by document section, and the partition count scales
    with the number of matches to limit task size.
    """
    exploded_terms = posexplode(array_distinct("query_terms")).alias("term_no", "term")
    search_terms = searches.select(key, exploded_terms)
    collected_terms = collect_if_small(search_terms, MAX_SCANNED_TERMS)
    if collected_terms is None:
        hits = _match_via_vocabulary(chunks, search_terms.select("term").distinct())
        if not by_section:
            return small_lookup_join(hits, search_terms, ["term"])
        hits_with_counts = small_lookup_join(
            hits, search_terms.groupBy("term").count(), ["term"]
        )
        max_pairs = hits_with_counts.agg(F.sum("count")).first()[0] or 0
        # Spark skips the outer shuffle unless ``search_terms`` is too large to broadcast.
        return _repartition_by_section(
            small_lookup_join(
                _repartition_by_section(hits, max_pairs), search_terms, ["term"]
            ),
            max_pairs,
        )

    rows_by_term = defaultdict(list)
    for row in collected_terms.to_pylist():
        rows_by_term[row["term"]].append(row)
    term_groups = from_json(
        lit(json.dumps([*rows_by_term.values()])),
        ArrayType(ArrayType(search_terms.schema)),
    )
    lowercased = with_columns_once(chunks, lowered=lower("chunk_text"))
    # Keep only the indices of each chunk's matched terms to reduce shuffle size.
    matched_indices = array_compact(
        transform(
            term_groups,
            lambda group, i: when(col("lowered").contains(group[0]["term"]), i),
        )
    )
    per_chunk = with_columns_once(lowercased, found=matched_indices).select(
        "chunk_id", *_PLACE, "found"
    )
    if by_section:
        num_nonempty_searches = collected_terms["term_no"].to_pylist().count(0)
        per_chunk = _repartition_by_section(
            per_chunk, chunks.count() * num_nonempty_searches
        )
    hits = per_chunk.select("chunk_id", *_PLACE, explode("found").alias("position"))
    return hits.select("chunk_id", *_PLACE, inline(term_groups[col("position")]))


def _match_via_vocabulary(chunks: DataFrame, terms: DataFrame) -> DataFrame:
    """Match any number of terms through an inverted index, using only equi-joins.

    A term without whitespace occurs in a chunk if and only if it occurs in one of its words, so
    each distinct word is checked once. Other terms are matched on their first word, then verified
    against the full text. Every chunk is also indexed under "" to support terms with no words.
    """
    tokens = array_union(words(col("chunk_text")), lit([""]))
    postings = chunks.select("chunk_id", explode(tokens).alias("word"))
    start_positions = sequence(lit(1), greatest(length("word"), lit(1)))
    ngrams = array(
        *(substr("word", "start", lit(n + 1)) for n in range(_FRAGMENT_CHARS))
    )
    ngram_index = (
        postings.select("word")
        .distinct()
        .select("word", explode(start_positions).alias("start"))
        .select("word", explode(array_distinct(ngrams)).alias("fragment"))
    )
    term_prefixes = terms.withColumn(
        "anchor", regexp_extract("term", r"\S+", 0)
    ).withColumn("fragment", left("anchor", lit(_FRAGMENT_CHARS)))
    word_terms = (
        small_lookup_join(ngram_index, term_prefixes, ["fragment"])
        .filter(col("word").contains(col("anchor")))
        .select("word", "term")
        .distinct()
    )
    candidates = (
        small_lookup_join(postings, word_terms, ["word"])
        .select("chunk_id", "term")
        .distinct()
    )
    return (
        candidates.join(chunks, "chunk_id")
        .filter(~col("term").rlike(r"\s") | lower("chunk_text").contains(col("term")))
        .select("chunk_id", *_PLACE, "term")
    )
