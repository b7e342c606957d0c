"""Near-duplicate detection with b-bit MinHash.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one *node*.
2. Treat sets that share an LSH band as candidates. Compare their packed signatures by popcount,
   and cluster those that may meet the similarity threshold.
3. Shuffle only the clustered texts, and verify links on their full shingle sets.
4. Take the connected components of the verified links as the near-duplicate groups.

``group_links`` processes buckets and clusters in tiles, so their size is never capped.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from clickmere.llm.batches import (
    to_binary_array,
    flatten_bytes,
    runs,
    text_or_empty,
    with_text_columns,
)
from clickmere.llm.group_links import union_trees, link_within_groups
from clickmere.llm.minhash import MinHasher, intersection_sizes, shingle_sets
from clickmere.operators.components import connected_components
from clickmere.operators.joins import (
    checkpoint_and_coalesce,
    lookup_join,
    sparse_lookup_join,
)

# A candidate is pruned only if its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5
# Minimum weight of a text in bytes. A block of texts holds ``block_size`` times this many bytes.
TEXT_UNIT_BYTES = 4_096

SKETCH_COLUMNS = "n_shingles long, digest binary, bands array<long>, signature binary"
# ``doc_id`` is not unique, so identifying a text requires a composite key.
ROW_KEY = ("doc_id", "text_hash")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    hasher: MinHasher = MinHasher(),
    block_size: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. There are no false positives. The false negative rate depends
    on ``hasher``, whose default suits thresholds of 80 and above. ``block_size`` bounds the work
    per task and does not affect the result.

    Null texts and texts without words have no shingles or links. Rows with a null id have no
    links and a null component, and are kept. Rows that share an id count as one document, linked
    through any of its texts. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words, hasher=hasher)
    sketches = checkpoint_and_coalesce(
        with_text_columns(texts, sketch_fn, SKETCH_COLUMNS).drop("text")
    )

    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(struct(*ROW_KEY, "bands", "signature")).alias("first")
    nodes = linkable.groupBy("digest").agg(representative).select("digest", "first.*")
    nodes = checkpoint_and_coalesce(
        nodes.withColumn("node", monotonically_increasing_id())
    )
    exact_links = lookup_join(
        linkable, nodes.select("digest", col("doc_id").alias("root")), ["digest"]
    )

    clusters = _find_candidate_clusters(nodes, min_percent, hasher, block_size)
    clusters = checkpoint_and_coalesce(
        clusters.join(nodes.select("node", *ROW_KEY), "node")
    )
    verified_links = _verify_candidates(
        clusters, texts, shingle_words, min_percent, block_size
    )
    roots = connected_components(
        verified_links.union(exact_links.select("doc_id", "root"))
    )

    rows = lookup_join(
        sketches, roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, with columns unchanged.

    If several rows share the kept id, keep the one whose text sorts first. All rows with a null
    id are kept.
    """
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    affected_ids = checkpoint_and_coalesce(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))

    duplicates_df = sparse_lookup_join(
        rows, affected_ids.filter("kept"), ["doc_id"], "left_semi"
    )
    window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("row.text"), to_json("row")
    )
    deduped_df = duplicates_df.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    unaffected_df = sparse_lookup_join(rows, affected_ids, ["doc_id"], "left_anti")
    return unaffected_df.select("row.*").union(deduped_df.select("row.*"))


def _compute_sketches(texts: pa.Array, shingle_words: int, hasher: MinHasher) -> dict:
    shingles, offsets = shingle_sets(texts, shingle_words)
    minima = hasher.minima(shingles, offsets)
    signatures = hasher.signatures(minima)
    rows = np.arange(len(offsets))
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(offsets)
        ],
        "bands": pa.ListArray.from_arrays(
            rows * hasher.n_bands, hasher.band_keys(minima).ravel()
        ),
        "signature": to_binary_array(signatures.ravel(), rows * signatures.shape[1]),
    }


def _find_candidate_clusters(
    nodes: DataFrame, min_percent: int, hasher: MinHasher, block_size: int
) -> DataFrame:
    """Return the ``group`` of each ``node`` that shares an LSH bucket with a similar signature."""
    threshold = min_percent / 100
    min_estimate = threshold - ESTIMATE_MARGIN * hasher.standard_error(threshold)
    links = link_within_groups(
        nodes.select(explode("bands").alias("group"), "node", lit(1).alias("weight")),
        nodes.select("node", col("signature").alias("payload")),
        partial(_roots_by_estimate, hasher=hasher, least=min_estimate),
        block_size,
    )
    endpoints = explode(array("node", "root")).alias("node")
    return (
        connected_components(links)
        .select(col("root").alias("group"), endpoints)
        .distinct()
    )


def _verify_candidates(
    clusters: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_size: int,
) -> DataFrame:
    """Return links between document ids in each cluster, verified by exact Jaccard similarity."""
    members = checkpoint_and_coalesce(
        sparse_lookup_join(texts, clusters, ROW_KEY).distinct()
    )
    weight = greatest(octet_length("text"), lit(TEXT_UNIT_BYTES)).alias("weight")
    links = link_within_groups(
        members.select("group", "node", weight),
        members.select("node", col("text").alias("payload")),
        partial(
            _find_roots_by_jaccard, shingle_words=shingle_words, min_percent=min_percent
        ),
        block_size * TEXT_UNIT_BYTES,
    )
    for endpoint in ("node", "root"):
        links = lookup_join(
            links,
            clusters.selectExpr(f"node AS {endpoint}", f"doc_id AS {endpoint}_id"),
            [endpoint],
        )
    return links.select("node_id", "root_id")


def _roots_by_estimate(
    tiles: np.ndarray, payloads: pa.Array, hasher: MinHasher, least: float
) -> np.ndarray:
    """Return union-find roots after linking rows whose estimated similarity reaches ``least``.

    Compares rows at increasing distances in all tiles at once, skipping already connected pairs.
    """
    signatures = flatten_bytes(payloads)[0].view(np.uint64).reshape(len(tiles), -1)
    roots = np.arange(len(tiles))
    left = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    distance = 1
    while len(left := left[left + distance < tile_ends[left]]):
        unlinked = left[roots[left] != roots[left + distance]]
        matches = unlinked[
            hasher.estimate(signatures[unlinked], signatures[unlinked + distance])
            >= least
        ]
        union_trees(roots, matches, matches + distance)
        distance += 1
    return roots


def _find_roots_by_jaccard(
    tiles: np.ndarray, texts: pa.Array, shingle_words: int, min_percent: int
) -> np.ndarray:
    roots = np.arange(len(tiles))
    for tile in runs(tiles):
        shingles, offsets = shingle_sets(texts[tile], shingle_words)
        sizes = np.diff(offsets)
        n_shared = intersection_sizes(shingles, offsets)
        union_sizes = sizes[:, None] + sizes - n_shared
        is_linked = (n_shared > 0) & (
            np.int64(100) * n_shared >= min_percent * union_sizes
        )
        local_roots = np.arange(len(sizes))
        union_trees(local_roots, *np.nonzero(np.triu(is_linked, 1)))
        roots[tile] = tile.start + local_roots
    return roots
