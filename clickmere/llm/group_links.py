"""Link similar members within groups of any size, without materialising all pairs.

Each group is hash-partitioned into blocks of bounded weight. A task compares the rows of one
*tile* as arrays and returns at most one link per row, enough to connect the tile's similar rows.

1. Every block is a tile. In a multi-block group, a few *anchors* are replicated to every block,
   so a large cluster of duplicates links to a single anchor in linear time.
2. Unmatched members, which did not link to the group's main anchor, are split into buckets of
   bounded weight (the ``party`` column), and each bucket is compared with every block. Any two
   members have then either been compared or are already connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickmere.functions.numbers import uniform_hash
from clickmere.operators.joins import checkpoint_and_coalesce, lookup_join

NUM_ANCHORS = 16

# Takes tile ids and payloads sorted by tile; returns the lowest row index in each row's component.
RootFinder = Callable[[np.ndarray, pa.Array], np.ndarray]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, find_roots: RootFinder, block_weight: int
) -> DataFrame:
    """Return ``(node, root)`` links that connect every pair of similar members in a group.

    ``members`` has ``group``, ``node`` and a positive ``weight``; ``payloads`` has one row per
    ``node`` with the ``payload`` to compare. Payloads are shuffled only for groups of two or more.
    """
    assigned = checkpoint_and_coalesce(_assign_blocks(members, block_weight))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    target_blocks = when(col("is_anchor"), all_blocks).otherwise(array("block"))
    tile_rows = assigned.withColumn("block", explode(target_blocks)).withColumn(
        "party", lit(0)
    )
    links = checkpoint_and_coalesce(
        _compare_within_tiles(tile_rows, payloads, find_roots)
    )

    multi_block_members = assigned.filter("n_blocks > 1")
    if not multi_block_members.isEmpty():
        unmatched = checkpoint_and_coalesce(
            _get_unmatched_members(multi_block_members, links.filter("n_blocks > 1"))
        )
        bucket_counts = unmatched.groupBy("group").agg(
            _block_count(block_weight).alias("n_parties")
        )
        probes = lookup_join(unmatched, bucket_counts, ["group"]).withColumn(
            "block", explode(all_blocks)
        )
        probes = probes.withColumn("party", _hash_bucket("n_parties"))
        targets = lookup_join(multi_block_members, bucket_counts, ["group"])
        targets = targets.withColumn(
            "party", explode(sequence(lit(0), col("n_parties") - 1))
        )
        links = links.union(
            _compare_within_tiles(probes.unionByName(targets), payloads, find_roots)
        )
    return _one_link_per_node(links)


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the rows ``left`` and ``right`` pairwise, updating ``roots`` in place.

    ``roots`` maps each row to the lowest row index in its connected component.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _block_count(block_weight: int) -> Column:
    return ceil(F.sum(least("weight", lit(block_weight))) / block_weight)


def _hash_bucket(count_col: str) -> Column:
    """Hash nodes into ``count_col`` buckets, salted by column name for independent bucketings."""
    return pmod(xxhash64("node", lit(count_col)), col(count_col))


def _node_sort_key() -> Column:
    """Return a pseudorandom sort key, stable across groups so overlapping groups share roots."""
    return uniform_hash("node")


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), _block_count(block_weight).alias("n_blocks")
    )
    is_anchor = (col("n_blocks") > 1) & (_node_sort_key() * col("size") < NUM_ANCHORS)
    return (
        lookup_join(members, group_stats.filter("size > 1"), ["group"])
        .withColumns({"block": _hash_bucket("n_blocks"), "is_anchor": is_anchor})
        .drop("size")
    )


def _get_unmatched_members(members: DataFrame, links: DataFrame) -> DataFrame:
    counts = links.groupBy("group", "root").count()
    main_roots = counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    matched = lookup_join(links, main_roots, ["group", "root"])
    matched = matched.select("group", explode(array("node", "root")).alias("node"))
    return members.join(matched.distinct(), ["group", "node"], "left_anti")


def _one_link_per_node(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its minimum root, which many nodes tend to share."""
    roots = links.groupBy("node").agg(collect_set("root").alias("roots"))
    endpoints = explode(array_append("roots", col("node"))).alias("node")
    return roots.select(endpoints, array_min("roots").alias("root")).filter(
        "node != root"
    )


def _compare_within_tiles(
    tile_rows: DataFrame, payloads: DataFrame, find_roots: RootFinder
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            roots = batch["node"].take(
                find_roots(batch["tile"].to_numpy(), batch["payload"])
            )
            yield batch.select(["group", "n_blocks", "node"]).append_column(
                "root", roots
            )

    tile = xxhash64("group", "block", "party").alias("tile")
    return (
        lookup_join(
            tile_rows.select(tile, "group", "n_blocks", "node"), payloads, ["node"]
        )
        .repartition("tile")
        .sortWithinPartitions("tile", _node_sort_key())
        .mapInArrow(link_partition, "group long, n_blocks long, node long, root long")
        .filter("node != root")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered
