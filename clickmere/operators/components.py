"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the longest path length, and no step collects a
node's full adjacency list in one task.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from clickmere.operators.joins import checkpoint_and_coalesce, lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` must have two columns, one per endpoint. Root nodes get no output row.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    ).where("node != root")
    while True:
        edges = checkpoint_and_coalesce(
            edges.distinct().mapInPandas(_compress_paths, edges.schema)
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("smallest", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), bool_or("points").alias("points")
    )
    return degrees.where("points AND edges > 1").isEmpty()


def _compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Collapse each batch's components into stars with union-find to reduce iterations."""
    for edges in batches:
        parents = {}
        for edge in zip(edges["node"], edges["root"]):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pd.DataFrame(
            {"node": nodes, "root": [_find_root(parents, n) for n in nodes]}
        )


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
