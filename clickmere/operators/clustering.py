"""K-means clustering of L2-normalized embeddings.

MLlib's k-means initialization depends on partitioning and may return fewer clusters than requested.
This implementation samples seeds by hash, so results are deterministic, and no cluster is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col

from clickmere.functions.numbers import uniform_hash
from clickmere.functions.vectors import is_nonzero
from clickmere.operators.similarity import normalize_rows
from clickmere.session import checkpoint

NUM_TOPICS = 16

_SAMPLE_PER_CLUSTER = 32
_SEED = 42

# Distances below this are floating-point rounding error in the stored vectors.
_DIRECTION_TOLERANCE = 1e-6


class Clusters(NamedTuple):
    """Fitted clusters: ``anchors`` are the assignment centroids, ``centres`` the member means."""

    anchors: np.ndarray
    centres: np.ndarray


def cluster_by_topic(embeddings: DataFrame, k: int = NUM_TOPICS) -> DataFrame:
    """Return the topic cluster and distance to its centre per chunk with a non-zero embedding."""
    vectors = embeddings.select("chunk_id", "embedding").filter(
        is_nonzero(col("embedding"))
    )
    vectors = checkpoint(vectors)
    return with_cluster(vectors, fit_clusters(vectors, k)).drop("embedding")


def fit_clusters(
    vectors: DataFrame, k: int, tolerance: float = 0.001, passes: int | None = None
) -> Clusters:
    """Fit ``k`` clusters, or one per distinct normalized vector if there are fewer.

    Each iteration over the materialized ``vectors`` shuffles only per-task sums. Fitting converges
    when updating the anchors to the centres would reassign at most a ``tolerance`` fraction of
    rows. Set ``passes`` to cap the number of iterations when convergence is not required.
    """
    sample = sample_distinct_vectors(vectors, k * _SAMPLE_PER_CLUSTER)
    if not len(sample):
        return Clusters(np.empty((0, 0)), np.empty((0, 0)))

    anchors = _init_kmeans_plus_plus(normalize_rows(sample), k)
    clusters = None
    for _ in islice(repeat(None), passes):
        sums, sizes, reassigned = _compute_cluster_stats(
            vectors, anchors, clusters.anchors if clusters else anchors
        )
        if (
            clusters
            and len(clusters.anchors) == len(anchors)
            and reassigned <= tolerance * sizes.sum()
        ):
            break
        non_empty = sizes > 0
        clusters = Clusters(
            anchors[non_empty], sums[non_empty] / sizes[non_empty, None]
        )
        anchors = clusters.centres
        if len(anchors) < k:
            anchors = np.vstack([anchors, *_find_farthest_vector(vectors, clusters)])
    return clusters


def with_cluster(vectors: DataFrame, clusters: Clusters) -> DataFrame:
    """Add ``cluster_no`` and the unit vector's ``centre_distance``."""
    broadcast = vectors.sparkSession.sparkContext.broadcast(tuple(clusters))

    @arrow_udf("cluster_no int, centre_distance double")
    def assign(embedding: pa.Array) -> pa.Array:
        anchors, centres = broadcast.value
        points = normalize_rows(embedding)
        nearest = _find_nearest_anchors(points, anchors)
        distance = np.linalg.norm(points - centres[nearest], axis=1)
        columns = [pa.array(nearest, pa.int32()), pa.array(distance)]
        return pa.StructArray.from_arrays(columns, ["cluster_no", "centre_distance"])

    return vectors.withColumn("place", assign("embedding")).select(
        *vectors.columns, "place.*"
    )


def proximity_scores(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return a point-by-anchor score matrix; a higher score means a smaller Euclidean distance."""
    return (points @ anchors.T - (anchors * anchors).sum(axis=1) / 2).round(14)


def sample_distinct_vectors(vectors: DataFrame, size: int) -> pa.ChunkedArray:
    """Return the ``size`` distinct vectors with the lowest hashes.

    A prefilter keeps only about twice that many, so the rest are never shuffled or sorted.
    """
    row_hash = uniform_hash("embedding")
    n_distinct = vectors.agg(approx_count_distinct(row_hash)).first()[0]
    sample = (
        vectors.select("embedding")
        .filter(row_hash * n_distinct < 2 * size + 128)
        .distinct()
    )
    return sample.orderBy(row_hash, "embedding").limit(size).toArrow()["embedding"]


def _find_nearest_anchors(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return proximity_scores(points, anchors).argmax(axis=1)


def _init_kmeans_plus_plus(points: np.ndarray, k: int) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates weighted by squared distance and keeps the lowest-cost one.
    """
    rng = np.random.default_rng(_SEED)
    seed_indices = [0]
    sq_dists = (2 - 2 * points @ points[0]).clip(0)
    while len(seed_indices) < k and sq_dists.max() > _DIRECTION_TOLERANCE**2:
        candidates = rng.choice(len(points), size=8, p=sq_dists / sq_dists.sum())
        candidate_sq_dists = np.minimum(
            sq_dists, (2 - 2 * points[candidates] @ points.T).clip(0)
        )
        best = candidate_sq_dists.sum(axis=1).argmin()
        seed_indices.append(candidates[best])
        sq_dists = candidate_sq_dists[best]
    return points[seed_indices]


def _compute_cluster_stats(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-cluster sums and sizes, and the reassignment count vs. ``previous_anchors``."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((anchors, previous_anchors))
    shape = (len(anchors), anchors.shape[1] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = normalize_rows(batch["embedding"])
            labels, old_labels = (
                _find_nearest_anchors(points, candidates)
                for candidates in broadcast.value
            )
            np.add.at(
                totals,
                labels,
                np.column_stack([points, np.ones(len(labels)), labels != old_labels]),
            )
        yield pa.record_batch(
            {"entry": np.arange(totals.size), "total": totals.ravel()}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        aggregate_partition, "entry bigint, total double"
    )
    entries = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    totals = entries.sort_by("entry")["total"].to_numpy().reshape(shape)
    return totals[:, :-2], totals[:, -2], totals[:, -1].sum()


def _find_farthest_vector(vectors: DataFrame, clusters: Clusters) -> list[np.ndarray]:
    """Find the vector farthest from its centre, to seed a new cluster.

    Returns an empty list if every vector is within tolerance of its centre.
    """
    assigned = with_cluster(vectors.select("embedding"), clusters)
    farthest = (
        assigned.orderBy(F.round("centre_distance", 12).desc(), "embedding")
        .limit(1)
        .toArrow()
    )
    exceeds_tolerance = farthest["centre_distance"][0].as_py() > _DIRECTION_TOLERANCE
    return list(normalize_rows(farthest["embedding"])) if exceeds_tolerance else []
