"""Two-level inverted file (IVF) index for approximate nearest neighbour search.

Vectors are clustered into *cells* of a fixed target size, grouped into *regions*. The number of
regions roughly equals the number of cells per region. A query probes its nearest regions and only
the nearest cells within them, so search cost grows with the square root of the corpus size. The
probe limits depend on how well the vectors cluster, so they are calibrated at build time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    pmod,
    xxhash64,
)

from clickmere.functions.vectors import is_nonzero
from clickmere.operators.clustering import (
    Clusters,
    proximity_scores,
    sample_distinct_vectors,
    fit_clusters,
    with_cluster,
)
from clickmere.operators.joins import small_lookup_join
from clickmere.operators.semantic import RESULTS_PER_QUESTION
from clickmere.operators.similarity import (
    nearest_chunks,
    nearest_within_cells,
    normalize_rows,
)
from clickmere.session import checkpoint

# Approximate number of vectors one task clusters into cells; larger regions use several tasks.
VECTORS_PER_TASK = 16_384

_MEMBER_SCHEMA = """
    region int, cell bigint, chunk_id string, embedding array<float>, anchor array<float>"""


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Every vector is indexed regardless of these values.

    Regions and cells are fitted with ``fit_passes`` k-means iterations; more iterations reduce
    search cost but do not improve recall. The probe limits are then calibrated to reach
    ``trial_recall`` at each level, using ``trial_questions`` indexed vectors as sample queries.
    Real queries may differ from the sample, so the limits are multiplied by ``margin``.
    """

    cell_size: int = 32
    fit_passes: int = 3
    trial_questions: int = 128
    trial_recall: float = 0.98
    margin: float = 1.5


class VectorIndex(NamedTuple):
    """``members`` holds the vectors; ``cells`` and ``regions`` hold centroids in ``embedding``.

    A query probes regions until they cover ``reach`` vectors, then ``open_cells`` of their cells.
    """

    regions: DataFrame
    cells: DataFrame
    members: DataFrame
    reach: int
    open_cells: int


class _Regions(NamedTuple):
    numbers: np.ndarray
    anchors: np.ndarray
    sizes: np.ndarray


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build a query-independent index over the chunk embeddings."""
    vectors = checkpoint(embeddings.select("chunk_id", "embedding"))
    region_count = math.isqrt(vectors.count() // settings.cell_size) + 1
    centroids = fit_clusters(vectors, region_count, passes=settings.fit_passes).centres
    assigned = with_cluster(vectors, Clusters(centroids, centroids))
    assigned = assigned.selectExpr("cluster_no AS region", "chunk_id", "embedding")

    sizes = assigned.groupBy("region").count().toArrow().sort_by("region")
    ids = sizes["region"].to_numpy()
    regions = _Regions(
        ids, centroids[ids].astype(np.float32), sizes["count"].to_numpy()
    )
    regions_df = embeddings.sparkSession.createDataFrame(
        pa.table(
            {
                "region": ids,
                "embedding": regions.anchors.tolist(),
                "size": regions.sizes,
            }
        ),
        "region int, embedding array<float>, size bigint",
    )
    members = checkpoint(_assign_cells(assigned, regions_df, settings))
    cells = members.filter("anchor IS NOT NULL").selectExpr(
        "region", "cell", "anchor AS embedding"
    )
    members = members.drop("anchor")
    return VectorIndex(
        regions_df,
        cells,
        members,
        *_calibrate_probe_limits(regions, cells, members, settings),
    )


def search_index(
    questions: DataFrame, index: VectorIndex, count: int = RESULTS_PER_QUESTION
) -> DataFrame:
    """Return the approximate ``count`` nearest chunks per question, with exact similarities."""
    region_table = (
        index.regions.select("region", "embedding", "size").toArrow().sort_by("region")
    )
    regions = tuple(np.array(column.to_pylist()) for column in region_table.columns)
    regions_bc = questions.sparkSession.sparkContext.broadcast(regions)
    reach = max(index.reach, count)

    @arrow_udf("array<int>")
    def select_regions(embedding: pa.Array) -> pa.Array:
        regions = _Regions(*regions_bc.value)
        is_probed = _count_preceding_vectors(regions, embedding) < reach
        return pa.array(
            [regions.numbers[row].tolist() for row in is_probed], pa.list_(pa.int32())
        )

    region_ids = (
        select_regions("embedding") if len(region_table) else array().cast("array<int>")
    )
    nearest_cells = nearest_within_cells(
        questions.withColumn("cell", explode(region_ids)),
        index.cells.selectExpr(
            "region AS cell", "string(cell) AS chunk_id", "embedding"
        ),
        max(index.open_cells, count),
    )
    probes = nearest_cells.selectExpr("question_id", "bigint(chunk_id) AS cell")
    return nearest_within_cells(
        probes.join(questions, "question_id"), index.members, count
    )


def _assign_cells(
    vectors: DataFrame, regions: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Assign each vector a ``cell``; each cell's first row stores its centroid in ``anchor``."""

    def fit_cells(key: tuple[pa.Scalar, pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk_id").select(["region", "chunk_id", "embedding"])
        points = normalize_rows(rows["embedding"])
        centroids = points[:: settings.cell_size]
        for _ in range(settings.fit_passes):
            nearest = proximity_scores(points, centroids).argmax(axis=1)
            _, first_indices, cells, sizes = np.unique(nearest, True, True, True)
            centroids = np.zeros((len(sizes), points.shape[1]))
            np.add.at(centroids, cells, points / sizes[cells, None])
        centroid_by_row = dict(zip(first_indices.tolist(), centroids.tolist()))
        column = pa.array(
            map(centroid_by_row.get, range(len(points))), pa.list_(pa.float32())
        )
        # Order cell IDs by region so that nearby cells are stored in the same file.
        cell_offset = key[0].as_py() << 42 | key[1].as_py() << 16
        return rows.add_column(1, "cell", [cell_offset + cells]).append_column(
            "anchor", column
        )

    with_size = vectors.join(broadcast(regions.select("region", "size")), "region")
    salt = pmod(xxhash64("chunk_id"), ceil(col("size") / VECTORS_PER_TASK))
    grouped = with_size.withColumn("task", salt).groupBy("region", "task")
    return grouped.applyInArrow(fit_cells, _MEMBER_SCHEMA)


def _count_preceding_vectors(
    regions: _Regions, queries: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """For each query and region, count the vectors in the regions probed before that region."""
    order = np.argsort(
        -proximity_scores(normalize_rows(queries), regions.anchors),
        axis=1,
        kind="stable",
    )
    sizes = regions.sizes[order]
    return np.take_along_axis(
        sizes.cumsum(axis=1) - sizes, order.argsort(axis=1), axis=1
    )


def _calibrate_probe_limits(
    regions: _Regions, cells: DataFrame, members: DataFrame, settings: IndexSettings
) -> tuple[int, int]:
    """Estimate ``reach`` and ``open_cells`` from an exact search for sampled index vectors."""
    nonzero_vectors = members.filter(is_nonzero(col("embedding")))
    sample = sample_distinct_vectors(nonzero_vectors, settings.trial_questions)
    if not len(sample):
        return 0, 0
    questions = pa.table({"question_id": range(len(sample)), "embedding": sample})
    # Fetch one extra result because each vector's nearest neighbour is itself.
    exact_matches = nearest_chunks(
        members.sparkSession.createDataFrame(questions),
        members,
        RESULTS_PER_QUESTION + 1,
    )
    matches = small_lookup_join(members, exact_matches, ["chunk_id"]).select(
        "question_id", "cell"
    )
    matches = small_lookup_join(cells, matches, ["cell"]).toArrow()
    query_idx = matches["question_id"].to_numpy()
    region_idx = regions.numbers.searchsorted(matches["region"])

    def compute_limit(ranks: np.ndarray) -> int:
        return math.ceil(
            np.quantile(ranks + 1, settings.trial_recall) * settings.margin
        )

    cell_ranks = _count_closer_cells(
        cells, normalize_rows(sample)[query_idx], normalize_rows(matches["embedding"])
    )
    return compute_limit(
        _count_preceding_vectors(regions, sample)[query_idx, region_idx]
    ), compute_limit(cell_ranks)


def _count_closer_cells(
    cells: DataFrame, queries: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """For each query, count the cells that are closer to it than its paired centroid."""
    thresholds = (queries * centroids).sum(axis=1) + 1e-9

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries), np.int64)
        for batch in batches:
            counts += (normalize_rows(batch["embedding"]) @ queries.T > thresholds).sum(
                axis=0
            )
        yield pa.record_batch({"entry": np.arange(len(counts)), "nearer": counts})

    partial_counts = cells.select("embedding").mapInArrow(
        count_in_partition, "entry bigint, nearer bigint"
    )
    totals = (
        partial_counts.groupBy("entry").agg(F.sum("nearer").alias("nearer")).toArrow()
    )
    return totals.sort_by("entry")["nearer"].to_numpy()
