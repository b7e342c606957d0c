"""Distributed isolation forest training and scoring on event value and timestamp.

A forest is a DataFrame with one row per node. A key column, such as ``model_version`` or
``event_type``, maps both nodes and events to a forest, so any number of forests can be trained
or applied in a single pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    format_string,
    least,
    lit,
    pandas_udf,
    raise_error,
    sequence,
    try_divide,
    unix_seconds,
    when,
)

from clickmere.errors import UnknownModel
from clickmere.functions.numbers import is_finite, uniform_hash
from clickmere.operators.columns import with_columns_once
from clickmere.operators.isolation_trees import (
    FEATURES,
    Node,
    TreeGrid,
    grow_tree,
    relative_depths,
    tree_to_grid,
)
from clickmere.operators.joins import collect_in_blocks
from clickmere.operators.scores import ANOMALOUS, NORMAL
from clickmere.session import checkpoint

# Maximum nodes collected to the driver at once, and maximum grid cells per broadcast.
NODES_PER_BLOCK = 500_000
CELLS_PER_BLOCK = 8_000_000

# Histogram bins for computing the threshold. Raw scores lie in [-1, 0] and tie within a bin.
SCORE_STEPS = 1_000_000

# A batch of trees, mapping each forest key to its grids, ``max_samples`` and ``score_offset``.
_ForestBlock = dict[object, tuple[list[TreeGrid], int, float]]

_NODE_SCHEMA = """
    node_index bigint, feature string, split_value double, left_index bigint, right_index bigint,
    sample_count bigint"""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    trees: int = 100
    max_samples: int = 256
    contamination: float = 0.1
    seed: int = 42


def get_latest_version(registry: DataFrame) -> int | None:
    """Return the highest registered model version, or ``None`` if the registry is empty."""
    return registry.agg(F.max("model_version")).first()[0]


def load_scorer(
    registry: DataFrame, version: int | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a scoring function for ``version``, or raise ``UnknownModel`` if it is missing."""
    scorer = ForestScorer(
        registry.where(col("model_version") == version), "model_version"
    )
    if scorer.is_empty():
        requested_model = "any forest" if version is None else f"version {version}"
        raise UnknownModel(f"The model registry does not hold {requested_model}.")

    def score_events(events: DataFrame) -> DataFrame:
        versioned_events = events.withColumn(
            "model_version", lit(version).cast("bigint")
        )
        return scorer.score(versioned_events).drop("model_version")

    return score_events


def with_features(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null timestamp and finite value, and add ``timestamp_unix``."""
    valid_events = events.where(is_finite(col("value")) & col("timestamp").isNotNull())
    return valid_events.withColumn("timestamp_unix", unix_seconds("timestamp"))


def fit_forests(
    events: DataFrame,
    key: str,
    size: Column,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit one forest per ``key`` and return their nodes.

    ``events`` must have unique IDs and the feature columns, and ``size`` is the event count for
    each row's key. The events are read twice (to sample and to compute the threshold), so they
    should be checkpointed, including the key column. Sampling hashes the IDs, so the result is
    deterministic regardless of row order or partitioning.
    """
    key_type = events.schema[key].dataType.simpleString()

    def fit_tree(group_key: tuple, candidates: pd.DataFrame) -> pd.DataFrame:
        forest_key, tree_index = group_key
        sample = candidates.sort_values(["draw", *FEATURES]).head(settings.max_samples)
        rng = np.random.default_rng([settings.seed, tree_index])
        nodes = pd.DataFrame(grow_tree(sample[list(FEATURES)].to_numpy(float), rng))
        return nodes.assign(
            **{key: forest_key}, tree_index=tree_index, max_samples=len(sample)
        )

    num_partitions = min(
        settings.trees, events.sparkSession.sparkContext.defaultParallelism
    )
    nodes = checkpoint(
        _sample_candidates(events.withColumn("count", size), key, settings)
        .repartition(num_partitions, key, "tree_index")
        .groupBy(key, "tree_index")
        .applyInPandas(
            fit_tree,
            f"{key} {key_type}, tree_index bigint, {_NODE_SCHEMA}, max_samples bigint",
        )
    )
    raw_scores = ForestScorer(nodes.withColumn("score_offset", lit(0.0)), key).score(
        events
    )
    offsets = _score_offsets(raw_scores, key, settings.contamination)
    return nodes.join(offsets, key)


class ForestScorer:
    """Scores events with the forests in ``nodes``, which are loaded once.

    Trees are broadcast as lookup grids in size-limited blocks, so scoring needs no shuffle.
    Typical forests fit in one block; otherwise, events are checkpointed between blocks.
    """

    def __init__(self, nodes: DataFrame, key: str):
        self._key = key
        self._blocks = list(
            map(
                nodes.sparkSession.sparkContext.broadcast,
                _load_forest_blocks(nodes, key),
            )
        )

    def is_empty(self) -> bool:
        """Return ``True`` if no forests were loaded."""
        return not self._blocks

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, which is negative for anomalies, and ``anomaly_flag``.

        The job fails if an event's key has no matching forest.
        """
        initial_columns = {
            "_depth": lit(0.0),
            "_trees": lit(0),
            "_offset": lit(None).cast("double"),
        }
        df = events.withColumns(initial_columns)
        for block_index, block in enumerate(self._blocks):
            df = checkpoint(df.drop("_part")) if block_index else df
            df = with_columns_once(
                df, _part=_compute_tree_depths(block, self._key)
            ).withColumns(
                {
                    "_depth": col("_depth") + col("_part.depth"),
                    "_trees": col("_trees") + col("_part.trees"),
                    "_offset": coalesce("_offset", "_part.offset"),
                }
            )
        error_message = format_string(
            f"There is no forest for the {self._key} %s.", self._key
        )
        score = when(col("_trees") == 0, raise_error(error_message)).otherwise(
            -F.pow(2, -try_divide("_depth", "_trees")) - col("_offset")
        )
        scored_events = df.select(*events.columns, score.alias("anomaly_score"))
        flag = when(col("anomaly_score") < 0, ANOMALOUS).otherwise(NORMAL)
        return scored_events.withColumn("anomaly_flag", flag)


def _load_forest_blocks(nodes: DataFrame, key: str) -> Iterator[_ForestBlock]:
    tree_cols = [key, "tree_index", "max_samples", "score_offset"]
    projected_nodes = nodes.select(*tree_cols, *Node._fields)
    block, cell_count = {}, 0
    for table in collect_in_blocks(
        projected_nodes, [key, "tree_index"], NODES_PER_BLOCK
    ):
        nodes_by_tree = defaultdict(list)
        for row in zip(*(column.to_numpy().tolist() for column in table.columns)):
            nodes_by_tree[row[: len(tree_cols)]].append(Node(*row[len(tree_cols) :]))
        for (forest_key, _, max_samples, offset), tree_nodes in sorted(
            nodes_by_tree.items()
        ):
            splits, path_lengths = tree_to_grid(tree_nodes)
            if block and cell_count + path_lengths.size > CELLS_PER_BLOCK:
                yield block
                block, cell_count = {}, 0
            block.setdefault(forest_key, ([], max_samples, offset))[0].append(
                (splits, path_lengths)
            )
            cell_count += path_lengths.size
    if block:
        yield block


def _compute_tree_depths(block: Broadcast, key: str) -> Column:
    """Return each event's summed relative depth, tree count and score offset for one block."""

    @pandas_udf("depth double, trees double, offset double")
    def compute_depths(
        keys: pd.Series, values: pd.Series, timestamps: pd.Series
    ) -> pd.DataFrame:
        points = np.column_stack([values, timestamps])
        results = np.tile([0, 0, np.nan], (len(points), 1))
        for forest_key, row_indices in keys.groupby(keys).indices.items():
            grids, max_samples, offset = block.value.get(forest_key, ([], 0, np.nan))
            results[row_indices, 0] = relative_depths(
                grids, max_samples, points[row_indices]
            )
            results[row_indices, 1:] = len(grids), offset
        return pd.DataFrame(results, columns=["depth", "trees", "offset"])

    return compute_depths(key, *FEATURES)


def _score_offsets(scored_events: DataFrame, key: str, quantile: float) -> DataFrame:
    """Approximate the given score ``quantile`` per key using a fixed-width histogram."""
    histogram = scored_events.groupBy(
        key, floor(col("anomaly_score") * SCORE_STEPS)
    ).agg(count("*").alias("rows"), F.min("anomaly_score").alias("lowest"))
    key_window = Window.partitionBy(key)
    cumulative_fraction = F.sum("rows").over(key_window.orderBy("lowest")) / F.sum(
        "rows"
    ).over(key_window)
    upper_bins = histogram.withColumn("so_far", cumulative_fraction).where(
        col("so_far") >= quantile
    )
    return upper_bins.groupBy(key).agg(F.min("lowest").alias("score_offset"))


def _sample_candidates(
    events: DataFrame, key: str, settings: ForestSettings
) -> DataFrame:
    """Sample candidate rows for each tree, which is then fit on those with the lowest ``draw``.

    Rows are first downsampled to a pool shared by all trees, so most rows are hashed only once.
    Each tree is oversampled by more than 2x; the probability of too few rows is below 1e-28.
    """
    oversample_size = 2 * settings.max_samples + 128
    pool_size = least(
        col("count"), lit(max(oversample_size, settings.trees * settings.max_samples))
    )
    return (
        events.withColumn("ticket", uniform_hash(lit(settings.seed), "event_id"))
        .where(col("ticket") < try_divide(pool_size, "count"))
        .withColumn("tree_index", explode(sequence(lit(0), lit(settings.trees - 1))))
        .withColumn("draw", uniform_hash("ticket", "tree_index"))
        .where(col("draw") < try_divide(lit(oversample_size), pool_size))
        .select(key, "tree_index", "draw", *FEATURES)
    )
