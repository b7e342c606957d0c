"""Task-local isolation tree training and scoring (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURES = ("value", "timestamp_unix")
LEAF = "leaf"
EULER_GAMMA = 0.5772156649


class Node(NamedTuple):
    """A tree node as stored in the model table. Rows at or below ``split_value`` go left."""

    node_index: int
    feature: str
    split_value: float
    left_index: int
    right_index: int
    sample_count: int


# A tree as a lookup table: its sorted splits per feature, and the path length in each cell.
TreeGrid = tuple[list[np.ndarray], np.ndarray]


def expected_depth(num_samples: int) -> float:
    """Return the average path length needed to isolate one of ``num_samples`` samples."""
    if num_samples <= 2:
        return float(num_samples == 2)
    return (
        2 * (math.log(num_samples - 1) + EULER_GAMMA)
        - 2 * (num_samples - 1) / num_samples
    )


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> list[Node]:
    """Build a tree breadth-first with random splits, stopping at identical points or max depth."""
    max_depth = math.ceil(math.log2(len(points)))
    nodes, queue = [], [(points, 0)]
    while len(nodes) < len(queue):
        samples, depth = queue[len(nodes)]
        mins = samples.min(axis=0)
        maxs = samples.max(axis=0)
        splittable_axes = np.flatnonzero(mins < maxs)
        if depth == max_depth or not splittable_axes.size:
            nodes.append(Node(len(nodes), LEAF, 0.0, -1, -1, len(samples)))
            continue
        axis = splittable_axes[rng.integers(splittable_axes.size)]
        fraction = rng.random()
        low, high = float(mins[axis]), float(maxs[axis])
        split = min(
            max(low * (1 - fraction) + high * fraction, low), math.nextafter(high, low)
        )
        nodes.append(
            Node(
                len(nodes),
                FEATURES[axis],
                split,
                len(queue),
                len(queue) + 1,
                len(samples),
            )
        )
        left_mask = samples[:, axis] <= split
        queue += [(samples[left_mask], depth + 1), (samples[~left_mask], depth + 1)]
    return nodes


def tree_to_grid(nodes: Sequence[Node]) -> TreeGrid:
    """Convert a tree to a lookup grid, filling each leaf's region with its path length."""
    nodes_by_index = {node.node_index: node for node in nodes}
    splits = [
        sorted({n.split_value for n in nodes if n.feature == name}) for name in FEATURES
    ]
    path_lengths = np.zeros([len(axis_splits) + 1 for axis_splits in splits])
    stack = [(0, 0, [slice(0, size) for size in path_lengths.shape])]
    while stack:
        index, depth, region = stack.pop()
        node = nodes_by_index[index]
        if node.feature == LEAF:
            path_lengths[tuple(region)] = depth + expected_depth(node.sample_count)
            continue
        axis = FEATURES.index(node.feature)
        boundary = splits[axis].index(node.split_value) + 1
        left, right = list(region), list(region)
        left[axis] = slice(region[axis].start, min(region[axis].stop, boundary))
        right[axis] = slice(max(region[axis].start, boundary), region[axis].stop)
        stack += [
            (node.left_index, depth + 1, left),
            (node.right_index, depth + 1, right),
        ]
    return list(map(np.array, splits)), path_lengths


def relative_depths(
    grids: Sequence[TreeGrid], max_samples: int, points: np.ndarray
) -> np.ndarray:
    """Sum each point's path lengths across trees, normalized by the expected path length."""
    if max_samples < 2:
        # A forest trained on a single row has no splits, so every point gets the same score.
        return np.full(len(points), float(len(grids)))
    return _total_path_length(grids, points) / expected_depth(max_samples)


def _total_path_length(grids: Sequence[TreeGrid], points: np.ndarray) -> np.ndarray:
    """Sum each point's path lengths across trees.

    The points are sorted once per feature. Each tree then needs only a binary search for each of
    its few splits, which is about ten times faster than traversing the tree for every point.
    """
    sorted_features = [np.unique(column, return_inverse=True) for column in points.T]
    total = np.zeros(len(points))
    for splits_per_feature, path_lengths in grids:
        cell_index = 0
        for splits, (values, rank) in zip(splits_per_feature, sorted_features):
            boundaries = np.concatenate(
                [[0], values.searchsorted(splits, "right"), [len(values)]]
            )
            cell_index = (
                cell_index * (len(splits) + 1)
                + np.arange(len(splits) + 1).repeat(np.diff(boundaries))[rank]
            )
        total += path_lengths.take(cell_index)
    return total
