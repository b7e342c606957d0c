"""Plan sequence packing from a histogram of piece lengths (based on Krell et al., 2021).

1. Bucket the lengths into a few hundred classes, and enumerate every pattern of a few classes that
   exactly fills a sequence.
2. Fit each pattern's repeat count to the histogram with non-negative least squares.
3. Round the counts, and fill each pattern exactly with actual lengths while pieces remain.
4. Pack the residual pieces with best-fit decreasing.

Sequences with the same piece lengths are handled as one group, so runtime and plan size depend on
the capacity rather than the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SequenceGroup:
    """A group of ``count`` sequences. ``contents`` maps each length to its pieces per sequence."""

    contents: Counter
    count: int


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    max_depth: int = 3,
    max_classes: int = 256,
) -> list[SequenceGroup]:
    """Return sequence groups that exactly cover ``histogram``, with lengths 1 to ``capacity``."""
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    groups = list(
        allocate_by_pattern(length_counts, max_depth, min(max_classes, capacity))
    )
    return add_by_best_fit(groups, length_counts)


def allocate_by_pattern(
    length_counts: np.ndarray, max_depth: int, n_classes: int
) -> Iterator[SequenceGroup]:
    """Yield sequence groups for the fitted patterns, decrementing ``length_counts`` in place."""
    capacity = len(length_counts) - 1
    length_to_class = (
        np.rint(np.arange(capacity + 1) * n_classes / capacity).astype(int).clip(1)
    )
    class_counts = np.bincount(length_to_class, length_counts)
    patterns = [
        p
        for p in partitions(n_classes, max_depth, n_classes)
        if class_counts[list(p)].all()
    ]
    packing_matrix = np.zeros((n_classes + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(packing_matrix[:, column], list(pattern), 1)

    # Weight residuals by token count, since short leftover pieces are easy to pack.
    weights = np.arange(n_classes + 1) / n_classes
    repeats = non_negative_least_squares(
        packing_matrix * weights[:, None], class_counts * weights
    )
    for pattern, remaining in zip(patterns, np.rint(repeats).astype(np.int64).tolist()):
        while remaining and (
            contents := _pick_lengths(pattern, length_counts, length_to_class)
        ):
            count = min(
                remaining,
                *(int(length_counts[length]) // n for length, n in contents.items()),
            )
            for length, n in contents.items():
                length_counts[length] -= n * count
            remaining -= count
            yield SequenceGroup(contents, count)


def add_by_best_fit(
    groups: list[SequenceGroup], length_counts: np.ndarray
) -> list[SequenceGroup]:
    """Pack the pieces in ``length_counts``, longest first, into the fullest sequence they fit."""
    capacity = len(length_counts) - 1
    by_free_space = [[] for _ in range(capacity + 1)]
    by_free_space[capacity].append(SequenceGroup(Counter(), int(length_counts.sum())))
    for group in groups:
        by_free_space[capacity - sum(group.contents.elements())].append(group)

    for length in np.flatnonzero(length_counts)[::-1].tolist():
        remaining = int(length_counts[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            group = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            count = min(group.count, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                SequenceGroup(group.contents + Counter({length: per_sequence}), count)
            )
            if count < group.count:
                by_free_space[free_space].append(
                    SequenceGroup(group.contents, group.count - count)
                )
            remaining -= per_sequence * count
    return [group for bucket in by_free_space[:capacity] for group in bucket]


def partitions(
    total: int, max_parts: int, max_part_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield integer partitions of ``total`` with at most ``max_parts`` parts, largest first."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_part_size), (total - 1) // max_parts, -1):
            for rest in partitions(total - first, max_parts - 1, first):
                yield (first, *rest)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix @ x - target|`` (Lawson and Hanson, 1974).

    The solution has no more positive entries than the matrix has rows, so rounding loses little.
    """
    solution = np.zeros(matrix.shape[1])
    residual = target.astype(float)
    tolerance = 1e-10 * np.abs(matrix.T @ residual).max(initial=0)
    while True:
        neg_gradient = np.where(solution > 0, 0, matrix.T @ residual)
        if neg_gradient.max(initial=0) <= tolerance:
            return solution
        passive_set = np.append(np.flatnonzero(solution), neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (optimum >= 0).all():
                break
            # Move towards the unconstrained optimum until an entry reaches zero, and fix it there.
            step_sizes = np.divide(
                current,
                current - optimum,
                out=np.full(len(passive_set), np.inf),
                where=optimum < 0,
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (optimum - current), 0
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        solution[passive_set] = optimum
        prev_residual = residual
        residual = target - columns @ optimum
        if residual @ residual >= prev_residual @ prev_residual:
            return solution


def _pick_lengths(
    pattern: tuple[int, ...], length_counts: np.ndarray, length_to_class: np.ndarray
) -> Counter:
    """Select the most frequent remaining lengths for ``pattern`` that exactly fill a sequence.

    Returns an empty counter if no fit is found. The last slot takes all remaining space, which
    compensates for rounding lengths into classes. A gap of a few tokens would be wasted, since
    very few pieces are short enough to fill it.
    """
    selected = Counter()
    remaining = length_counts.copy()
    free_space = len(length_counts) - 1
    if len(pattern) == 1:
        return Counter([free_space] if remaining[free_space] else [])
    for next_slot, length_class in enumerate(pattern[:-1], 2):
        available = np.where(length_to_class == length_class, remaining, 0)[
            : free_space + 1
        ]
        if next_slot == len(pattern):
            available = np.minimum(available, remaining[free_space::-1])
            available[2 * np.arange(free_space + 1) == free_space] //= 2
        if not available.any():
            return Counter()
        length = int(available.argmax())
        selected[length] += 1
        remaining[length] -= 1
        free_space -= length
    return selected + Counter([free_space])
