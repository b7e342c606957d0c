"""Approximate substring matching using a pigeonhole filter and Myers' bit-vector algorithm.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so at least one matches exactly.
The filter is hierarchical (Navarro and Baeza-Yates, 1999): when consecutive pieces are grouped
into *bundles*, at least one bundle has fewer edits than pieces. Each exact hit of a piece is
therefore verified against its bundle first, which fits in a machine word, and only the few
remaining candidates are verified against the whole item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np

from clickmere.llm.batches import to_code_points, lengths_to_offsets, expand_counts

WORD_BITS = 64
# Bundle checks compare characters by their lowest byte, which can only underestimate a distance.
ALPHABET_SIZE = 256
HITS_PER_BATCH = 16_384


def myers_distance(match_masks: Iterable, length: int | np.ndarray) -> int | np.ndarray:
    """Return the minimum edit distance from a pattern to any substring of a text (Myers, 1999).

    ``match_masks`` holds, for each text character, the bit mask of matching pattern positions.
    Masks and ``length`` are integers of any size, or 64-bit arrays to process many pairs at once.
    """
    high_bit = 1 << (length - 1)
    full_mask = high_bit | (high_bit - 1)
    v_pos = full_mask
    v_neg = 0
    distance = length
    min_distance = length
    for match_mask in match_masks:
        vertical = match_mask | v_neg
        horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + (h_pos & high_bit != 0) - (h_neg & high_bit != 0)
        min_distance = min_distance - (distance < min_distance)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(vertical | h_pos)) & full_mask
        v_neg = h_pos & vertical
    return min_distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``."""
    if pattern in text:
        return 0
    masks = defaultdict(int)
    for pos, character in enumerate(pattern):
        masks[character] |= 1 << pos
    return myers_distance((masks[character] for character in text), len(pattern))


class ItemMatcher:
    """Fuzzy-matches ``items`` in texts. Each item's edit budget must be less than its length."""

    def __init__(self, items: Sequence[str], budgets: Sequence[int]):
        self.items, self.budgets = items, budgets
        postings = defaultdict(list)
        bundles = []
        masks = []
        for item_idx, (item, budget) in enumerate(zip(items, budgets)):
            for bounds in _iter_bundle_bounds(len(item), budget + 1):
                for start, stop in pairwise(bounds):
                    postings[item[start:stop]].append(
                        (len(bundles), stop - 1 - bounds[0])
                    )
                prefix = item[bounds[0] : bounds[-1]][:WORD_BITS]
                bundles.append((item_idx, bounds[0], len(prefix), len(bounds) - 2))
                masks.append(_masks(prefix))

        self._bundles = np.array(bundles)
        self._masks = np.concatenate(masks)
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_idx, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_idx)
        self._pieces.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, item index and minimum distance for each item found in a text."""
        joined = "".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        candidate_starts = defaultdict(set)
        for hit_ends, items, item_starts in self._suspects(joined):
            rows = np.searchsorted(offsets, hit_ends, side="right") - 1
            positions = item_starts - offsets[rows]
            for row, item_idx, start in zip(
                rows.tolist(), items.tolist(), positions.tolist()
            ):
                candidate_starts[row, item_idx].add(start)

        for (row, item_idx), positions in candidate_starts.items():
            pattern, budget = self.items[item_idx], self.budgets[item_idx]
            spans = _merge_spans(sorted(positions), budget, len(pattern) + budget)
            distance = min(
                substring_distance(pattern, texts[row][a:b]) for a, b in spans
            )
            if distance <= budget:
                yield row, item_idx, distance

    def _suspects(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the end offsets, item indices and item starts of hits that pass the bundle check."""
        characters = to_code_points(text).astype(np.uint8)
        hit_stream = chain.from_iterable(self._pieces.iter(text))
        while len(
            hits := np.fromiter(islice(hit_stream, 2 * HITS_PER_BATCH), np.int64)
        ):
            posting_starts = self._use_offsets[hits[1::2]]
            hit_indices, offsets = expand_counts(
                self._use_offsets[hits[1::2] + 1] - posting_starts
            )
            hit_ends = hits[::2][hit_indices]
            bundles, piece_ends = self._uses[posting_starts[hit_indices] + offsets].T
            items, bundle_starts, lengths, max_edits = self._bundles[bundles].T

            mask_offsets, window_starts = (
                bundles * ALPHABET_SIZE,
                hit_ends - piece_ends - max_edits,
            )
            match_masks = (
                self._masks[
                    mask_offsets + characters.take(window_starts + step, mode="clip")
                ]
                for step in range((lengths + 2 * max_edits).max())
            )
            passed = myers_distance(match_masks, lengths.astype(np.uint64)) <= max_edits
            yield hit_ends[passed], items[passed], (
                hit_ends - piece_ends - bundle_starts
            )[passed]


def _iter_bundle_bounds(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Yield evenly spaced piece boundaries, grouped evenly into the fewest word-sized bundles."""
    bounds = [length * piece // n_pieces for piece in range(n_pieces + 1)]
    pieces_per_bundle = max(WORD_BITS // -(-length // n_pieces), 1)
    n_bundles = -(-n_pieces // pieces_per_bundle)
    for first, last in pairwise(
        n_pieces * bundle // n_bundles for bundle in range(n_bundles + 1)
    ):
        yield bounds[first : last + 1]


def _masks(pattern: str) -> np.ndarray:
    masks = np.zeros(ALPHABET_SIZE, np.uint64)
    bits = 1 << np.arange(len(pattern), dtype=np.uint64)
    np.bitwise_or.at(masks, to_code_points(pattern) % ALPHABET_SIZE, bits)
    return masks


def _merge_spans(positions: list[int], before: int, after: int) -> list[list[int]]:
    """Build a span around each of the sorted ``positions`` and merge overlapping spans."""
    spans = []
    for pos in positions:
        if spans and pos - before <= spans[-1][1]:
            spans[-1][1] = pos + after
        else:
            spans.append([max(pos - before, 0), pos + after])
    return spans
