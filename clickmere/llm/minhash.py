"""Batched shingling, LSH band keys and b-bit MinHash signatures (Li and König, 2010)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmere.llm.batches import lengths_to_offsets, is_run_start
from clickmere.llm.words import mix_bits, split_words

MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces a
    single shingle of all its words, and a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    is_start = is_run_start(words.rows)
    is_start[words.window_starts(shingle_words)] = True
    shingles = words.window_hashes(words.hashes(), shingle_words)[is_start]
    rows = words.rows[is_start]
    for start, stop in pairwise(lengths_to_offsets(np.bincount(rows)).tolist()):
        shingles[start:stop].sort()
    distinct = is_run_start(shingles) | is_run_start(rows)
    return shingles[distinct], lengths_to_offsets(
        np.bincount(rows[distinct], minlength=len(texts))
    )


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are valid."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((n_sets, n_sets), np.int32)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = MATRIX_CELLS // n_sets
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_sets, min(chunk_width, n_columns - start)), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes


@dataclass(frozen=True)
class MinHasher:
    """Compute ``n_hashes`` MinHash values per set, for LSH bands and b-bit signatures.

    Bands use the full values, while signatures keep only the lowest ``bits`` bits. Two sets with
    Jaccard similarity ``s`` share no band with probability ``(1 - s**band_rows)**n_bands``:
    by default 3 in a million at 0.8, and 2 in a billion at 0.85.
    """

    n_hashes: int = 256
    band_rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.n_hashes % 64:
            raise ValueError(
                "n_hashes must be a multiple of 64, the bits in a packed word."
            )

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_rows

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of MinHash values per set, remixed because a product's low bits are weak."""
        factors = (
            mix_bits(np.arange(self.n_hashes) + self.seed * self.n_hashes).astype(
                np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((self.n_hashes, len(offsets) - 1), np.uint32)
        for hash_minima, factor in zip(minima, factors):
            np.multiply(values, factor, out=permuted)
            hash_minima[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        return mix_bits(np.ascontiguousarray(minima.T))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a row of LSH bucket keys per set, each salted with its band index."""
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix_bits(keys + minima[:, row :: self.band_rows][:, : self.n_bands])
        return keys.astype(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each set's minima into a row of 64-bit words, ordered by bit plane from bit 0."""
        planes = [
            np.packbits((minima >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(planes).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity per signature pair, correcting for low-bit collisions."""
        planes = (left ^ right).reshape(len(left), self.bits, self.n_hashes // 64)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / (self.n_hashes * (1 - 0.5**self.bits))

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of ``estimate`` at the given true similarity."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - similarity) * no_collision_prob
        return (
            mismatch_prob * (1 - mismatch_prob) / self.n_hashes
        ) ** 0.5 / no_collision_prob
