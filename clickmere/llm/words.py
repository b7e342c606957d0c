"""Vectorized word tokenization and hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words in text order, each with its ``vocabulary`` index and source row."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike ``ids``, hashes are stable across tasks."""
        terms = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))[
            self.ids
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word n-gram that fits within one text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Combine word ``hashes`` into an order-sensitive n-gram hash at each position.

        Each n-gram covers ``width`` words, truncated at the end of its text.
        """
        combined = hashes.copy()
        for offset in range(1, width):
            head = combined[:-offset]
            head *= np.uint64(_GOLDEN)
            head += hashes[offset:] * (self.rows[offset:] == self.rows[:-offset])
        return mix_bits(combined)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words. The texts must be non-null."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    rows = list_parent_indices(token_lists)[is_word]
    ids = encoded.indices.to_numpy()[is_word]
    return TokenizedTexts(
        encoded.dictionary, ids, rows, np.bincount(rows, minlength=len(texts))
    )


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)
