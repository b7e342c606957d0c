"""Encode full texts as token IDs, using a tokenizer file from the ``tokenizers`` library.

Tokenizing is much more expensive than a cache lookup, and words repeat. Texts are therefore split
where a byte-level tokenizer would split them anyway, and each distinct segment is tokenized once
per worker. The IDs are identical to those of the unsplit text. Other tokenizers get unsplit texts.
"""

import os
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickmere.errors import MissingSettingError
from clickmere.llm.batches import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 128 * 2**20
CACHE_ENTRY_BYTES = 130
PARTS_PER_CALL = 256

BLANKS, STOPS = b" \n", b".,!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
WIDE_BLANK_BYTES = b"\x80\x81\x9a\xc2"


class TextEncoder:
    """A tokenizer for use in Spark tasks. The tokenizer file is read on the driver.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. No special tokens are added,
    and padding and truncation are disabled. A special token's string in the input is encoded as
    that token, or as ordinary text if ``literal_specials`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        literal_specials: bool = False,
    ):
        tokenizer = Tokenizer.from_file(str(path or _default_path()))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.n_ids = tokenizer.get_vocab_size()
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
            if token.special
        }
        self.literal_specials = literal_specials
        self._cuts_at_words = _cuts_at_words(tokenizer)
        # Each worker deserializes a broadcast once, so all of its tasks share the same cache.
        self._shared = spark.sparkContext.broadcast(
            {"tokenizer": tokenizer, "ids": {}, "bytes": 0}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each; return flat IDs and text offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_end_mask(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        bounds = id_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize
        return np.insert(ids.view(ID_TYPE), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        state = self._shared.value
        if state["bytes"] > MAX_CACHE_BYTES:
            state.update(ids={}, bytes=0)
        cache = state["ids"]
        segment_ids = list(map(cache.get, segments))
        cache_misses = [index for index, ids in enumerate(segment_ids) if ids is None]
        for indices in batched(cache_misses, PARTS_PER_CALL):
            uncached = [segments[index] for index in indices]
            encoded = self._tokenize(uncached)
            state["bytes"] += CACHE_ENTRY_BYTES * len(indices) + sum(
                map(len, uncached + encoded)
            )
            for index, segment, ids in zip(indices, uncached, encoded):
                segment_ids[index] = cache[segment] = ids
        return segment_ids

    def _tokenize(self, segments: list[bytes]) -> list[bytes]:
        """Tokenize all segments in one call by passing them as a single pre-tokenized text."""
        tokenizer = self._shared.value["tokenizer"]
        tokenizer.encode_special_tokens = self.literal_specials
        words = [segment.decode() for segment in segments]
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
            * ID_TYPE.itemsize
        )
        return [ids[start:stop] for start, stop in pairwise(bounds.tolist())]


def _default_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingSettingError(
            "Name a tokenizer file or set the environment variable TOKENIZER_DIR."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _cuts_at_words(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span, or depend on, a boundary marked by ``_word_end_mask``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_spanning_token = any(
        token.rstrip or set(token.content.encode()) & set(BLANKS + STOPS)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and not has_spanning_token
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ``BLANKS`` after a visible character and ``STOPS`` after an ASCII letter."""

    def is_in(values: np.ndarray, choices: bytes) -> np.ndarray:
        return np.logical_or.reduce([values == choice for choice in choices])

    padded = np.pad(data, (2, 1))
    second_previous = padded[:-2]
    previous = padded[1:-1]
    current = padded[2:]
    follows_visible = (previous > ord(" ")) & ~is_in(second_previous, WIDE_BLANK_BYTES)
    lower_case = previous | 0x20
    follows_letter = (lower_case >= ord("a")) & (lower_case <= ord("z"))
    return follows_visible & is_in(current, BLANKS) | follows_letter & is_in(
        current, STOPS
    )
