"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference, each document is split
into fixed-length windows covering the full text, and their class probabilities are averaged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from clickmere.llm.batches import (
    flatten_bytes,
    expand_counts,
    text_or_empty,
    with_text_columns,
)
from clickmere.llm.bounds import MAX_LANGUAGES, collect_at_most
from clickmere.llm.byte_network import ByteNetwork, NetworkShape

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
EXCERPT_CHARS = 512
WINDOWS_PER_STEP = 64
WINDOWS_PER_BATCH = 8_192


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels in class order. ``network`` is None if there are none."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8_000,
    steps_per_language: int = 200,
    shape: NetworkShape = NetworkShape(),
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null label.

    Samples one excerpt of ``EXCERPT_CHARS`` from each of at most ``max_examples`` texts, balanced
    across languages. The sample is independent of row order and partitioning. Duplicates count
    once, and texts without letters are excluded. Raises an error if there are more than
    ``MAX_LANGUAGES`` languages. Without training data, the model labels every text undetermined.
    """
    sample = _stratified_sample(
        labelled_df.filter(col("lang").isNotNull()), max_examples, seed
    )
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, first_indices, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = _flatten_lowercase_bytes(sample["excerpt"].combine_chunks(), shape)
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=WINDOWS_PER_STEP)
        example_indices = first_indices[labels] + rng.integers(counts[labels])
        text_starts = offsets[example_indices]
        text_ends = offsets[example_indices + 1]
        starts = rng.integers(
            text_starts,
            np.maximum(text_starts, text_ends - shape.stride),
            endpoint=True,
        )
        # Truncate about a third of the windows to simulate short texts.
        cutoffs = starts + rng.integers(4, 3 * shape.window_bytes, len(starts))
        return (
            _extract_windows(data, starts, np.minimum(text_ends, cutoffs), shape),
            labels,
        )

    network = ByteNetwork(shape, len(languages), rng)
    network.train(sample_batch, steps_per_language * len(languages))
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns from each row's full ``text``, without a shuffle.

    The score is the language's mean probability across windows, weighted by letter count, so it
    approximates that language's share of a mixed text. Ties are broken alphabetically. Null texts
    and texts without letters get ``und`` with score 0. Duplicate rows get identical results, and
    existing columns with the same names are overwritten.
    """
    return with_text_columns(
        docs, partial(_predict, model=model), "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a known language, with columns unchanged.

    If the model has no languages, it cannot classify anything, so all rows are kept.
    """
    if not model.languages:
        return docs
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_confident).select("row.*")


def _stratified_sample(
    labelled_df: DataFrame, max_examples: int, seed: int
) -> pa.Table:
    """Assign each text a pseudorandom rank within its language and sample the lowest ranks."""
    labelled_df = labelled_df.select(col("lang").cast("string"), text_or_empty("text"))
    counts = collect_at_most(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    sample_hash = xxhash64("text", lit(seed))
    start = pmod(sample_hash, greatest(length("text") - EXCERPT_CHARS, lit(0)) + 1) + 1
    excerpt = substring("text", start.cast("int"), EXCERPT_CHARS)
    return (
        labelled_df.join(
            broadcast(labelled_df.sparkSession.createDataFrame(counts)), "lang"
        )
        .withColumn("turn", (sample_hash / 2.0**64 + 0.5) * col("count"))
        .filter(col("turn") < max_examples)
        .select("turn", "lang", excerpt.alias("excerpt"))
        .distinct()
        .filter(col("excerpt").rlike(LETTER_PATTERN))
        .orderBy("turn", "lang", "excerpt")
        .limit(max_examples)
        .toArrow()
        .sort_by("lang")
    )


def _predict(texts: pa.Array, model: LanguageModel) -> dict:
    if model.network is None:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    shape = model.network.shape
    data, offsets = _flatten_lowercase_bytes(texts, shape)
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    row_indices, window_indices = expand_counts(
        -(-np.diff(offsets) // shape.stride) * has_letter
    )

    scores = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(0, len(row_indices), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        rows = row_indices[batch]
        starts = offsets[rows] + window_indices[batch] * shape.stride
        windows = _extract_windows(data, starts, offsets[rows + 1], shape)
        n_letters = (
            (windows >= ord("a")) & (windows <= ord("z")) | (windows > 127)
        ).sum(axis=1)
        np.add.at(
            scores, rows, model.network.probabilities(windows) * n_letters[:, None]
        )

    predictions = np.array(model.languages, object)[scores.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": (
            scores.max(axis=1) / np.where(has_letter, scores.sum(axis=1), 1)
        ).round(4),
    }


def _flatten_lowercase_bytes(
    texts: pa.Array, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and flatten the texts, padding the end so a window can start at the last byte."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return np.pad(data, (0, shape.window_bytes)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shape: NetworkShape
) -> np.ndarray:
    """Return one byte window per start offset, padded with spaces past its end offset."""
    windows = sliding_window_view(data, shape.window_bytes)[starts]
    windows[np.arange(shape.window_bytes) >= (ends - starts)[:, None]] = ord(" ")
    return windows
