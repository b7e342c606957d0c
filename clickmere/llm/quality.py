"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words. Menus,
all-caps text, symbol noise and keyword lists do not. A document is kept if both of its histograms
are within a Jensen-Shannon distance threshold of the reference distributions for its language.
"""

import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from clickmere.llm.batches import (
    to_code_points,
    flatten_bytes,
    split_batches,
    is_run_start,
    text_or_empty,
    with_text_columns,
)
from clickmere.llm.bounds import MAX_LANGUAGES, collect_at_most
from clickmere.llm.words import (
    TokenizedTexts,
    mix_bits,
    list_parent_indices,
    split_words,
)
from clickmere.session import checkpoint

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

BLANK, SYMBOL, LOWER, UPPER, CASELESS, DIGIT, PUNCTUATION, OTHER = CLASSES = range(8)
BLANKS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
# All other characters are classified by Unicode category, falling back to its first letter.
CATEGORIES = {
    "Ll": LOWER,
    "Lu": UPPER,
    "L": CASELESS,
    "M": CASELESS,
    "N": DIGIT,
    "P": PUNCTUATION,
}

# Minimum relative frequency of a common word. Limits ranking to at most 500 words per language.
MIN_COMMON_SHARE = 0.002
# Proportions are bucketed at this resolution, so their median is exact under any partitioning.
SHARE_STEPS = 1_000
TALLY_KEYS = ["lang", "word", "class", "step"]
SLICES_PER_TALLY = 3

VERDICT_COLUMNS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, char_distance double,
    word_distance double"""


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last ``word_shares`` bin is all other words."""

    lang: str | None
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class DivergenceLimit:
    """Maximum allowed distance between a histogram and its reference distribution.

    Histograms with fewer than ``min_count`` observations are skipped. For the rest, the squared
    limit is increased by ``noise_allowance`` times the divergence expected from sampling noise.
    """

    distance: float
    min_count: int
    noise_allowance: float

    def judge(
        self, counts: np.ndarray, reference: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's distance (NaN if skipped) and its distance-to-limit ratio."""
        totals = counts.sum(axis=1)
        has_min_count = totals >= max(self.min_count, 1)
        totals = np.maximum(totals, 1)
        distances = jensen_shannon_distance(counts / totals[:, None], reference)
        noise = (len(reference) - 1) / (8 * np.log(2) * totals)
        limits = np.sqrt(self.distance**2 + self.noise_allowance * noise)
        return (
            np.where(has_min_count, distances, np.nan),
            has_min_count * distances / limits,
        )


# Characters are not independent samples: a single number or key adds dozens of the same class.
CHARACTER_LIMIT = DivergenceLimit(distance=0.15, min_count=60, noise_allowance=20)
WORD_LIMIT = DivergenceLimit(distance=0.35, min_count=30, noise_allowance=1.5)


def fit_language_references(
    docs: DataFrame, common_words: int = 24
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` value, including null, on texts that pass the base rules.

    Character class proportions are medians across documents, so they are robust to a minority of
    low-quality texts. The word distribution covers the ``common_words`` most frequent words, with
    ties broken lexicographically. Tasks emit only aggregated counts. Raises an error for more than
    ``MAX_LANGUAGES`` languages, and returns no references for an empty table.
    """
    texts = docs.select(col("lang").cast("string"), text_or_empty("text"))
    counts = texts.mapInArrow(
        _count_language_stats, "lang string, word string, class long, step long, n long"
    )
    counts = checkpoint(counts.groupBy(*TALLY_KEYS).agg(F.sum("n").alias("n")))

    words = counts.where("word IS NOT NULL")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = docs.sparkSession.createDataFrame(
        collect_at_most(totals, MAX_LANGUAGES, "languages")
    )
    min_counts = broadcast(
        totals.selectExpr("lang AS of", f"total * {MIN_COMMON_SHARE} AS least")
    )
    frequent = words.join(min_counts, expr("lang <=> of AND n >= least"), "left_semi")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    top_words = frequent.withColumn("rank", rank).where(col("rank") <= common_words)

    by_class = Window.partitionBy("lang", "class")
    is_upper_half = 2 * F.sum("n").over(by_class.orderBy("step")) >= F.sum("n").over(
        by_class
    )
    upper_steps = (
        counts.where("word IS NULL").withColumn("upper", is_upper_half).where("upper")
    )
    medians = upper_steps.groupBy("lang", "class").agg(F.min("step").alias("median"))

    def collect_sorted(value_col: str, order_col: str) -> Column:
        entry = when(col(order_col).isNotNull(), struct(order_col, value_col))
        return sort_array(collect_list(entry))[value_col].alias(value_col)

    languages = (
        top_words.unionByName(totals, allowMissingColumns=True)
        .unionByName(medians, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            collect_sorted("median", "class"),
            collect_sorted("word", "rank"),
            collect_sorted("n", "rank"),
            F.max("total"),
        )
    )
    return [
        _build_reference(*row.values())
        for row in languages.toArrow().sort_by("lang").to_pylist()
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    character_limit: DivergenceLimit = CHARACTER_LIMIT,
    word_limit: DivergenceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add ``VERDICT_COLUMNS``, computed from each row's full ``text``, without a shuffle.

    ``word_chars`` counts characters in words, ``n_symbols`` characters in ``SYMBOLS``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    covered by a repeated 5-gram. ``base_failed`` flags texts with fewer than ten words or more
    than 20% repeated words. Other texts are ``kept`` if they are within both limits for
    ``nearest_lang``: the language with the largest common-word overlap or, if there is no overlap,
    the closest character distribution. The row's own language label is ignored.

    Null text is treated as empty and fails. A distance is null if the text is too short or there
    are no references; a null distance never rejects a row. Ties between languages are broken by
    their order in ``references``. Duplicate rows get identical results, and existing columns with
    the same names are replaced.
    """
    evaluate = partial(
        _evaluate_texts, references=references, limits=(character_limit, word_limit)
    )
    return with_text_columns(docs, evaluate, VERDICT_COLUMNS)


def drop_low_quality(
    docs: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    rows = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(rows, references).where("kept").select("row.*")


def jensen_shannon_distance(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each distribution's distance from the reference: 0 if equal, 1 if disjoint."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((rows + reference) / 2) - (entropy(rows) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _build_reference(
    lang: str | None,
    medians: list[int],
    words: list[str],
    counts: list[int],
    total: int,
) -> LanguageReference:
    class_shares = np.array(medians) / max(sum(medians), 1)
    word_shares = np.array([*counts, total - sum(counts)]) / total
    return LanguageReference(lang, class_shares, words, word_shares)


def _evaluate_texts(
    texts: pa.Array,
    references: Sequence[LanguageReference],
    limits: Sequence[DivergenceLimit],
) -> dict:
    words = split_words(texts)
    class_counts = _class_counts(texts)
    n_repeat_words = _count_repeated_words(words)
    normalised_vocab = _normalise_words(words.vocabulary)

    best_similarity = np.full(len(texts), -np.inf)
    limit_ratio = np.zeros(len(texts))
    nearest_lang = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    for reference in references:
        word_counts = _common_word_counts(
            words, normalised_vocab, reference.common_words
        )
        char_distance, char_ratio = limits[0].judge(
            class_counts, reference.class_shares
        )
        word_distance, word_ratio = limits[1].judge(word_counts, reference.word_shares)
        expected = words.counts[:, None] * reference.word_shares
        overlap = np.minimum(word_counts, expected)[:, :-1].sum(axis=1)
        similarity = np.where(overlap > 0, overlap, -char_ratio)

        is_closer = similarity > best_similarity
        best_similarity[is_closer], nearest_lang[is_closer] = (
            similarity[is_closer],
            reference.lang,
        )
        limit_ratio[is_closer] = np.maximum(char_ratio, word_ratio)[is_closer]
        distances[:, is_closer] = char_distance[is_closer], word_distance[is_closer]

    base_failed = _fails_base_rules(words.counts, n_repeat_words)
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, BLANK],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (limit_ratio <= 1),
        "nearest_lang": pa.array(
            nearest_lang, pa.string(), mask=np.isnan(distances).all(axis=0)
        ),
        "char_distance": pa.array(distances[0], from_pandas=True),
        "word_distance": pa.array(distances[1], from_pandas=True),
    }


def _count_language_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per language, word occurrences and documents in each class proportion bucket."""
    for slices in batched(split_batches(batches), SLICES_PER_TALLY):
        partial_counts = [
            table for batch in slices for table in _count_slice_stats(batch)
        ]
        merged = pa.concat_tables(partial_counts, promote_options="default")
        summed = merged.group_by(TALLY_KEYS, use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from summed.rename_columns([*TALLY_KEYS, "n"]).to_batches()


def _count_slice_stats(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    words = split_words(batch["text"])
    langs = batch["lang"].dictionary_encode("encode")
    is_valid = ~_fails_base_rules(words.counts, _count_repeated_words(words))

    n_langs = len(langs.dictionary)
    keys = words.ids.astype(np.int64) * n_langs + langs.indices.to_numpy()[words.rows]
    keys, counts = np.unique(keys[is_valid[words.rows]], return_counts=True)
    terms = _normalise_words(words.vocabulary).take(keys // n_langs)
    yield pa.table(
        {"lang": langs.dictionary.take(keys % n_langs), "word": terms, "n": counts}
    )

    class_counts = _class_counts(batch["text"])[is_valid]
    steps = np.rint(
        SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(np.int64)
    yield pa.table(
        {
            "lang": batch["lang"].take(
                np.repeat(np.flatnonzero(is_valid), len(CLASSES))
            ),
            "class": np.tile(CLASSES, len(steps)),
            "step": steps.ravel(),
            "n": np.ones(steps.size, np.int64),
        }
    )


def _fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation, leaving punctuation-only words as is."""
    stripped = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
    return pc.if_else(pc.equal(stripped, ""), words, stripped)


def _classify_character(character: str) -> int:
    if character in BLANKS:
        return BLANK
    if character in SYMBOLS:
        return SYMBOL
    category = unicodedata.category(character)
    return CATEGORIES.get(category, CATEGORIES.get(category[0], OTHER))


def _class_counts(texts: pa.Array) -> np.ndarray:
    code_points = to_code_points(str(flatten_bytes(texts)[0], "utf-8"))
    charset = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    class_lookup = np.zeros(charset[-1] + 1, np.uint8)
    class_lookup[charset] = [
        _classify_character(chr(code_point)) for code_point in charset
    ]
    return _histograms(
        class_lookup[code_points], pc.utf8_length(texts).to_numpy(), len(CLASSES)
    )


def _common_word_counts(
    words: TokenizedTexts, normalised_vocab: pa.Array, common: list[str]
) -> np.ndarray:
    bins = (
        pc.index_in(normalised_vocab, pa.array(common, normalised_vocab.type))
        .fill_null(len(common))
        .to_numpy()
    )
    return _histograms(bins[words.ids], words.counts, len(common) + 1)


def _histograms(bins: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Return one histogram per consecutive segment of ``bins``, with sizes given by ``lengths``."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    flat_indices += bins
    return np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        list_parent_indices(lines_per_text) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(keys[~is_run_start(keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    row_word_hashes = mix_bits(words.rows << 32 | words.ids)
    window_hashes = words.window_hashes(row_word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(~is_run_start(window_hashes[order]))
    repeat_starts = starts[np.concatenate([order[duplicates], order[duplicates - 1]])]

    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))
