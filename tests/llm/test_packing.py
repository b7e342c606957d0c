"""Test tokenization against a reference, and packing against its invariants and lower bound."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickmere.llm import tokenizing
from clickmere.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from clickmere.llm.packing_plan import (
    add_by_best_fit,
    non_negative_least_squares,
    partitions,
    allocate_by_pattern,
    plan_sequences,
)
from clickmere.llm.queries import packed_sequences
from clickmere.llm.tables import read_table
from clickmere.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder
from tests.llm.corpus import TEXTS_SCHEMA, prose
from tests.rows import collect_dicts, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r.,!?'sZ7é\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000中😀",
    "  ",
    "'ll",
]
FRAGMENTS += ["<|endoftext|>", "word", "\n\n"]
TRICKY_TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts), 0)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each has no gaps and fits within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=500)
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_encoder_handles_full_cache_and_other_tokenizer_types(
    spark, encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 100)
    for seed in range(3):
        assert_same_ids(encoder, tokenizer, [prose(seed, 2_000), ""])
    path = tokenizer_path("word_bpe_49k.json")
    assert_same_ids(
        TextEncoder(spark, path), Tokenizer.from_file(path), [" ", "It's  A.b", ""]
    )


def test_enumerates_integer_partitions_up_to_max_parts():
    assert list(partitions(5, 3, 5)) == [(5,), (4, 1), (3, 2), (3, 1, 1), (2, 2, 1)]


@pytest.mark.parametrize("shape", [(20, 6), (12, 60)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(3)
    for _ in range(20):
        matrix = rng.random(shape) ** 4
        target = rng.random(shape[0])
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = matrix.T @ (target - matrix @ solution)
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-8
            and np.abs(neg_gradient * solution).max() < 1e-8
        )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = {4: 10**12, 3: 2 * 10**12}
    length_counts = np.array([histogram.get(length, 0) for length in range(11)])
    assert sum(group.count for group in plan_sequences(histogram, 10)) == 10**12
    assert (
        sum(group.count for group in add_by_best_fit([], length_counts)) > 1.1 * 10**12
    )


def test_pattern_packing_allocates_most_pieces_without_padding():
    lengths = (
        np.random.default_rng(5).lognormal(6.3, 0.9, 50_000).astype(int) % 2_048 + 1
    )
    length_counts = np.bincount(lengths, minlength=2_049)
    groups = list(allocate_by_pattern(length_counts, max_depth=3, n_classes=256))
    assert {sum(group.contents.elements()) for group in groups} == {2_048}
    assert length_counts.sum() < 0.3 * len(lengths)
    assert (
        sum(group.count for group in add_by_best_fit(groups, length_counts))
        < 1.002 * lengths.sum() / 2_048
    )


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**11) | st.integers(1, 4)))
@settings(deadline=None, max_examples=300)
def test_plan_allocates_each_piece_exactly_once(histogram):
    allocated = Counter()
    for group in plan_sequences(histogram, capacity=50, max_classes=16):
        assert group.count > 0 and 0 < sum(group.contents.elements()) <= 50
        allocated.update(
            {length: n * group.count for length, n in group.contents.items()}
        )
    assert allocated == Counter(histogram)


def test_documents_round_trip_through_packing(
    frame, encoder, tokenizer, many_partitions
):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        prose(0, 30_000),
        *[prose(i, i) for i in range(60)],
    ]
    docs = frame(TEXTS_SCHEMA, list(enumerate(texts))).withColumn("length", lit("mine"))
    sequences = collect_dicts(
        assemble_sequences(pack_pieces(tokenize_into_pieces(docs, encoder, 64, 0), 64))
    )

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sum(piece["length"] for piece in sequence["pieces"]) <= 64
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]][piece["piece"]] = ids[piece["offset"] :][
                : piece["length"]
            ]
    for doc_id, text in enumerate(texts):
        first, *rest = (
            pieces_by_doc[doc_id][i] for i in range(len(pieces_by_doc[doc_id]))
        )
        assert sum(rest, first) == reference_token_ids(tokenizer, text)
        assert first and all(len(piece) == 64 for piece in rest)


def test_packs_all_duplicate_pieces_with_null_doc_id(frame, many_partitions):
    schema = "doc_id long, piece int, length long, offset string, row string"
    pieces = frame(
        schema, [(None, 0, 3, "old", "mine")] * 999 + [(1, 0, 1, "old", "mine")]
    )
    packed = collect_dicts(pack_pieces(pieces, 10))
    assert len(packed) == 1_000 and count_sequences(packed, 10) == 333
    assert {piece["row"] for piece in packed} == {"mine"}
    assert pack_pieces(pieces.limit(0), 10).isEmpty()
    with pytest.raises(ValueError, match="999 pieces"):
        pack_pieces(pieces, 2)


def test_query_matches_reference_token_ids_with_near_optimal_packing(
    spark, data_dir, tokenizer
):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(reference_token_ids(tokenizer, text), "<u4")
        for piece, end in enumerate(range(len(ids), 0, -2_048)[::-1]):
            start = max(end - 2_048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )

    packed = collect_dicts(packed_sequences(spark, data_dir))
    assert sorted(tuple(piece.values())[:5] for piece in packed) == expected
    assert (
        count_sequences(packed, 2_048)
        <= 1.005 * sum(row[3] for row in expected) / 2_048
    )
