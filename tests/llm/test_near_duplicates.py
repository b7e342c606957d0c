"""Test near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickmere.llm import near_duplicates
from clickmere.llm.group_links import link_within_groups
from clickmere.llm.minhash import MinHasher, intersection_sizes, shingle_sets
from clickmere.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from clickmere.llm.queries import near_duplicate_documents
from clickmere.llm.queries_sql import NEAR_DUPLICATE_DOCUMENTS
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import TEXTS_SCHEMA, prose, split_words
from tests.rows import collect_sorted_tuples


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def reference_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width):
    shingles = {doc_id: reference_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return sorted(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )


def apply_random_word_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "block_size"), [(2, 8), (5, 1_024)])
def test_groups_match_brute_force_clusters(frame, many_partitions, width, block_size):
    rng = Random(1)
    passage = prose(2, 150)
    long_text = prose(3, 400_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        " oNE\t",
        "one two",
        "two one",
        "É",
        "é",
        "a a a a a a",
    ]
    texts += ["a a a a a a a", long_text, apply_random_word_edits(long_text, 100, rng)]
    texts += [make_numbered_words(0, size + width - 1) for size in (100, 80, 63)]
    texts += [
        make_numbered_words(start, start + 100) for start in range(1_000, 1_300, 8)
    ]
    texts += [
        apply_random_word_edits(prose(1, 150), rng.randrange(14), rng)
        for _ in range(120)
    ]
    texts += [f"{passage} {prose(seed, 25)}" for seed in range(100, 160)]
    texts += [prose(4)] * 100
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups = near_duplicate_groups(
        frame(TEXTS_SCHEMA, rows).repartition(5), width, block_size=block_size
    )
    assert collect_sorted_tuples(groups) == brute_force_clusters(rows, width)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    first = prose(1)
    second = prose(2)
    third = prose(3)
    rows = [(5, first), (5, first), (7, first + " more"), (None, first), (None, first)]
    rows += [(8, second), (8, third), (9, third), (10, None), (11, None)]
    docs = frame(TEXTS_SCHEMA, rows).withColumns(
        dict.fromkeys(["kept", "row", "group"], lit("mine"))
    )
    groups = near_duplicate_groups(docs)
    assert [
        row[1:]
        for row in collect_sorted_tuples(groups, "doc_id", "component_id", "kept")
    ] == [
        *[(None, True)] * 2,
        *[(5, True), (5, True), (5, False), (8, True), (8, True), (8, False)],
        *[(10, True), (11, True)],
    ]
    expected = [
        (None, first),
        (None, first),
        (5, first),
        (8, min(second, third)),
        *rows[-2:],
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs, groups)) == [
        (*row, *["mine"] * 3) for row in expected
    ]


def test_deduplication_handles_empty_input(frame):
    docs = frame(TEXTS_SCHEMA, [])
    assert drop_near_duplicates(docs, near_duplicate_groups(docs)).isEmpty()


def test_large_duplicate_group_scales_linearly_with_bounded_tile_size(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def link_all_in_tile(tiles, payloads):
        assert np.unique(tiles, return_counts=True)[1].max() < 400
        rows_processed.add(len(tiles))
        return np.searchsorted(tiles, tiles)

    members = spark.range(20_000).selectExpr("7L AS group", "id AS node", "1 AS weight")
    payloads = members.selectExpr("node", "0 AS payload")
    links = link_within_groups(members, payloads, link_all_in_tile, block_weight=200)
    assert links.selectExpr("count(DISTINCT node)", "count(DISTINCT root)").first() == (
        19_999,
        1,
    )
    assert rows_processed.value < 25_000


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("size", [9, 900])
def test_jaccard_estimate_is_unbiased_with_expected_standard_error(bits, size):
    hasher, shift = MinHasher(bits=bits), size // 9
    starts = [pair * 1_000 + offset for pair in range(300) for offset in (0, shift)]
    texts = pa.array([make_numbered_words(start, start + size) for start in starts])
    minima = hasher.minima(*shingle_sets(texts, 1))
    signatures = hasher.signatures(minima)
    bands = hasher.band_keys(minima)
    estimates = hasher.estimate(signatures[::2], signatures[1::2])

    assert signatures[0].nbytes * 8 == hasher.n_hashes * bits
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx(hasher.standard_error(0.8), rel=0.15)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(
        0.8**hasher.band_rows, abs=0.02
    )


def test_intersection_sizes_are_exact_across_column_blocks(monkeypatch):
    monkeypatch.setattr("clickmere.llm.minhash.MATRIX_CELLS", 20)
    texts = pa.array(
        [
            make_numbered_words(0, 30),
            make_numbered_words(10, 50),
            "",
            make_numbered_words(25, 60),
        ]
    )
    overlaps = intersection_sizes(*shingle_sets(texts, 1))
    assert overlaps[np.triu_indices(4, 1)].tolist() == [20, 0, 5, 0, 25, 0]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(NEAR_DUPLICATE_DOCUMENTS, data_dir)
    assert_same_rows(near_duplicate_documents(spark, data_dir), expected)


def test_tile_size_stays_bounded_with_skewed_doc_ids(frame, monkeypatch):
    original_compare = near_duplicates._roots_by_estimate

    def compare_with_size_check(tiles, *args, **kwargs):
        assert np.unique(tiles, return_counts=True)[1].max() < 100
        return original_compare(tiles, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_roots_by_estimate", compare_with_size_check)
    rows = [(7, prose(seed, 60)) for seed in range(3_000)]
    rows += [(100 + seed, f"{prose(seed, 60)} again") for seed in range(50)] + [
        (1, prose(9_999))
    ]
    groups = (
        near_duplicate_groups(frame(TEXTS_SCHEMA, rows))
        .groupBy("component_id", "kept")
        .count()
    )
    assert collect_sorted_tuples(groups) == [
        (1, True, 1),
        (7, False, 50),
        (7, True, 3_000),
    ]
