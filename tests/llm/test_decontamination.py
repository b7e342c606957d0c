"""Test fuzzy matching against a dynamic programming reference, using synthetic benchmark items."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickmere.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    normalise,
)
from clickmere.llm.edit_matching import ItemMatcher, substring_distance
from clickmere.llm.queries import benchmark_contamination
from clickmere.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import TEXTS_SCHEMA, prose
from tests.rows import collect_sorted_tuples

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]
QUESTION = "Which river runs through the oldest market in town"


def reference_edit_distance(pattern, text):
    """Compute the minimum edit distance from the pattern to any substring, one DP row at a time."""
    characters = np.array(list(text), object)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


def apply_random_edits(text, n_edits, alphabet, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


@given(st.text("abš", min_size=1, max_size=90), st.text("abš", max_size=120))
@settings(deadline=None)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh š😀"])
@pytest.mark.parametrize("percent", [0, 1, 10, 30])
def test_prefilters_keep_all_matches_within_edit_budget(alphabet, percent):
    rng = Random(percent)

    def make_random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    items = [make_random_text(length) for length in (1, 12, 30, 63, 64, 65, 130, 210)]
    budgets = [len(item) * percent // 100 for item in items]
    texts = ["", items[5][:30], items[5][30:]]
    for item, budget in list(zip(items, budgets)) * 6:
        edited_item = apply_random_edits(
            item, rng.randint(budget, 2 * budget + 1), alphabet, rng
        )
        texts.append(
            make_random_text(rng.choice([0, 50]))
            + edited_item
            + make_random_text(rng.choice([0, 50]))
        )

    expected = [
        (text_index, item_index, distance)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= budgets[item_index]
    ]
    assert sorted(ItemMatcher(items, budgets).search(texts)) == expected


@pytest.mark.parametrize("block_chars", [60, 1_000_000])
def test_finds_leaks_within_edit_budget_for_any_block_size(frame, block_chars):
    other_item = prose(9, 12, "south")
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "river"),
    ]
    texts = [
        f"{prose(1, 400_000)} {QUESTION.upper().replace(' ', ' \n')}",
        QUESTION.replace("t", "?", 4).replace("W", ""),
        QUESTION.replace("t", "?", 5).replace("W", ""),
        f"{other_item} {QUESTION} {other_item}",
        None,
        "",
    ]
    docs = frame(TEXTS_SCHEMA, list(enumerate(texts)))
    leaks = find_leaks(docs, frame(BENCHMARK_SCHEMA, items), block_chars=block_chars)
    assert collect_sorted_tuples(leaks) == [
        (0, 1, 0, 50),
        (1, 1, 5, 50),
        (3, None, 0, len(other_item)),
        (3, 1, 0, 50),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(frame):
    clean_rows = [(None, prose(1)), (1, prose(2)), (2, None), (2, None)]
    docs = frame(
        TEXTS_SCHEMA, [*clean_rows, (None, QUESTION), (1, QUESTION), (1, QUESTION)]
    )
    docs = docs.withColumns({"row": lit("mine"), "contaminated": lit("mine")})
    items = frame(BENCHMARK_SCHEMA, [(None, QUESTION)])
    assert collect_sorted_tuples(drop_contaminated(docs, items)) == [
        (*row, "mine", "mine") for row in clean_rows
    ]
    expected_report = (
        [(None, True, 1, 0)] * 2 + [(1, True, 1, 0)] * 3 + [(2, False, 0, None)] * 2
    )
    assert collect_sorted_tuples(contamination_report(docs, items)) == expected_report


def test_handles_empty_tables(frame):
    docs = frame(TEXTS_SCHEMA, [(1, QUESTION)])
    items = frame(BENCHMARK_SCHEMA, [(1, QUESTION)])
    assert drop_contaminated(docs, items.limit(0)).count() == 1
    assert contamination_report(docs.limit(0), items).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        normalise(row.text)
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(normalise(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_tuples(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flag for _, flag in expected)
