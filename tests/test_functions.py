"""Tests for column functions, using Python reference implementations and handwritten cases."""

import math
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickmere.functions import numbers, text, times, vectors
from tests.rows import make_frame, collect_dicts

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = make_frame(spark, f"x {data_type}", [(value,) for value in values])
    return [
        row["y"] for row in collect_dicts(df.select(column_fn(col("x")).alias("y")))
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


def text_lists(*fragments):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=20).map("".join)
    return st.lists(text_strategy, min_size=40, max_size=40)


def test_read_double_accepts_only_standard_numeric_formats(spark):
    valid_cases = {" 1.5 ": 1.5, "+2": 2, "-.5e1": -5, "7.": 7}
    valid_cases |= {"Infinity": math.inf, "1e999": math.inf}
    invalid_inputs = [
        "",
        " ",
        "hello world",
        "1,5",
        "--1",
        "5d",
        "1f",
        "0x1p3",
        "1.2.3",
        "٣",
        None,
    ]
    assert_maps(spark, numbers.read_double, valid_cases | dict.fromkeys(invalid_inputs))
    assert math.isnan(*apply_column_function(spark, numbers.read_double, ["NaN"]))


def test_rounded_ratio_rounds_half_up(spark):
    def divide_by_200(count):
        return numbers.rounded_ratio(count, lit(200))

    assert_maps(spark, divide_by_200, {201: 1.01, 29: 0.15, 0: 0.0}, "bigint")
    assert_maps(spark, lambda n: numbers.rounded_ratio(n, n), {0: None}, "bigint")


def test_iso_timestamps_without_offset_default_to_utc(spark):
    expected = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    valid_inputs = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.000Z",
        "2025-03-09T08:00:00+05:30",
        "2025-03-09T01:30:00-0100",
        "2025-03-09T02:30Z",
    ]
    invalid_inputs = [
        "",
        "now",
        "2025",
        "2025-02-30T00:00:00",
        "09/03/2025 02:30",
        "1741487400",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, expected) | dict.fromkeys(invalid_inputs)
    cases["2025-03-09T02:30:00.1234567"] = expected + timedelta(microseconds=123456)
    assert_maps(spark, times.read_iso_time, cases)


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 250000, tzinfo=UTC)
    dst_gap_time = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    format_cases = {
        pre_epoch: "1969-12-31 23:59:59.250000",
        dst_gap_time: "2025-03-09 02:30:00.000000",
    }
    assert_maps(spark, times.utc_text, format_cases, "timestamp")
    assert_maps(spark, times.utc_date, {pre_epoch: date(1969, 12, 31)}, "timestamp")
    floor_cases = {pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC)}
    assert_maps(
        spark,
        lambda x: times.floor_time(x, timedelta(hours=1)),
        floor_cases,
        "timestamp",
    )


def test_fixed_point_preserves_sign_and_avoids_scientific_notation(spark):
    cases = {
        1.005: "1.01",
        -0.125: "-0.13",
        -1e-9: "-0.00",
        1e10: "10000000000.00",
        None: None,
    }
    assert_maps(spark, lambda x: text.format_fixed_point(x, 2), cases, "double")


@few_large_examples
@given(text_lists("```", "```json", "`", "JSON", "{}", " ", "\n", " "))
def test_code_fences_are_stripped_sequentially(spark, responses):
    expected = [response.strip() for response in responses]
    for fence_pattern in (r"\A```json", r"\A```", r"```\Z"):
        expected = [
            re.sub(fence_pattern, "", response).strip() for response in expected
        ]
    assert apply_column_function(spark, text.strip_code_fences, responses) == expected


@few_large_examples
@given(
    text_lists("a", "bcd", "efghijk", "🛒", " ", "　", "\n", "\n\n", "\r\n\r\n", "\r")
)
def test_chunking_preserves_paragraphs_and_packs_greedily(spark, documents):
    max_chars = 8
    chunked_documents = apply_column_function(
        spark, lambda x: text.chunk_by_paragraph(x, max_chars), documents
    )
    for document, chunks in zip(documents, chunked_documents):
        raw_paragraphs = re.sub(r"\r\n?", "\n", document).split("\n\n")
        paragraphs = list(filter(None, map(str.strip, raw_paragraphs)))
        first_exceeds_limit = bool(paragraphs) and len(paragraphs[0]) > max_chars

        actual_paragraphs = [
            paragraph for chunk in chunks for paragraph in chunk.split("\n\n")
        ]
        assert actual_paragraphs == [""] * first_exceeds_limit + paragraphs
        assert all(
            len(chunk) <= max_chars + 2 or "\n\n" not in chunk for chunk in chunks
        )
        for chunk, next_chunk in zip(chunks, chunks[1:]):
            assert len(chunk) + len(next_chunk.split("\n\n")[0]) > max_chars


def test_large_document_is_chunked_without_truncation(spark):
    document = "\n\n".join(["é🛒" * 200] * 5_000 + ["a🛒" * 100_000])
    (chunks,) = apply_column_function(
        spark, lambda x: text.chunk_by_paragraph(x, 900), [document]
    )
    assert len(chunks) == 2_501
    assert "\n\n".join(chunks) == document


def test_cosine_similarity_ignores_magnitude_and_is_zero_for_zero_vector(spark):
    input_vectors = [[6.0, 8.0], [-3.0, -4.0], [4.0, -3.0], [0.0, 0.0]]
    actual = apply_column_function(
        spark,
        lambda x: vectors.cosine_similarity(x, lit([3.0, 4.0])),
        input_vectors,
        "array<float>",
    )
    assert actual == pytest.approx([1, -1, 0, 0])


def test_valid_vector_requires_expected_dimension_and_finite_values(spark):
    cases = [
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [],
        None,
    ]
    actual = apply_column_function(
        spark, lambda x: vectors.is_valid_vector(x, 2), cases, "array<float>"
    )
    assert list(map(bool, actual)) == [True] + [False] * 6
