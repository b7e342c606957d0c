"""Test quality metrics against hand-computed values and SQL, and filtering against labels."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from clickmere.llm import quality
from clickmere.llm.bounds import TooManyRowsError
from clickmere.llm.quality import (
    drop_low_quality,
    fit_language_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from clickmere.llm.queries import document_quality
from clickmere.llm.queries_sql import BASE_QUALITY_MEASURES
from clickmere.llm.tables import read_table
from tests.comparison import assert_same_rows, final_plan, run_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    TEXTS_SCHEMA,
    make_clean_documents,
    make_document,
    prose,
)
from tests.rows import make_frame, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_references(
        make_frame(spark, DOCS_SCHEMA, make_clean_documents())
    )


def test_computes_base_metrics(frame):
    distinct_words = " ".join(f"{number:02}" for number in range(40))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        " \n\t\n \n\t\n": (0, 0, 0, 0, 0, True),
        "a\u00a0b\x1cc\v😀\f<#>\r": (3, 9, 3, 0, 0, True),
        "x\nx\nx \n\n\nx": (4, 4, 0, 2, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b": (7, 7, 0, 0, 6, True),
        "a b c d e A b c d e": (10, 10, 0, 0, 0, False),
        f"a b c d e {distinct_words} a b\nc d e": (50, 90, 0, 0, 10, False),
        f"a b c d e {distinct_words[3:]} a b c d e": (49, 88, 0, 0, 10, True),
        "long line\n" * 400_000: (800_000, 3_200_000, 0, 399_999, 800_000, True),
    }
    quality_df = evaluate_quality(
        frame(TEXTS_SCHEMA, list(enumerate(cases))).coalesce(1), []
    )
    assert [
        row[1:] for row in collect_sorted_tuples(quality_df, "doc_id", *METRIC_COLUMNS)
    ] == list(cases.values())
    assert quality_df.filter(
        "kept = base_failed OR char_distance IS NOT NULL"
    ).isEmpty()


def test_jensen_shannon_distance_is_sqrt_of_base_2_divergence():
    distributions = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    uniform_distance = math.sqrt(math.log2(4 / 3) / 2 + (math.log2(2 / 3) + 1) / 4)
    assert jensen_shannon_distance(
        distributions, np.array([1.0, 0.0])
    ) == pytest.approx([0, 1, uniform_distance])


def test_keeps_only_prose_regardless_of_language_label(frame, references):
    words = prose(1, 300).split()
    cases = [
        (prose(1), "north"),
        (prose(2, 12, "south"), "south"),
        (prose(3, 50_000, "east"), "east"),
        (" ".join(f"{word.upper()}!!" for word in words), None),
        (" ".join(f"{word}###" for word in words), None),
        (" ".join(str(number**3) for number in range(300)), None),
        (" ".join(word for word in words if len(word) > 3), None),
    ]
    docs = frame(
        DOCS_SCHEMA,
        [make_document(i, text, "wrong") for i, (text, _) in enumerate(cases)],
    )
    results = collect_sorted_tuples(
        evaluate_quality(docs, references), "doc_id", "kept", "nearest_lang"
    )
    for (_, is_kept, nearest_lang), (_, lang) in zip(results, cases, strict=True):
        assert is_kept == (lang is not None)
        assert lang in (None, nearest_lang)


def test_distance_is_null_when_sample_is_too_small(frame, references):
    docs = frame(
        TEXTS_SCHEMA, [(0, "0 1 2 3 4 5 6 7 8 9"), (1, prose(1, 29)), (2, prose(1, 30))]
    )
    quality_df = evaluate_quality(docs, references)
    flags_df = quality_df.selectExpr(
        "doc_id", "kept", "char_distance > 0 AS a", "word_distance > 0 AS b"
    )
    assert collect_sorted_tuples(flags_df) == [
        (0, True, None, None),
        (1, True, True, None),
        (2, True, True, True),
    ]


def test_references_use_all_texts_passing_base_rules_and_ignore_outliers(frame):
    rows = [
        make_document(1, "B, a a b c d e f g h", None),
        make_document(2, "a i j k l m n o p q.", None),
        make_document(3, "####### " * 3 + "# ## ### #### ##### ###### *", None),
        make_document(4, "z " * 500, None),
    ]
    (reference,) = fit_language_references(
        frame(DOCS_SCHEMA, rows).repartition(3), common_words=3
    )
    assert (reference.lang, reference.common_words) == (None, ["#######", "a", "b"])
    assert reference.word_shares * 30 == pytest.approx([3, 3, 2, 22])
    assert reference.class_shares[quality.SYMBOL] == 0


def test_rejects_too_many_languages(frame, monkeypatch):
    monkeypatch.setattr(quality, "MAX_LANGUAGES", 2)
    with pytest.raises(TooManyRowsError):
        fit_language_references(frame(DOCS_SCHEMA, make_clean_documents(1)))


def test_handles_edge_case_rows_and_column_name_collisions(frame, references):
    valid_row = (None, prose(1), None, None, None)
    docs = frame(DOCS_SCHEMA, [valid_row, valid_row, make_document(2, None)])
    docs = docs.withColumns({"KEPT": lit("mine"), "row": lit(1), "a.b": lit(2)})
    assert collect_sorted_tuples(evaluate_quality(docs, references), "kept") == [
        (False,),
        (True,),
        (True,),
    ]
    filtered_df = drop_low_quality(docs, references)
    assert (
        filtered_df.collect() == [(*valid_row, "mine", 1, 2)] * 2
        and filtered_df.columns == docs.columns
    )
    assert fit_language_references(docs.limit(0)) == []
    assert drop_low_quality(docs.limit(0), []).isEmpty()


def test_invalid_utf8_byte_counts_as_one_character(spark, references):
    docs = spark.range(1).select(lit(b"a\xffb c").cast("string").alias("text"))
    assert collect_sorted_tuples(
        evaluate_quality(docs, references), "n_words", "word_chars"
    ) == [(2, 4)]


def test_filtering_is_one_pass_without_a_shuffle(spark, data_dir, references):
    plan = final_plan(
        drop_low_quality(read_table(spark, data_dir, "documents"), references)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_reference_sql_and_labels(spark, data_dir):
    quality_df = document_quality(spark, data_dir).cache()
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        run_sql(BASE_QUALITY_MEASURES, data_dir),
    )
    labelled = quality_df.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    quality_df.unpersist()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
