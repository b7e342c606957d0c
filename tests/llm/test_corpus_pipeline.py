"""Test the pipeline on a synthetic corpus that has rows for each filter stage to remove."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from clickmere.llm.tables import SCHEMAS
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_clean_documents,
    make_document,
    make_multilingual_text,
    prose,
)
from tests.rows import collect_sorted_tuples

BENCHMARK_TEXT = prose(77, 20)


@pytest.fixture
def folder(frame, tmp_path):
    benchmark = frame(SCHEMAS["benchmark"], [(1, BENCHMARK_TEXT), (2, None)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, frame, folder):
    clean_rows = [
        *make_clean_documents(),
        (None, prose(5), None, None, None),
        make_document(6, prose(6, 9_000)),
    ]
    cases_by_stage = {
        "quality_rules": [
            (1, None),
            (2, ""),
            (3, "ka ki " * 90),
            (4, prose(4, 300).upper()),
        ],
        "language_id": [(10, make_multilingual_text(64), None)],
        "near_duplicates": [
            (2_000, clean_rows[0][1]),
            (2_001, clean_rows[3][1] + " Kaki."),
            clean_rows[6][:2],
        ],
        "decontamination": [(30, f"{prose(30)} {BENCHMARK_TEXT.replace('a', 'e', 3)}")],
    }
    rows_to_drop = {
        name: [make_document(*row) for row in rows]
        for name, rows in cases_by_stage.items()
    }
    docs = frame(DOCS_SCHEMA, sum(rows_to_drop.values(), clean_rows))
    extra_columns = ["kept", "score", "row", "length"]
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit("mine")))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        del rows_to_drop[name]
        expected = [
            (*row, *["mine"] * len(extra_columns))
            for row in sum(rows_to_drop.values(), clean_rows)
        ]
        assert sorted(collect_sorted_tuples(docs), key=repr) == sorted(
            expected, key=repr
        ), name

    first_pieces = corpus_pipeline.pack(spark, docs, folder).filter("piece = 0")
    assert collect_sorted_tuples(first_pieces, "doc_id") == collect_sorted_tuples(
        docs, "doc_id"
    )


def test_pipeline_handles_empty_input(spark, frame, folder):
    frame(DOCS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.isEmpty() and packed.columns[-2:] == ["sequence_id", "offset"]
