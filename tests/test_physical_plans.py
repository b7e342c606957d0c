"""Tests for physical plan and file layout properties that affect performance at scale."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickmere.jobs.scoring import append_scores
from clickmere.operators.answers import RAG_SCHEMA, is_valid, validate
from clickmere.operators.cleansing import cleanse, filter_valid_events
from clickmere.operators.forest import load_scorer, with_features
from clickmere.operators.messages import parse_messages
from clickmere.operators.scores import is_anomalous
from clickmere.plans import scores, views
from clickmere.sources.inputs import read_input
from tests.comparison import final_plan


@pytest.fixture(autouse=True)
def print_scans_in_full(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize("view", [views.silver, views.anomalies, views.embedded])
def test_deduplication_applies_partial_window_limit_before_shuffle(
    spark, data_dir, view
):
    assert "row_number(), 1, Partial" in final_plan(view(spark, data_dir))


def test_cleansing_pushes_down_filters_and_shuffles_once(spark, data_dir):
    plan = final_plan(cleanse(read_input(spark, data_dir, "bronze_events")))
    assert "In(event_type, [click,purchase,view])" in plan
    assert plan.count("Exchange") == 1


def test_report_prunes_unused_columns(spark, data_dir):
    read_schema = final_plan(scores.confusion_matrix(spark, data_dir)).partition(
        "ReadSchema"
    )[2]
    assert "true_label" in read_schema
    assert "anomaly_score" not in read_schema


def test_filters_on_parsed_fields_do_not_reparse_json(spark, data_dir):
    events = filter_valid_events(
        parse_messages(read_input(spark, data_dir, "topic_messages"))
    )
    answers = validate(read_input(spark, data_dir, "insight_responses"), RAG_SCHEMA)
    high_risk_answers = answers.filter(is_valid()).filter("risk_level = 'high'")
    assert final_plan(high_risk_answers).count("from_json(") == 1
    assert final_plan(events).count("from_json(") == 1


def test_scoring_evaluates_udf_once_without_shuffle(spark, data_dir):
    scorer = load_scorer(read_input(spark, data_dir, "forest_nodes"), 9)
    events = with_features(
        filter_valid_events(read_input(spark, data_dir, "bronze_events"))
    )
    plan = final_plan(scorer(events).filter(is_anomalous()))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_event_type_filter_prunes_partitions(spark, data_dir, lake):
    silver = lake.silver.replace(views.silver(spark, data_dir))
    lake.silver.upsert(silver.limit(1))
    append_scores(lake, read_input(spark, data_dir, "scored_events"))
    for table in (lake.silver, lake.scored):
        plan = final_plan(table.read().filter("event_type = 'click'"))
        assert "PartitionFilters: []" not in plan and "Exchange" not in plan
        assert (
            "= click)]"
            in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
        )


def test_silver_files_are_sorted_by_timestamp(spark, data_dir, lake):
    lake.silver.replace(views.silver(spark, data_dir))
    files = list(Path(lake.silver.path).rglob("*.parquet"))
    assert files
    for file in files:
        timestamps = pq.ParquetFile(file).read()["timestamp"].to_pylist()
        assert timestamps == sorted(timestamps)
