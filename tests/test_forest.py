"""Tests for isolation forest tree structure, anomaly scores, and training and scoring jobs."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickmere.errors import NoTrainingData, UnknownModel
from clickmere.jobs import scoring
from clickmere.lakehouse import Lakehouse
from clickmere.operators import forest
from clickmere.operators.forest import ForestScorer, ForestSettings, with_features
from clickmere.operators.forest_reports import anomaly_causes
from clickmere.plans import models, views
from tests.rows import NOW, timestamp_at, collect_dicts, collect_sorted_tuples

SILVER_SCHEMA = "event_id string, event_type string, timestamp timestamp, value double"
SMALL_FOREST_SETTINGS = ForestSettings(trees=12, max_samples=32)


def make_normal_events(count, event_type="click", mean=50.0):
    values = np.random.default_rng(1).normal(mean, 5, count)
    return [
        (f"{event_type}{i}", event_type, timestamp_at(minutes=-i), v)
        for i, v in enumerate(values)
    ]


def make_feature_frame(frame, rows):
    return with_features(frame(SILVER_SCHEMA, rows))


def fit_per_type(events_df):
    group_size = F.count("*").over(Window.partitionBy("event_type"))
    return forest.fit_forests(
        events_df, "event_type", group_size, SMALL_FOREST_SETTINGS
    )


def collect_trees(nodes):
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_index"]][node["node_index"]] = node
    return trees


def reference_score(trees, event):
    """Compute the expected anomaly score by traversing each tree in pure Python."""

    def average_path_length(n):
        return (
            2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def path_length(tree, node):
        if node["feature"] == "leaf":
            return average_path_length(node["sample_count"])
        child_key = (
            "left_index"
            if event[node["feature"]] <= node["split_value"]
            else "right_index"
        )
        return 1 + path_length(tree, tree[node[child_key]])

    mean = sum(path_length(tree, tree[0]) for tree in trees.values()) / len(trees)
    return (
        -(2 ** (-mean / average_path_length(trees[0][0]["max_samples"])))
        - trees[0][0]["score_offset"]
    )


def assert_valid_trees(trees, tree_count, max_samples):
    def count_nodes(tree, node, depth):
        assert node["sample_count"] > 0 and depth <= math.ceil(math.log2(max_samples))
        if node["feature"] == "leaf":
            assert (node["split_value"], node["left_index"], node["right_index"]) == (
                0,
                -1,
                -1,
            )
            return 1
        children = tree[node["left_index"]], tree[node["right_index"]]
        assert sum(child["sample_count"] for child in children) == node["sample_count"]
        return 1 + sum(count_nodes(tree, child, depth + 1) for child in children)

    assert sorted(trees) == list(range(tree_count))
    for tree in trees.values():
        assert tree[0]["sample_count"] == tree[0]["max_samples"] == max_samples
        assert count_nodes(tree, tree[0], 0) == len(tree)


def assert_flags_outlier_decile(events, is_flagged):
    flags = np.array([is_flagged(event) for event in events])
    features = np.array(
        [(event["value"], event["timestamp"].timestamp()) for event in events]
    )
    values = features[:, 0]
    q1, q3 = np.percentile(features, [25, 75], axis=0)
    outlier_flags = flags[values > values.mean() + 4 * values.std()]

    assert abs(flags.sum() - len(events) / 10) <= max(len(events) / 100, 2)
    assert outlier_flags.sum() >= 0.9 * len(outlier_flags)
    assert flags[((features >= q1) & (features <= q3)).all(axis=1)].mean() <= 0.02


def test_registered_forest_is_valid_and_flags_ten_percent_of_silver(spark, data_dir):
    nodes_df = models.forest_train_register(spark, data_dir)
    trees = collect_trees(collect_dicts(nodes_df))
    assert collect_sorted_tuples(nodes_df.select("model_version").distinct()) == [(11,)]
    assert_valid_trees(trees, 100, 256)
    events = collect_dicts(with_features(views.silver(spark, data_dir)))
    assert_flags_outlier_decile(events, lambda event: reference_score(trees, event) < 0)


def test_recent_fit_score_labels_outliers_in_recent_events(spark, data_dir):
    events = collect_dicts(models.gold_recent_fit_score(spark, data_dir))
    assert min(event["timestamp"] for event in events) >= timestamp_at(days=-1)
    assert {(e["anomaly_score"], e["predicted_label"]) for e in events} == {
        (-1, 1),
        (1, 0),
    }
    assert all(
        e["features_array"] == [e["value"], e["timestamp"].timestamp() // 1]
        for e in events
    )
    assert_flags_outlier_decile(events, lambda event: event["predicted_label"] == 1)


def test_per_type_forests_flag_ten_percent_of_each_event_type(spark, data_dir):
    events = collect_dicts(models.forest_per_event_type(spark, data_dir))
    assert len(events) == with_features(views.silver(spark, data_dir)).count()
    for event_type in ("click", "purchase", "view"):
        type_events = [event for event in events if event["event_type"] == event_type]
        assert_flags_outlier_decile(
            type_events, lambda event: event["anomaly_flag"] == -1
        )


def test_forest_is_independent_of_other_groups_and_row_order(frame):
    clicks = make_normal_events(1_000)
    click_nodes_df = fit_per_type(make_feature_frame(frame, clicks))
    mixed_df = make_feature_frame(
        frame, make_normal_events(300, "view", 5.0) + clicks[::-1]
    ).repartition(5)
    mixed_nodes_df = fit_per_type(mixed_df)
    assert collect_sorted_tuples(click_nodes_df) == collect_sorted_tuples(
        mixed_nodes_df.filter("event_type = 'click'")
    )


@pytest.mark.parametrize(
    "limit", [forest.NODES_PER_BLOCK, 150], ids=["one block", "many"]
)
def test_scores_match_reference_including_at_split_thresholds(
    frame, monkeypatch, limit
):
    extreme_rows = [("low", "click", NOW, -1.7e308), ("high", "click", NOW, 1.7e308)]
    nodes_df = fit_per_type(
        make_feature_frame(frame, make_normal_events(28) + extreme_rows)
    )
    trees = collect_trees(collect_dicts(nodes_df))
    assert_valid_trees(trees, SMALL_FOREST_SETTINGS.trees, 30)

    thresholds = [
        node["split_value"] for node in trees[0].values() if node["feature"] == "value"
    ]
    boundary_rows = [
        (f"split{i}", "click", NOW, value) for i, value in enumerate(thresholds)
    ]
    rows = make_normal_events(60) + extreme_rows + boundary_rows
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", limit)
    monkeypatch.setattr(forest, "CELLS_PER_BLOCK", limit)
    scorer = ForestScorer(nodes_df, "event_type")
    scored_events = collect_dicts(scorer.score(make_feature_frame(frame, rows)))
    assert len(scored_events) == len(rows)
    for event in scored_events:
        assert event["anomaly_score"] == pytest.approx(
            reference_score(trees, event), abs=1e-12
        )
    with pytest.raises(
        SparkRuntimeException, match="no forest for the event_type view"
    ):
        scorer.score(make_feature_frame(frame, make_normal_events(1, "view"))).collect()


def test_single_and_identical_rows_score_zero(frame, lake):
    rows = [("only", "click", NOW, 1.0), ("unusable", "purchase", NOW, math.nan)]
    rows += [(str(i), "view", NOW, 2.0) for i in range(5)]
    scored_df = scoring.score_per_event_type(
        lake, frame(SILVER_SCHEMA, rows), SMALL_FOREST_SETTINGS
    )
    assert (
        collect_sorted_tuples(scored_df, "anomaly_score", "anomaly_flag")
        == [(0.0, 1)] * 6
    )
    stored_df = (
        lake.type_forests.read().select("event_type", "training_rows").distinct()
    )
    assert collect_sorted_tuples(stored_df) == [("click", 1), ("view", 5)]


def test_training_registers_one_version_per_run_and_retains_previous_versions(
    frame, lake
):
    silver_df = frame(
        SILVER_SCHEMA, make_normal_events(20) + [("null", "view", NOW, None)]
    )
    versions = [
        scoring.train_and_register(lake, silver_df, run_time, SMALL_FOREST_SETTINGS)
        .first()
        .model_version
        for run_time in (NOW, timestamp_at(days=1), NOW)
    ]
    assert versions == [1, 2, 1]
    tree_counts_df = (
        lake.forests.read().filter("node_index = 0").groupBy("model_version").count()
    )
    assert collect_sorted_tuples(tree_counts_df) == [
        (1, SMALL_FOREST_SETTINGS.trees),
        (2, SMALL_FOREST_SETTINGS.trees),
    ]
    log_columns = [
        "parameters.model_version",
        "parameters.contamination",
        "metrics.training_rows",
    ]
    assert collect_sorted_tuples(lake.run_log.read(), *log_columns) == [
        ("1", "0.1", 20),
        ("2", "0.1", 20),
    ]


def test_missing_training_data_or_model_raises_without_writing(frame, lake):
    silver_df = frame(
        SILVER_SCHEMA, [("a", "click", NOW, None), ("b", "click", NOW, math.inf)]
    )
    with pytest.raises(NoTrainingData, match="None of 2 events"):
        scoring.train_and_register(lake, silver_df, NOW)
    with pytest.raises(UnknownModel, match="version 9"):
        scoring.publish_predictions(lake, silver_df, frame("forest_nodes", []), NOW)
    assert not lake.forests.exists() and not lake.predictions.exists()


def test_label_recent_events_is_idempotent(spark, frame, lake):
    silver_df = frame(
        SILVER_SCHEMA, make_normal_events(99) + [("extreme", "view", NOW, 5_000.0)]
    )
    for _ in range(2):
        labelled_df = scoring.label_recent_events(lake, silver_df, NOW)

    outlier = labelled_df.filter(col("event_id") == "extreme").first()
    assert outlier.predicted_label == 1
    assert lake.recent_labels.read().count() == 100
    assert collect_sorted_tuples(lake.run_log.read(), "metrics.num_rows") == [(100,)]
    artifact_row_counts = {
        "sample_predictions": 5,
        "confusion_matrix": 4,
        "score_distribution": 2,
    }
    for name, row_count in artifact_row_counts.items():
        assert (
            spark.read.json(lake.artifact_path(outlier.run_id, name)).count()
            == row_count
        )


def test_anomaly_causes_identifies_contributing_features(frame):
    def make_tree(tree_index, feature, high, extreme):
        """Build a tree with path lengths of about 10.3 up to ``high``, 4.3 up to ``extreme`` and 1 above."""
        nodes = [(feature, extreme, 1, 2, 100), (feature, high, 3, 4, 99)]
        nodes += [("leaf", 0.0, -1, -1, sample_count) for sample_count in (1, 94, 5)]
        return [
            (9, tree_index, node_index, *node, 100, -0.58)
            for node_index, node in enumerate(nodes)
        ]

    near_future = timestamp_at(days=2)
    far_future = timestamp_at(days=20)
    node_rows = make_tree(0, "value", 100.0, 1_000.0)
    node_rows += make_tree(
        1,
        "timestamp_unix",
        timestamp_at(days=1).timestamp(),
        timestamp_at(days=10).timestamp(),
    )
    rows = make_normal_events(9, mean=20.0) + [
        ("both", "purchase", far_future, 5_000.0),
        ("either", "click", near_future, 500.0),
        ("timestamp", "click", far_future, 20.0),
        ("value", "purchase", NOW, 5_000.0),
    ]
    causes_df = anomaly_causes(
        make_feature_frame(frame, rows), frame("forest_nodes", node_rows), 9
    )
    assert collect_sorted_tuples(causes_df, "event_id", "cause") == [
        (row[0], row[0]) for row in rows[9:]
    ]


def test_topic_to_gold_rerun_reuses_model_version(spark, data_dir, tmp_path, configure):
    configure({"spark.clickmere.query.lakehouse": str(tmp_path)})
    first_run_df, second_run_df = (
        models.topic_to_gold_workflow(spark, data_dir) for _ in range(2)
    )
    assert collect_sorted_tuples(first_run_df) == collect_sorted_tuples(second_run_df)

    lake = Lakehouse(spark, tmp_path)
    events = collect_dicts(second_run_df)
    assert collect_sorted_tuples(
        lake.forests.read().select("model_version").distinct()
    )[-2:] == [(10,), (11,)]
    assert len(events) == with_features(lake.silver.read()).count()
    assert_flags_outlier_decile(events, lambda event: event["anomaly_flag"] == -1)
    trees = collect_trees(
        collect_dicts(lake.forests.read().filter("model_version = 11"))
    )
    for event in events[:50]:
        assert event["anomaly_score"] == pytest.approx(
            reference_score(trees, event), abs=1e-12
        )
