"""Tests for scoring history, score distributions and evaluation against ground-truth labels."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickmere.jobs import scoring
from clickmere.operators import distributions, labels, scores
from clickmere.plans import models, views
from clickmere.plans.scores import approx_score_cutoffs
from tests.rows import NOW, timestamp_at, prediction, collect_sorted_tuples


def pairwise_roc_auc(y_score, y_true):
    score_diffs = np.subtract.outer(y_score[y_true == 1], y_score[y_true == 0])
    return (np.sign(score_diffs).mean() + 1) / 2


def test_current_anomalies_use_latest_run_per_event(frame):
    same_timestamp_row = (*prediction("tied", -0.3)[:-1], "run-z")
    rows = [
        prediction("cleared"),
        prediction("cleared", 0.2, run=1),
        prediction("tied", 0.3),
    ]
    rows += [
        prediction("flagged", 0.1),
        *[prediction("flagged", -0.2, run=1)] * 2,
        same_timestamp_row,
    ]
    result = scores.current_anomalies(frame("scored_events", rows))
    assert collect_sorted_tuples(result, "event_id", "anomaly_score") == [
        ("flagged", -0.2),
        ("tied", -0.3),
    ]


def test_append_does_not_duplicate_or_update_existing_predictions(frame, lake):
    first_row = prediction("a", label=1, event_type="")
    later_rows = [
        prediction("a", run=1, label=0, event_type="a/b "),
        prediction("a", run=2),
    ]
    later_rows += [prediction("a", run=3, event_type="ü" * 300)]
    batch_df = frame("scored_events", [first_row, first_row, *later_rows])
    scoring.append_scores(lake, frame("scored_events", [first_row]).drop("true_label"))
    for _ in range(2):
        scoring.append_scores(lake, batch_df)
    result = collect_sorted_tuples(
        lake.scored.read(), "run_id", "event_type", "true_label"
    )
    assert result == [
        ("run-0", "", None),
        ("run-1", "a/b ", 0),
        ("run-2", "click", None),
        ("run-3", "ü" * 300, None),
    ]


def test_spikes_span_midnight_and_end_at_below_threshold_or_empty_hour(frame):
    counts_by_hour = {-1: (2, 8), 0: (2, 0), 1: (2, 9), 2: (3, 0), 4: (2, 0), 5: (1, 0)}
    rows = [
        prediction(
            f"{hour}/{i}",
            -0.1 if i < anomaly_count else 0.1,
            time=timestamp_at(hours=hour),
        )
        for hour, (anomaly_count, normal_count) in counts_by_hour.items()
        for i in range(anomaly_count + normal_count)
    ]
    assert collect_sorted_tuples(
        scores.spike_periods(frame("scored_events", rows))
    ) == [
        (timestamp_at(hours=-1), timestamp_at(hours=1), 12, 4, "-1/0", -0.1),
        (timestamp_at(hours=2), timestamp_at(hours=3), 3, 3, "2/0", -0.1),
        (timestamp_at(hours=4), timestamp_at(hours=5), 2, 2, "4/0", -0.1),
    ]


def test_constant_values_fall_in_middle_bin_and_yield_empty_density(frame):
    values = frame("v double", [(2.0,), (2.0,), (float("nan"),), (None,)])
    assert collect_sorted_tuples(distributions.histogram(values, "v", 2)) == [
        (0, 1.5, 2.0, 0),
        (1, 2.0, 2.5, 2),
    ]
    assert distributions.density(values, "v").isEmpty()


def test_density_matches_exact_kde_in_sparse_regions(frame):
    values = np.append(np.random.default_rng(1).normal(size=3_000), 400.0)
    curve = distributions.density(frame("v double", [(v,) for v in values]), "v")
    for _, grid_score, density, bandwidth in collect_sorted_tuples(curve):
        kernels = np.exp(-(((grid_score - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean() / (bandwidth * np.sqrt(2 * np.pi))
        assert density == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_cutoffs_are_observed_scores_within_percentile_tolerance(spark, data_dir):
    scores_pdf = (
        views.current(spark, data_dir).select("event_type", "anomaly_score").toPandas()
    )
    cutoffs = collect_sorted_tuples(approx_score_cutoffs(spark, data_dir))
    assert len(cutoffs) == 4 * scores_pdf.event_type.nunique()
    for event_type, percentile, count, cutoff in cutoffs:
        type_scores = scores_pdf.anomaly_score[scores_pdf.event_type == event_type]
        target_rank = count * percentile / 100
        tolerance = count / 1000 + 1
        assert count == len(type_scores) and (type_scores == cutoff).any()
        assert (
            (type_scores < cutoff).sum() - tolerance
            <= target_rank
            <= (type_scores <= cutoff).sum() + tolerance
        )


def test_rates_with_zero_denominator_are_null(frame):
    rows = [
        prediction("a", label=1),
        prediction("b", label=1),
        prediction("c", 0.5, label=2),
    ]
    assert collect_sorted_tuples(
        labels.threshold_sweep(frame("scored_events", rows))
    ) == [(1, -0.1, 2, 0, 1.0, 1.0, None)]


def test_roc_auc_gives_ties_half_weight(frame, many_partitions):
    rng = np.random.default_rng(2)
    y_true = rng.integers(2, size=300)
    y_score = (rng.normal(size=300) + y_true).round(1)
    events = frame("true_label int, s double", zip(y_true.tolist(), y_score.tolist()))
    expected = pairwise_roc_auc(y_score, y_true)
    assert labels.area_under_roc(events, col("s")) == pytest.approx(expected)


def test_classifier_outperforms_raw_score_and_constant_baselines_on_holdout(
    spark, data_dir
):
    scores_df = views.current(spark, data_dir).drop("true_label")
    holdout_df = scores_df.where(col("timestamp") >= datetime(2025, 3, 10, tzinfo=UTC))
    predictions_pdf = (
        models.anomaly_label_classifier(spark, data_dir)
        .join(holdout_df, "event_id")
        .toPandas()
    )
    assert len(predictions_pdf) == holdout_df.count()
    assert (
        predictions_pdf.predicted_label == (predictions_pdf.harm_probability >= 0.5)
    ).all()

    labeled_pdf = predictions_pdf.dropna()
    y_true = labeled_pdf.true_label.to_numpy()
    y_prob = labeled_pdf.harm_probability.to_numpy()
    baseline_auc = pairwise_roc_auc(-labeled_pdf.anomaly_score.to_numpy(), y_true)
    assert pairwise_roc_auc(y_prob, y_true) > baseline_auc
    assert ((y_prob - y_true) ** 2).mean() < y_true.var()


def test_holdout_labels_do_not_leak_into_training(frame, lake):
    training_rows = [
        prediction(str(i), label=int(i > 20), time=timestamp_at(hours=-i), value=i)
        for i in range(1, 40)
    ]

    def predict(label):
        holdout_rows = [
            prediction("small", label=label),
            prediction("large", label=0, value=90.0),
        ]
        predictions = scoring.predict_harm(
            lake, frame("scored_events", training_rows + holdout_rows), NOW
        )
        return collect_sorted_tuples(
            predictions, "event_id", "predicted_label", "harm_probability"
        )

    predictions = predict(1)
    assert predictions == predict(0)
    assert [row[:2] for row in predictions] == [("large", 1), ("small", 0)]
    model_metrics = collect_sorted_tuples(
        lake.harm_models.read(), "training_rows", "held_out_rows", "roc_area"
    )
    assert model_metrics == [(39, 2, 0.0)]


@pytest.mark.parametrize("label, probability", [(1, 1.0), (0, 0.0), (None, 0.0)])
def test_classifier_is_constant_with_single_class_or_no_labels(
    frame, lake, label, probability
):
    rows = [
        prediction("earlier", label=label, time=timestamp_at(days=-1)),
        prediction("later"),
    ]
    predictions = scoring.predict_harm(lake, frame("scored_events", rows), NOW)
    assert collect_sorted_tuples(predictions, "event_id", "harm_probability") == [
        ("later", probability)
    ]


def test_reruns_are_compared_with_first_run_per_event(frame):
    rows = [
        prediction("e", score, run) for run, score in enumerate([-0.5, 0.25, -0.25])
    ]
    result = scores.rerun_changes(
        frame("scored_events", rows * 2 + [prediction("once", run=1)])
    )
    assert collect_sorted_tuples(result) == [
        ("run-1", 1, 0, 1, 0.75),
        ("run-2", 1, 0, 0, 0.25),
    ]


@pytest.mark.parametrize(
    "values, low, high", [((1.0, 1.0), 0.49, 0.51), ((1.0, 1e300), 0.9, 1)]
)
def test_classifier_handles_constant_features_and_perfect_separation(
    frame, values, low, high
):
    rows = [
        prediction(str(label), label=label, value=value)
        for label, value in enumerate(values)
    ]
    model = labels.fit_harm_model(frame("scored_events", rows))
    assert (
        low
        <= model.predict(frame("scored_events", rows[1:])).first().harm_probability
        <= high
    )
