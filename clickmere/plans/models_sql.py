"""DuckDB SQL equivalents of the queries in ``plans.models`` that do not train a model."""

from clickmere.plans.views_sql import SILVER


def _expected_depth_sql(n_samples: str) -> str:
    return f"""CASE WHEN {n_samples} < 2 THEN 0 WHEN {n_samples} = 2 THEN 1
        ELSE 2 * (ln({n_samples} - 1) + 0.5772156649) - 2 * ({n_samples} - 1) / {n_samples} END"""


def forest_scores_sql(events_sql: str, version_predicate: str) -> str:
    """Return SQL that scores events by traversing every tree of the selected model versions."""
    return f"""
        WITH RECURSIVE
        featured AS MATERIALIZED (
            SELECT *, floor(epoch_us(timestamp) / 1e6)::BIGINT AS timestamp_unix
            FROM ({events_sql}) WHERE isfinite(value)),
        trees AS (
            SELECT list(struct_pack(model_version, tree_index)) AS roots
            FROM forest_nodes WHERE node_index = 0 AND {version_predicate}),
        walk AS (
            SELECT value, timestamp_unix, unnest((FROM trees), recursive := true),
                0::BIGINT AS node_index, 0 AS moves
            FROM (SELECT DISTINCT value, timestamp_unix FROM featured)
            UNION ALL
            SELECT value, timestamp_unix, model_version, tree_index,
                if(if(feature = 'value', value, timestamp_unix) <= split_value,
                    left_index, right_index),
                moves + 1
            FROM walk JOIN forest_nodes USING (model_version, tree_index, node_index)
            WHERE feature <> 'leaf')
        SELECT * FROM featured JOIN (
            SELECT value, timestamp_unix, model_version,
                -pow(2, -avg(moves + {_expected_depth_sql("sample_count")})
                    / {_expected_depth_sql("max_samples")}) - score_offset AS anomaly_score
            FROM walk JOIN forest_nodes USING (model_version, tree_index, node_index)
            WHERE feature = 'leaf'
            GROUP BY value, timestamp_unix, model_version, max_samples, score_offset
        ) USING (value, timestamp_unix)"""


SILVER_FEATURES = f"""
    SELECT event_id, value, floor(epoch_us(timestamp) / 1e6)::BIGINT AS timestamp_unix,
        [value, timestamp_unix] AS features_array
    FROM ({SILVER}) WHERE isfinite(value)"""

GOLD_BATCH_INFERENCE = f"""
    SELECT event_id, event_type, timestamp, value, timestamp_unix, anomaly_score,
        if(anomaly_score < 0, -1, 1) AS anomaly_flag
    FROM ({forest_scores_sql(SILVER, "model_version = 9")})"""

MODEL_VERSION_COMPARISON = f"""
    SELECT model_version, event_type, count(*) AS event_count,
        count(*) FILTER (pinned < 0 AND anomaly_score < 0) AS both_flagged,
        count(*) FILTER (pinned < 0 AND anomaly_score >= 0) AS only_pinned,
        count(*) FILTER (pinned >= 0 AND anomaly_score < 0) AS only_other,
        avg(abs(anomaly_score - pinned)) AS mean_score_gap
    FROM (
        SELECT *, max(anomaly_score) FILTER (model_version = 9) OVER (PARTITION BY event_id)
            AS pinned
        FROM ({forest_scores_sql(SILVER, "true")}))
    WHERE model_version <> 9 GROUP BY ALL"""


def _counterfactual_scores_sql(replace_expr: str) -> str:
    valid_events_sql = f"SELECT * FROM ({SILVER}) WHERE isfinite(value)"
    return forest_scores_sql(
        f"SELECT * REPLACE ({replace_expr}) FROM ({valid_events_sql})",
        "model_version = 9",
    )


ANOMALY_FEATURE_CAUSES = f"""
    SELECT event_id, seen.event_type, seen.timestamp, seen.value, seen.anomaly_score,
        a.anomaly_score AS score_at_usual_value, b.anomaly_score AS score_at_usual_time,
        if(a.anomaly_score >= 0, if(b.anomaly_score >= 0, 'either', 'value'),
            if(b.anomaly_score >= 0, 'timestamp', 'both')) AS cause
    FROM ({GOLD_BATCH_INFERENCE}) AS seen
    JOIN ({_counterfactual_scores_sql("quantile_disc(value, 0.5) OVER () AS value")}) a USING (event_id)
    JOIN ({_counterfactual_scores_sql("quantile_disc(timestamp, 0.5) OVER () AS timestamp")}) b
        USING (event_id)
    WHERE anomaly_flag = -1"""
