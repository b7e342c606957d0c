"""DuckDB SQL equivalents of the queries in ``plans.scores``."""

from clickmere.plans.views_sql import (
    ANOMALIES,
    CURRENT_SCORES,
    floor_timestamp,
    utc_date,
)

_PREDICTIONS = "(SELECT DISTINCT * FROM scored_events)"

TOP_ANOMALIES = f"""
    SELECT row_number() OVER (ORDER BY anomaly_score, event_id)::INT AS rank_no,
        event_id, event_type, timestamp, value, anomaly_score, anomaly_flag
    FROM ({ANOMALIES}) QUALIFY rank_no <= 20"""

LATEST_ANOMALIES = f"""
    SELECT row_number() OVER (ORDER BY timestamp DESC, event_id)::INT AS rank_no,
        event_id, event_type, timestamp, value, anomaly_score, inference_ts, run_id
    FROM ({ANOMALIES}) QUALIFY rank_no <= 20"""

LATEST_PREDICTIONS = f"""
    SELECT row_number() OVER (ORDER BY inference_ts DESC, timestamp DESC, run_id, event_id)::INT
        AS rank_no, *
    FROM {_PREDICTIONS} QUALIFY rank_no <= 20"""

ANOMALY_FLAG_DISTRIBUTION = f"""
    SELECT anomaly_flag, count(*) AS stored_rows,
        (SELECT count(*) FROM ({CURRENT_SCORES}) WHERE anomaly_flag = stored.anomaly_flag)
            AS current_events,
        (SELECT avg((anomaly_flag = stored.anomaly_flag)::INT) FROM ({CURRENT_SCORES})) AS current_share
    FROM scored_events AS stored GROUP BY anomaly_flag"""

DAILY_ANOMALY_TREND = f"""
    SELECT {utc_date("inference_ts")} AS inference_date, count(*) AS total_events,
        count(*) FILTER (anomaly_flag = -1) AS anomalies
    FROM {_PREDICTIONS} GROUP BY inference_date ORDER BY inference_date DESC"""

INFERENCE_RUN_METRICS = """
    SELECT run_id, min(inference_ts) AS inference_ts, sum(copies)::BIGINT AS stored_rows,
        count(*) AS num_rows, avg(anomaly_score) AS avg_anomaly_score,
        count(*) FILTER (anomaly_flag = -1) AS anomalies
    FROM (SELECT *, count(*) AS copies FROM scored_events GROUP BY ALL)
    GROUP BY run_id ORDER BY 2 DESC, 1 DESC"""

RERUN_FLAG_CHANGES = f"""
    SELECT run_id, count(*) AS rescored_events,
        count(*) FILTER (anomaly_flag = -1 AND first_flag <> -1) AS newly_flagged,
        count(*) FILTER (anomaly_flag <> -1 AND first_flag = -1) AS cleared,
        avg(abs(anomaly_score - first_score)) AS mean_score_change
    FROM (
        SELECT *, first_value(anomaly_flag) OVER runs AS first_flag,
            first_value(anomaly_score) OVER runs AS first_score
        FROM {_PREDICTIONS} WINDOW runs AS (PARTITION BY event_id ORDER BY inference_ts, run_id)
        QUALIFY row_number() OVER runs > 1)
    GROUP BY run_id"""

ANOMALY_SPIKE_PERIODS = f"""
    WITH events AS (SELECT *, epoch({floor_timestamp("timestamp", 3600)}) AS hour FROM ({CURRENT_SCORES})),
    spikes AS (
        SELECT hour, hour - 3600 IS DISTINCT FROM lag(hour) OVER (ORDER BY hour) AS opens
        FROM events GROUP BY hour
        HAVING count_if(anomaly_flag = -1) >= greatest(2, count(*) / 5))
    SELECT to_timestamp(min(hour)) AS period_start, to_timestamp(max(hour) + 3600) AS period_end,
        count(*) AS event_count, count(*) FILTER (anomaly_flag = -1) AS anomalies,
        first(event_id ORDER BY anomaly_score, event_id) FILTER (anomaly_flag = -1)
            AS worst_event_id,
        min(anomaly_score) FILTER (anomaly_flag = -1) AS worst_score
    FROM events JOIN (SELECT hour, sum(opens::INT) OVER (ORDER BY hour) AS period FROM spikes)
        USING (hour)
    GROUP BY period"""

CONFUSION_MATRIX = f"""
    SELECT true_label, predicted_label, count(event_id) AS event_count
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(true_label, predicted_label)
    LEFT JOIN (SELECT *, (anomaly_flag < -0.5)::INT AS predicted_label FROM ({CURRENT_SCORES}))
        USING (true_label, predicted_label)
    GROUP BY ALL"""

SCORE_THRESHOLD_SWEEP = f"""
    SELECT *, true_positives / (true_positives + false_positives) AS precision_rate,
        true_positives / nullif(max(true_positives) OVER (), 0) AS recall_rate,
        false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
    FROM (
        SELECT DISTINCT dense_rank() OVER so_far AS threshold_no, anomaly_score AS threshold,
            count(*) FILTER (true_label = 1) OVER so_far AS true_positives,
            count(*) FILTER (true_label = 0) OVER so_far AS false_positives
        FROM ({CURRENT_SCORES}) WHERE true_label IN (0, 1) AND isfinite(anomaly_score)
        WINDOW so_far AS (ORDER BY anomaly_score))"""

_SCORES = f"SELECT anomaly_score AS score FROM ({CURRENT_SCORES}) WHERE isfinite(anomaly_score)"

SCORE_HISTOGRAM = f"""
    WITH scores AS ({_SCORES}),
    bins AS (
        SELECT unnest(range(30))::INT AS bin_no, if(min(score) = max(score), 0.5, 0) AS margin,
            min(score) - margin AS lo, max(score) + margin AS hi
        FROM scores HAVING count(*) > 0)
    SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, count(score) AS event_count
    FROM bins LEFT JOIN scores ON bin_no = least(floor((score - lo) / (hi - lo) * 30), 29)
    GROUP BY ALL"""

SCORE_DENSITY = f"""
    WITH scores AS ({_SCORES}),
    grid AS (
        SELECT *, lo + point_no * (hi - lo) / 199 AS grid_score
        FROM (
            SELECT unnest(range(200))::INT AS point_no,
                stddev_samp(score) * pow(count(*), -0.2) AS bandwidth,
                min(score) - 3 * bandwidth AS lo, max(score) + 3 * bandwidth AS hi
            FROM scores HAVING min(score) < max(score)))
    SELECT point_no, grid_score,
        (SELECT avg(exp(-pow((grid_score - score) / bandwidth, 2) / 2)) FROM scores)
            / (bandwidth * sqrt(2 * pi())) AS density,
        bandwidth
    FROM grid"""

VALUE_DRIFT_DAILY = f"""
    WITH events AS (
        SELECT event_type, value, {utc_date("timestamp")} AS event_date
        FROM ({CURRENT_SCORES}) WHERE isfinite(value)),
    baselines AS (
        SELECT event_type, base, [base[(k * len(base) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (
            SELECT event_type, list_sort(list(value)) AS base
            FROM events WHERE event_date < DATE '2025-02-24' GROUP BY event_type)),
    bins AS (
        SELECT *, unnest(range(10)) AS bin_no
        FROM baselines JOIN (
            SELECT event_date, event_type, list(value) AS today
            FROM events WHERE event_date >= DATE '2025-02-24' GROUP BY ALL) USING (event_type)),
    shares AS (
        SELECT event_date, event_type, len(today) AS event_count,
            (len([v FOR v IN today IF v > above AND v <= up_to]) + 0.5) / (len(today) + 5) AS d,
            (len([v FOR v IN base IF v > above AND v <= up_to]) + 0.5) / (len(base) + 5) AS b
        FROM (
            SELECT *, coalesce(edges[bin_no], '-inf') AS above,
                coalesce(edges[bin_no + 1], 'inf') AS up_to
            FROM bins))
    SELECT event_date, event_type, event_count, sum((d - b) * ln(d / b)) AS psi
    FROM shares GROUP BY ALL"""

SCORE_FEATURE_JOIN = f"""
    WITH featured AS (
        SELECT *, floor(epoch_us(timestamp) / 1e6)::BIGINT AS timestamp_unix FROM {_PREDICTIONS})
    SELECT run_id, event.event_id, prediction.event_id AS matched_event_id, value, timestamp_unix,
        prediction.anomaly_score, prediction.anomaly_flag
    FROM featured AS event JOIN featured AS prediction USING (run_id, value, timestamp_unix)"""
