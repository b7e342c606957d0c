"""DuckDB SQL equivalents of the queries in ``plans.sessions``."""

from clickmere.plans.models_sql import forest_scores_sql
from clickmere.plans.views_sql import IS_VALID_EVENT, PARSED_MESSAGES, floor_timestamp

_ACTIONS = f"""
    SELECT * EXCLUDE (previous), max(timestamp) FILTER (
            previous IS NULL OR epoch_us(timestamp) - epoch_us(previous) > 1800e6
        ) OVER (PARTITION BY msg_key ORDER BY timestamp) AS session_start
    FROM (
        SELECT *, lag(timestamp) OVER (PARTITION BY msg_key ORDER BY timestamp) AS previous
        FROM (
            SELECT * FROM (
                SELECT msg_key, event_id, event_type, timestamp, try_cast(value AS DOUBLE) AS value
                FROM ({PARSED_MESSAGES}) WHERE msg_key IS NOT NULL AND {IS_VALID_EVENT})
            QUALIFY row_number() OVER (PARTITION BY msg_key, event_id, timestamp
                ORDER BY event_type, value DESC NULLS LAST) = 1))"""

_IS_LATEST_MODEL = "model_version = (SELECT max(model_version) FROM forest_nodes)"

SENDER_SESSIONS = f"""
    WITH actions AS MATERIALIZED ({_ACTIONS})
    SELECT msg_key, a.session_start, max(timestamp) AS session_end,
        count(*) FILTER (a.event_type = 'view') AS views,
        count(*) FILTER (a.event_type = 'click') AS clicks,
        count(*) FILTER (a.event_type = 'purchase') AS purchases,
        count(*) FILTER (anomaly_score < 0) AS anomalies, min(anomaly_score) AS worst_score
    FROM actions AS a
    LEFT JOIN ({forest_scores_sql("FROM actions", _IS_LATEST_MODEL)}) USING (msg_key, event_id, timestamp)
    GROUP BY ALL"""

CHECKOUT_FUNNEL = f"""
    WITH viewing AS (
        SELECT *, min(timestamp) FILTER (event_type = 'view')
            OVER (PARTITION BY msg_key, session_start) AS view_ts
        FROM ({_ACTIONS})),
    sessions AS (
        SELECT {floor_timestamp("session_start", 3600)} AS hour_start, view_ts,
            min(timestamp) FILTER (event_type = 'click' AND timestamp > view_ts) AS click_ts,
            max(timestamp) FILTER (event_type = 'purchase') AS purchase_ts
        FROM viewing GROUP BY msg_key, session_start, view_ts),
    hours AS (
        SELECT hour_start, count(*) AS sessions, count(view_ts) AS viewed,
            count(click_ts) AS clicked, count(*) FILTER (purchase_ts > click_ts) AS purchased
        FROM sessions GROUP BY ALL)
    SELECT *, purchased / nullif(viewed, 0) AS conversion_rate, (
            SELECT sum(b.purchased) / nullif(sum(b.viewed), 0) FROM hours AS b
            WHERE epoch(h.hour_start) - epoch(b.hour_start) BETWEEN 1 AND 86400
        ) AS baseline_rate
    FROM hours AS h"""
