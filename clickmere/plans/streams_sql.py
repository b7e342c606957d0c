"""DuckDB SQL for the final sink tables of the queries in ``plans.streams``."""

from clickmere.plans.models_sql import forest_scores_sql
from clickmere.plans.reviews_sql import REVIEWS_FOR_RISKY_ANSWERS
from clickmere.plans.views_sql import (
    DELAY,
    IS_KNOWN_TYPE,
    IS_VALID_EVENT,
    PARSED_MESSAGES,
    VALID_VERDICTS,
    cleanse_events,
    floor_timestamp,
)

BRONZE_STREAM_INGEST = f"""
    SELECT msg_partition, msg_offset, event_id, event_type, timestamp, value
    FROM ({PARSED_MESSAGES})"""

STREAM_VALUE_FEED = f"{BRONZE_STREAM_INGEST} WHERE value IS NOT NULL"

STREAM_SILVER_UPSERT = cleanse_events(f"({PARSED_MESSAGES})")

STREAM_LATE_WINDOWS = f"""
    SELECT {floor_timestamp("timestamp", 300)} AS window_start, event_type, count(*) AS messages,
        count(*) FILTER ({DELAY} > 300000000) AS late_messages,
        max(number) FILTER (isfinite(number)) AS max_value
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM ({PARSED_MESSAGES}))
    WHERE timestamp IS NOT NULL AND {IS_KNOWN_TYPE} GROUP BY ALL"""

_TYPED_MESSAGES = f"""
    SELECT * REPLACE (try_cast(value AS DOUBLE) AS value)
    FROM ({BRONZE_STREAM_INGEST}) WHERE {IS_VALID_EVENT}"""

_IS_NEWEST_VERSION = "model_version = (SELECT max(model_version) FROM forest_nodes)"

STREAM_ANOMALY_ALERTS = f"""
    SELECT msg_partition, msg_offset, event_id, event_type, timestamp, value, anomaly_score
    FROM ({forest_scores_sql(_TYPED_MESSAGES, _IS_NEWEST_VERSION)}) WHERE anomaly_score < 0"""

STREAM_REVIEW_ROUTING = f"""
    SELECT response_id, review_id, event_id, risk_level, confidence, recommended_action,
        enrichment_ts, review_status, review_priority
    FROM ({REVIEWS_FOR_RISKY_ANSWERS})"""

STREAM_HALLUCINATION_ALERTS = f"""
    SELECT DISTINCT judge_id, response_id, event_id, llm_model, enrichment_ts, evaluation_ts,
        hallucination_risk, hallucination_detected
    FROM ({VALID_VERDICTS}) JOIN insight_responses USING (response_id)
    WHERE task = 'rag' AND (hallucination_detected OR hallucination_risk = 'high')
        AND epoch_us(evaluation_ts) - epoch_us(enrichment_ts) BETWEEN 0 AND 86400000000"""
