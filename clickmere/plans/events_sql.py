"""DuckDB reference queries for ``plans.events``."""

from clickmere.plans.views_sql import (
    DELAY,
    IS_KNOWN_TYPE,
    IS_VALID_EVENT,
    PARSED_MESSAGES,
    RUN_TIME,
    SILVER,
    cleanse_events,
    floor_timestamp,
)

_BRONZE_AND_TOPIC = f"""(
    SELECT event_id, event_type, timestamp, value FROM bronze_events
    UNION ALL SELECT event_id, event_type, timestamp, value FROM ({PARSED_MESSAGES}))"""

BRONZE_NEWEST_EVENTS = """
    SELECT row_number() OVER (ORDER BY timestamp DESC NULLS LAST, event_id NULLS LAST,
        event_type NULLS LAST, value NULLS LAST)::INT AS rank_no, *
    FROM bronze_events QUALIFY rank_no <= 20"""

SILVER_CLEANSE = SILVER

SILVER_INCREMENTAL_MERGE = f"""
    SELECT merged.*, CASE WHEN stored.event_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS action
    FROM ({cleanse_events(_BRONZE_AND_TOPIC)}) AS merged
    LEFT JOIN ({SILVER}) AS stored ON merged.event_id = stored.event_id"""

SILVER_LATE_MONITOR = f"""
    SELECT {RUN_TIME} AS run_time,
        count(*) FILTER (timestamp < TIMESTAMPTZ '2025-04-07 23:55:00+00') AS late_events,
        count(*) AS silver_rows, late_events = 0 AS healthy
    FROM ({SILVER})"""

HOURLY_INGEST_WORKFLOW = f"""
    SELECT *, timestamp < TIMESTAMPTZ '2025-04-10 23:55:00+00' AS is_late
    FROM ({cleanse_events(_BRONZE_AND_TOPIC)})"""

SILVER_NEWEST_EVENTS = f"""
    SELECT row_number() OVER (ORDER BY timestamp DESC, event_id)::INT AS rank_no, *
    FROM ({SILVER}) QUALIFY rank_no <= 10"""

SILVER_RECENT_CLICKS = f"""
    SELECT row_number() OVER (ORDER BY timestamp DESC, event_id)::INT AS rank_no, *
    FROM ({SILVER})
    WHERE event_type = 'click' AND timestamp >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    QUALIFY rank_no <= 50"""

SILVER_RECENT_OR_FALLBACK = f"""
    SELECT run_time, event_id, event_type, timestamp, value,
        NOT bool_or(is_recent) OVER (PARTITION BY run_time) AS used_fallback
    FROM (
        SELECT *, epoch_us(timestamp) >= epoch_us(run_time) - 86400000000 AS is_recent
        FROM (
            SELECT *, unnest([{RUN_TIME}, TIMESTAMPTZ '2030-01-01 00:00:00+00']) AS run_time
            FROM ({SILVER})))
    QUALIFY is_recent OR (used_fallback
        AND row_number() OVER (PARTITION BY run_time ORDER BY timestamp DESC, event_id) <= 10000)"""

BRONZE_REDELIVERY_DEDUP = f"""
    SELECT *, lead(timestamp) OVER (PARTITION BY event_id ORDER BY timestamp) AS replaced_ts
    FROM (
        SELECT event_id, min(event_type) AS event_type, timestamp,
            first(number ORDER BY event_type, number DESC NULLS LAST) AS value, count(*) AS copies
        FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM bronze_events)
        WHERE {IS_VALID_EVENT} GROUP BY event_id, timestamp)"""

LAYER_ROW_COUNTS = f"""
    SELECT count(*) AS bronze_rows,
        count(*) FILTER (fate = 'id') AS missing_id,
        count(*) FILTER (fate = 'time') AS missing_timestamp,
        count(*) FILTER (fate = 'type') AS wrong_type,
        count(*) FILTER (fate = 'value') AS missing_value,
        count(version) - count(DISTINCT version) AS redelivered,
        count(DISTINCT version) - count(DISTINCT version[1]) AS superseded,
        count(DISTINCT version[1]) AS silver_rows
    FROM (
        SELECT CASE WHEN event_id IS NULL THEN 'id' WHEN timestamp IS NULL THEN 'time'
                WHEN ({IS_KNOWN_TYPE}) IS NOT TRUE THEN 'type' WHEN value IS NULL THEN 'value'
            END AS fate,
            if(fate IS NULL, (event_id, timestamp), NULL) AS version
        FROM bronze_events)"""

_MISSING_FEATURE_COUNTS = """
    count(*) AS total_rows, count(*) - count(try_cast(value AS DOUBLE)) AS null_value,
    count(*) - count(timestamp) AS null_timestamp,
    count(timestamp) FILTER (isfinite(try_cast(value AS DOUBLE))) AS usable_rows"""

FEATURE_NULL_AUDIT = f"""
    SELECT 'bronze' AS layer, {_MISSING_FEATURE_COUNTS} FROM bronze_events
    UNION ALL SELECT 'silver', {_MISSING_FEATURE_COUNTS} FROM ({SILVER})"""

PAYLOAD_QUARANTINE = f"""
    SELECT msg_partition, msg_offset, msg_key, broker_ts,
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN body IS NULL THEN 'not_an_object'
            WHEN event_id IS NULL THEN 'missing_id'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN ({IS_KNOWN_TYPE}) IS NOT TRUE THEN 'wrong_type'
            WHEN value IS NULL THEN 'missing_value'
            WHEN isfinite(try_cast(value AS DOUBLE)) IS NOT TRUE THEN 'non_numeric_value'
        END AS reason,
        octet_length(payload) AS payload_bytes
    FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL"""

PAYLOAD_SCHEMA_DRIFT = f"""
    SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
        END AS json_type,
        count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
        field_name IN ('event_id', 'event_type', 'timestamp', 'value') AS declared
    FROM (
        SELECT broker_ts, unnest(json_keys(body)) AS field_name,
            unnest(json_type(body, '$.*')) AS kind
        FROM ({PARSED_MESSAGES}))
    GROUP BY ALL"""

SENDER_REDELIVERY_REPORT = f"""
    SELECT msg_key, count(*) AS messages, count(*) - count(version) AS unidentified,
        count(DISTINCT version[1]) AS distinct_events,
        count(version) - count(DISTINCT version) AS redelivered,
        count(DISTINCT version) - count(DISTINCT version[1]) AS superseded
    FROM (
        SELECT msg_key,
            if(event_id IS NULL OR timestamp IS NULL, NULL, (event_id, timestamp)) AS version
        FROM ({PARSED_MESSAGES}))
    GROUP BY msg_key"""

INGEST_DELAY_HOURLY = f"""
    SELECT hour_start, messages, late_messages, early_messages,
        delays[(messages * 50 + 99) // 100] AS p50_delay_us,
        delays[(messages * 95 + 99) // 100] AS p95_delay_us, delays[-1] AS max_delay_us
    FROM (
        SELECT {floor_timestamp("broker_ts", 3600)} AS hour_start, count(*) AS messages,
            count(*) FILTER ({DELAY} > 300000000) AS late_messages,
            count(*) FILTER ({DELAY} < 0) AS early_messages, list_sort(list({DELAY})) AS delays
        FROM ({PARSED_MESSAGES}) WHERE timestamp IS NOT NULL GROUP BY hour_start)"""

LATENESS_LIMIT_AUDIT = f"""
    SELECT msg_partition, limit_minutes, count(*) AS messages,
        count(*) FILTER (behind > limit_minutes::BIGINT * 60000000) AS lost_messages
    FROM (
        SELECT msg_partition, unnest([1, 5, 30, 120]) AS limit_minutes,
            max(epoch_us(timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(timestamp) AS behind
        FROM ({PARSED_MESSAGES}) WHERE timestamp IS NOT NULL)
    GROUP BY ALL"""

TOPIC_OFFSET_GAPS = """
    SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset,
        last_offset - first_offset + 1 - messages AS missing_offsets,
        count(*) FILTER (step > 1) AS gaps, coalesce(max(step) - 1, 0) AS longest_gap
    FROM (
        SELECT *, lead(msg_offset) OVER in_order - msg_offset AS step FROM topic_messages
        WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset))
    GROUP BY msg_partition"""

MONITOR_HISTORY_BACKFILL = f"""
    WITH runs AS (
        SELECT to_timestamp(epoch(TIMESTAMP '2025-04-08 00:30:15') + range * 3600) AS run_time
        FROM range(72))
    SELECT run_time, count(event_id) AS silver_rows,
        count(*) FILTER (epoch_us(newest) < epoch_us(run_time) - 300000000) AS late_events,
        max(newest) AS newest_event_ts
    FROM (
        SELECT run_time, event_id, max(timestamp) AS newest
        FROM runs LEFT JOIN (SELECT * FROM ({PARSED_MESSAGES}) WHERE {IS_VALID_EVENT})
            ON broker_ts <= run_time
        GROUP BY ALL)
    GROUP BY run_time"""
