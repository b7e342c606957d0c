"""DuckDB SQL for the shared views, used as subqueries in the other ``*_sql`` modules."""

RUN_TIME = "TIMESTAMPTZ '2025-04-08 00:00:00+00'"

IS_KNOWN_TYPE = "event_type IN ('click', 'purchase', 'view')"
IS_VALID_EVENT = f"event_id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL AND {IS_KNOWN_TYPE}"
DELAY = "(epoch_us(broker_ts) - epoch_us(timestamp))"


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace from ``text``."""
    whitespace = r"[\s\x0B\x85\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Build an expression that rounds ``timestamp`` down to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / 1e6 / {seconds}) * {seconds})"


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of ``timestamp``."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def json_object(text: str) -> str:
    """Build SQL that nulls ``text`` unless it is a strict JSON object; DuckDB is more lenient."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text} END"""


def cleanse_events(source: str) -> str:
    """Build a query that applies the Silver cleansing and deduplication rules to ``source``."""
    return f"""
        SELECT * FROM (
            SELECT event_id, event_type, timestamp, try_cast(value AS DOUBLE) AS value
            FROM {source} WHERE {IS_VALID_EVENT})
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY timestamp DESC, event_type, value DESC NULLS LAST) = 1"""


def with_answer_body(responses: str) -> str:
    """Build a query that deduplicates ``responses`` and adds ``cleaned`` text and JSON ``body``."""
    cleaned_expr = strip_whitespace("raw_response")
    for fence in ("^```json", "^```", "```$"):
        cleaned_expr = strip_whitespace(
            f"regexp_replace({cleaned_expr}, '{fence}', '')"
        )
    return f"""
        SELECT *, {json_object("cleaned")} AS body
        FROM (SELECT DISTINCT *, {cleaned_expr} AS cleaned FROM {responses})"""


SILVER = cleanse_events("bronze_events")

PARSED_MESSAGES = rf"""
    SELECT *, body ->> 'event_id' AS event_id, body ->> 'event_type' AS event_type,
        CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp(time_text::BIGINT)
            WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ][\d:.]+')
                THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS timestamp,
        body ->> 'value' AS value
    FROM (
        SELECT *, {json_object("text")} AS body, body ->> 'timestamp' AS time_text
        FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages))"""

CURRENT_SCORES = """
    SELECT * FROM scored_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY inference_ts DESC, run_id DESC) = 1"""

ANOMALIES = f"SELECT * FROM ({CURRENT_SCORES}) WHERE anomaly_flag = -1"

CHECKED_RESPONSES = f"""
    SELECT *, CASE
        WHEN coalesce(cleaned, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_an_object'
        WHEN len([k FOR k IN texts || ['risk_level', 'confidence'] IF (body ->> k) IS NULL]) > 0
            THEN 'missing_field'
        WHEN len([k FOR k IN texts IF json_type(body, k) <> 'VARCHAR']) > 0 THEN 'bad_text'
        WHEN (body ->> 'risk_level') NOT IN ('low', 'medium', 'high') THEN 'bad_risk_level'
        WHEN try_cast(body ->> 'confidence' AS DOUBLE) BETWEEN 0 AND 1 THEN 'valid'
        ELSE 'bad_confidence' END AS outcome
    FROM (
        SELECT *, ['event_summary', 'user_intent', 'risk_explanation'] || if(task = 'rag',
            ['related_incident', 'recommended_action', 'source_document'], []) AS texts
        FROM ({with_answer_body("insight_responses")}) WHERE task IN ('insight', 'rag'))"""

_ANOMALY_ANSWERS = f"""
    SELECT *, if(outcome = 'valid', body, NULL) AS answer
    FROM ({CHECKED_RESPONSES}) JOIN ({ANOMALIES}) USING (event_id)"""

_EXPLAINED_EVENT = """
    response_id, event_id, event_type, timestamp, value, anomaly_score, anomaly_flag,
    answer ->> 'event_summary' AS event_summary, answer ->> 'user_intent' AS user_intent,
    answer ->> 'risk_level' AS risk_level, answer ->> 'risk_explanation' AS risk_explanation,
    (answer ->> 'confidence')::DOUBLE AS confidence"""

INSIGHTS = f"""
    SELECT {_EXPLAINED_EVENT}, outcome = 'valid' AS structured_output_valid,
        'invalid answer: ' || nullif(outcome, 'valid') AS error_message,
        raw_response, llm_model, prompt_version, enrichment_ts
    FROM ({_ANOMALY_ANSWERS}) WHERE task = 'insight'"""

RAG_INSIGHTS = f"""
    SELECT {_EXPLAINED_EVENT}, answer ->> 'related_incident' AS related_incident,
        answer ->> 'recommended_action' AS recommended_action,
        answer ->> 'source_document' AS source_document,
        llm_model, prompt_version, rag_context, raw_response, true AS structured_output_valid,
        '' AS error_message, enrichment_ts
    FROM ({_ANOMALY_ANSWERS}) WHERE task = 'rag' AND outcome = 'valid'"""

VALID_VERDICTS = f"""
    SELECT * FROM (
        SELECT *, try_cast(body ->> 'relevance_score' AS DOUBLE) AS relevance,
            try_cast(body ->> 'groundedness_score' AS DOUBLE) AS groundedness,
            try_cast(body ->> 'completeness_score' AS DOUBLE) AS completeness,
            body ->> 'hallucination_risk' AS hallucination_risk,
            (body ->> 'hallucination_detected') = 'true' AS hallucination_detected
        FROM ({with_answer_body("judge_responses")}))
    WHERE relevance IN (1, 2, 3, 4, 5) AND groundedness IN (1, 2, 3, 4, 5)
        AND completeness IN (1, 2, 3, 4, 5) AND hallucination_risk IN ('low', 'medium', 'high')
        AND json_type(body, 'hallucination_detected') = 'BOOLEAN'
        AND json_type(body, 'evaluation_summary') = 'VARCHAR'
        AND json_type(body, 'recommended_improvement') = 'VARCHAR'"""

ANSWER_QUALITY = f"""
    SELECT judge_id, response_id, event_id, source_document, related_incident, risk_level,
        relevance::INT AS relevance_score, groundedness::INT AS groundedness_score,
        completeness::INT AS completeness_score,
        round((relevance + groundedness + completeness) / 3, 2) AS overall_quality_score,
        hallucination_risk, hallucination_detected,
        body ->> 'evaluation_summary' AS evaluation_summary,
        body ->> 'recommended_improvement' AS recommended_improvement,
        judge_model, eval_version, evaluation_ts
    FROM ({VALID_VERDICTS}) JOIN ({RAG_INSIGHTS}) USING (response_id)"""
