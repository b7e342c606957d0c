"""DuckDB reference queries for ``plans.enrichment``."""

from string import Formatter

from clickmere.operators import prompts
from clickmere.plans.knowledge_sql import CONTEXT_BLOCK, build_event_contexts_sql
from clickmere.plans.views_sql import (
    ANOMALIES,
    CHECKED_RESPONSES,
    INSIGHTS,
    ANSWER_QUALITY,
    RAG_INSIGHTS,
    RUN_TIME,
    VALID_VERDICTS,
    strip_whitespace,
)


def _render_template_sql(template: str) -> str:
    parts = (
        f"$${text}$$, {name or 'NULL'}"
        for text, name, _, _ in Formatter().parse(template)
    )
    return f"concat({', '.join(parts)})"


def _format_six_decimals(number: str) -> str:
    return f"if(signbit({number}), '-', '') || abs({number})::VARCHAR::DECIMAL(38, 6)"


_EVENT_BLOCKS = rf"""
    SELECT event_id, concat_ws(E'\n',
        'event_id: ' || event_id,
        'event_type: ' || event_type,
        'timestamp: ' || strftime(make_timestamp(epoch_us(timestamp)), '%Y-%m-%d %H:%M:%S.%f'),
        'value: ' || {_format_six_decimals("value")},
        'anomaly_score: ' || {_format_six_decimals("anomaly_score")},
        'anomaly_flag: ' || anomaly_flag) AS event_block
    FROM ({ANOMALIES})"""

INSIGHT_PROMPTS = f"""
    SELECT *, {_render_template_sql(prompts.INSIGHT_SYSTEM_PROMPT)} AS system_prompt,
        {_render_template_sql(prompts.INSIGHT_TEMPLATE)} AS user_prompt
    FROM ({_EVENT_BLOCKS})"""

RAG_PROMPTS = rf"""
    WITH context AS (
        SELECT array_to_string(
            list({CONTEXT_BLOCK} ORDER BY source_doc, chunk_index)[:3], E'\n\n')
        FROM knowledge_chunks WHERE contains(lower(chunk_text), 'click'))
    SELECT *, {_render_template_sql(prompts.RAG_TEMPLATE)} AS prompt
    FROM (SELECT *, coalesce((FROM context), '') AS rag_context FROM ({_EVENT_BLOCKS}))"""

INCIDENT_RAG_PROMPTS = f"""
    SELECT event_id, event_block, rag_context, {_render_template_sql(prompts.RAG_TEMPLATE)} AS prompt
    FROM ({_EVENT_BLOCKS})
    JOIN ({build_event_contexts_sql("matched_terms DESC, source_doc")}) USING (event_id)"""

JUDGE_PROMPTS = rf"""
    SELECT *, {_render_template_sql(prompts.JUDGE_TEMPLATE)} AS prompt
    FROM (
        SELECT response_id, event_id, concat_ws(E'\n\n',
            E'Event summary:\n' || event_summary,
            E'Risk explanation:\n' || risk_explanation,
            E'Related incident:\n' || related_incident,
            E'Recommended action:\n' || recommended_action,
            E'Source document:\n' || source_document,
            E'Retrieved RAG context:\n' || coalesce(rag_context, 'None'),
            E'Raw model response:\n' || raw_response) AS answer_block
        FROM ({RAG_INSIGHTS}))"""

ANOMALY_ENRICH = INSIGHTS

RAG_ENRICH = RAG_INSIGHTS

ENRICHMENT_BACKLOG = f"""
    SELECT event_id, anomaly_score, count(response_id) AS failed_attempts,
        max(enrichment_ts) AS last_attempt_ts
    FROM ({ANOMALIES})
    LEFT JOIN (SELECT * FROM ({CHECKED_RESPONSES}) WHERE task = 'insight') USING (event_id)
    GROUP BY ALL HAVING count(*) FILTER (outcome = 'valid') = 0"""

LATEST_ENRICHED = f"""
    SELECT row_number() OVER (ORDER BY enrichment_ts DESC, response_id DESC)::INT AS rank_no,
        response_id, event_id, anomaly_score, event_summary, risk_level, confidence,
        structured_output_valid, enrichment_ts
    FROM ({INSIGHTS}) QUALIFY rank_no <= 20"""

ENRICHMENT_VALIDITY_RATE = f"""
    SELECT count(*) AS total_rows, count(*) FILTER (structured_output_valid) AS valid_outputs,
        round(10000 * valid_outputs / nullif(total_rows, 0)) / 100
            AS structured_output_validity_pct
    FROM ({INSIGHTS})"""

ENRICHMENT_EVAL_LOG = f"""
    SELECT 'evaluation-20250408T000000Z' AS run_id, {RUN_TIME} AS run_timestamp,
        llm_model, prompt_version, count(*) AS total_rows, count(confidence) AS valid_outputs,
        total_rows - valid_outputs AS invalid_outputs,
        100 * valid_outputs / total_rows AS structured_output_validity_pct,
        coalesce(avg(confidence), 0) AS avg_confidence,
        coalesce(min(confidence), 0) AS min_confidence,
        coalesce(max(confidence), 0) AS max_confidence
    FROM ({INSIGHTS}) GROUP BY llm_model, prompt_version"""

RESPONSE_FAILURE_REASONS = f"""
    SELECT task, llm_model, prompt_version, outcome, count(*) AS responses,
        count(*) FILTER (regexp_matches({strip_whitespace("raw_response")}, '^```|```$')) AS fenced
    FROM ({CHECKED_RESPONSES}) GROUP BY ALL"""

_IS_LATEST_ANSWER = """
    row_number() OVER (PARTITION BY event_id ORDER BY enrichment_ts DESC, response_id DESC) = 1"""

LATEST_RAG_INSIGHTS = f"SELECT * FROM ({RAG_INSIGHTS}) QUALIFY {_IS_LATEST_ANSWER}"

RAG_RISK_SHIFT = f"""
    SELECT plain.risk_level AS plain_risk, rag.risk_level AS rag_risk, count(*) AS event_count,
        avg(plain.confidence) AS avg_plain_confidence, avg(rag.confidence) AS avg_rag_confidence
    FROM (
        SELECT * FROM ({INSIGHTS}) WHERE structured_output_valid QUALIFY {_IS_LATEST_ANSWER}
    ) AS plain
    JOIN ({LATEST_RAG_INSIGHTS}) AS rag USING (event_id) GROUP BY ALL"""

RAG_CITATION_CHECK = rf"""
    SELECT response_id, event_id, source_document, list_unique(shown)::INT AS shown_docs,
        CASE WHEN list_contains(shown, source_document) THEN 'shown'
            WHEN source_document IN (SELECT source_doc FROM knowledge_chunks) THEN 'known_not_shown'
            ELSE 'unknown' END AS verdict
    FROM (
        SELECT *, [line[9:] FOR line IN string_split(coalesce(rag_context, ''), E'\n')
            IF starts_with(line, 'Source: ')] AS shown
        FROM ({RAG_INSIGHTS}))"""

KNOWLEDGE_USAGE = rf"""
    WITH answers AS MATERIALIZED ({RAG_INSIGHTS}),
    lines AS (SELECT response_id, unnest(string_split(rag_context, E'\n')) AS line FROM answers)
    SELECT source_doc, count(*) AS chunks,
        (SELECT count(DISTINCT response_id) FROM lines WHERE line = 'Source: ' || source_doc)
            AS times_shown,
        (SELECT count(*) FROM answers WHERE source_document = source_doc) AS times_cited,
        (SELECT max(enrichment_ts) FROM answers WHERE source_document = source_doc) AS last_cited_ts
    FROM knowledge_chunks GROUP BY source_doc"""

JUDGE_CONSISTENCY = f"""
    SELECT judge_model, count(*) AS regraded_answers, avg(spread) AS avg_quality_spread,
        max(spread) AS max_quality_spread, avg((findings = 1)::INT) AS hallucination_agreement
    FROM (
        SELECT judge_model, max(overall) - min(overall) AS spread,
            count(DISTINCT hallucination_detected) AS findings
        FROM (
            SELECT *, round((relevance + groundedness + completeness) / 3, 2) AS overall
            FROM ({VALID_VERDICTS}))
        GROUP BY judge_model, response_id HAVING count(*) > 1)
    GROUP BY judge_model"""

JUDGE_QUALITY_EVAL = f"{ANSWER_QUALITY} ORDER BY overall_quality_score DESC, judge_id"

JUDGE_SUMMARY = f"""
    SELECT count(*) AS evaluated_outputs,
        round(avg(relevance_score * 100)) / 100 AS avg_relevance_score,
        round(avg(groundedness_score * 100)) / 100 AS avg_groundedness_score,
        round(avg(completeness_score * 100)) / 100 AS avg_completeness_score,
        round(avg(round(overall_quality_score * 100))) / 100 AS avg_overall_quality_score,
        count(*) FILTER (hallucination_detected) AS hallucination_flags
    FROM ({ANSWER_QUALITY})"""

_LATEST_VERDICTS = f"""
    SELECT * FROM ({ANSWER_QUALITY}) QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY evaluation_ts DESC, judge_id DESC) = 1"""

QUALITY_BY_SOURCE_DOCUMENT = f"""
    SELECT source_document, count(*) AS judged_answers, count(DISTINCT event_id) AS event_count,
        avg(groundedness_score) AS avg_groundedness,
        avg(overall_quality_score) AS avg_overall_quality,
        avg(hallucination_detected::INT) AS hallucination_rate
    FROM ({_LATEST_VERDICTS}) GROUP BY source_document"""

CONFIDENCE_CALIBRATION = f"""
    SELECT llm_model, len([k FOR k IN range(1, 10) IF k / 10 <= confidence])::INT
            AS confidence_band,
        count(*) AS answers, avg(confidence) AS avg_confidence, count(judge_id) AS judged_answers,
        avg(overall_quality_score) AS avg_overall_quality,
        avg(hallucination_detected::INT) AS hallucination_rate
    FROM ({RAG_INSIGHTS}) LEFT JOIN ({_LATEST_VERDICTS}) USING (response_id) GROUP BY ALL"""
