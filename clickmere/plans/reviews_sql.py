"""DuckDB SQL equivalents of the queries in ``plans.reviews``."""

from clickmere.operators.reviews import AUTO_ANALYST, AUTO_NOTES
from clickmere.plans.enrichment_sql import LATEST_RAG_INSIGHTS
from clickmere.plans.views_sql import (
    ANOMALIES,
    CURRENT_SCORES,
    RAG_INSIGHTS,
    RUN_TIME,
    utc_date,
)

_FINDING_COLUMNS = "event_id, risk_level, confidence, related_incident"
_REVIEW_COLUMNS = "review_status, review_priority, reviewer_notes, reviewed_by, review_created_ts, reviewed_ts"

_IMPACT_METRICS = f"""
    CASE risk_level WHEN 'high' THEN 5000 WHEN 'medium' THEN 1500 ELSE 250 END::DOUBLE
        AS estimated_revenue_at_risk,
    CASE risk_level WHEN 'high' THEN 250 WHEN 'medium' THEN 75 ELSE 10 END
        AS affected_sessions_estimate,
    confidence * 100 + CASE risk_level WHEN 'high' THEN 50 WHEN 'medium' THEN 25 ELSE 5 END
        AS priority_score,
    CASE WHEN risk_level = 'high' OR priority_score >= 100 THEN 'escalate_to_operations'
        WHEN risk_level = 'medium' THEN 'monitor_and_review' ELSE 'log_only'
    END AS recommended_escalation,
    {RUN_TIME} AS impact_simulation_ts"""


def _new_reviews_sql(insights_sql: str) -> str:
    return f"""
        SELECT *, sha256(response_id || ':' || event_id) AS review_id, 'pending' AS review_status,
            if(risk_level = 'high', 'urgent', 'normal') AS review_priority, '' AS reviewer_notes,
            '' AS reviewed_by, {RUN_TIME} AS review_created_ts, NULL::TIMESTAMPTZ AS reviewed_ts
        FROM ({insights_sql}) WHERE risk_level IN ('medium', 'high')"""


REVIEWS_FOR_RISKY_ANSWERS = _new_reviews_sql(RAG_INSIGHTS)

REVIEW_QUEUE_BUILD = f"""
    SELECT response_id, review_id, {_FINDING_COLUMNS}, recommended_action, {_REVIEW_COLUMNS}
    FROM ({REVIEWS_FOR_RISKY_ANSWERS})"""

REVIEW_QUEUE_TOP_UP = f"""
    SELECT event_id, response_id, review_id, risk_level, confidence, {_REVIEW_COLUMNS}
    FROM ({_new_reviews_sql(LATEST_RAG_INSIGHTS)}) ANTI JOIN review_queue USING (event_id)"""

REVIEW_AUTO_DECIDE = f"""
    SELECT review_id, {_FINDING_COLUMNS}, recommended_action, status AS review_status, review_priority,
        CASE risk_level WHEN 'high' THEN '{AUTO_NOTES["high"]}'
            WHEN 'medium' THEN '{AUTO_NOTES["medium"]}' ELSE reviewer_notes END AS reviewer_notes,
        if(status IN ('approved', 'escalated'), '{AUTO_ANALYST}', reviewed_by) AS reviewed_by,
        review_created_ts,
        if(status IN ('approved', 'escalated'), {RUN_TIME}, reviewed_ts) AS reviewed_ts
    FROM (
        SELECT *, CASE review_status || ' ' || risk_level WHEN 'pending high' THEN 'escalated'
            WHEN 'pending medium' THEN 'approved' ELSE review_status END AS status
        FROM review_queue)"""

REVIEW_DECISIONS_MERGE = """
    SELECT q.review_id, event_id,
        if(decision_id IS NULL, q.review_status, d.review_status) AS review_status, review_priority,
        if(decision_id IS NULL, q.reviewer_notes, d.reviewer_notes) AS reviewer_notes,
        if(decision_id IS NULL, q.reviewed_by, d.reviewed_by) AS reviewed_by, review_created_ts,
        coalesce(d.reviewed_ts, q.reviewed_ts) AS reviewed_ts, decision_id AS applied_decision_id
    FROM review_queue AS q LEFT JOIN review_decisions AS d
        ON q.review_id = d.review_id AND d.review_status IN ('approved', 'escalated', 'dismissed')
        AND d.reviewed_ts > coalesce(q.reviewed_ts, '-infinity')
    QUALIFY row_number() OVER (
        PARTITION BY q.review_id ORDER BY d.reviewed_ts DESC, decision_id DESC) = 1"""

PENDING_REVIEWS = f"""
    SELECT review_id,
        row_number() OVER (ORDER BY review_priority <> 'urgent', review_created_ts, review_id)
            AS queue_position,
        {_FINDING_COLUMNS}, recommended_action, review_priority, review_created_ts
    FROM review_queue WHERE review_status = 'pending'"""

REVIEW_TURNAROUND = f"""
    SELECT * EXCLUDE (waits), waits[(timed_reviews + 1) // 2] AS median_seconds,
        waits[(timed_reviews * 9 + 9) // 10] AS p90_seconds, waits[-1] AS max_seconds
    FROM (
        SELECT review_priority, review_status, count(*) AS reviews,
            count(*) FILTER (wait >= 0) AS timed_reviews,
            list_sort(list(wait // 1000000) FILTER (wait >= 0)) AS waits
        FROM (
            SELECT *, epoch_us(if(review_status = 'pending', {RUN_TIME}, reviewed_ts))
                - epoch_us(review_created_ts) AS wait
            FROM review_queue)
        GROUP BY ALL)"""

REVIEW_BACKLOG_DAILY = f"""
    WITH lives AS (
        SELECT review_priority, {utc_date("review_created_ts")} AS first_day,
            if(review_status = 'pending', NULL, greatest(first_day, {utc_date("reviewed_ts")}))
                AS last_day
        FROM review_queue)
    SELECT review_priority, queue_date, count(*) FILTER (first_day = queue_date) AS opened,
        count(*) FILTER (last_day = queue_date) AS closed,
        count(*) FILTER (last_day IS NULL OR last_day > queue_date) AS open_reviews
    FROM (SELECT DISTINCT review_priority, unnest([first_day, last_day]) AS queue_date FROM lives)
    JOIN lives USING (review_priority) WHERE first_day <= queue_date GROUP BY ALL"""

OUTDATED_REVIEWS = f"""
    SELECT review_id, event_id, review_priority, review_queue.anomaly_score AS queued_score,
        latest.anomaly_score, run_id, inference_ts
    FROM review_queue JOIN ({CURRENT_SCORES}) AS latest USING (event_id)
    WHERE review_status = 'pending' AND latest.anomaly_flag <> -1"""

AUTO_DECISION_AGREEMENT = f"""
    SELECT llm_model, risk_level, count(*) AS decided_reviews,
        count(*) FILTER (review_status = 'approved') AS approved,
        count(*) FILTER (review_status = 'escalated') AS escalated,
        count(*) FILTER (review_status = 'dismissed') AS dismissed,
        if(risk_level = 'high', escalated, approved) / decided_reviews AS agreement_rate
    FROM review_queue
    WHERE review_status IN ('approved', 'escalated', 'dismissed')
        AND risk_level IN ('high', 'medium') AND reviewed_by IS DISTINCT FROM '{AUTO_ANALYST}'
    GROUP BY llm_model, risk_level"""

REVIEW_CASE_GROUPS = f"""
    WITH RECURSIVE
    memberships AS (
        SELECT review_id, unnest([
            'event ' || event_id,
            {utc_date("review_created_ts")} || ' ' || nullif(source_document, '')]) AS link
        FROM review_queue),
    labels(review_id, case_id) USING KEY (review_id) AS (
        SELECT review_id, review_id FROM review_queue
        UNION ALL
        SELECT known.review_id, min(offer)
        FROM (
            SELECT link, min(case_id) AS offer
            FROM labels JOIN memberships USING (review_id) GROUP BY link)
        JOIN memberships USING (link) JOIN recurring.labels AS known USING (review_id)
        WHERE offer < known.case_id GROUP BY known.review_id)
    SELECT *, count(*) OVER (PARTITION BY case_id) AS case_size FROM labels"""

ANOMALY_AUDIT_TRAIL = f"""
    SELECT event_id, run_id, anomaly_score,
        (SELECT count(DISTINCT run_id) FROM scored_events WHERE event_id = a.event_id)
            AS scoring_runs,
        (SELECT count(DISTINCT response_id) FROM insight_responses
            WHERE event_id = a.event_id AND task = 'insight') AS insight_calls,
        (SELECT count(DISTINCT response_id) FROM insight_responses
            WHERE event_id = a.event_id AND task = 'rag') AS rag_calls,
        (SELECT count(DISTINCT judge_id) FROM judge_responses JOIN insight_responses
            USING (response_id) WHERE event_id = a.event_id AND task = 'rag') AS judge_calls,
        (SELECT count(*) FROM review_queue WHERE event_id = a.event_id) AS reviews,
        (SELECT review_status FROM review_queue WHERE event_id = a.event_id
            ORDER BY review_created_ts DESC, review_id DESC LIMIT 1) AS review_status
    FROM ({ANOMALIES}) AS a"""

BUSINESS_IMPACT_BUILD = f"""
    SELECT review_id, {_FINDING_COLUMNS}, review_status, {_IMPACT_METRICS} FROM review_queue"""

IMPACT_BY_INCIDENT = f"""
    SELECT lower(trim(coalesce(related_incident, ''), ' ')) AS incident, count(*) AS reviews,
        count(DISTINCT event_id) AS event_count, sum(estimated_revenue_at_risk) AS revenue_at_risk,
        sum(affected_sessions_estimate)::BIGINT AS affected_sessions,
        count(*) FILTER (recommended_escalation = 'escalate_to_operations') AS escalations,
        first(review_id ORDER BY priority_score DESC NULLS LAST, review_id) AS top_review_id
    FROM ({BUSINESS_IMPACT_BUILD}) GROUP BY incident"""

OPS_ASSISTANT_CONTEXT = rf"""
    SELECT recommended_escalation, (place + 49) // 50 AS page_no, count(*) AS reviews,
        string_agg(E'\n' || lines || E'\n', E'\n' ORDER BY place) AS ops_context
    FROM (
        SELECT recommended_escalation,
            row_number() OVER (PARTITION BY recommended_escalation
                ORDER BY priority_score DESC NULLS LAST, review_id) AS place,
            concat_ws(E'\n',
                'Event ID: ' || event_id,
                'Risk Level: ' || coalesce(risk_level, 'None'),
                'Confidence: ' || coalesce(confidence::TEXT::DECIMAL(18, 2)::TEXT, 'None'),
                'Related Incident: ' || coalesce(related_incident, 'None'),
                'Review Status: ' || review_status,
                'Estimated Revenue at Risk: ' || estimated_revenue_at_risk::DECIMAL(18, 2),
                'Affected Sessions Estimate: ' || affected_sessions_estimate,
                'Priority Score: ' || coalesce(priority_score::TEXT::DECIMAL(18, 2)::TEXT, 'None'),
                'Recommended Escalation: ' || recommended_escalation) AS lines
        FROM ({BUSINESS_IMPACT_BUILD}))
    GROUP BY ALL"""

ANOMALY_TO_IMPACT_WORKFLOW = f"""
    SELECT response_id, {_FINDING_COLUMNS},
        if(risk_level = 'high', 'escalated', 'approved') AS review_status, review_priority,
        {_IMPACT_METRICS}
    FROM ({REVIEWS_FOR_RISKY_ANSWERS})"""
