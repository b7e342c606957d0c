"""Explicit input table schemas, so that no job depends on schema inference."""

EVENT_COLUMNS = ("event_id", "event_type", "timestamp", "value")
SCORED_COLUMNS = (*EVENT_COLUMNS, "anomaly_score", "anomaly_flag")
POSITION_COLUMNS = ("msg_partition", "msg_offset")

INPUT_SCHEMAS = {
    "topic_messages": """
        msg_offset bigint, msg_partition bigint, msg_key string, payload binary,
        broker_ts timestamp""",
    "bronze_events": "event_id string, event_type string, timestamp timestamp, value string",
    "scored_events": """
        event_id string, event_type string, timestamp timestamp, value double,
        anomaly_score double, anomaly_flag int, true_label int, inference_ts timestamp,
        run_id string""",
    "forest_nodes": """
        model_version bigint, tree_index bigint, node_index bigint, feature string,
        split_value double, left_index bigint, right_index bigint, sample_count bigint,
        max_samples bigint, score_offset double""",
    "knowledge_files": "file_path string, file_text string, modified_ts timestamp",
    "knowledge_chunks": """
        chunk_id string, source_doc string, doc_type string, chunk_index int, chunk_text string,
        created_at timestamp""",
    "embedding_responses": """
        call_id bigint, chunk_id string, embedding array<float>, received_ts timestamp""",
    "search_questions": "question_id bigint, query_text string, embedding array<float>",
    "insight_responses": """
        response_id bigint, event_id string, task string, llm_model string,
        prompt_version string, rag_context string, raw_response string,
        enrichment_ts timestamp""",
    "judge_responses": """
        judge_id bigint, response_id bigint, judge_model string, eval_version string,
        raw_response string, evaluation_ts timestamp""",
    "review_queue": """
        review_id string, event_id string, event_type string, timestamp timestamp, value double,
        anomaly_score double, anomaly_flag int, event_summary string, user_intent string,
        risk_level string, risk_explanation string, confidence double, related_incident string,
        recommended_action string, source_document string, llm_model string,
        prompt_version string, enrichment_ts timestamp, review_status string,
        review_priority string, reviewer_notes string, reviewed_by string,
        review_created_ts timestamp, reviewed_ts timestamp""",
    "review_decisions": """
        decision_id bigint, review_id string, review_status string, reviewer_notes string,
        reviewed_by string, reviewed_ts timestamp""",
}
