"""DuckDB SQL equivalents of the queries in ``plans.knowledge``."""

from clickmere.plans.views_sql import CURRENT_SCORES, RUN_TIME, strip_whitespace

CONTEXT_BLOCK = r"'Source: ' || source_doc || E'\n' || chunk_text"

_DOCUMENTS = r"""
    SELECT split_part(file_path, '/', -1) AS source_doc,
        rtrim(split_part(file_path, '/', -2), 's') AS doc_type,
        regexp_replace(file_text, '\r\n?', E'\n', 'g') AS text
    FROM knowledge_files
    WHERE regexp_matches(file_path, '(^|/)(incidents|playbooks)/[^/]*\.md$')
    QUALIFY row_number() OVER (PARTITION BY source_doc ORDER BY modified_ts DESC, file_path) = 1"""

KNOWLEDGE_BASE_BUILD = rf"""
    WITH RECURSIVE packing AS (
        SELECT source_doc, doc_type, '' AS open, []::VARCHAR[] AS done,
            [s FOR s IN [{strip_whitespace("p")} FOR p IN string_split(text, E'\n\n')] IF s <> ''] AS todo
        FROM ({_DOCUMENTS})
        UNION ALL
        SELECT source_doc, doc_type,
            if(fits, concat_ws(E'\n\n', nullif(open, ''), todo[1]), todo[1]),
            if(fits, done, list_append(done, open)), todo[2:]
        FROM (SELECT *, length(open) + length(todo[1]) <= 900 AS fits FROM packing)
        WHERE len(todo) > 0)
    SELECT source_doc[:-4] || '_' || chunk_index AS chunk_id, *, {RUN_TIME} AS created_at
    FROM (
        SELECT source_doc, doc_type, unnest(range(len(done) + 1))::INT AS chunk_index,
            unnest(list_append(done, open)) AS chunk_text
        FROM packing WHERE len(todo) = 0 AND open <> '')"""

KNOWLEDGE_CHUNKS_REFRESH = f"""
    WITH documents AS ({_DOCUMENTS}),
    merged AS (
        SELECT * FROM ({KNOWLEDGE_BASE_BUILD})
        UNION ALL BY NAME
        SELECT * FROM knowledge_chunks ANTI JOIN documents USING (source_doc))
    SELECT source_doc, chunk_index, merged.doc_type, merged.chunk_text,
        CASE WHEN stored.chunk_id IS NULL THEN 'inserted'
            WHEN merged.chunk_id IS NULL THEN 'deleted'
            WHEN (stored.chunk_text, stored.doc_type) <> (merged.chunk_text, merged.doc_type)
                THEN 'updated'
            ELSE 'unchanged' END AS action
    FROM knowledge_chunks AS stored FULL JOIN merged USING (source_doc, chunk_index)"""

_EVENT_SEARCH_TERMS = f"""
    SELECT *, [lower(event_type)] || if(anomaly_flag = -1, ['anomaly'], [])
        || if(value >= 60, ['high', 'suspicious', 'fraud', 'repeated'], []) AS query_terms
    FROM ({CURRENT_SCORES})"""

_CHUNKS_PER_TERM_LIST = f"""
    SELECT query_terms, knowledge_chunks.*, list(term) AS found
    FROM (SELECT DISTINCT query_terms, unnest(query_terms) AS term FROM ({_EVENT_SEARCH_TERMS}))
    JOIN knowledge_chunks ON contains(lower(chunk_text), term) GROUP BY ALL"""

RETRIEVAL_TERMS = f"""
    SELECT event_id, query_terms, coalesce(chunks, 0) AS matching_chunks,
        coalesce(docs, 0) AS matching_docs
    FROM ({_EVENT_SEARCH_TERMS}) LEFT JOIN (
        SELECT query_terms, count(*) AS chunks, count(DISTINCT source_doc) AS docs
        FROM ({_CHUNKS_PER_TERM_LIST}) GROUP BY query_terms) USING (query_terms)"""


def build_event_contexts_sql(order_by: str) -> str:
    """Return SQL that builds each event's context from its top 3 documents by ``order_by``."""
    return rf"""
        SELECT event_id, value, anomaly_flag, coalesce(len(docs), 0) AS matching_docs,
            coalesce(docs[:3], []) AS source_docs,
            coalesce(array_to_string(blocks[:3], E'\n\n'), '') AS rag_context
        FROM ({_EVENT_SEARCH_TERMS}) LEFT JOIN (
            SELECT query_terms, list(source_doc ORDER BY {order_by}) AS docs,
                list(block ORDER BY {order_by})[:3] AS blocks
            FROM (
                SELECT query_terms, source_doc, arg_min({CONTEXT_BLOCK}, chunk_index) AS block,
                    len(list_distinct(flatten(list(found)))) AS matched_terms
                FROM ({_CHUNKS_PER_TERM_LIST}) GROUP BY ALL)
            GROUP BY query_terms) USING (query_terms)"""


INCIDENT_CONTEXT_RETRIEVE = f"""
    SELECT event_id, matching_docs, source_docs, rag_context FROM ({build_event_contexts_sql("source_doc")})
    WHERE anomaly_flag = -1 AND value >= 60"""


def _term_counts_sql(table: str, key_col: str, text_col: str) -> str:
    return rf"""
        SELECT {key_col}, term, count(*) AS tf
        FROM (SELECT {key_col}, unnest(regexp_split_to_array(lower({text_col}), '[\s\x0B]')) AS term
            FROM {table})
        WHERE term <> '' GROUP BY ALL"""


_CHUNK_TERM_COUNTS = _term_counts_sql("knowledge_chunks", "chunk_id", "chunk_text")
_QUESTION_TERM_COUNTS = _term_counts_sql(
    "search_questions", "question_id", "query_text"
)

KEYWORD_CHUNK_FILTER = f"""
    SELECT question_id, source_doc, arg_min(chunk_id, chunk_index) AS first_chunk_id,
        count(DISTINCT chunk_id) AS matching_chunks, count(DISTINCT term) AS matched_terms
    FROM ({_QUESTION_TERM_COUNTS})
    JOIN (SELECT *, lower(chunk_text) AS lowered FROM knowledge_chunks) ON contains(lowered, term)
    GROUP BY ALL"""


def _normalized_weights_sql(term_counts_sql: str, key_col: str) -> str:
    return f"""
        SELECT {key_col}, term, tf, df,
            coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY {key_col})), 0), 0) AS weight
        FROM (
            SELECT *, tf * ln(((SELECT count(*) FROM knowledge_chunks) + 1) / (df + 1)) AS raw
            FROM ({term_counts_sql})
            JOIN (SELECT term, count(*) AS df FROM ({_CHUNK_TERM_COUNTS}) GROUP BY term) USING (term))"""


TFIDF_TERM_WEIGHTS = _normalized_weights_sql(_CHUNK_TERM_COUNTS, "chunk_id")

_SIMILARITY_RANK = """row_number() OVER (
    PARTITION BY question_id ORDER BY round(cosine_similarity, 9) DESC, chunk_id)::INT"""

TFIDF_BATCH_SEARCH = f"""
    SELECT question_id, {_SIMILARITY_RANK} AS rank_no, chunk_id, source_doc, cosine_similarity
    FROM (
        SELECT question_id, chunk_id, sum(asked.weight * found.weight) AS cosine_similarity
        FROM ({_normalized_weights_sql(_QUESTION_TERM_COUNTS, "question_id")}) AS asked
        JOIN ({TFIDF_TERM_WEIGHTS}) AS found USING (term) GROUP BY ALL)
    JOIN knowledge_chunks USING (chunk_id)
    WHERE cosine_similarity > 0 QUALIFY rank_no <= 10"""

_IS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)

EMBEDDING_TABLE_BUILD = f"""
    SELECT chunk_id, source_doc, doc_type, chunk_text, embedding
    FROM knowledge_chunks JOIN embedding_responses USING (chunk_id) WHERE {_IS_VALID_EMBEDDING}
    QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY received_ts DESC, call_id DESC) = 1"""

_ALL_SIMILARITIES = f"""
    SELECT question_id, {_SIMILARITY_RANK} AS rank_no, * EXCLUDE (question_id)
    FROM (
        SELECT question_id, query_text, chunk_id, source_doc, doc_type, chunk_text,
            coalesce(list_dot_product(q, c)
                / nullif(sqrt(list_dot_product(q, q)) * sqrt(list_dot_product(c, c)), 0), 0)
                AS cosine_similarity
        FROM (SELECT *, embedding::DOUBLE[] AS q FROM search_questions WHERE {_IS_VALID_EMBEDDING})
        JOIN (SELECT *, embedding::DOUBLE[] AS c FROM ({EMBEDDING_TABLE_BUILD}))
            ON len(q) = len(c))"""

EMBEDDING_SEARCH = f"SELECT * FROM ({_ALL_SIMILARITIES}) WHERE rank_no <= 10"

EMBEDDING_FULL_RANKING = f"""
    SELECT query_text, chunk_id, source_doc, doc_type, chunk_text, cosine_similarity
    FROM ({_ALL_SIMILARITIES}) QUALIFY question_id = max(question_id) OVER ()"""

SEMANTIC_CONTEXT_RETRIEVE = rf"""
    SELECT question_id, list(chunk_id ORDER BY rank_no)[:3] AS chunk_ids,
        arg_min(cosine_similarity, rank_no) AS best_similarity,
        array_to_string(list({CONTEXT_BLOCK} ORDER BY rank_no)[:3], E'\n\n') AS rag_context
    FROM (
        SELECT * FROM ({_ALL_SIMILARITIES})
        QUALIFY rank_no = min(rank_no) OVER (PARTITION BY question_id, source_doc))
    GROUP BY question_id"""

SEARCH_METHOD_OVERLAP = f"""
    SELECT question_id, count(DISTINCT words.chunk_id) AS tfidf_hits,
        count(DISTINCT meaning.chunk_id) AS embedding_hits,
        count(*) FILTER (words.chunk_id = meaning.chunk_id) AS shared_chunks,
        count(DISTINCT words.source_doc) FILTER (words.source_doc = meaning.source_doc)
            AS shared_docs,
        bool_or(words.chunk_id = meaning.chunk_id) FILTER (words.rank_no + meaning.rank_no = 2)
            AS same_top_chunk
    FROM search_questions
    LEFT JOIN ({TFIDF_BATCH_SEARCH}) AS words USING (question_id)
    LEFT JOIN ({EMBEDDING_SEARCH}) AS meaning USING (question_id)
    GROUP BY question_id"""

HYBRID_SEARCH = f"""
    SELECT question_id, row_number() OVER (
            PARTITION BY question_id ORDER BY fusion_score DESC, chunk_id)::INT AS rank_no,
        * EXCLUDE (question_id)
    FROM (
        SELECT question_id, chunk_id, source_doc, words.rank_no AS word_rank,
            meaning.rank_no AS meaning_rank,
            coalesce(1 / (60 + word_rank), 0) + coalesce(1 / (60 + meaning_rank), 0) AS fusion_score
        FROM ({TFIDF_BATCH_SEARCH}) AS words
        FULL JOIN ({EMBEDDING_SEARCH}) AS meaning USING (question_id, chunk_id, source_doc))
    QUALIFY rank_no <= 10"""

ADHOC_VECTOR_SEARCH = """
    WITH asked AS (
        SELECT len(embedding)::INT AS embedding_length, query_text, embedding::DOUBLE[] AS q
        FROM search_questions
        WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        QUALIFY row_number() OVER (PARTITION BY embedding_length ORDER BY question_id) = 1),
    found AS (
        SELECT len(embedding)::INT AS embedding_length, chunk_id, embedding::DOUBLE[] AS c
        FROM embedding_responses WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        QUALIFY row_number() OVER (
            PARTITION BY embedding_length, chunk_id ORDER BY received_ts DESC, call_id DESC) = 1)
    SELECT embedding_length, query_text, chunk_id, source_doc, doc_type, chunk_text,
        coalesce(list_dot_product(q, c)
            / nullif(sqrt(list_dot_product(q, q)) * sqrt(list_dot_product(c, c)), 0), 0)
            AS cosine_similarity
    FROM asked JOIN found USING (embedding_length) JOIN knowledge_chunks USING (chunk_id)"""
