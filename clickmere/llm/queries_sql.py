"""DuckDB reference queries that independently check the SQL-expressible parts of ``queries``."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, url, coalesce(html, '') AS payload,
            unhex(sha1(payload))::BIT::VARCHAR AS bits
        FROM pages),
    originals AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(list_transform(range(32), lambda digit:
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * digit + 1, 5))::INT]
        ), '') AS payload_digest,
        if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
        if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to, url
    FROM originals"""

BASE_QUALITY_MEASURES = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(whole, chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
            unnest(list_transform(range(1, len(words) - 3),
                lambda i: array_to_string(words[i : i + 4], ' '))) AS content
        FROM texts),
    covered AS (
        SELECT doc_id, unnest(range(place, place + 5)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)),
    repeats AS (SELECT doc_id, count(DISTINCT word) AS n FROM covered GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)"""

NEAR_DUPLICATE_DOCUMENTS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words), 2)),
            lambda i: array_to_string(words[i : i + 1], ' '))) AS shingle
        FROM texts WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reachable AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
        min(other) AS component_id, doc_id = min(other) AS kept
    FROM reachable r GROUP BY doc_id"""
