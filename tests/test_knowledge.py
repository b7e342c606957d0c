"""The knowledge base, and searching it by keywords and TF-IDF."""

import struct

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from clickmere.errors import SchemaMismatchError
from clickmere.jobs import knowledge as jobs
from clickmere.operators import joins, keywords, tfidf
from clickmere.plans import knowledge as plans
from clickmere.plans.knowledge_sql import KEYWORD_CHUNK_FILTER, TFIDF_BATCH_SEARCH
from clickmere.sources.inputs import read_input
from tests.comparison import assert_same_rows, final_plan, run_sql
from tests.rows import (
    NOW,
    timestamp_at,
    chunk,
    prediction,
    collect_dicts,
    collect_sorted_tuples,
)


def murmur3(data, seed=42):
    """Compute the standard 32-bit x86 MurmurHash3 of ``data``."""

    def mul32(a, b):
        return a * b % 2**32

    def rotl32(x, bits):
        return (x << bits | x >> 32 - bits) % 2**32

    state = seed
    for index, (word,) in enumerate(
        struct.iter_unpack("<I", data + bytes(-len(data) % 4))
    ):
        state ^= mul32(rotl32(mul32(word, 0xCC9E2D51), 15), 0x1B873593)
        if index < len(data) // 4:
            state = (rotl32(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = mul32(state ^ state >> 16, 0x85EBCA6B)
    state = mul32(state ^ state >> 13, 0xC2B2AE35)
    return state ^ state >> 16


def reference_tfidf_vectors(texts, corpus):
    """Compute the expected L2-normalized hashed TF-IDF vector for each text with NumPy."""

    def count_terms(text):
        normalized = (
            text.lower().translate(dict.fromkeys(range(9, 14), " ")).rstrip(" ")
        )
        tokens = normalized.split(" ") if normalized or not text else []
        return np.bincount(
            [murmur3(token.encode()) % 256 for token in tokens], minlength=256
        )

    doc_freq = sum(count_terms(text) > 0 for text in corpus)
    weights = np.array([count_terms(text) for text in texts]) * np.log(
        (len(corpus) + 1) / (doc_freq + 1)
    )
    return weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(1e-300)


@pytest.fixture(params=[keywords.MAX_SCANNED_TERMS, 0], ids=["scanned", "joined"])
def either_matcher(request, monkeypatch):
    monkeypatch.setattr(keywords, "MAX_SCANNED_TERMS", request.param)


def test_build_uses_latest_markdown_file_per_name_from_known_folders(frame, lake):
    files = [
        ("kb/incidents/twice.md", "older", NOW),
        ("kb/playbooks/twice.md", "newer", timestamp_at(days=1)),
        ("kb/playbooks/tied.md", "greater path", NOW),
        ("kb/incidents/tied.md", "smaller path", NOW),
        ("incidents/a.md.md", "x" * 901 + "\n\nend", NOW),
        ("kb/incidents/blank.md", " \n\n", NOW),
        ("kb/incidents/deeper/no.md", "text", NOW),
        ("kb/incidents/no.md.bak", "text", NOW),
        ("no.md", "text", NOW),
    ]
    chunks_df = jobs.build_knowledge_base(lake, frame("knowledge_files", files), NOW)
    assert collect_sorted_tuples(chunks_df, "chunk_id", "doc_type", "chunk_text") == [
        ("a.md_0", "incident", ""),
        ("a.md_1", "incident", "x" * 901),
        ("a.md_2", "incident", "end"),
        ("tied_0", "incident", "smaller path"),
        ("twice_0", "playbook", "newer"),
    ]

    lake.chunks.replace(chunks_df.drop("doc_type"))
    with pytest.raises(SchemaMismatchError):
        jobs.build_knowledge_base(lake, frame("knowledge_files", files), NOW)


def test_refresh_replaces_changed_documents_and_is_idempotent(frame, lake):
    names = ("same.md", "shorter.md", "emptied.md", "moved.md", "untouched.md")
    existing_chunks = [chunk(name, 0, "old") for name in names] + [
        chunk("shorter.md", 1, "old")
    ]
    lake.chunks.replace(frame("knowledge_chunks", existing_chunks))
    texts = {"same": "old", "shorter": "new", "emptied": "", "added": "new"}
    rows = [(f"incidents/{name}.md", text, NOW) for name, text in texts.items()]
    files_df = frame("knowledge_files", rows + [("playbooks/moved.md", "old", NOW)])

    refresh_time = timestamp_at(days=1)
    changes_df = jobs.refresh_knowledge_base(lake, files_df, refresh_time)
    assert collect_sorted_tuples(
        changes_df, "chunk_id", "action", "chunk_text", "created_at"
    ) == [
        ("added_0", "inserted", "new", refresh_time),
        ("emptied_0", "deleted", None, None),
        ("moved_0", "updated", "old", refresh_time),
        ("same_0", "unchanged", "old", NOW),
        ("shorter_0", "updated", "new", refresh_time),
        ("shorter_1", "deleted", None, None),
        ("untouched_0", "unchanged", "old", NOW),
    ]
    rerun_df = jobs.refresh_knowledge_base(lake, files_df, timestamp_at(days=2))
    assert collect_sorted_tuples(rerun_df, "action") == [("unchanged",)] * 5


def test_terms_match_as_literal_substrings(frame, either_matcher):
    texts = [
        "Under REVIEW",
        "a.*b (c)",
        "",
        "double click here",
        "ÄRGER x",
        "misunderstanding",
    ]
    chunks = [chunk(f"{i % 2}.md", i, text) for i, text in enumerate(texts)]
    term_lists = [
        ["view", "under", "view"],
        [".*", "(c", "[x"],
        ["click ", "e click", "click there"],
        [""],
        [" "],
        ["ärger "],
        ["understanding", "understandable"],
        ["view", *(f"absent{n}" for n in range(63)), "under", "x"],
        [],
    ]
    searches_df = frame("search int, query_terms array<string>", enumerate(term_lists))
    matches_df = keywords.find_matching_documents(
        frame("knowledge_chunks", chunks), searches_df, "search"
    )

    expected = []
    for search_id, terms in enumerate(term_lists):
        for document in ("0.md", "1.md"):
            doc_chunks = [
                (row[0], row[4].lower()) for row in chunks if row[1] == document
            ]
            hits = {
                (chunk_id, term)
                for chunk_id, text in doc_chunks
                for term in terms
                if term in text
            }
            if hits:
                chunk_ids, matched_terms = map(set, zip(*hits))
                expected.append(
                    (
                        search_id,
                        document,
                        min(chunk_ids),
                        len(chunk_ids),
                        len(matched_terms),
                    )
                )
    assert collect_sorted_tuples(matches_df) == expected


@pytest.mark.parametrize(
    "max_rows", [joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_partition_size_stays_bounded_with_many_matches(
    frame, either_matcher, monkeypatch, max_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(keywords, "PAIRS_PER_TASK", 1_000)
    chunks = [chunk("long.md", i, "fraud") for i in range(2_000)]
    chunks += [chunk(f"{i // 4}.md", i % 4, "fraud") for i in range(4_000)]
    searches_df = frame(
        "search int, query_terms array<string>", [(n, ["fraud"]) for n in range(10)]
    )
    matches_df = keywords._match_terms_to_chunks(
        frame("knowledge_chunks", chunks), searches_df, "search", True
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            matches_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) <= 2_000


def test_matches_are_aggregated_across_sections_of_long_document(frame, either_matcher):
    texts = {9: "fraud", 10: "fraud", 40: "click", 99: "click fraud alert"}
    chunks = [chunk("long.md", i, texts.get(i, "none")) for i in range(100)]
    chunks += [chunks[40], ("unplaced", None, "incident", None, "fraud", NOW)]
    term_lists = [["fraud", "click", "absent"], ["click", "alert"], ["absent"]]
    searches_df = frame("search int, query_terms array<string>", enumerate(term_lists))
    matches_df = keywords.find_matching_documents(
        frame("knowledge_chunks", chunks), searches_df, "search"
    )
    assert collect_sorted_tuples(matches_df) == [
        (0, None, "unplaced", 1, 1),
        (0, "long.md", "long_9", 4, 2),
        (1, "long.md", "long_40", 2, 2),
    ]
    plan = final_plan(matches_df)
    assert plan.count("Exchange hashpartitioning(source_doc") == 1
    assert plan.count("Exchange hashpartitioning(search") == 1


def test_contexts_include_first_match_from_first_three_documents(frame):
    chunks = [
        chunk(f"{name}.md", i, f"Fraud {name}{i}") for name in "daCb" for i in (10, 2)
    ]
    events = [prediction("high", value=60.0), prediction("low", value=59.9)]
    chunks_df = frame("knowledge_chunks", chunks)
    contexts_df = keywords.build_event_contexts(
        frame("scored_events", events), chunks_df
    )
    context = (
        "Source: C.md\nFraud C2\n\nSource: a.md\nFraud a2\n\nSource: b.md\nFraud b2"
    )
    assert collect_sorted_tuples(contexts_df) == [
        ("high", 4, ["C.md", "a.md", "b.md"], context),
        ("low", 0, [], ""),
    ]
    assert (
        keywords.build_keyword_context(frame("knowledge_chunks", chunks), "click") == ""
    )


def test_contexts_can_rank_documents_by_matched_term_count(frame):
    texts = {
        "a": ["click"] * 3,
        "b": ["click"],
        "y": ["fraud", "High"],
        "z": ["high click fraud"],
    }
    chunks = [
        chunk(f"{name}.md", *indexed_text)
        for name in texts
        for indexed_text in enumerate(texts[name])
    ]
    events_df = frame(
        "scored_events", [prediction("high", value=60.0), prediction("low")]
    )
    chunks_df = frame("knowledge_chunks", chunks)
    contexts_df = keywords.build_event_contexts(
        events_df, chunks_df, most_terms_first=True
    )
    assert collect_sorted_tuples(contexts_df, "event_id", "source_docs") == [
        ("high", ["z.md", "y.md", "a.md"]),
        ("low", ["a.md", "b.md", "z.md"]),
    ]


def test_refresh_invalidates_stale_embeddings_and_updates_tfidf_index(
    spark, frame, tmp_path, configure
):
    names = ("same", "moved", "changed", "emptied")
    files = {
        "playbooks/moved": "fraud",
        "incidents/changed": "click",
        "incidents/emptied": "",
    }
    tables = {
        "knowledge_chunks": [chunk(f"{name}.md", 0, "fraud") for name in names],
        "embedding_responses": [
            (i, f"{name}_0", [1.0] * 64, NOW) for i, name in enumerate(names)
        ],
        "knowledge_files": [(f"{path}.md", text, NOW) for path, text in files.items()],
    }
    tables["knowledge_files"].append(("incidents/added.md", "high value", NOW))
    for name, rows in tables.items():
        frame(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))

    configure({"spark.clickmere.query.lakehouse": str(tmp_path / "lake")})
    texts = ["high value", "click", "fraud", "fraud"]
    expected = (
        reference_tfidf_vectors(texts, texts)
        @ reference_tfidf_vectors([plans.DEFAULT_SEARCH], texts)[0]
    )
    for _ in range(2):
        actual = collect_sorted_tuples(
            plans.knowledge_refresh_workflow(spark, str(tmp_path))
        )
        assert [row[2:-1] for row in actual] == [
            ("added_0", "incident", "high value", None, True),
            ("changed_0", "incident", "click", None, True),
            ("moved_0", "playbook", "fraud", 1, False),
            ("same_0", "incident", "fraud", 0, False),
        ]
        assert [row[-1] for row in actual] == pytest.approx(expected)


def test_searches_match_reference_sql_on_large_input_code_paths(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(keywords, "MAX_SCANNED_TERMS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 20)
    monkeypatch.setattr(tfidf, "ASKED_TERMS_PER_BLOCK", 150)
    monkeypatch.setattr(tfidf, "QUESTIONS_PER_BLOCK", 7)
    for query, reference_sql in (
        (plans.keyword_chunk_filter, KEYWORD_CHUNK_FILTER),
        (plans.tfidf_batch_search, TFIDF_BATCH_SEARCH),
    ):
        assert_same_rows(query(spark, data_dir), run_sql(reference_sql, data_dir))


def test_published_tfidf_index_handles_irregular_whitespace_and_is_searchable(
    frame, lake
):
    texts = [
        "Fraud  alert",
        " fraud\tALERT\n\n",
        "",
        "  ",
        "größe 🛒 alert.",
        "abc abcd abcde",
    ]
    chunks_df = frame(
        "knowledge_chunks", [chunk("a.md", i, text) for i, text in enumerate(texts)]
    )
    expected = reference_tfidf_vectors(texts, texts)
    vectors = collect_sorted_tuples(
        jobs.publish_tfidf_index(lake, chunks_df), "chunk_index", "normalized_features"
    )
    np.testing.assert_allclose([vector for _, vector in vectors], expected, atol=1e-12)

    query = "FRAUD  unheard-of"
    results = collect_sorted_tuples(
        jobs.search_tfidf_index(lake, query), "chunk_id", "cosine_similarity"
    )
    similarities = expected @ reference_tfidf_vectors([query], texts)[0]
    np.testing.assert_allclose(
        [score for _, score in results], similarities, atol=1e-12
    )


def test_hashed_tfidf_queries_match_reference_implementation(spark, data_dir):
    chunks = collect_sorted_tuples(
        read_input(spark, data_dir, "knowledge_chunks"), "chunk_id", "chunk_text"
    )
    chunk_ids, texts = zip(*chunks)
    expected = reference_tfidf_vectors(texts, texts)
    vectors = collect_sorted_tuples(
        plans.tfidf_index_build(spark, data_dir), "chunk_id", "normalized_features"
    )
    np.testing.assert_allclose([vector for _, vector in vectors], expected, atol=1e-12)

    results = collect_dicts(plans.tfidf_search(spark, data_dir))
    scores_by_chunk = {row["chunk_id"]: row["cosine_similarity"] for row in results}
    similarities = expected @ reference_tfidf_vectors([plans.DEFAULT_SEARCH], texts)[0]
    assert scores_by_chunk == pytest.approx(
        dict(zip(chunk_ids, similarities)), abs=1e-12
    )
    assert list(scores_by_chunk.values()) == sorted(
        scores_by_chunk.values(), reverse=True
    )


def test_terms_in_every_chunk_have_zero_weight_and_return_no_matches(frame):
    chunks_df = frame(
        "knowledge_chunks", [chunk("a.md", 0, "the The"), chunk("a.md", 1, "the end")]
    )
    weights_df = tfidf.term_weights(
        chunks_df, ["chunk_id"], "chunk_text", tfidf.vocabulary(chunks_df)
    )
    assert collect_sorted_tuples(weights_df) == [
        ("a_0", "the", 2, 2, 0.0),
        ("a_1", "end", 1, 1, 1.0),
        ("a_1", "the", 1, 2, 0.0),
    ]
    questions_df = frame(
        "search_questions", [(1, "the", None), (2, "THE END unknown", None)]
    )
    assert collect_sorted_tuples(
        tfidf.search_by_tfidf(questions_df, chunks_df, 10)
    ) == [(2, 1, "a_1", "a.md", 1.0)]
