"""Test the embeddings table, exact and approximate vector search, and topic clustering."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from clickmere.jobs import knowledge as jobs
from clickmere.operators import semantic, similarity, vector_index
from clickmere.operators.clustering import cluster_by_topic
from clickmere.operators.knowledge import join_chunk_embeddings
from clickmere.plans import knowledge as plans
from clickmere.plans import views
from tests.comparison import assert_same_rows
from tests.rows import NOW, timestamp_at, chunk, collect_dicts, collect_sorted_tuples

EMBEDDED_CHUNKS_SCHEMA = "chunk_id string, source_doc string, embedding array<float>"
RESULTS_SCHEMA = (
    "question_id bigint, rank_no int, chunk_id string, cosine_similarity double"
)


def unit(vector):
    vector = np.array(vector, dtype=float)
    return vector / (np.linalg.norm(vector) or 1)


@pytest.fixture
def odd_chunks():
    """Chunks with random vectors, one zero vector, and a vector shared by a third of the rows."""
    vectors = np.random.default_rng(1).normal(size=(90, 6)).astype("f4")
    vectors[::3], vectors[1], vectors[4] = vectors[0], 0, vectors[0] * 4
    return [(f"c{i * 7 % 90}", f"d{i % 11}", v.tolist()) for i, v in enumerate(vectors)]


@pytest.fixture
def odd_questions(odd_chunks):
    vectors = [
        odd_chunks[0][2],
        odd_chunks[0][2],
        [0.0] * 6,
        odd_chunks[2][2],
        [-1.0] * 6,
    ]
    return [(question_id, "", vector) for question_id, vector in enumerate(vectors)]


@pytest.fixture(
    params=[similarity.MAX_BROADCAST_QUESTIONS, 0], ids=["broadcast", "tiles"]
)
def small_blocks(request, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BROADCAST_QUESTIONS", request.param)
    monkeypatch.setattr(similarity, "QUESTIONS_PER_BLOCK", 2)
    monkeypatch.setattr(similarity, "CHUNKS_PER_BLOCK", 16)


def brute_force_search(questions, chunks, top_k, dedup_key_index=0):
    results = []
    for question_id, _, query_vector in questions:
        similarities = {
            row[0]: float(unit(query_vector) @ unit(row[2])) for row in chunks
        }
        best_chunk_by_key = {}
        for row in sorted(
            chunks, key=lambda row: (-round(similarities[row[0]], 9), row[0])
        ):
            best_chunk_by_key.setdefault(row[dedup_key_index], row[0])
        ranked = enumerate(list(best_chunk_by_key.values())[:top_k], start=1)
        results += [
            (question_id, rank, chunk_id, similarities[chunk_id])
            for rank, chunk_id in ranked
        ]
    return results


def assert_stable_clusters(assignments, vectors, num_clusters):
    chunk_ids, labels, distances = map(np.array, zip(*assignments))
    assert sorted(chunk_ids) == sorted(
        chunk_id for chunk_id, vector in vectors.items() if any(vector)
    )
    assert set(labels) == set(range(num_clusters))

    points = np.array([unit(vectors[chunk_id]) for chunk_id in chunk_ids])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(chunk_ids)), labels], atol=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert len({(tuple(point), label) for point, label in zip(points, labels)}) == len(
        set(map(tuple, points))
    )


def test_newer_invalid_embedding_does_not_replace_older_valid_one(frame, lake):
    chunks_df = frame(
        "knowledge_chunks", [chunk("a.md", index, "text") for index in range(3)]
    )
    responses = [
        (1, "a_0", [1.0, 1.0], NOW),
        (2, "a_0", [0.0, 0.0], NOW),
        (3, "a_0", [1.0], timestamp_at(days=1)),
        (4, "a_1", [1.0, None], NOW),
        (5, "unknown", [1.0, 1.0], NOW),
    ]
    embeddings_df = join_chunk_embeddings(
        chunks_df, frame("embedding_responses", responses * 2), 2
    )
    embeddings_df = jobs.publish_embeddings(lake, chunks_df, embeddings_df)
    assert collect_sorted_tuples(embeddings_df, "chunk_id", "embedding") == [
        ("a_0", [0.0, 0.0])
    ]
    assert collect_sorted_tuples(lake.unembedded_chunks.read(), "chunk_id") == [
        ("a_1",),
        ("a_2",),
    ]


@pytest.mark.parametrize("one_per, column", [("chunk_id", 0), ("source_doc", 1)])
def test_exact_search_matches_brute_force(
    frame, odd_questions, odd_chunks, small_blocks, one_per, column
):
    chunks_df = frame(EMBEDDED_CHUNKS_SCHEMA, odd_chunks).repartition(3)
    result_df = similarity.nearest_chunks(
        frame("search_questions", odd_questions), chunks_df, 4, one_per
    )
    assert_same_rows(
        result_df,
        frame(RESULTS_SCHEMA, brute_force_search(odd_questions, odd_chunks, 4, column)),
    )


def test_index_search_is_exact_when_probing_all_cells(
    frame, lake, odd_questions, odd_chunks, small_blocks
):
    jobs.publish_vector_index(lake, frame(EMBEDDED_CHUNKS_SCHEMA, odd_chunks))
    questions_df = frame("search_questions", odd_questions)
    index = jobs.load_vector_index(lake)._replace(reach=90, open_cells=90)
    result_df = vector_index.search_index(questions_df, index, 4)
    assert_same_rows(
        result_df,
        frame(RESULTS_SCHEMA, brute_force_search(odd_questions, odd_chunks, 4)),
    )


@pytest.mark.parametrize("subject_weight, most_compared", [(2, 400), (0, math.inf)])
def test_index_probe_count_adapts_to_vector_distribution(
    frame, subject_weight, most_compared
):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, 32)) * subject_weight
    vectors = centroids[rng.integers(20, size=2_030)] + rng.normal(size=(2_030, 32))
    vectors = vectors.astype(np.float32).tolist()
    chunks = [(f"c{i}", "a.md", vector) for i, vector in enumerate(vectors[30:])]
    questions = [(i, "", vector) for i, vector in enumerate(vectors[:30])]

    index = vector_index.build_index(frame(EMBEDDED_CHUNKS_SCHEMA, chunks))
    result_df = vector_index.search_index(frame("search_questions", questions), index)
    exact_matches = {
        (row[0], row[2]) for row in brute_force_search(questions, chunks, 10)
    }
    assert len(
        exact_matches & set(collect_sorted_tuples(result_df, "question_id", "chunk_id"))
    ) >= 0.9 * len(exact_matches)
    assert index.open_cells * len(chunks) / index.cells.count() <= most_compared


def test_cell_size_stays_near_target_with_large_corpus_and_regions(frame, monkeypatch):
    monkeypatch.setattr(vector_index, "VECTORS_PER_TASK", 100)
    vectors = (
        np.random.default_rng(2).normal(size=(12_000, 4)).astype(np.float32).tolist()
    )
    chunks_df = frame(
        EMBEDDED_CHUNKS_SCHEMA,
        [(f"c{i}", "a.md", vector) for i, vector in enumerate(vectors)],
    )
    index = vector_index.build_index(chunks_df, vector_index.IndexSettings(cell_size=4))
    assert (
        2_800
        < index.cells.count()
        == index.members.select("cell").distinct().count()
        < 3_200
    )
    assert index.members.count() == 12_000 and index.open_cells < 100


def test_second_search_reuses_index_in_persistent_lakehouse(
    spark, data_dir, tmp_path, configure, monkeypatch
):
    configure({"spark.clickmere.query.lakehouse": str(tmp_path)})
    first_results = collect_sorted_tuples(
        plans.approx_embedding_search(spark, data_dir)
    )
    monkeypatch.delattr(jobs, "build_index")
    assert (
        collect_sorted_tuples(plans.approx_embedding_search(spark, data_dir))
        == first_results
    )


def test_vector_dimension_mismatch_raises(frame, odd_chunks):
    with pytest.raises(SparkRuntimeException, match="lengths 6 and 2"):
        similarity.rank_by_vector(
            frame(EMBEDDED_CHUNKS_SCHEMA, odd_chunks), [1.0, 0.0]
        ).collect()


def test_embedding_search_supports_custom_dimensions(spark, frame, tmp_path):
    tables = {
        "knowledge_chunks": [chunk("a.md", index, "text") for index in range(2)],
        "embedding_responses": [
            (1, "a_0", [1.0, 0.0], NOW),
            (2, "a_1", [0.0, 2.0], NOW),
        ],
        "search_questions": [(1, "up", [0.0, 1.0])],
    }
    for name, rows in tables.items():
        frame(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = plans.embedding_search(spark, str(tmp_path), dimensions=2)
    ranking = collect_sorted_tuples(
        result_df, "rank_no", "chunk_id", "cosine_similarity"
    )
    assert ranking == [(1, "a_1", 1.0), (2, "a_0", 0.0)]


def test_rank_fusion_puts_chunk_matched_by_both_searches_first(frame):
    schema = "question_id bigint, rank_no int, chunk_id string, source_doc string"
    keyword_df = frame(schema, [(1, 1, "w", "a.md"), (1, 9, "both", "a.md")])
    semantic_df = frame(
        schema, [(1, 1, "m", "a.md"), (1, 10, "both", "a.md"), (2, 1, "w", "a.md")]
    )
    fused_df = semantic.fuse_rankings(keyword_df, semantic_df, count=2)
    assert collect_sorted_tuples(
        fused_df, "question_id", "rank_no", "chunk_id", "word_rank"
    ) == [
        (1, 1, "both", 9),
        (1, 2, "m", None),
        (2, 1, "w", None),
    ]


def test_rank_by_vector_ranks_all_chunks(frame, odd_questions, odd_chunks):
    ranked_df = similarity.rank_by_vector(
        frame(EMBEDDED_CHUNKS_SCHEMA, odd_chunks), odd_questions[3][2]
    )
    expected = brute_force_search(odd_questions[3:4], odd_chunks, len(odd_chunks))
    assert [row["chunk_id"] for row in collect_dicts(ranked_df)] == [
        row[2] for row in expected
    ]


def test_approximate_search_recall_is_at_least_90_percent(spark, data_dir):
    chunks = collect_sorted_tuples(
        views.embedded(spark, data_dir), "chunk_id", "source_doc", "embedding"
    )
    questions = collect_sorted_tuples(views.embedded_questions(spark, data_dir))
    exact_results = brute_force_search(questions, chunks, len(chunks))
    exact_scores = {
        (question_id, chunk_id): score
        for question_id, _, chunk_id, score in exact_results
    }
    top_10_cutoffs = {
        question_id: score
        for question_id, rank, _, score in exact_results
        if rank == 10
    }

    actual = collect_sorted_tuples(plans.approx_embedding_search(spark, data_dir))
    assert [row[:2] for row in actual] == [
        row[:2] for row in exact_results if row[1] <= 10
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [exact_scores[row[0], row[2]] for row in actual]
    )
    assert np.mean([row[3] >= top_10_cutoffs[row[0]] - 1e-9 for row in actual]) >= 0.9


def test_knowledge_base_yields_sixteen_stable_clusters(spark, data_dir):
    vectors = dict(
        collect_sorted_tuples(views.embedded(spark, data_dir), "chunk_id", "embedding")
    )
    assert_stable_clusters(
        collect_sorted_tuples(plans.embedding_topic_clusters(spark, data_dir)),
        vectors,
        16,
    )


def test_clustering_is_independent_of_row_order_and_partitioning(frame, odd_chunks):
    baseline_df = cluster_by_topic(
        frame(EMBEDDED_CHUNKS_SCHEMA, odd_chunks).coalesce(1)
    )
    assert_stable_clusters(
        collect_sorted_tuples(baseline_df), {row[0]: row[2] for row in odd_chunks}, 16
    )
    assert_same_rows(
        cluster_by_topic(
            frame(EMBEDDED_CHUNKS_SCHEMA, odd_chunks[::-1]).repartition(5)
        ),
        baseline_df,
    )


def test_outliers_missing_from_seed_sample_get_own_clusters(frame):
    vectors = {f"long{i}": [float(i + 1), 0.0] for i in range(3_000)}
    vectors |= {"up": [0.0, 1.0], "down": [0.0, -2.0], "none": [0.0, 0.0]}
    embeddings_df = frame(
        EMBEDDED_CHUNKS_SCHEMA,
        [(chunk_id, "d", vector) for chunk_id, vector in vectors.items()],
    )
    assert_stable_clusters(
        collect_sorted_tuples(cluster_by_topic(embeddings_df, 4)), vectors, 3
    )
