"""Tests that operators return exact results and keep partitions balanced on skewed data."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from clickmere.operators import joins, ordering, scores
from clickmere.operators.components import connected_components
from tests.comparison import assert_same_rows, final_plan
from tests.rows import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_GROUP_KEYS = ["hot"] * 7 + ["small", "", None]


@pytest.fixture(params=[joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", request.param)


def test_row_numbers_are_consecutive_across_partitions(frame, either_join):
    rng = random.Random(1)
    rows = [(rng.choice(SKEWED_GROUP_KEYS), n) for n in rng.sample(range(10_000), 500)]
    numbered_df = ordering.with_position(
        frame("g string, n int", rows), ["g"], desc("n")
    )
    expected = {
        (g, n, sum(other_g == g and other_n >= n for other_g, other_n in rows))
        for g, n in rows
    }
    assert set(collect_sorted_tuples(numbered_df)) == expected
    assert numbered_df.count() == len(rows)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, either_join):
    df = spark.range(20_000, numPartitions=5).selectExpr("id * 7919 % 20000 AS n")
    numbered_df = ordering.with_position(df, [], "n")
    initial_rows = sorted(numbered_df.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(numbered_df.collect())
        == initial_rows
        == [(n, n + 1) for n in range(20_000)]
    )


def test_running_totals_accumulate_across_partitions(frame, either_join):
    weights = random.Random(2).choices(range(-3, 9), k=300)
    totals_df = ordering.with_running_totals(
        frame("n int, w int", enumerate(weights)), "n", total="w"
    )
    expected = [(n, total, sum(weights)) for n, total in enumerate(accumulate(weights))]
    assert collect_sorted_tuples(totals_df, "n", "total", "all_total") == expected


def test_quantiles_are_exact_with_ties_and_nulls(frame, either_join):
    rng = random.Random(3)
    values = [None, 7, 7, 7, *range(-40, 40, 3)]
    rows = [(rng.choice(SKEWED_GROUP_KEYS), rng.choice(values)) for _ in range(700)]
    rows += [("no values", None)] + [("ten", n) for n in range(10)]
    probabilities = [0.1, 0.3, 0.7, 0.95, 1]
    quantiles_df = ordering.exact_quantiles(
        frame("g string, v int", rows), ["g"], "v", probabilities, negative=col("v") < 0
    )

    expected = []
    for group in [None, *sorted({g for g, _ in rows} - {None})]:
        group_values = [v for g, v in rows if g == group]
        non_null = sorted(v for v in group_values if v is not None)
        ranks = (math.ceil(Fraction(str(p)) * len(non_null)) for p in probabilities)
        quantiles = [non_null[rank - 1] if non_null else None for rank in ranks]
        expected.append(
            (
                group,
                len(group_values),
                len(non_null),
                quantiles,
                sum(v < 0 for v in non_null),
            )
        )
    assert (
        collect_sorted_tuples(
            quantiles_df, "g", "row_count", "value_count", "quantiles", "negative"
        )
        == expected
    )


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )
    joined_df = joins.lookup_join(fact_df, fact_df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
    )


def test_dimension_is_broadcast_only_below_size_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(100)
    dim_df = spark.range(10).withColumn("text", lit("x" * 100))
    assert "Broadcast" in final_plan(joins.small_lookup_join(fact_df, dim_df, ["id"]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    assert "Broadcast" not in final_plan(
        joins.small_lookup_join(fact_df, dim_df, ["id"])
    )


def test_nested_values_count_towards_size_limit(spark, monkeypatch):
    df = spark.range(10).selectExpr(
        "id", "map('k', array(struct(repeat('x', 1000)))) AS nested"
    )
    assert 10_000 < joins.checkpoint_with_size(df).bytes < 11_000
    assert joins.checkpoint_with_size(df.filter("id < 0").groupBy("id").count())[
        1:
    ] == (0, 0)
    assert joins.collect_if_small(df, 10).num_rows == 10
    assert joins.collect_if_small(df, 9) is None
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4_000)
    assert joins.collect_if_small(df, 10) is None
    blocks = [
        block["id"].to_pylist() for block in joins.collect_in_blocks(df, ["id"], 10)
    ]
    assert len(blocks) == 3 and sorted(sum(blocks, [])) == list(range(10))


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_filter_preserves_join_results_regardless_of_saturation(
    spark, monkeypatch, words, how
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    fact_df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    dim_df = spark.range(0, 400, 7).selectExpr(
        "nullif(id, 14) AS key", "string(id) AS text"
    )
    joined_df = joins.sparse_lookup_join(fact_df, dim_df, ["key"], how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))


def test_salted_feature_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(scores, "EVENTS_PER_SALT", 4)
    join_keys = ["run_id", "value", "timestamp_unix"]
    events_df = spark.range(60).selectExpr(
        "string(id % 2) AS run_id",
        "double(greatest(id div 4, 8)) AS value",
        "id div 100 AS timestamp_unix",
        "string(id) AS event_id",
    )
    predictions_df = events_df.withColumnRenamed("event_id", "matched_event_id")
    salted_df = scores.join_on_features(events_df, predictions_df)
    assert_same_rows(salted_df, events_df.join(predictions_df, join_keys))


def test_connected_components_handles_long_chains_and_large_star_graphs(frame):
    nodes = [f"{n:04d}" for n in random.Random(4).sample(range(10_000), 903)]
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += zip(cycle, cycle[1:] + cycle)

    components_df = connected_components(
        frame("a string, b string", edges + edges[:50])
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted_tuples(components_df) == sorted(expected)
