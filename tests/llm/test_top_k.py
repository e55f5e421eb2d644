"""Tests for ball-tree top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.execution import create_small_dataframe
from ebbwatch.llm.kernels.ball_tree import NO_ID, NO_SCORE, BallTree, TopKBuffer
from ebbwatch.llm.top_k import quantise, top_k_search
from tests.llm import corpus


def search(spark, queries, candidates, **options):
    query_df = create_small_dataframe(
        spark, queries, "query_id long, vector array<long>"
    )
    candidate_df = create_small_dataframe(
        spark, candidates, "vec_id long, vector array<long>"
    )
    result_df = top_k_search(
        *map(corpus.with_clashing_columns, (query_df, candidate_df)), **options
    )
    return sorted(map(tuple, result_df.collect()))


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    "largest, options", [(3, {"shard_rows": 25, "block_queries": 4}), (10**9, {})]
)
def test_results_are_exact_with_ties_duplicates_and_mixed_dimensions(
    spark, largest, options
):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(rng.choice([0, 3, 5, 5, 5]))]
        for _ in range(400)
    ]
    vectors += [[largest - 1] * 5] * 200
    candidates = list(zip(rng.sample(range(-1000, 1000), len(vectors)), vectors))
    queries = [*candidates[::15], (5000, [1] * 7)]
    actual = search(spark, queries, candidates, k=7, leaf_size=4, **options)
    assert actual == brute_force_top_k(queries, candidates, 7)


def test_clustered_data_and_shared_lower_bound_enable_pruning():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (32, 8))
    points = np.repeat(centres, 128, axis=0) + rng.integers(-20, 20, (4096, 8))
    tree = BallTree.build(np.arange(4096), points, 16)
    baseline = TopKBuffer(np.full(32, NO_SCORE), np.full(32, NO_ID), 5)
    baseline_cost = tree.search(centres, None, baseline)
    assert (baseline.scores == np.sort(centres @ points.T)[:, :-6:-1]).all()
    assert baseline_cost < 0.5 * 32 * 4096
    assert (
        tree.search(
            centres, None, TopKBuffer(baseline.scores[:, -1], baseline.ids[:, -1], 5)
        )
        < baseline_cost
    )


def test_handles_duplicates_nulls_and_empty_inputs(spark):
    candidates = [
        (1, [1]),
        (1, [1]),
        (2, [3]),
        (2, [2]),
        (None, [9]),
        (3, None),
        (4, [None]),
    ]
    actual = search(
        spark, [(1, [5]), (1, [5]), (7, None)], candidates, skip_own_id=False
    )
    assert actual == [(1, 1, 2, 10), (1, 2, 1, 5)]
    assert search(spark, [(1, [5])], []) == search(spark, [], candidates) == []


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = create_small_dataframe(
        spark, ((vector,) for vector in vectors), "embedding array<float>"
    )
    actual = [row[0] for row in df.select(quantise(F.col("embedding"))).collect()]
    assert actual == [[512, -1], [], None, None, None, None, None]
