"""Tests for no-random-access (NRA) top-k search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from limnostar.llm.top_k import SortedLists, quantize, top_inner_products
from tests.support import collect_tuples


def make_vectors_df(spark, rows):
    schema = "vec_id long, vector array<long>, block string"
    return spark.createDataFrame([(*row, "extra") for row in rows], schema)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        negated_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(negated_scores)[:k], start=1
        ):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("largest", [1, 30, 10**5, 10**8])
def test_matches_brute_force_with_ties_and_large_components(spark, largest):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(12)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 12, [], [largest]]
    candidates = list(zip(rng.sample(range(10**6), len(vectors)), vectors))
    queries = candidates[::3] + candidates[-2:]
    input_dfs = make_vectors_df(spark, queries), make_vectors_df(spark, candidates)
    actual = collect_tuples(top_inner_products(*input_dfs, k=7, block_size=80))
    assert sorted(actual) == sorted(brute_force_top_k(queries, candidates, 7))


def test_scan_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-3, 4, (100, 8)).astype(float)
    vectors[[17, 60]] = 50
    top_indices, n_checks = SortedLists(vectors).best_rows(
        np.array([[1.0] * 8, [-1.0] * 8]), 2
    )
    assert sorted(top_indices[0]) == [17, 60]
    assert n_checks[0] == 1 < n_checks[1]


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [2]),
        (1, [2]),
        (2, [-3]),
        (3, None),
        (4, [None]),
        (None, [9]),
        (5, [2**62]),
    ]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[:2]), make_vectors_df(spark, rows), 20
    )
    assert sorted(collect_tuples(result_df)) == [(1, 1, 5, 2**63 - 1), (1, 2, 2, -6)]


def test_quantize_drops_null_and_non_finite_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [None], [math.nan], [1.0, math.inf], [-math.inf]]
    df = spark.createDataFrame(
        [*enumerate(embeddings)], "vec_id long, embedding array<float>"
    )
    assert collect_tuples(quantize(df, 64)) == [(0, [32, -1])]


def test_empty_input_returns_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).count() == 0
    assert top_inner_products(empty_df, non_empty_df, 3).count() == 0
