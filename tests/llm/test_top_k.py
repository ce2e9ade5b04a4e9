"""Test top-k search against brute-force pairwise scoring."""

import random

import pytest
from pyspark.sql import functions as F

from clerkwork.llm.top_k import quantize, top_k_inner_product
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, evaluate_expression

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, vectors, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "largest, block_values", [(2, 400), (500, 1 << 21), (2**28, 3_000)]
)
def test_top_k_matches_brute_force(spark, largest, block_values):
    rng = random.Random(largest)
    vectors = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(9)])
        for vec_id in range(-20, 600)
    ]
    vectors = [
        (vec_id, vectors[0][1] if vec_id % 3 == 0 else vector)
        for vec_id, vector in vectors
    ] + [(700, [0] * 9)]
    queries = [row for row in vectors if row[0] % 10 == 0]
    input_dfs = [
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (queries, vectors)
    ]
    assert_rows(
        top_k_inner_product(*input_dfs, 10, block_values),
        reference_top_k(queries, vectors, 10),
    )


def test_negative_cutoff_does_not_drop_results(spark):
    vectors = [(vec_id, [-1 - vec_id % 7, -1 - vec_id % 5]) for vec_id in range(1, 60)]
    queries = [(0, [3, 1])]
    input_dfs = [
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (queries, vectors)
    ]
    assert_rows(
        top_k_inner_product(*input_dfs, 5, 20), reference_top_k(queries, vectors, 5)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2, 3]), (1, [0, -1, 0]), (2, [4]), (3, []), (4, [1, 1, 1, 1])]
    invalid_rows = [(None, [9, 9, 9]), (5, None), (6, [9, None, 9]), (7, [2**31, 0, 0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows * 2 + invalid_rows, VECTORS_SCHEMA),
        "score",
        "hash",
        "cutoff",
    )
    assert_rows(
        top_k_inner_product(vectors_df, vectors_df),
        reference_top_k(valid_rows, valid_rows, 10),
    )
    assert top_k_inner_product(vectors_df, vectors_df.limit(0)).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings = [[0.5, -0.0001, 0.0], [float("nan"), float("-inf"), None, 3e38], None]
    expected = [[512, -1, 0], [None] * 4, None]
    assert (
        evaluate_expression(
            spark, quantize(F.col("value")), embeddings, "value array<float>"
        )
        == expected
    )
