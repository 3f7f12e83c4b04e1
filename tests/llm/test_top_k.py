"""Test pivot-based top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from meshwatch.llm import queries, queries_sql
from meshwatch.llm.top_k import PivotTable, quantize, top_k
from meshwatch.sources.tables import create_small_df
from tests.llm.support import run_sql
from tests.support import assert_same_rows, normalize_rows


def vectors(spark, rows):
    embeddings_df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return quantize(
        embeddings_df.selectExpr("*", "0 AS vector", "0 AS score"), "embedding", 1
    )


def brute_force_top_k(rows, k):
    hits = []
    for query_id, query in rows:
        scored = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def test_top_k_matches_sql_on_dataset(spark, data_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, data_dir),
        run_sql(data_dir, queries_sql.TOP_K_INNER_PRODUCT_SQL),
    )


@pytest.mark.parametrize("largest", [2, 50_000, 10**9])
def test_blockwise_search_handles_ties_and_ragged_vectors(spark, largest):
    rng = np.random.default_rng(largest)
    rows = [
        (n, rng.integers(-largest, largest + 1, rng.choice([0, 2, 3, 3, 3])).tolist())
        for n in range(200)
    ]
    rows += [(n, rows[1][1]) for n in range(200, 300)]
    vectors_df = vectors(spark, rows)
    result_df = top_k(
        vectors_df, vectors_df, 4, pivot_sample=10, query_block=120, candidate_block=110
    )
    assert normalize_rows(result_df) == brute_force_top_k(rows, 4)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [3, -4]), (3, [0, 0])]
    invalid_rows = [
        (4, None),
        (5, [1, None]),
        (6, [math.nan, 1]),
        (7, [1, -math.inf]),
        (8, [1e30, 0]),
        (None, [1, 1]),
    ]
    vectors_df = vectors(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    assert normalize_rows(
        top_k(vectors_df, vectors_df, 5, query_block=1, candidate_block=1)
    ) == brute_force_top_k(valid_rows, 5)
    empty_df = vectors(spark, [])
    assert (
        top_k(vectors_df, empty_df, 5).collect()
        == top_k(empty_df, vectors_df, 5).collect()
        == []
    )


def test_bounds_prune_most_candidates_in_low_dimensions():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (5_000, 3))
    distances = np.linalg.norm(points - points[:16, None], axis=2)
    pivot_table = PivotTable(
        np.arange(5_000), points, np.square(points).sum(axis=1), distances
    )
    _, scores, num_scored = pivot_table.search(77, points[77], distances[:, 77], 5)
    assert (
        scores.tolist() == sorted(np.delete(points @ points[77], 77), reverse=True)[:5]
        and num_scored < 250
    )
