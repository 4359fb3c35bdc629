"""Tests for exact and approximate nearest-neighbour search against brute-force scoring."""

from functools import reduce
from math import floor, inf, nan
from operator import add, mul

import numpy as np
import pytest

from fareline.llm import queries
from fareline.llm.exact_search import SortedLists, exact_top_k
from fareline.llm.multi_index import (
    Codebooks,
    estimate_budget_for_recall,
    build_multi_index,
    find_nearest_neighbours,
)
from fareline.llm.sql import statement
from fareline.llm.vectors import limit_duplicate_vectors
from tests.compare import assert_matches_sql, collect_tuples
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns

VALID_VECTORS = {
    1: [1.0, 0.5],
    2: [1.0, 0.5],
    3: [-0.01, 2.0, 3.0],
    4: [-1.0],
    5: [3e9, 1.0],
}
ZERO_VECTORS = {6: [0.0, 0.0], 7: []}
INVALID_VECTORS = [
    (8, None),
    (9, [1.0, None]),
    (10, [nan, 1.0]),
    (11, [-inf, 1.0]),
    (None, [1.0, 1.0]),
]
EDGE_CASE_VECTORS = [
    *VALID_VECTORS.items(),
    *ZERO_VECTORS.items(),
    *INVALID_VECTORS,
    (1, VALID_VECTORS[1]),
    (2, [9.0, 9.0]),
]


def brute_force_knn(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: reduce(add, map(mul, vectors[query_id], vector), 0)
            for vec_id, vector in vectors.items()
        }
        top_k_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return sorted(hits)


def quantise_vectors(vectors):
    return {
        vec_id: [floor(64 * x) for x in vector] for vec_id, vector in vectors.items()
    }


def compute_recall(actual, expected):
    retrieved, relevant = (
        {(query_id, *rest) for query_id, _, *rest in hits}
        for hits in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def generate_clustered_vectors(count, scale=1.0):
    """Generate clustered vectors of varying magnitude, where every third vector is identical."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    points = (points + 0.2 * rng.normal(size=points.shape)) * rng.uniform(
        0.7, 1.3, (count, 1)
    )
    points[::3] = points[0] / 2
    return dict(enumerate((scale * points).tolist()))


@pytest.mark.parametrize("scale", [0.02, 1.0, 1e3, 1e6])
def test_exact_search_matches_brute_force_across_blocks_ties_and_magnitudes(
    spark, scale
):
    vectors = generate_clustered_vectors(1500, scale)
    embeddings_df = make_embeddings_df(spark, vectors.items())
    result_df = exact_top_k(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        5,
        64,
        30,
        values_per_block=8000,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_knn(
        quantise_vectors(vectors), range(0, 1500, 20), 5
    )


def test_score_bounds_prune_most_candidates():
    candidates = np.floor(np.random.default_rng(0).standard_cauchy((5000, 8)))
    query_indices, candidate_indices = SortedLists(candidates).contenders(
        candidates[:50], 3
    )
    assert len(query_indices) <= 50 * 24
    top_k = np.argsort(-candidates[:50] @ candidates.T, axis=1)[:, :3]
    assert all(
        set(top_k[i]) <= set(candidate_indices[query_indices == i]) for i in range(50)
    )


def test_pruning_keeps_first_k_candidates_when_all_scores_tie():
    candidates = np.column_stack([np.ones(5000), np.arange(5000.0)])
    query_indices, candidate_indices = SortedLists(candidates).contenders(
        np.array([[0.0, 0.0], [2.0, 0.0]]), 3
    )
    assert (query_indices.tolist(), candidate_indices.tolist()) == (
        [0, 0, 0, 1, 1, 1],
        [0, 1, 2, 0, 1, 2],
    )


def test_limit_duplicate_vectors_keeps_smallest_ids():
    vectors = np.array([[1.0, 2.0], [1.0, 3.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0]])
    assert limit_duplicate_vectors(vectors, np.array([7, 9, 3, 8, 1]), 2).tolist() == [
        1,
        2,
        4,
    ]
    assert limit_duplicate_vectors(vectors[:0], np.arange(0), 2).tolist() == []


def test_both_searches_break_ties_between_duplicates_by_smallest_id(spark):
    vectors = generate_clustered_vectors(600) | {
        vec_id: [9.0] * 16 for vec_id in range(0, 600, 3)
    }
    embeddings_df = make_embeddings_df(spark, reversed(vectors.items()))
    query_ids = range(0, 600, 2)
    queries_df = embeddings_df.filter("vec_id % 2 = 0")
    assert sorted(
        collect_tuples(exact_top_k(queries_df, embeddings_df, 5))
    ) == brute_force_knn(quantise_vectors(vectors), query_ids, 5)
    result_df = find_nearest_neighbours(
        build_multi_index(embeddings_df), queries_df, 5, budget=600
    )
    assert sorted(collect_tuples(result_df)) == brute_force_knn(vectors, query_ids, 5)


def test_exact_search_handles_edge_case_vectors(spark):
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, EDGE_CASE_VECTORS)
    )
    empty_df = make_embeddings_df(spark, [])
    expected = brute_force_knn(
        quantise_vectors(VALID_VECTORS | ZERO_VECTORS), VALID_VECTORS | ZERO_VECTORS, 20
    )
    assert (
        sorted(collect_tuples(exact_top_k(embeddings_df, embeddings_df, 20)))
        == expected
    )
    assert (
        sorted(
            collect_tuples(
                exact_top_k(embeddings_df, embeddings_df, 20, 64, 2, values_per_block=4)
            )
        )
        == expected
    )
    assert (
        collect_tuples(exact_top_k(embeddings_df, empty_df, 20))
        == collect_tuples(exact_top_k(empty_df, embeddings_df, 20))
        == []
    )


def test_exact_neighbours_query_matches_reference_sql(spark, generated_extract):
    result_df = queries.exact_neighbours(spark, generated_extract)
    assert_matches_sql(result_df, statement("exact_neighbours"), generated_extract)


def test_walk_visits_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebooks.first @ query[:2], codebooks.second @ query[2:])
    assert list(codebooks.walk(query)) == np.argsort(distances, axis=None).tolist()


def test_index_has_high_recall_with_small_budget_and_is_exact_with_full_budget(spark):
    vectors = generate_clustered_vectors(4000)
    embeddings_df = make_embeddings_df(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 40 = 0")
    index = build_multi_index(embeddings_df, max_training_values=16 * 1000)
    assert index.cell_sizes.sum() == index.entries.count() == 4000
    assert estimate_budget_for_recall(index, queries_df, 10) < 800

    expected = brute_force_knn(vectors, range(0, 4000, 40), 10)
    assert (
        compute_recall(
            collect_tuples(find_nearest_neighbours(index, queries_df, 10)), expected
        )
        >= 0.95
    )
    assert (
        sorted(
            collect_tuples(
                find_nearest_neighbours(index, queries_df, 10, 4000, 30, 16 * 300)
            )
        )
        == expected
    )
    assert find_nearest_neighbours(index, queries_df, 10, budget=1).count() == len(
        expected
    )


def test_index_handles_edge_case_vectors(spark):
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, EDGE_CASE_VECTORS)
    )
    empty_df = make_embeddings_df(spark, [])
    index = build_multi_index(embeddings_df)
    assert sorted(
        collect_tuples(find_nearest_neighbours(index, embeddings_df, 20))
    ) == brute_force_knn(VALID_VECTORS, VALID_VECTORS, 20)
    assert collect_tuples(find_nearest_neighbours(index, empty_df, 20)) == []
    assert (
        collect_tuples(
            find_nearest_neighbours(build_multi_index(empty_df), embeddings_df, 20)
        )
        == []
    )


def test_approximate_neighbours_query_meets_recall_target(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    vectors = dict(
        collect_tuples(queries.read_table(spark, input_dir, "embeddings").drop("label"))
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_tuples(queries.approximate_neighbours(spark, input_dir))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.93
