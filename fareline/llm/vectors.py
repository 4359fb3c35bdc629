"""Shared helpers for embedding search: vector validation, exact scoring and ranking."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.arrays import flag_run_starts, from_lists, concat_ranges, run_offsets

HITS_SCHEMA = "query_id bigint, vec_id bigint"
QUERIES_PER_BLOCK = 2048
VALUES_PER_BLOCK = 2**20

_MAX_SCORES_PER_CHUNK = 2**21


def select_valid_vectors(embeddings: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, keeping the minimum for duplicate ids.

    Drops rows with a null id, a null embedding, or a null or non-finite component.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.isnotnull("vec_id") & F.forall(
        "vector", lambda x: F.abs(x) < float("inf")
    )
    if not allow_zero:
        is_valid &= F.exists("vector", lambda x: x != 0)
    return (
        vectors.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension, using at least two dimensions."""
    count, dimensions = vectors.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    return count, max(dimensions or 0, 2)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``dimensions``."""
    values, offsets = from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def chunk_queries(n_queries: int, n_candidates: int) -> list[np.ndarray]:
    """Split query indices into chunks whose scores against all candidates fit in memory."""
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // max(n_candidates, 1))
    return np.split(np.arange(n_queries), range(chunk_size, n_queries, chunk_size))


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a column of each row's k-th largest value, or its minimum if it has fewer than k."""
    index = max(scores.shape[1] - k, 0)
    return np.partition(scores, index, axis=1)[:, index : index + 1]


def inner_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute each given pair's inner product, summing left to right so that equal vectors tie."""
    scores = np.zeros(len(query_indices), queries.dtype)
    for query_values, candidate_values in zip(queries.T, candidates.T, strict=True):
        scores += query_values[query_indices] * candidate_values[candidate_indices]
    return scores


def _first_k_per_group(order: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` row indices per group. Groups must be contiguous in ``order``."""
    return order[
        concat_ranges(0, np.diff(run_offsets(flag_run_starts(groups[order])))) < k
    ]


def limit_duplicate_vectors(
    vectors: np.ndarray, vec_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the sorted row indices of the ``k`` smallest ids for each distinct vector.

    Duplicate vectors tie for every query, so further copies can never rank in the top ``k``.
    """
    as_bytes = np.ascontiguousarray(vectors).view(
        f"V{vectors.shape[1] * vectors.itemsize}"
    )
    _, groups = np.unique(as_bytes.ravel(), return_inverse=True)
    return np.sort(_first_k_per_group(np.lexsort((vec_ids, groups)), groups, k))


def top_k_hits(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` hits per query, excluding self-matches. Ties go to the smaller id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_k = _first_k_per_group(order[query_ids[order] != vec_ids[order]], query_ids, k)
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge all blocks' hits into the top ``k`` per query. Tasks apply the limit locally first."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
