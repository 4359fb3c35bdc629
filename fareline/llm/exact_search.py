"""Exact top-k search by inner product, with the no-random-access algorithm (Fagin et al., 2003).

Each candidate block is indexed as one list per dimension, sorted by magnitude. The lists are
scanned from the top for a batch of queries. A candidate's scanned components and the magnitudes at
the current scan depth give lower and upper bounds on its score. A query stops once all but a few
candidates have an upper bound below the k-th lower bound, and only those few are scored in full.
Among tied candidates, such as duplicates, only those with the smallest ids are scored.
"""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fareline.llm.frames import bucket
from fareline.llm.vectors import (
    HITS_SCHEMA,
    QUERIES_PER_BLOCK,
    VALUES_PER_BLOCK,
    top_k_hits,
    get_matrix_shape,
    inner_products,
    kth_largest,
    limit_duplicate_vectors,
    chunk_queries,
    rank_hits,
    to_matrix,
    select_valid_vectors,
)

# Scan depths, as fractions of the list length, at which the score bounds are checked.
_SCAN_DEPTHS = (0, 0.5, 0.8, 0.9, 1)
_CANDIDATES_PER_RESULT = 8
_MAX_SCORE = 2**63 - 1
_EXACT_INT_LIMITS = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**62))


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Flag the scores above each row's k-th largest, plus the first ``k`` that equal it."""
    threshold = kth_largest(scores, k)
    tied = scores == threshold
    return (scores > threshold) | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= k))


class SortedLists:
    """The candidates' scanned components and bounds on the unscanned ones, at each scan depth."""

    def __init__(self, candidates: np.ndarray) -> None:
        order = np.argsort(-abs(candidates), axis=0)
        entries = np.take_along_axis(candidates, order, axis=0)
        scanned = np.zeros_like(candidates)
        unscanned_mask = np.ones_like(candidates)
        self._stages = []
        for start, end in pairwise(
            ceil(depth * len(candidates)) for depth in _SCAN_DEPTHS
        ):
            np.put_along_axis(scanned, order[start:end], entries[start:end], axis=0)
            np.put_along_axis(unscanned_mask, order[start:end], 0, axis=0)
            frontier = abs(entries[end]) if end < len(entries) else 0
            self._stages.append((scanned.copy(), unscanned_mask * frontier))

    def contenders(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Shortlist (query, candidate) pairs covering each top ``k``. Ties go to earlier rows."""
        active, pairs = np.arange(len(queries)), []
        for stage, (scanned, unscanned_bounds) in enumerate(self._stages, 1):
            partial_scores = queries[active] @ scanned.T
            if stage == len(self._stages):
                may_qualify = _top_k_mask(partial_scores, k)
            else:
                margin = abs(queries[active]) @ unscanned_bounds.T
                may_qualify = partial_scores + margin >= kth_largest(
                    partial_scores - margin, k
                )
            is_done = (
                may_qualify.sum(axis=1, dtype=np.int32) <= _CANDIDATES_PER_RESULT * k
            )
            rows, columns = np.divmod(
                np.flatnonzero(may_qualify[is_done]), len(scanned)
            )
            pairs.append((active[is_done][rows], columns))
            active = active[~is_done]
            if not len(active):
                break
        return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def _quantise(matrices: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Quantise to integer values, in the fastest dtype that keeps inner products exact."""
    matrices = [np.floor(matrix * scale) for matrix in matrices]
    bound = np.dot(*(abs(matrix).max(axis=0, initial=1) for matrix in matrices))
    for dtype, limit in _EXACT_INT_LIMITS:
        if bound < limit:
            return [matrix.astype(dtype) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _search_block(
    k: int,
    scale: int,
    dimensions: int,
    query_block: pa.Table,
    candidate_block: pa.Table,
) -> pa.Table:
    candidate_block = candidate_block.sort_by("vec_id")
    queries, candidates = (
        to_matrix(block["vector"], dimensions)
        for block in (query_block, candidate_block)
    )
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = candidate_block["vec_id"].to_numpy()
    # Fetch one extra result in case the query matches itself.
    fetch_k = k + 1
    retained = limit_duplicate_vectors(candidates, vec_ids, fetch_k)
    queries, candidates = _quantise([queries, candidates[retained]], scale)
    sorted_lists = SortedLists(candidates)
    vec_ids = vec_ids[retained]
    hits = []
    for chunk in chunk_queries(len(queries), len(candidates)):
        rows, columns = sorted_lists.contenders(queries[chunk], fetch_k)
        scores = inner_products(queries[chunk], candidates, rows, columns)
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        hits.append(top_k_hits(query_ids[chunk][rows], vec_ids[columns], scores, k))
    return pa.concat_tables(hits).combine_chunks()


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 64,
    queries_per_block: int = QUERIES_PER_BLOCK,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Find each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each component x
    is quantised to floor(scale * x), and the score is the integer inner product, clamped to the
    bigint range. Ties go to the smaller id, and a query never matches its own id. Rows are filtered
    by ``select_valid_vectors``. The shorter of two vectors is treated as zero-padded.

    Each pair of a query block and a candidate block is searched in a task, so neither side has to
    fit in memory. Larger blocks shuffle less and need more memory, but do not change the result.
    """
    valid_queries = select_valid_vectors(queries)
    valid_candidates = select_valid_vectors(candidates)
    num_candidates, dimensions = get_matrix_shape(
        candidates.select(F.col("embedding").alias("vector"))
    )
    block_counts = {
        "query_block": max(ceil(queries.count() / queries_per_block), 1),
        "candidate_block": max(ceil(num_candidates * dimensions / values_per_block), 1),
    }

    def group_by_tile(df: DataFrame, block_col: str, other_col: str) -> GroupedData:
        other_blocks = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(block_counts[other_col] - 1))
        )
        replicated = df.select(
            "*",
            bucket(block_counts[block_col], "vec_id").alias(block_col),
            other_blocks.alias(other_col),
        )
        return replicated.groupBy(*block_counts)

    search = partial(_search_block, k, scale, dimensions)
    cogrouped = group_by_tile(valid_queries, *block_counts).cogroup(
        group_by_tile(valid_candidates, *reversed(block_counts))
    )
    return rank_hits(cogrouped.applyInArrow(search, f"{HITS_SCHEMA}, score bigint"), k)
