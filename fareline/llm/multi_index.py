"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook, and each pair of centroids defines a
cell. A query uses a heap to traverse cells in order of summed centroid distance until it has enough
candidates, which are then reranked by exact score. Similarity is the inner product, so the distance
to a centroid is its negated inner product with the corresponding half of the query.

The candidate budget is calibrated by running a brute-force search over the whole index for a sample
of queries and choosing a budget that reaches the target recall.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.llm.arrays import (
    flag_run_starts,
    from_lists,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_lists,
    to_struct,
)
from fareline.llm.frames import bounded_sample, bucket, with_udf_fields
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
from fareline.sources.scratch import materialize

MAX_TRAINING_VALUES = 2**22
MAX_CENTROIDS = 1024
PROBE_QUERIES = 256

_ENTRIES_PER_CELL = 32
_LLOYD_STEPS = 10
# Maximum rounding error of a matrix product versus the exact sum, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-11
_SCORED_HITS_SCHEMA = f"{HITS_SCHEMA}, score double"


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = (points[rows] for rows in chunk_queries(len(points), len(centroids)))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit k-means centroids to randomly ordered points. Empty clusters keep their centroid."""
    _, first_indices = np.unique(points, axis=0, return_index=True)
    centroids = (
        points[np.sort(first_indices)[:k]]
        if len(points)
        else np.zeros((1, points.shape[1]))
    )
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        totals = [
            np.bincount(labels, values, minlength=len(centroids)) for values in points.T
        ]
        np.divide(np.column_stack(totals), sizes, out=centroids, where=sizes > 0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Centroid pair (i, j) maps to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        """The number of dimensions in a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: pa.Array) -> pa.StructArray:
        """Assign each vector to a ``cell``."""
        head, tail = np.hsplit(
            to_matrix(vectors, self.dimensions), [self.first.shape[1]]
        )
        cells = _nearest_centroids(head, self.first) * len(
            self.second
        ) + _nearest_centroids(tail, self.second)
        return to_struct(cell=cells)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. Popping a pair from the heap pushes its successors."""
        head, tail = np.split(query, [self.first.shape[1]])
        distances = -self.first @ head, -self.second @ tail
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks, cell sizes and materialized entries (``vec_id``, ``vector``, ``cell``)."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


class _Shards:
    """Range partitioning of cells into equal-sized shards. A large cell spans multiple shards."""

    def __init__(
        self, codebooks: Codebooks, cell_sizes: np.ndarray, values_per_shard: int
    ) -> None:
        self._codebooks = codebooks
        self._sizes = cell_sizes
        self._starts = lengths_to_offsets(cell_sizes)
        self._entries = max(values_per_shard // codebooks.dimensions, 1)
        self.count = ceil(self._starts[-1] / self._entries)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``shard`` column with each entry's assigned shard."""
        for batch in batches:
            cells = batch["cell"].to_numpy()
            hashes = mix64(batch["vec_id"].to_numpy().view(np.uint64)).view(np.int64)
            shards = (
                self._starts[cells] + hashes % self._sizes[cells]
            ) // self._entries
            yield batch.append_column("shard", pa.array(shards))

    def route(
        self, budget: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every ``shard`` containing the ``cells`` it probes."""
        sizes = self._sizes.tolist()
        for batch in batches:
            queries = to_matrix(batch["vector"], self._codebooks.dimensions)
            for chunk in chunk_queries(len(queries), 8 * min(budget, len(sizes))):
                cells_per_query = [
                    self._visited(query, sizes, budget) for query in queries[chunk]
                ]
                rows = np.repeat(
                    chunk, [len(query_cells) for query_cells in cells_per_query]
                )
                cells = np.concatenate(cells_per_query)
                first_shards = self._starts[cells] // self._entries
                shard_counts = (
                    (self._starts[cells + 1] - 1) // self._entries - first_shards + 1
                )
                routes = np.stack(
                    [
                        cells.repeat(shard_counts),
                        concat_ranges(first_shards, shard_counts),
                        rows.repeat(shard_counts),
                    ]
                )
                cells, shards, rows = routes[:, np.lexsort(routes[1:])]
                runs = run_offsets(flag_run_starts(rows, shards))
                routed = batch.take(rows[runs[:-1]])
                routed = routed.append_column("shard", pa.array(shards[runs[:-1]]))
                yield routed.append_column(
                    "cells", to_lists(cells.astype(np.int32), runs)
                )

    def _visited(self, query: np.ndarray, sizes: list[int], budget: int) -> np.ndarray:
        cells = []
        for cell in self._codebooks.walk(query):
            if sizes[cell]:
                cells.append(cell)
                budget -= sizes[cell]
                if budget <= 0:
                    break
        return np.array(cells, np.int64)


def _rerank(
    k: int, dimensions: int, query_table: pa.Table, entry_table: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` entries, restricted to its ``cells`` if that column exists."""
    entry_table = entry_table.sort_by("cell")
    queries, entries = (
        to_matrix(table["vector"], dimensions) for table in (query_table, entry_table)
    )
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = entry_table["vec_id"].to_numpy()
    retained_rows = limit_duplicate_vectors(entries, vec_ids, k + 1)
    entries, vec_ids = entries[retained_rows], vec_ids[retained_rows]
    entry_cells = entry_table["cell"].to_numpy()[retained_rows]
    max_norm = np.linalg.norm(entries, axis=1).max(initial=0)

    def score_probed_cells(chunk: np.ndarray) -> np.ndarray:
        scores = np.full((len(chunk), len(entries)), -np.inf)
        cells, offsets = from_lists(query_table["cells"].take(chunk))
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        query_rows = segment_ids(offsets)[order]
        runs = run_offsets(flag_run_starts(cells))
        bounds = np.searchsorted(entry_cells, cells[runs[:-1], None] + [0, 1]).tolist()
        for rows, (start, end) in zip(
            np.split(query_rows, runs[1:-1]), bounds, strict=False
        ):
            scores[rows, start:end] = queries[chunk[rows]] @ entries[start:end].T
        return scores

    hits = []
    for chunk in chunk_queries(len(queries), len(entries)):
        query_vectors = queries[chunk]
        scores = (
            score_probed_cells(chunk)
            if "cells" in query_table.schema.names
            else query_vectors @ entries.T
        )
        tolerance = (
            _ROUNDING_TOLERANCE
            * max_norm
            * np.linalg.norm(query_vectors, axis=1, keepdims=True)
        )
        threshold = np.maximum(
            kth_largest(scores, k + 1) - tolerance, np.finfo(float).min
        )
        rows, columns = np.divmod(np.flatnonzero(scores >= threshold), len(entries))
        exact_scores = inner_products(query_vectors, entries, rows, columns)
        hits.append(
            top_k_hits(query_ids[chunk][rows], vec_ids[columns], exact_scores, k)
        )
    return pa.concat_tables(hits).combine_chunks()


def build_multi_index(
    embeddings: DataFrame, max_training_values: int = MAX_TRAINING_VALUES
) -> MultiIndex:
    """Index the non-zero vectors accepted by ``select_valid_vectors``, zero-padding shorter ones.

    The driver collects only a codebook training sample (at most ``max_training_values``
    components) and the cell sizes (at most ``MAX_CENTROIDS`` squared rows).
    """
    vectors = materialize(select_valid_vectors(embeddings, allow_zero=False))
    num_vectors, dimensions = get_matrix_shape(vectors)
    sample = bounded_sample(
        vectors, "vec_id", max(max_training_values // dimensions, 1)
    )
    halves = np.hsplit(
        to_matrix(sample.toArrow()["vector"], dimensions), [dimensions // 2]
    )
    num_centroids = min(isqrt(num_vectors // _ENTRIES_PER_CELL) + 4, MAX_CENTROIDS)
    codebooks = Codebooks(*(_fit_k_means(half, num_centroids) for half in halves))

    entries = materialize(
        with_udf_fields(vectors, codebooks.cells, "cell bigint", F.col("vector"))
    )
    cells, sizes = entries.groupBy("cell").count().toArrow().columns
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cells.to_numpy()] = sizes.to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def estimate_budget_for_recall(
    index: MultiIndex, queries: DataFrame, k: int, recall: float = 0.96
) -> int:
    """Estimate how many entries a query must scan to reach the target ``recall`` at ``k``.

    Ground truth for up to ``PROBE_QUERIES`` queries is computed in one brute-force index scan.
    """
    valid_queries = select_valid_vectors(queries, allow_zero=False)
    query_sample = bounded_sample(valid_queries, "vec_id", PROBE_QUERIES).toArrow()
    exact_search = partial(_rerank, k, index.codebooks.dimensions, query_sample)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from exact_search(pa.table(batch)).to_batches()

    neighbours = rank_hits(
        index.entries.mapInArrow(scan_partition, _SCORED_HITS_SCHEMA), k
    )
    neighbour_entries = index.entries.join(
        broadcast_if_small(neighbours, PROBE_QUERIES * k), "vec_id"
    )
    query_ids, cells = (
        column.to_numpy()
        for column in neighbour_entries.select("query_id", "cell").toArrow()
    )

    required_budgets = []
    vectors = to_matrix(query_sample["vector"], index.codebooks.dimensions)
    for query_id, vector in zip(
        query_sample["vec_id"].to_numpy(), vectors, strict=True
    ):
        remaining_by_cell = Counter(cells[query_ids == query_id].tolist())
        num_scanned = 0
        for cell in index.codebooks.walk(vector):
            required_budgets += [num_scanned + 1] * remaining_by_cell.pop(cell, 0)
            num_scanned += int(index.cell_sizes[cell])
            if not remaining_by_cell:
                break
    return int(np.quantile(required_budgets or [0], recall, method="higher"))


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int | None = None,
    queries_per_block: int = QUERIES_PER_BLOCK,
    values_per_shard: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Queries have ``vec_id`` and ``embedding`` columns and are validated like index entries. Ties
    are broken by smaller id, and self-matches are excluded. A query returns fewer than ``k`` rows
    only if the index has too few entries. Queries are routed only to the shards containing their
    cells, and hot shards are replicated once per block of queries.

    Args:
        budget: Minimum number of entries to scan per query. Defaults to the result of
            ``estimate_budget_for_recall``.
    """
    budget = max(
        estimate_budget_for_recall(index, queries, k) if budget is None else budget,
        k + 1,
    )
    shards = _Shards(index.codebooks, index.cell_sizes, values_per_shard)
    valid_queries = select_valid_vectors(queries, allow_zero=False)
    routed_schema = f"{valid_queries.schema.toDDL()}, shard bigint, cells array<int>"
    routed_queries = materialize(
        valid_queries.mapInArrow(partial(shards.route, budget), routed_schema)
    )
    entry_schema = f"{index.entries.schema.toDDL()}, shard bigint"
    entries = index.entries.mapInArrow(shards.place, entry_schema)

    block_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / queries_per_block).alias("blocks")
    )
    block_counts = broadcast_if_small(block_counts, shards.count)
    query_block = bucket(F.col("blocks"), "vec_id")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped_queries, grouped_entries = (
        df.join(block_counts, "shard")
        .withColumn("block", block)
        .drop("blocks")
        .groupBy("shard", "block")
        for df, block in ((routed_queries, query_block), (entries, all_blocks))
    )
    rerank = partial(_rerank, k, index.codebooks.dimensions)
    return rank_hits(
        grouped_queries.cogroup(grouped_entries).applyInArrow(
            rerank, _SCORED_HITS_SCHEMA
        ),
        k,
    )
