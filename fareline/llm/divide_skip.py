"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008).

Finds the sets that occur in at least T of a query's posting lists. The short lists are merged with
a heap, skipping sets that cannot reach the threshold. The long lists are never scanned: they are
probed by binary search for the few remaining candidates.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from fareline.llm.arrays import segment_ids

# Cost of a binary search relative to a merge step. Higher values treat fewer lists as long.
_PROBE_COST = 0.002
_PROBE_BATCH_SIZE = 8192


def merge_skip(
    lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value in at least ``min_count`` of the ascending lists."""
    heap = [(values[0], list_id) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap)[1])
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            while len(popped) < min_count - 1:
                popped.append(heappop(heap)[1])
            target = heap[0][0]
        for list_id in popped:
            values = lists[list_id]
            if (index := bisect_left(values, target)) < len(values):
                heappush(heap, (values[index], list_id))


class InvertedIndex:
    """An index from each element to the sorted ids of the sets that contain it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._sets = len(offsets) - 1
        _, self._list_of, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._ends = self._lengths.cumsum()
        # All posting lists share one sorted array, each offset by its id times the number of sets.
        self._postings = np.sort(self._list_of * self._sets + segment_ids(offsets))

    def search(
        self, query_id: int, min_overlaps: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the ids of eligible sets that meet their minimum overlap with set ``query_id``."""
        list_ids = self._list_of[self._offsets[query_id] : self._offsets[query_id + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        eligible = eligible & (min_overlaps <= len(list_ids))
        if not eligible.any():
            return np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        threshold = int(min_overlaps[eligible].min())
        num_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * np.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - num_long])

        short_postings = map(self._members, short_lists.tolist())
        merged = merge_skip(
            [ids[eligible[ids]].tolist() for ids in short_postings],
            threshold - num_long,
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T
        while True:
            may_qualify = overlaps + len(long_lists) >= min_overlaps[candidates]
            candidates = candidates[may_qualify]
            overlaps = overlaps[may_qualify]
            if not len(candidates) or not len(long_lists):
                return candidates
            probe_lists, long_lists = np.split(
                long_lists, [1 + _PROBE_BATCH_SIZE // len(candidates)]
            )
            probe_keys = probe_lists[:, None] * self._sets + candidates
            found_keys = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            overlaps = overlaps + (found_keys == probe_keys).sum(axis=0)

    def _members(self, list_id: int) -> np.ndarray:
        end = self._ends[list_id]
        return self._postings[end - self._lengths[list_id] : end] - list_id * self._sets
