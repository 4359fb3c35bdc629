"""Duplicate word-window detection by comparing suffixes at minimiser positions.

A window is a word sequence of the minimum repeat length, and a seed is an n-gram a third as long.
A window's anchor (its minimiser) is its seed with the smallest hash. Identical windows select the
same seed at the same offset, so only the suffixes at anchors need to be compared. There is roughly
one anchor per third of a window. Words are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import (
    flag_run_starts,
    extend_hash,
    from_binary,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_binary,
    rolling_hashes,
    window_starts,
)

_POSITION_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Seed hashes, their positions, and the first and last window that selected each seed."""

    seeds: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray

    def take(self, indices: np.ndarray) -> "Anchors":
        return Anchors(*(field[indices] for field in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _pad_contexts(contexts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word hashes, one row per context, and the unpadded lengths."""
    data, offsets = from_binary(contexts)
    lengths = np.diff(offsets) // 8
    matrix = np.zeros((len(contexts), width), np.uint64)
    matrix[np.arange(width) < lengths[:, None]] = data.view(np.uint64)
    return matrix, lengths


def _runs_by_depth(seeds: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """For each prefix length, assign run ids to sorted rows sharing a seed and context prefix."""
    rows = np.column_stack([seeds, contexts])
    is_run_start = np.ones(rows.shape, bool)
    is_run_start[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    return is_run_start.cumsum(axis=0) - 1


def find_repeats(windows: pa.Table, key_col: str) -> tuple[pa.Table, pa.Table]:
    """Find duplicate windows by ``key_col``, ordering them by ``doc_id``, digest and start.

    Returns:
        Two tables. The first has the minimum and maximum start of each anchor's repeated windows,
        grouped by whether an identical window precedes them (``later``). The second has the first
        window for each key.
    """
    windows = windows.sort_by(
        [(key, "ascending") for key in (key_col, "doc_id", "digest", "start")]
    )
    is_first = flag_run_starts(windows[key_col].to_numpy())
    is_repeated = ~(is_first & np.roll(is_first, -1))
    repeats = (
        windows.append_column("later", pa.array(~is_first))
        .filter(is_repeated)
        .group_by(["digest", "position", "later"], use_threads=False)
        .aggregate([("start", "min"), ("start", "max")])
    )
    return repeats, windows.filter(is_first)


@dataclass(frozen=True)
class SparseSuffixes:
    """Minimiser-based suffix sampling and matching for windows of ``window`` words."""

    window: int

    @property
    def seed(self) -> int:
        """Seed length in words."""
        return max(1, self.window // 3)

    @property
    def slack(self) -> int:
        """Number of words in a window outside its seed."""
        return self.window - self.seed

    def anchors(self, word_hashes: np.ndarray, offsets: np.ndarray) -> Anchors:
        """Return the texts' anchors in position order, breaking ties by the leftmost seed."""
        seeds = mix64(rolling_hashes(word_hashes, self.seed))
        keys = (seeds & ~_POSITION_MASK) | np.arange(len(seeds), dtype=np.uint64)
        windows, _ = window_starts(offsets, self.window)
        minimisers = (
            _sliding_minimum(keys, self.slack + 1)[windows] & _POSITION_MASK
        ).view(np.int64)
        runs = run_offsets(flag_run_starts(minimisers))
        positions = minimisers[runs[:-1]]
        return Anchors(
            seeds[positions], positions, windows[runs[:-1]], windows[runs[1:] - 1]
        )

    def twins(
        self, word_hashes: np.ndarray, offsets: np.ndarray, anchors: Anchors
    ) -> np.ndarray:
        """Map each anchor to the index of the first anchor in its text with identical windows.

        A phrase repeated within a text produces an anchor per occurrence. These can be
        deduplicated to a single canonical anchor.
        """
        window_hashes = rolling_hashes(word_hashes, self.window)
        first = anchors.first_windows
        last = anchors.last_windows
        boundary_hashes = extend_hash(
            window_hashes[first], window_hashes[last], self.window
        )
        keys = boundary_hashes, last - first, np.searchsorted(offsets, first, "right")
        order = np.lexsort(keys)
        runs = run_offsets(flag_run_starts(*(key[order] for key in keys)))
        canonical = np.empty_like(order)
        canonical[order] = np.repeat(order[runs[:-1]], np.diff(runs))
        return canonical

    def contexts(
        self, word_hashes: np.ndarray, anchors: Anchors
    ) -> dict[str, pa.Array]:
        """Return the word hashes ``before`` (reversed) and ``after`` each seed in its windows."""
        before_lengths = anchors.positions - anchors.first_windows
        after_lengths = anchors.last_windows + self.slack - anchors.positions
        before_hashes = word_hashes[
            -concat_ranges(1 - anchors.positions, before_lengths)
        ]
        after_hashes = word_hashes[
            concat_ranges(anchors.positions + self.seed, after_lengths)
        ]
        return {
            "before": to_binary(before_hashes, lengths_to_offsets(before_lengths)),
            "after": to_binary(after_hashes, lengths_to_offsets(after_lengths)),
        }

    def match(self, suffixes: pa.RecordBatch) -> pa.Table:
        """Expand sorted suffixes into windows, giving identical windows the same ``match`` id.

        Comparing adjacent suffixes gives the match length to the right of the seed. A second sort,
        by the preceding words, gives the match length to the left. ``fingerprint`` is a hash of
        the window, used for comparison across batches.
        """
        seeds = suffixes["seed"].to_numpy().view(np.uint64)
        count = len(suffixes)
        after, right_lengths = _pad_contexts(suffixes["after"], self.slack)
        before, left_lengths = _pad_contexts(suffixes["before"], self.slack)
        keys = [("seed", "ascending"), ("before", "ascending")]
        left_order = pc.sort_indices(suffixes, keys).to_numpy()
        right_runs = _runs_by_depth(seeds, after)
        left_runs = _runs_by_depth(seeds[left_order], before[left_order])[
            np.argsort(left_order)
        ]

        num_windows = left_lengths + right_lengths - self.slack + 1
        rows = segment_ids(lengths_to_offsets(num_windows))
        left = concat_ranges(self.slack - right_lengths, num_windows)
        right = self.slack - left
        context = np.column_stack([before[:, ::-1], seeds, after])
        fingerprints = rolling_hashes(context.ravel(), self.slack + 1)[
            rows * context.shape[1] + right
        ]
        return pa.table(
            {
                "row": rows,
                "match": (left * count + left_runs[rows, left]) * count
                + right_runs[rows, right],
                "fingerprint": mix64(fingerprints).view(np.int64),
                "start": suffixes["position"].to_numpy()[rows] - left,
                **{
                    name: suffixes[name].take(rows)
                    for name in ("doc_id", "digest", "position")
                },
            }
        )
