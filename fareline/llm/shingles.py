"""Hashed word shingles, with overlap bounds and prefix filtering for Jaccard similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import (
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sort_segments,
    to_binary,
    to_lists,
    to_struct,
    rolling_hashes,
)
from fareline.llm.frames import row_slices
from fareline.llm.texts import split_words

NUM_COUNTERS = 2**20
PROFILE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, prefix array<bigint>, assured int"
)

# Extra prefix length beyond the minimum, as a fraction of the set size.
_PREFIX_MARGIN = Fraction(1, 20)


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-fraction.numerator * sizes // fraction.denominator)


@dataclass(frozen=True)
class Shingling:
    """Builds sets of ``width``-word shingles that match at Jaccard similarity >= ``threshold``."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words = split_words(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        # Zero-pad each text so that one with fewer than ``width`` words still yields a shingle.
        pad_positions = np.repeat(words.offsets[1:], self.width - 1)
        hashes = rolling_hashes(np.insert(words.hashes(), pad_positions, 0), self.width)
        num_shingles = np.maximum(counts - self.width + 1, counts > 0)
        hashes = mix64(
            hashes[
                concat_ranges(
                    lengths_to_offsets(counts + self.width - 1)[:-1], num_shingles
                )
            ]
        )
        distinct = sort_segments(hashes, lengths_to_offsets(num_shingles))
        return (
            hashes[distinct],
            lengths_to_offsets(distinct)[lengths_to_offsets(num_shingles)],
        )

    def packed_sets(self, texts: pa.Array) -> pa.StructArray:
        """Serialise each text's shingle hashes to a binary value."""
        return to_struct(shingles=to_binary(*self.sets(texts)))

    def required_overlap(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to be similar, given the sum of their sizes."""
        return _ceil_fraction(self.threshold / (1 + self.threshold), total_sizes)

    def count_recurrences(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count repeated shingles within each batch slice, using a fixed number of hash buckets."""
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            for rows in row_slices(batch["text"], 4 * 2**20):
                hashes = np.sort(self.sets(batch["text"][rows])[0])
                np.add.at(counts, hashes[~flag_run_starts(hashes)] % NUM_COUNTERS, 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero, "recurrences": counts[nonzero]})

    def profile(self, frequencies: np.ndarray, texts: pa.Array) -> pa.StructArray:
        """Return each set's size, its fingerprint, and a prefix of its rarest shingles.

        The prefix is longer than the maximum number of shingles a similar set can be missing, so
        it shares at least ``assured`` shingles with the prefix of every similar set. This holds
        for any shingle ordering; ``frequencies`` only reduces the number of candidate pairs.
        """
        hashes, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        min_overlaps = _ceil_fraction(self.threshold, sizes)

        def compute_margin(set_sizes: np.ndarray) -> np.ndarray:
            return _ceil_fraction(min(_PREFIX_MARGIN, self.threshold), set_sizes)

        sort_keys = (
            frequencies[hashes & (NUM_COUNTERS - 1)].astype(np.uint64) << 56
            | hashes >> 8
        )
        sort_segments(sort_keys, offsets)
        prefix_lengths = sizes - min_overlaps + compute_margin(sizes)
        prefixes = sort_keys[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
        fingerprints = [
            sha256(hashes[start:end]).digest()[:16] for start, end in pairwise(offsets)
        ]
        return to_struct(
            n_shingles=sizes,
            fingerprint=pa.array(fingerprints, pa.binary()),
            prefix=to_lists(prefixes, lengths_to_offsets(prefix_lengths)),
            assured=compute_margin(min_overlaps).astype(np.int32),
        )
