"""Vectorised byte-level byte pair encoding (BPE) for a column of texts.

Texts are split into pre-tokens using array comparisons. The symbols of all distinct pre-tokens are
stored in one flat array, and each iteration merges the lowest-ranked pair in every pre-token.
Two bytes that are never adjacent in any token cannot merge, so pre-tokens are split there first.
The iterations for a very long pre-token then depend on its longest segment, not on all its ranks.
"""

import re
from collections.abc import Mapping
from itertools import count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import (
    flag_run_starts,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
    window_starts,
)
from fareline.llm.texts import code_points

# Character classes and contraction suffixes that byte-level pre-tokenizers split on.
PRETOKEN_CLASSES = (r"\s", r"\p{L}", r"\p{N}")
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE = 1

# Maximum distance at which a character can affect a pre-token boundary.
BOUNDARY_CONTEXT = 4

_NO_MERGE = np.iinfo(np.int32).max
_UNRANKED = -1
_WORD_END = 256


class PretokenBatch(NamedTuple):
    """Pre-token bytes, their character offsets, and each text's offsets into the pre-tokens."""

    words: pa.BinaryArray
    characters: np.ndarray
    offsets: np.ndarray


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onward."""
    substitutes = map(chr, count(256))
    byte_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    ]


def _flag_pretoken_starts(
    points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Flag the characters that start a pre-token. Pre-tokens never cross a flagged boundary."""
    is_start = is_boundary.copy()
    is_space = classes == _WHITE_SPACE
    # A space attaches to the next run, so the last character of a whitespace run is split off.
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (points[:-1] != ord(" "))
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[points[matches + distance] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


class ByteBPE:
    """A byte-level BPE tokenizer, built from its JSON description and a character class table."""

    def __init__(self, description: Mapping[str, Any], classes: np.ndarray) -> None:
        vocabulary = description["model"]["vocab"]
        added = {token["content"]: token["id"] for token in description["added_tokens"]}
        alphabet = _byte_alphabet()
        self._classes = classes
        # End-of-word sentinel id. It decodes to no bytes and never merges.
        self._void = max([*vocabulary.values(), *added.values()]) + 1

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token_id: (
                token.encode()
                if token in added
                else token.translate(char_to_byte).encode("latin")
            )
            for token, token_id in (vocabulary | added).items()
        }
        self._spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(self._void + 1)]
        )
        data, offsets = from_binary(self._spellings)
        pair_starts, _ = window_starts(offsets, 2)
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[data[pair_starts], data[pair_starts + 1]] = False

        self._added = pa.array([token.encode() for token in added], pa.binary())
        self._added_ids = pa.array(
            [[token_id] for token_id in added.values()], pa.list_(pa.int32())
        )
        self._added_pattern = "|".join(
            map(re.escape, sorted(added, key=len, reverse=True))
        )

        merges = description["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(triples, np.int32).reshape(-1, 3).T
        keys = self._pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._key_ranks = np.append(order, _NO_MERGE).astype(np.int32)

        self._byte_ids = np.array(
            [*(vocabulary[char] for char in alphabet), self._void], np.int32
        )
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids[None, :])

    def split(self, texts: pa.Array, added_tokens: bool = False) -> PretokenBatch:
        """Split texts into pre-tokens. With ``added_tokens``, each added token is one pre-token."""
        points, text_offsets = code_points(texts)
        added_spans = (
            self._find_added(texts, text_offsets)
            if added_tokens
            else np.empty((0, 2), np.int64)
        )
        is_boundary = np.zeros(len(points) + 1, bool)
        is_boundary[text_offsets] = is_boundary[added_spans] = True
        is_start = _flag_pretoken_starts(points, self._classes[points], is_boundary)
        is_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False

        data, _ = from_binary(texts)
        is_start_byte = np.append((data & 0xC0) != 0x80, True)
        is_start_byte[is_start_byte.copy()] = is_start
        char_offsets = np.flatnonzero(is_start)
        words = to_binary(data, np.flatnonzero(is_start_byte))
        return PretokenBatch(
            words, char_offsets, np.searchsorted(char_offsets, text_offsets)
        )

    def count(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        distinct = words.dictionary_encode()
        return np.diff(self._merge(distinct.dictionary).offsets)[distinct.indices]

    def encode(self, texts: pa.Array, added_tokens: bool = True) -> pa.ListArray:
        """Encode texts as token ids. Without ``added_tokens``, added tokens are ordinary text."""
        words, _, offsets = self.split(texts, added_tokens)
        distinct = words.dictionary_encode()
        ids = self._merge(distinct.dictionary)
        if added_tokens:
            added_indices = pc.index_in(distinct.dictionary, self._added)
            ids = pc.coalesce(self._added_ids.take(added_indices), ids)
        ids = ids.take(distinct.indices)
        return to_lists(ids.values, np.asarray(ids.offsets)[offsets])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode lists of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids, offsets = from_lists(ids)
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._void), flat_ids, self._void
        )
        data, byte_offsets = from_binary(
            self._spellings.take(valid_ids.astype(np.int32, copy=False))
        )
        text_bytes = to_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes], pa.string()
        )

    def _find_added(self, texts: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
        pattern = self._added_pattern
        matching_rows = (
            np.flatnonzero(pc.match_substring_regex(texts, pattern)) if pattern else ()
        )
        spans = [
            text_offsets[row] + match.span()
            for row in matching_rows
            for match in re.finditer(pattern, texts[row].as_py())
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._void + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the rank of each pair by binary search over the sorted pair keys."""
        keys = self._pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._key_ranks[indices], _NO_MERGE
        )

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Merge each word into token ids, dropping fully merged segments from the working array."""
        data, offsets = from_binary(words)
        split_points = np.flatnonzero(self._never_joined[data[:-1], data[1:]]) + 1
        segment_ends = np.union1d(offsets[1:], split_points)
        terminated = np.insert(data.astype(np.int16), segment_ends, _WORD_END)
        symbols = self._byte_ids[terminated]
        ranks = self._byte_ranks[terminated, np.roll(terminated, -1)]
        positions = np.arange(len(terminated), dtype=np.int32)
        output_ids = np.full(len(terminated), self._void, np.int32)

        while len(symbols):
            lengths = np.diff(np.flatnonzero(symbols == self._void), prepend=-1)
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            selected = np.flatnonzero(ranks == np.repeat(min_ranks, lengths))
            mergeable = ranks[selected] != _NO_MERGE
            finished = selected[~mergeable]
            pairs = selected[mergeable]
            output_ids[positions[finished]] = symbols[finished]

            # Selected pairs overlap in a run of identical symbols, so merge every other pair.
            runs = run_offsets(flag_run_starts(pairs - np.arange(len(pairs))))
            pairs = pairs[concat_ranges(0, np.diff(runs)) & 1 == 0]
            symbols[pairs] = self._merged[ranks[pairs]]
            ranks[pairs] = _UNRANKED

            is_active = np.ones(len(symbols), bool)
            is_active[finished] = is_active[pairs + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            unranked = np.flatnonzero(ranks == _UNRANKED)
            for left in (unranked - 1, unranked):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])

        token_positions = np.flatnonzero(output_ids != self._void)
        word_offsets = offsets + np.searchsorted(segment_ends, offsets)
        return to_lists(
            output_ids[token_positions], np.searchsorted(token_positions, word_offsets)
        )
