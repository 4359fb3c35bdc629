"""Convert Arrow string columns to flat arrays of code points or words."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, decoders

from fareline.llm.arrays import from_binary, lengths_to_offsets, span_hashes

_SURROGATES = slice(0xD800, 0xE000)


class Words(NamedTuple):
    """Words in a batch of texts, as byte ranges into ``data`` with per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, text_offsets = from_binary(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and each text's offset into it."""
    data, _ = from_binary(texts)
    lengths = np.asarray(pc.utf8_length(texts).fill_null(0))
    return _to_code_points(str(data, "utf-8")), lengths_to_offsets(lengths)


@cache
def character_classes(*classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of its last matching regex class, or 0 if none.

    Uses the tokenizers regex engine because Python's tables follow a different Unicode version.
    """
    valid_code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES
    )
    alphabet = str(valid_code_points, "utf-32-le")
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, char_class in enumerate(classes, 1):
        remove_unmatched = decoders.Replace(Regex(f"[^{char_class}]+"), "")
        table[_to_code_points(remove_unmatched.decode([alphabet]))] = class_id
    return table
