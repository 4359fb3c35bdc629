"""Incremental token counts that track text edits without re-encoding the whole document.

Each document has a segment tree in the ``count_tree`` column, which can be persisted with it. A
leaf covers a short run of pre-tokens, and every node stores its subtree's character and token
counts. An edit locates the affected leaves by character count, re-encodes only those, and
propagates the deltas to the root. Leaves are added when an insertion overflows the existing ones.
Special token strings are treated as ordinary text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    flag_run_starts,
    from_lists,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    to_lists,
    to_struct,
)
from fareline.llm.byte_bpe import BOUNDARY_CONTEXT, ByteBPE
from fareline.llm.frames import sanitize_text, with_udf_fields
from fareline.llm.tokens import ENCODING_SLICE_SIZE

PRETOKENS_PER_LEAF = 16

_TOKEN_COUNT_SCHEMA = (
    "n_tokens bigint, count_tree struct<characters: array<int>, tokens: array<int>>"
)
_EDIT_RESULT_SCHEMA = f"text string, {_TOKEN_COUNT_SCHEMA}, reencoded_chars bigint"
_ROOT = 1


class _Forest(NamedTuple):
    """One segment tree per text. The children of node ``i`` are ``2 i`` and ``2 i + 1``."""

    characters: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, leaf_counts: np.ndarray, *totals: np.ndarray) -> "_Forest":
        """Build a forest from per-tree leaf counts and per-leaf character and token counts."""
        widths = 1 << np.ceil(np.log2(np.maximum(leaf_counts, 1))).astype(np.int64)
        offsets = lengths_to_offsets(2 * widths)
        forest = cls(
            np.zeros(offsets[-1], np.int32), np.zeros(offsets[-1], np.int32), offsets
        )
        forest.set_leaves(
            segment_ids(lengths_to_offsets(leaf_counts)),
            concat_ranges(widths, leaf_counts),
            *totals,
        )
        return forest

    def roots(self) -> np.ndarray:
        return self.offsets[:-1] + _ROOT

    def leaves_at(
        self, tree_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf nearest to each character position, and that leaf's start position."""
        base = self.offsets[tree_ids]
        first_leaf = np.diff(self.offsets)[tree_ids] // 2
        positions = np.maximum(
            np.minimum(positions, self.characters[base + _ROOT] - 1), 0
        )
        nodes = np.full(len(tree_ids), _ROOT)
        starts = np.zeros(len(tree_ids), np.int64)
        while len(internal := np.flatnonzero(nodes < first_leaf)):
            left_chars = self.characters[base[internal] + 2 * nodes[internal]]
            go_right = positions[internal] >= starts[internal] + left_chars
            starts[internal] += left_chars * go_right
            nodes[internal] = 2 * nodes[internal] + go_right
        return nodes, starts

    def set_leaves(
        self, tree_ids: np.ndarray, leaves: np.ndarray, *totals: np.ndarray
    ) -> None:
        """Set the leaves' character and token counts and propagate the deltas to the root."""
        for values, total in zip((self.characters, self.tokens), totals, strict=True):
            base, nodes = self.offsets[tree_ids], leaves
            delta = total.astype(np.int32) - values[base + nodes]
            while len(nodes):
                np.add.at(values, base + nodes, delta)
                has_parent = nodes > _ROOT
                base = base[has_parent]
                nodes = nodes[has_parent] >> 1
                delta = delta[has_parent]

    def grown(
        self, tree_ids: np.ndarray, insert_before: np.ndarray, *totals: np.ndarray
    ) -> "_Forest":
        """Return the forest with new leaves inserted. Affected trees drop their empty leaves."""
        if not len(tree_ids):
            return self
        widths = np.diff(self.offsets) // 2
        old_leaves = concat_ranges(self.offsets[:-1] + widths, widths)
        insert_indices = np.searchsorted(
            old_leaves, self.offsets[tree_ids] + insert_before
        )
        characters, tokens = (
            np.insert(values[old_leaves], insert_indices, total)
            for values, total in zip(
                (self.characters, self.tokens), totals, strict=True
            )
        )
        leaf_tree_ids = np.insert(
            segment_ids(lengths_to_offsets(widths)), insert_indices, tree_ids
        )
        keep_mask = (characters > 0) | ~np.isin(leaf_tree_ids, tree_ids)
        leaf_counts = np.bincount(leaf_tree_ids[keep_mask], minlength=len(widths))
        return self.over(leaf_counts, characters[keep_mask], tokens[keep_mask])

    def columns(self) -> dict[str, pa.Array | np.ndarray]:
        tree = to_struct(
            characters=to_lists(self.characters, self.offsets),
            tokens=to_lists(self.tokens, self.offsets),
        )
        return {
            "n_tokens": self.tokens[self.roots()].astype(np.int64),
            "count_tree": tree,
        }


def _build_count_trees(tokenizer: ByteBPE, texts: pa.Array) -> pa.StructArray:
    pretokens, char_offsets, offsets = tokenizer.split(texts)
    leaf_counts = -(-np.diff(offsets) // PRETOKENS_PER_LEAF)
    tree_ids = segment_ids(lengths_to_offsets(leaf_counts))
    bounds = np.append(
        offsets[tree_ids] + PRETOKENS_PER_LEAF * concat_ranges(0, leaf_counts),
        offsets[-1],
    )
    totals = np.diff(char_offsets[bounds]), np.diff(
        lengths_to_offsets(tokenizer.count(pretokens))[bounds]
    )
    return to_struct(**_Forest.over(leaf_counts, *totals).columns())


def _iter_edit_scripts(
    edits: pa.ListArray,
) -> Iterator[list[tuple[int | None, int | None, str | None]]]:
    fields = (
        edits.flatten().field(name).to_pylist() for name in ("keep", "delete", "insert")
    )
    operations = list(zip(*fields, strict=True))
    offsets = lengths_to_offsets(np.asarray(edits.value_lengths().fill_null(0)))
    return (operations[start:end] for start, end in pairwise(offsets))


def _rewrite_texts(
    texts: pa.Array, edits: pa.ListArray
) -> tuple[list[str], np.ndarray]:
    """Return the edited texts, plus the row index, old span and new span of each edit."""
    edited_texts, spans = [], []
    for row, (text, script) in enumerate(
        zip(texts.to_pylist(), _iter_edit_scripts(edits), strict=True)
    ):
        parts, end, new_end = [], 0, 0
        for keep, delete, insert in script:
            unchanged = text[end : end + max(keep or 0, 0)]
            inserted = insert or ""
            start = end + len(unchanged)
            new_start = new_end + len(unchanged)
            end = min(start + max(delete or 0, 0), len(text))
            new_end = new_start + len(inserted)
            parts += (unchanged, inserted)
            spans.append((row, start, end, new_start, new_end))
        edited_texts.append("".join([*parts, text[end:]]))
    return edited_texts, np.array(spans, np.int64).reshape(-1, 5)


def _leaf_totals(
    tokenizer: ByteBPE, regions: list[str], lengths: np.ndarray, leaf_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode regions, excluding trailing context, and distribute their pre-tokens across leaves.

    Returns:
        The leaf count of each region, increased if its leaves would exceed twice their capacity,
        and the character and token counts of every leaf.
    """
    pretokens, char_offsets, offsets = tokenizer.split(pa.array(regions, pa.string()))
    starts = offsets[:-1]
    counts = np.searchsorted(char_offsets, char_offsets[starts] + lengths) - starts
    required_leaves = -(-counts // PRETOKENS_PER_LEAF)
    leaf_counts = np.where(
        required_leaves > 2 * leaf_counts, required_leaves, leaf_counts
    )
    pretoken_indices = concat_ranges(starts, counts)
    region_ids = segment_ids(lengths_to_offsets(counts))
    leaf_ids = (
        lengths_to_offsets(leaf_counts)[region_ids]
        + concat_ranges(0, counts) * leaf_counts[region_ids] // counts[region_ids]
    )
    sizes = np.diff(char_offsets)[pretoken_indices], tokenizer.count(
        pretokens.take(pretoken_indices)
    )
    return leaf_counts, np.stack(
        [np.bincount(leaf_ids, size, minlength=leaf_counts.sum()) for size in sizes]
    )


def _edit_and_recount(
    tokenizer: ByteBPE, texts: pa.Array, trees: pa.StructArray, edits: pa.ListArray
) -> pa.StructArray:
    (characters, offsets), (tokens, _) = map(from_lists, trees.flatten())
    forest = _Forest(characters.copy(), tokens.copy(), offsets)
    edited_texts, spans = _rewrite_texts(texts, edits)
    rows, starts, ends, new_starts, new_ends = spans.T

    first_leaves, left = forest.leaves_at(rows, starts - BOUNDARY_CONTEXT)
    last_leaves, right = forest.leaves_at(rows, ends + BOUNDARY_CONTEXT)
    right += forest.characters[offsets[rows] + last_leaves]
    # Merge edits that share a leaf into one region.
    is_region_start = flag_run_starts(rows) | (first_leaves > np.roll(last_leaves, 1))
    bounds = run_offsets(is_region_start)
    first_edits = bounds[:-1]
    last_edits = bounds[1:] - 1
    rows = rows[first_edits]
    first_leaves = first_leaves[first_edits]
    leaf_counts = last_leaves[last_edits] - first_leaves + 1
    left = (left + new_starts - starts)[first_edits]
    right = (right + new_ends - ends)[last_edits]

    context_spans = zip(
        rows.tolist(), left.tolist(), (right + BOUNDARY_CONTEXT).tolist(), strict=True
    )
    regions = [edited_texts[row][start:end] for row, start, end in context_spans]
    new_leaf_counts, totals = _leaf_totals(
        tokenizer, regions, right - left, leaf_counts
    )
    added_counts = new_leaf_counts - leaf_counts
    is_new = concat_ranges(-added_counts, new_leaf_counts) < 0
    forest.set_leaves(
        np.repeat(rows, leaf_counts),
        concat_ranges(first_leaves, leaf_counts),
        *totals[:, ~is_new],
    )
    forest = forest.grown(
        rows.repeat(added_counts), first_leaves.repeat(added_counts), *totals[:, is_new]
    )
    reencoded_chars = np.bincount(rows, right - left, minlength=len(texts)).astype(
        np.int64
    )
    return to_struct(
        text=pa.array(edited_texts, pa.string()),
        **forest.columns(),
        reencoded_chars=reencoded_chars,
    )


def _rebuild_stale_trees(
    tokenizer: ByteBPE, texts: pa.Array, trees: pa.StructArray
) -> pa.StructArray:
    """Rebuild trees that are null or whose character count differs from the text length."""
    stored_lengths = pc.list_element(pc.struct_field(trees, "characters"), _ROOT)
    stale_rows = np.flatnonzero(
        pc.not_equal(stored_lengths, pc.utf8_length(texts)).fill_null(True)
    )
    rebuilt_trees = (
        _build_count_trees(tokenizer, texts.take(stale_rows))
        .field("count_tree")
        .cast(trees.type)
    )
    indices = np.arange(len(trees))
    indices[stale_rows] = len(trees) + np.arange(len(stale_rows))
    return pa.concat_arrays([trees, rebuilt_trees]).take(indices)


def count_tokens(docs: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Add ``n_tokens`` and the ``count_tree`` that ``apply_edits`` updates incrementally.

    Each row is tokenized independently and in full, with no shuffle. Null or empty text counts 0.
    """
    batch_fn = partial(_build_count_trees, tokenizer)
    return with_udf_fields(
        docs, batch_fn, _TOKEN_COUNT_SCHEMA, sanitize_text(), size=ENCODING_SLICE_SIZE
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column, tokenizer: ByteBPE
) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``count_tree``, and add ``reencoded_chars``.

    ``edits`` is an array of structs applied left to right. Each gives the number of characters to
    ``keep``, the number to ``delete`` after them, and the string to ``insert`` in their place.
    Null arrays, null fields and negative counts are no-ops, and counts are clamped to the end of
    the text. Null text is treated as empty. A tree that is null or does not match the text length
    is rebuilt first.
    """

    def edit_batch(
        texts: pa.Array, trees: pa.StructArray, scripts: pa.ListArray
    ) -> pa.StructArray:
        return _edit_and_recount(
            tokenizer, texts, _rebuild_stale_trees(tokenizer, texts, trees), scripts
        )

    input_cols = sanitize_text(), F.col("count_tree"), F.array_compact(edits)
    return with_udf_fields(
        counted_docs,
        edit_batch,
        _EDIT_RESULT_SCHEMA,
        *input_cols,
        size=ENCODING_SLICE_SIZE,
    )


def edit_report(docs: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Dry-run the ``edits`` column and report its effect on each row's token count.

    The result has ``doc_id``, ``n_tokens``, ``n_tokens_edited`` and ``reencoded_chars``.
    """
    counted_docs = count_tokens(docs.select("doc_id", "text", "edits"), tokenizer)
    edited_docs = apply_edits(
        counted_docs.withColumn("before", F.col("n_tokens")), F.col("edits"), tokenizer
    )
    count_cols = F.col("before").alias("n_tokens"), F.col("n_tokens").alias(
        "n_tokens_edited"
    )
    return edited_docs.select("doc_id", *count_cols, "reencoded_chars")


def regex_replacement_edits(pattern: str, replacement: str) -> Column:
    """Build edits that replace each Java regex match in ``text``. Matches must be non-empty."""
    gaps = F.split(sanitize_text(), pattern)
    matches = F.regexp_extract_all(sanitize_text(), F.lit(pattern), 0)

    def build_edit(gap: Column, match: Column) -> Column:
        fields = {
            "keep": F.length(gap),
            "delete": F.length(match),
            "insert": F.lit(replacement),
        }
        return F.when(
            match.isNotNull(), F.struct(*(v.alias(name) for name, v in fields.items()))
        )

    return F.array_compact(F.zip_with(gaps, matches, build_edit))
