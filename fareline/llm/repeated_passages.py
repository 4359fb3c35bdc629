"""Passage-level corpus deduplication using a sparse suffix array.

1. Extract the anchors of each distinct text and drop those whose seed is unique in the corpus.
2. Shuffle the suffixes at the remaining anchors by seed, sort them, and compare adjacent ones.
3. Salt frequent seeds across multiple tasks. Each task emits the first occurrence of every window,
   and a second pass compares these so that duplicates across tasks are not missed.
4. Join the spans back to the documents and remove them from the text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    flag_run_starts,
    from_binary,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
    to_lists,
    to_struct,
)
from fareline.llm.frames import (
    bucket,
    digest,
    apply_preserving_columns,
    row_slices,
    bloom_prefilter,
    temp_column_name,
    sanitize_text,
    with_udf_fields,
    skew_join_totals,
)
from fareline.llm.sparse_suffixes import SparseSuffixes, find_repeats
from fareline.llm.texts import split_words
from fareline.sources.scratch import Materializer, materialize, workspace

MIN_WORDS = 50
SUFFIXES_PER_PART = 512

# A span covers the repeated windows starting at word indices ``first`` through ``last``.
_SPAN_FIELDS = "first: bigint, last: bigint, later: boolean"
_ANCHORS_SCHEMA = f"anchors array<struct<seed: bigint, number: int>>, spans array<struct<{_SPAN_FIELDS}>>"
_REPEAT_SPAN_SCHEMA = f"digest: binary, {_SPAN_FIELDS}"
_WINDOW_SCHEMA = {
    "fingerprint": "bigint",
    "doc_id": "bigint",
    "digest": "binary",
    "position": "bigint",
    "start": "bigint",
}
_UNRESOLVED_WINDOW_FIELDS = ", ".join(
    f"{name}_list: array<{dtype}>" for name, dtype in _WINDOW_SCHEMA.items()
)
_CUT_RESULT_SCHEMA = (
    "text string, n_words bigint, repeated_words bigint, removed_words bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)
_LAST_WINDOW = 2**31


def _list_anchors(scheme: SparseSuffixes, texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct anchors and the spans of anchors repeated within that text."""
    words = split_words(texts)
    hashes = words.hashes()
    anchors = scheme.anchors(hashes, words.offsets)
    canonical = scheme.twins(hashes, words.offsets, anchors)
    ids = np.arange(len(anchors.seeds))
    offsets = np.searchsorted(anchors.positions, words.offsets)
    local_ids = (ids - np.repeat(offsets[:-1], np.diff(offsets))).astype(np.int32)
    text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))

    def group_by_text(mask: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        return to_lists(
            to_struct(**fields).filter(mask), lengths_to_offsets(mask)[offsets]
        )

    first = anchors.first_windows - text_starts
    last = anchors.last_windows - text_starts
    return to_struct(
        anchors=group_by_text(
            canonical == ids, seed=anchors.seeds.view(np.int64), number=local_ids
        ),
        spans=group_by_text(
            np.bincount(canonical)[canonical] > 1,
            first=first,
            last=last,
            later=canonical < ids,
        ),
    )


def _list_suffixes(
    scheme: SparseSuffixes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[rows] for batch in batches for rows in row_slices(batch["text"])
    ):
        words = split_words(texts["text"])
        shared = texts["shared"].flatten()
        rows = np.repeat(np.arange(len(texts)), texts["shared"].value_lengths())
        hashes = words.hashes()
        anchors = scheme.anchors(hashes, words.offsets)
        anchor_offsets = np.searchsorted(anchors.positions, words.offsets)
        anchors = anchors.take(anchor_offsets[rows] + shared.field("number").to_numpy())
        yield pa.record_batch(
            {
                "seed": anchors.seeds.view(np.int64),
                "occurrences": shared.field("occurrences"),
                "doc_id": texts["doc_id"].take(rows),
                "digest": texts["digest"].take(rows),
                "position": anchors.positions - words.offsets[rows],
                **scheme.contexts(hashes, anchors),
            }
        )


def _to_spans(repeats: pa.Table) -> pa.Table:
    spans = repeats.select(["digest", "start_min", "start_max", "later"])
    return spans.rename_columns(["digest", "first", "last", "later"])


def _compare_neighbours(
    scheme: SparseSuffixes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, plus each window's first occurrence for seeds split across batches."""
    for suffixes in batches:
        repeats, first_windows = find_repeats(scheme.match(suffixes), "match")
        seeds = suffixes["seed"].to_numpy()
        num_parts = suffixes["parts"].to_numpy()
        local_counts = np.diff(run_offsets(flag_run_starts(seeds)))
        is_split = (
            np.repeat(local_counts, local_counts) < suffixes["occurrences"].to_numpy()
        )
        first_windows = first_windows.filter(is_split[first_windows["row"].to_numpy()])
        rows = first_windows["row"].to_numpy()
        unresolved = (
            first_windows.append_column("seed", pa.array(seeds[rows]))
            .append_column(
                "part",
                pa.array(first_windows["fingerprint"].to_numpy() % num_parts[rows]),
            )
            .group_by(["seed", "part"], use_threads=False)
            .aggregate([(name, "list") for name in _WINDOW_SCHEMA])
        )
        combined = pa.concat_tables(
            [_to_spans(repeats), unresolved], promote_options="default"
        )
        yield from combined.combine_chunks().to_batches()


def _compare_first_windows(group: pa.Table) -> pa.Table:
    windows = pa.table(
        {name: pc.list_flatten(group[f"{name}_list"]) for name in _WINDOW_SCHEMA}
    )
    return _to_spans(find_repeats(windows, "fingerprint")[0])


def _merged(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text and return their starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    runs = run_offsets(flag_run_starts(rows[order]) | (starts > np.roll(max_ends, 1)))
    return np.stack([starts[runs[:-1]], max_ends[runs[1:] - 1]])


def _remove_spans(
    window_size: int, texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    words, (_, text_offsets) = split_words(texts), from_binary(texts)
    rows = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    first, last, is_duplicate = (
        np.asarray(field) for field in spans.flatten().flatten()
    )
    starts = words.offsets[rows] + first
    ends = np.minimum(words.offsets[rows] + last + window_size, words.offsets[rows + 1])
    repeated = _merged(rows, starts, ends)
    removed = _merged(rows[is_duplicate], starts[is_duplicate], ends[is_duplicate])
    offsets = np.searchsorted(removed[0], words.offsets)

    # Extend each span to the next word in its text so that trailing whitespace is removed too.
    byte_spans = np.append(words.starts, len(words.data))[removed]
    byte_spans = np.minimum(byte_spans, np.repeat(text_offsets[1:], np.diff(offsets))).T
    cleaned_texts = texts.to_pylist()
    char_spans = np.empty(byte_spans.shape, np.int64)
    for row in np.flatnonzero(np.diff(offsets)):
        span_slice = slice(offsets[row], offsets[row + 1])
        boundaries = [
            text_offsets[row],
            *byte_spans[span_slice].flat,
            text_offsets[row + 1],
        ]
        parts = [
            str(words.data[start:end], "utf-8") for start, end in pairwise(boundaries)
        ]
        cleaned_texts[row] = "".join(parts[::2])
        char_spans[span_slice] = np.cumsum([len(part) for part in parts[:-1]]).reshape(
            -1, 2
        )

    def count_words(merged: np.ndarray) -> np.ndarray:
        return segment_sums(
            merged[1] - merged[0], np.searchsorted(merged[0], words.offsets)
        )

    return to_struct(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=np.diff(words.offsets),
        repeated_words=count_words(repeated),
        removed_words=count_words(removed),
        removed_spans=to_lists(
            to_struct(start=char_spans[:, 0], end=char_spans[:, 1]), offsets
        ),
    )


def _find_shared_anchors(text_anchors: DataFrame) -> DataFrame:
    """Return each text's anchors whose seed occurs more than once in the corpus."""
    anchors = text_anchors.select("digest", F.inline("anchors"))
    counts = anchors.groupBy("seed").agg(F.count("*").alias("occurrences"))
    shared = skew_join_totals(anchors, counts.filter(F.col("occurrences") > 1), "seed")
    anchor_list = F.collect_list(F.struct("number", "occurrences")).alias("shared")
    return shared.groupBy("digest").agg(anchor_list)


def _find_cross_anchor_spans(
    texts: DataFrame,
    scheme: SparseSuffixes,
    suffixes_per_part: int,
    store: Materializer,
) -> DataFrame:
    suffixes = texts.mapInArrow(
        partial(_list_suffixes, scheme),
        "seed bigint, occurrences bigint, doc_id bigint, digest binary, position bigint, "
        "before binary, after binary",
    )
    compared = store(
        suffixes.withColumn("parts", F.ceil(F.col("occurrences") / suffixes_per_part))
        .repartition("seed", bucket(F.col("parts"), "digest", "position"))
        .sortWithinPartitions("seed", "after")
        .mapInArrow(
            partial(_compare_neighbours, scheme),
            f"{_REPEAT_SPAN_SCHEMA}, seed: bigint, part: bigint, {_UNRESOLVED_WINDOW_FIELDS}",
        )
    )
    unresolved = compared.filter(F.isnotnull("seed"))
    cross_part_spans = unresolved.groupBy("seed", "part").applyInArrow(
        _compare_first_windows, _REPEAT_SPAN_SCHEMA
    )
    return (
        compared.filter(F.isnull("seed"))
        .select(cross_part_spans.columns)
        .union(cross_part_spans)
    )


def _find_repeated_spans(
    docs: DataFrame, scheme: SparseSuffixes, suffixes_per_part: int
) -> DataFrame:
    """Return the lowest ``doc_id``, ``copied`` flag and spans per distinct text with repeats."""
    texts = docs.select(
        digest(sanitize_text()).alias("digest"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
    )
    min_doc_id = F.min("doc_id").alias("doc_id")
    with workspace(docs.sparkSession) as store:
        text_anchors = store(
            with_udf_fields(
                texts, partial(_list_anchors, scheme), _ANCHORS_SCHEMA, F.col("text")
            )
            .filter(F.array_size("anchors") > 0)
            .groupBy("digest")
            .agg(
                min_doc_id,
                (F.count("*") > 1).alias("copied"),
                *(F.first(name).alias(name) for name in ("anchors", "spans")),
            )
        )
        shared = store(_find_shared_anchors(text_anchors))
        by_digest = bloom_prefilter(texts, shared, "digest").groupBy("digest")
        candidates = by_digest.agg(min_doc_id, F.first("text").alias("text")).join(
            shared, "digest"
        )
        spans = (
            _find_cross_anchor_spans(candidates, scheme, suffixes_per_part, store)
            .union(text_anchors.select("digest", F.inline("spans")))
            .groupBy("digest")
            .agg(F.collect_list(F.struct("first", "last", "later")).alias("spans"))
        )
        text_spans = text_anchors.select("digest", "doc_id", "copied").join(
            spans, "digest", "left"
        )
        return materialize(text_spans.filter(F.col("copied") | F.isnotnull("spans")))


def cut_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_part: int = SUFFIXES_PER_PART,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words from ``text``.

    Words are split on ASCII whitespace and compared without normalisation. The first occurrence,
    ordered by ``doc_id`` and then by position in the text, is kept. Every row is returned with
    ``n_words``, ``repeated_words`` (including first occurrences), ``removed_words`` and
    ``removed_spans`` (end-exclusive code point offsets into the original text).

    Null text stays null, and texts shorter than ``min_words`` are unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash. Rows with identical id and text count as
    repeated, but tie in the ordering and so do not cause removals from each other.

    Args:
        suffixes_per_part: Seeds with more suffixes than this are split across multiple tasks.
            Does not affect the result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    repeats = _find_repeated_spans(docs, SparseSuffixes(min_words), suffixes_per_part)
    match_col = temp_column_name()
    was_null_col = temp_column_name()
    matched = F.col(match_col)
    joined = docs.withColumn(was_null_col, F.isnull("text")).join(
        repeats.select(F.struct("*").alias(match_col)),
        digest(sanitize_text()) == matched["digest"],
        "left",
    )
    full_span = F.struct(
        F.lit(0).cast("bigint").alias("first"),
        F.lit(_LAST_WINDOW).alias("last"),
        (~F.col("doc_id").eqNullSafe(matched["doc_id"])).alias("later"),
    )
    with_full_span = F.array_append(F.coalesce(matched["spans"], F.array()), full_span)
    spans = F.when(matched["copied"], with_full_span).otherwise(matched["spans"])
    cleaned = with_udf_fields(
        joined,
        partial(_remove_spans, min_words),
        _CUT_RESULT_SCHEMA,
        sanitize_text(),
        spans,
    )
    return cleaned.withColumn("text", F.when(~F.col(was_null_col), F.col("text"))).drop(
        match_col, was_null_col
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages and drop rows that lose all their words. Only ``text`` changes."""

    def deduplicate(df: DataFrame) -> DataFrame:
        is_fully_removed = (F.col("removed_words") == F.col("n_words")) & (
            F.col("n_words") > 0
        )
        return cut_repeated_passages(df, min_words).filter(~is_fully_removed)

    return apply_preserving_columns(docs, deduplicate)
