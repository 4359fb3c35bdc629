"""Detect and mask PII using a classifier trained on the corpus with weak supervision.

Email and IP addresses, card numbers and international phone numbers are treated as certain matches
and always reported. Names, street addresses, local phone numbers, identity and account numbers,
dates of birth and secrets are candidates. Labeling functions vote on each candidate,
expectation-maximisation estimates their weights from all votes in the corpus, and the weighted
votes train the final classifier.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.llm.arrays import from_lists, to_lists, to_struct
from fareline.llm.frames import (
    apply_preserving_columns,
    uniform_hash,
    row_slices,
    sanitize_text,
    with_udf_fields,
)
from fareline.llm.pii_labelers import NUM_FEATURES, LABELERS, Candidate
from fareline.llm.pii_patterns import (
    CERTAIN_PATTERNS,
    CANDIDATE_PATTERNS,
    Match,
    find_matches,
)
from fareline.llm.weak_supervision import (
    SpanClassifier,
    estimate_reliabilities,
    train_span_classifier,
)
from fareline.sources.scratch import workspace

CERTAIN_KINDS = tuple(pattern.kind for pattern in CERTAIN_PATTERNS)
KINDS = tuple(
    dict.fromkeys(pattern.kind for pattern in CERTAIN_PATTERNS + CANDIDATE_PATTERNS)
)
MAX_TRAINING_SPANS = 50_000

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
)
_SLICE_SIZE = 4 * 2**20


def _drop_overlapping(matches: list[Match], accepted: list[Match]) -> list[Match]:
    """Return the matches that do not overlap any span in ``accepted``."""

    def encode_bounds(spans: list[Match]) -> np.ndarray:
        bounds = [
            (span.row << 32 | span.start, span.row << 32 | span.end) for span in spans
        ]
        return np.array(bounds, np.int64).reshape(-1, 2).T

    (starts, ends), (accepted_starts, accepted_ends) = encode_bounds(matches), np.sort(
        encode_bounds(accepted)
    )
    is_disjoint = np.searchsorted(accepted_starts, ends) == np.searchsorted(
        accepted_ends, starts, "right"
    )
    return [matches[index] for index in np.flatnonzero(is_disjoint)]


def _extract_candidates(
    texts: pa.Array, certain_matches: list[Match]
) -> tuple[list[Match], np.ndarray, np.ndarray]:
    """Return candidates that overlap no certain match, with their vote and feature matrices."""
    matches = _drop_overlapping(
        list(dict.fromkeys(find_matches(texts, CANDIDATE_PATTERNS))), certain_matches
    )
    votes = np.empty((len(matches), len(LABELERS)), np.int8)
    features = np.empty((len(matches), NUM_FEATURES), np.int32)
    for row, candidate in enumerate(map(Candidate.of, matches)):
        votes[row], features[row] = candidate.votes(), candidate.features()
    return matches, votes, features


def _list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch["text"], _SLICE_SIZE):
            texts = batch["text"][rows]
            _, *matrices = _extract_candidates(
                texts, list(find_matches(texts, CERTAIN_PATTERNS))
            )
            columns = [
                to_lists(m.ravel(), np.arange(len(m) + 1) * m.shape[1])
                for m in matrices
            ]
            yield pa.record_batch(columns, names=["votes", "features"])


def _detect_spans(model: SpanClassifier, texts: pa.Array) -> list[tuple[Match, bool]]:
    """Return ``(match, is_certain)`` for each PII span, sorted by row, kind and start offset."""
    certain_matches = list(find_matches(texts, CERTAIN_PATTERNS))
    matches, votes, features = _extract_candidates(texts, certain_matches)
    positive_indices = np.flatnonzero(model.probabilities(votes, features) >= 0.5)
    spans = [(match, True) for match in certain_matches] + [
        (matches[index], False) for index in positive_indices
    ]
    return sorted(
        spans, key=lambda span: (span[0].row, KINDS.index(span[0].kind), span[0].start)
    )


def _build_span_column(model: SpanClassifier, texts: pa.Array) -> pa.StructArray:
    detections = _detect_spans(model, texts)
    records = [
        (m.row, KINDS.index(m.kind), m.start, m.end, is_certain)
        for m, is_certain in detections
    ]
    rows, kinds, starts, ends, is_certain = np.array(records, np.int64).reshape(-1, 5).T
    spans = to_struct(
        kind=pa.array(KINDS).take(kinds), start=starts, end=ends, certain=is_certain > 0
    )
    return to_struct(
        spans=to_lists(spans, np.searchsorted(rows, np.arange(len(texts) + 1)))
    )


def _mask_texts(model: SpanClassifier, texts: pa.Array) -> pa.StructArray:
    """Return the masked texts, with null where no PII was detected."""
    masked = [None] * len(texts)
    sorted_matches = sorted(
        (match for match, _ in _detect_spans(model, texts)),
        key=attrgetter("row", "start"),
    )
    for row, matches in groupby(sorted_matches, attrgetter("row")):
        parts, cursor = [], 0
        for _, kind, start, end, text in matches:
            if start >= cursor:
                parts += (text[cursor:start], f"[{kind.upper()}]")
            cursor = max(cursor, end)
        masked[row] = "".join([*parts, text[cursor:]])
    return to_struct(masked=pa.array(masked, pa.string()))


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return from_lists(column)[0].astype(np.int64).reshape(-1, width)


def train_detector(
    docs: DataFrame, max_spans: int = MAX_TRAINING_SPANS
) -> SpanClassifier:
    """Estimate labeler reliabilities from all candidates in the corpus and train the classifier.

    Votes are aggregated into at most ``3 ** len(LABELERS)`` patterns. The classifier is fitted on
    at most ``max_spans`` distinct candidates, stratified by vote pattern so that rare patterns are
    represented. Only votes and hashed features are collected to the driver, never text.
    """
    candidates = docs.select(sanitize_text().alias("text")).mapInArrow(
        _list_candidates, "votes array<tinyint>, features array<int>"
    )
    with workspace(docs.sparkSession) as materialize:
        distinct_candidates = materialize(
            candidates.groupBy("votes", "features").count()
        )
        vote_patterns = distinct_candidates.groupBy("votes").agg(
            F.sum("count").alias("spans"), F.count("*").alias("variants")
        )
        pattern_counts = vote_patterns.orderBy("votes").toArrow()
        sample_key = uniform_hash("votes", "features") * F.col("variants")
        examples = (
            distinct_candidates.join(
                broadcast_if_small(vote_patterns, len(pattern_counts)), "votes"
            )
            .filter(sample_key * len(pattern_counts) <= max_spans)
            .orderBy(sample_key)
            .limit(max_spans)
            .toArrow()
        )
    reliabilities = estimate_reliabilities(
        _to_matrix(pattern_counts["votes"], len(LABELERS)),
        pattern_counts["spans"].to_numpy(),
    )
    votes = _to_matrix(examples["votes"], len(LABELERS))
    return train_span_classifier(
        votes, _to_matrix(examples["features"], NUM_FEATURES), reliabilities
    )


def find_personal_data(docs: DataFrame, detector: SpanClassifier) -> DataFrame:
    """Scan each text in full and add its PII ``spans``, ordered by ``KINDS`` and then by offset.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``certain``
    flag. Spans flagged ``certain`` never overlap others of the same kind or any candidate span.
    Null or empty text has no spans. Rows are processed independently, without a shuffle.
    """
    return with_udf_fields(
        docs,
        partial(_build_span_column, detector),
        _SPANS_SCHEMA,
        sanitize_text(),
        size=_SLICE_SIZE,
    )


def mask_personal_data(docs: DataFrame, detector: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, preserving all other data.

    Overlapping spans are merged into one mask with the leftmost span's kind. Null text stays null.
    """

    def apply_masks(df: DataFrame) -> DataFrame:
        mask_fn = partial(_mask_texts, detector)
        masked_df = with_udf_fields(
            df, mask_fn, "masked string", sanitize_text(), size=_SLICE_SIZE
        )
        return masked_df.withColumn("text", F.coalesce("masked", "text"))

    return apply_preserving_columns(docs, apply_masks)
