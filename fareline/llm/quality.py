"""Text quality classification using an additive model with interpretable lookup tables.

The only features are the document-level ``SIGNALS``, none of which depends on a vocabulary.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.llm.additive_model import AdditiveModel, fit_additive_model
from fareline.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    sort_segments,
    segment_sums,
    to_lists,
    to_struct,
    rolling_hashes,
    window_starts,
)
from fareline.llm.frames import (
    bounded_sample,
    apply_in_slices,
    apply_preserving_columns,
    sanitize_text,
    with_udf_fields,
)
from fareline.llm.texts import character_classes, code_points, split_words

MAX_TRAINING_ROWS = 40_000
QUALITY_THRESHOLD = 0.5

# Regex character class for each signal. Characters that match none of them count as symbols.
_CHARACTER_CLASSES = {
    "lower_share": r"\p{L}\p{M}",
    "upper_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "space_share": r"\s",
    "punctuation_share": r".,;:'()\p{Pd}\p{Pi}\p{Pf}\x22、。，",
    "exclamation_share": "!?！？",
}
_PHRASE_WORDS = 5

SIGNALS = (
    "symbol_share",
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "repeated_word_share",
    "top_word_share",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _flagged_share(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(segment_sums(flags, offsets, np.int32), np.diff(offsets))


def _repetition_shares(
    items: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's share of duplicate items and the share of its most frequent item."""
    is_first = sort_segments(items.copy(), offsets)
    runs = run_offsets(is_first)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_counts, segment_ids(np.searchsorted(runs, offsets)), np.diff(runs)
    )
    return _flagged_share(~is_first, offsets), _safe_ratio(max_counts, np.diff(offsets))


def _compute_signals(class_table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of ``SIGNALS`` per text."""
    chars, char_offsets = code_points(texts)
    class_ids = class_table[chars]
    names = ("symbol_share", *_CHARACTER_CLASSES)
    signals = {
        name: _flagged_share(class_ids == i, char_offsets)
        for i, name in enumerate(names)
    }

    words = split_words(texts)
    hashes = words.hashes()
    counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    bigrams, bigram_offsets = window_starts(words.offsets, 2)
    phrases, phrase_offsets = window_starts(words.offsets, _PHRASE_WORDS)
    phrase_hashes = rolling_hashes(hashes, _PHRASE_WORDS)[phrases]
    repeated_word_share, top_word_share = _repetition_shares(hashes, words.offsets)

    lines = pc.split_pattern(texts, "\n")
    non_empty = np.asarray(pc.binary_length(lines.values)) > 0
    line_ids = np.asarray(lines.values.dictionary_encode().indices)[non_empty]
    line_offsets = lengths_to_offsets(non_empty)[lines.offsets]

    signals |= {
        "words": counts,
        "word_length": _safe_ratio(segment_sums(lengths, words.offsets), counts),
        "words_per_line": _safe_ratio(counts, np.diff(line_offsets)),
        "short_word_share": _flagged_share(lengths <= 3, words.offsets),
        "stutter_share": _flagged_share(
            hashes[bigrams] == hashes[bigrams + 1], bigram_offsets
        ),
        "repeated_phrase_share": _repetition_shares(phrase_hashes, phrase_offsets)[0],
        "repeated_line_share": _repetition_shares(line_ids, line_offsets)[0],
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
    }
    return np.column_stack([signals[name] for name in SIGNALS])


def text_signals(text: Column | str = "text") -> Column:
    """Return a text's ``SIGNALS`` as an array column. Null or empty text yields all zeros."""
    featurize = partial(
        _compute_signals, character_classes(*_CHARACTER_CLASSES.values())
    )

    def featurize_batch(texts: pa.Array) -> pa.ListArray:
        return to_lists(
            featurize(texts).ravel(), np.arange(len(texts) + 1) * len(SIGNALS)
        )

    return apply_in_slices(featurize_batch, "array<double>", sanitize_text(text))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit the model on documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_rows`` documents are sampled by a hash of ``doc_id``, and their signals are
    collected to the driver. Null labels and ids are ignored, and conflicting labels are averaged.
    Duplicate ids are resolved by keeping the smallest signal array. If there are no labels, the
    model scores every text 0.5.
    """
    mean_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = broadcast_if_small(
        bounded_sample(mean_labels, "doc_id", max_rows), max_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("doc_id", "label", text_signals().alias("signals"))
        .groupBy("doc_id", "label")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = from_lists(examples["signals"])[0].reshape(-1, len(SIGNALS))
    return fit_additive_model(features, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score`` >= 0.5).

    Null text is scored as empty text. Rows are scored independently, without a shuffle.
    """
    featurize = partial(
        _compute_signals, character_classes(*_CHARACTER_CLASSES.values())
    )

    def score_batch(texts: pa.Array) -> pa.StructArray:
        scores = model.probabilities(featurize(texts))
        return to_struct(
            score=scores, predicted=(scores >= QUALITY_THRESHOLD).astype(np.int32)
        )

    return with_udf_fields(
        docs, score_batch, "score double, predicted int", sanitize_text()
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at or above ``threshold``, unmodified."""
    is_accepted = F.col("score") >= threshold
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter(is_accepted)
    )
