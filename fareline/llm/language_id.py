"""Identify the languages of a document and estimate their proportions.

Each language is modelled as a distribution of character n-grams, and each word of a document as a
draw from a mixture of languages. Starting from the best single language, others are added greedily:
expectation-maximisation (EM) fits the proportions, and a language is accepted if it raises the log
likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_lists,
    to_struct,
    rolling_hashes,
)
from fareline.llm.frames import row_slices, sanitize_text, with_udf_fields
from fareline.llm.texts import character_classes, code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 1e-3
# Floor on a word's likelihood relative to its best language, as it may be a name or a loanword.
_FOREIGN_WORD_PROBABILITY = 1e-3
# Longer words count as several, so that scripts written without spaces are not underweighted.
_LETTERS_PER_WORD = 12
_EM_STEPS = 20
_CELLS_PER_SLICE = 8 * 2**20

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class _Vocabulary:
    """The distinct words in a batch of texts and their hashed n-grams."""

    def __init__(self, texts: pa.Array, letters: np.ndarray) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        distinct = word_lists.flatten().dictionary_encode()
        self.words = np.asarray(distinct.indices)
        self.offsets = lengths_to_offsets(np.asarray(word_lists.value_lengths()))

        lowered = pc.utf8_lower(distinct.dictionary).cast(pa.string())
        points, self.bounds = code_points(
            pc.binary_join_element_wise("", lowered, "", " ")
        )
        self._symbols = points.astype(np.uint64) * letters[points]
        self.letters = segment_sums(self._symbols > 0, self.bounds, np.int64)

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield, per order, the bucket of the n-gram at each character, or ``_BUCKETS`` if invalid.

        All non-letters map to the same symbol, and a valid n-gram must contain a letter.
        """
        for order in _ORDERS:
            hashes = rolling_hashes(
                np.append(self._symbols, np.zeros(order - 1, np.uint64)), order
            )
            for offset_from_end in range(1, order):
                hashes[
                    np.maximum(self.bounds[1:] - offset_from_end, self.bounds[:-1])
                ] = 0
            buckets = (mix64(hashes + order) >> (64 - _BUCKET_BITS)).view(np.int64)
            yield np.where(hashes > 0, buckets, _BUCKETS)


class _Evidence(NamedTuple):
    """The weight and per-language likelihoods of each word in a batch of documents."""

    likelihoods: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, doc_indices: np.ndarray) -> "_Evidence":
        lengths = np.diff(self.offsets)[doc_indices]
        word_indices = concat_ranges(self.offsets[doc_indices], lengths)
        return _Evidence(
            self.likelihoods[word_indices],
            self.weights[word_indices],
            lengths_to_offsets(lengths),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values * self.weights, self.offsets)

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        word_shares = np.repeat(shares, np.diff(self.offsets), axis=0)
        return np.einsum("wl,wl->w", self.likelihoods, word_shares)[:, None]

    def pull(self, shares: np.ndarray) -> np.ndarray:
        """Return the multiplicative update that one EM step applies to each share."""
        return self.total(self.likelihoods / self.mixed(shares)) / self.total(1)


def _select_languages(evidence: _Evidence, shares: np.ndarray, penalty: float) -> None:
    """Add languages to each document's ``shares`` in place while its penalised likelihood rises."""
    word_counts = evidence.total(1)[:, 0]
    min_gain = penalty + np.log(np.maximum(word_counts, 1)) / 2
    active = np.flatnonzero(word_counts)
    while len(active):
        em_factors = np.where(
            shares[active] > 0, 1, evidence.of(active).pull(shares[active])
        )
        # By Jensen's inequality, the gain per word is at most the log of the largest EM factor.
        may_improve = (
            word_counts[active] * np.log(em_factors.max(axis=1)) > min_gain[active]
        )
        active = active[may_improve]
        candidate_languages = em_factors[may_improve].argmax(axis=1)

        active_evidence = evidence.of(active)
        trial_shares = shares[active] / 2
        trial_shares[np.arange(len(trial_shares)), candidate_languages] = 1 / 2
        for _ in range(_EM_STEPS):
            trial_shares *= active_evidence.pull(trial_shares)
        gain = active_evidence.total(
            np.log(
                active_evidence.mixed(trial_shares)
                / active_evidence.mixed(shares[active])
            )
        )[:, 0]
        accepted = gain > min_gain[active]
        active = active[accepted]
        shares[active] = trial_shares[accepted]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first, and their log probabilities for each n-gram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    letters: np.ndarray

    def identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        """Return each text's primary language, its score and the full language mixture."""
        evidence = self._evidence(_Vocabulary(texts, self.letters))
        log_likelihoods = evidence.total(np.log(evidence.likelihoods))
        rows = np.arange(len(texts))
        shares = np.zeros_like(log_likelihoods)
        shares[rows, log_likelihoods.argmax(axis=1)] = evidence.total(1)[:, 0] > 0
        _select_languages(evidence, shares, penalty)

        ranking = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, ranking, axis=1)
        primary = ranking[:, 0]
        unselected_odds = np.exp(
            np.minimum(log_likelihoods - log_likelihoods[rows, primary][:, None], 0)
        ) * (shares == 0)
        labels = pa.array([*self.languages, UNDETERMINED])
        is_selected = sorted_shares > 0
        mixtures = to_struct(
            lang=labels.take(ranking[is_selected]), share=sorted_shares[is_selected]
        )
        return to_struct(
            lang_pred=labels.take(
                np.where(is_selected[:, 0], primary, len(self.languages))
            ),
            score=np.minimum(sorted_shares[:, 0], 1)
            / (1 + unselected_odds.sum(axis=1)),
            languages=to_lists(mixtures, lengths_to_offsets(is_selected.sum(axis=1))),
        )

    def _evidence(self, vocabulary: _Vocabulary) -> _Evidence:
        char_log_probs = sum(
            self.log_probabilities.take(buckets, axis=0)
            for buckets in vocabulary.ngrams()
        )
        # Average over the n-gram orders, since they all cover the same characters.
        word_log_probs = segment_sums(
            char_log_probs, vocabulary.bounds, np.float64
        ) / len(_ORDERS)
        likelihoods = (
            np.exp(word_log_probs - word_log_probs.max(axis=1, keepdims=True))
            + _FOREIGN_WORD_PROBABILITY
        )
        weights = np.ceil(vocabulary.letters / _LETTERS_PER_WORD)[
            vocabulary.words, None
        ]
        return _Evidence(
            likelihoods.take(vocabulary.words, axis=0), weights, vocabulary.offsets
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], letters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in row_slices(texts, 2 * 2**20):
                vocabulary = _Vocabulary(texts[row_slice], letters)
                frequencies = np.repeat(
                    np.bincount(vocabulary.words), np.diff(vocabulary.bounds)
                )
                for buckets in vocabulary.ngrams():
                    counts[language] += np.bincount(
                        buckets, frequencies, minlength=_BUCKETS + 1
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts[:_BUCKETS])
        yield pa.record_batch(
            {"cell": language * _BUCKETS + nonzero, "uses": bucket_counts[nonzero]}
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on the full text of every row whose ``lang`` is not null.

    Counts are pre-aggregated within each task, so a dominant language causes no skew. The model
    takes half a megabyte per language, regardless of corpus size. Duplicate rows count each time.
    With no labelled rows, the model predicts ``und`` for every text.

    Raises:
        ValueError: There are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(F.isnotnull("lang"))
    language_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    letters = character_classes(r"\p{L}")
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((_BUCKETS + 1, 1)), np.zeros_like(letters)
        )

    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    partial_counts = labelled.select(
        language_index.alias("language"), "text"
    ).mapInArrow(partial(_count_ngrams, letters=letters), "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()

    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING * probabilities.mean(
        axis=0
    )
    # N-grams unseen in every language stay at 0, so they do not affect the prediction.
    log_probabilities = np.zeros((_BUCKETS + 1, len(languages)), np.float32)
    np.log(smoothed.T, out=log_probabilities[:_BUCKETS], where=smoothed.T > 0)
    return LanguageModel(tuple(languages), log_probabilities, letters)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add each full text's ``languages`` with their shares, and the top one as ``lang_pred``.

    ``score`` is the largest share times the probability that no unselected language was mistaken
    for it. A text that is null or has no letters is ``und`` with score 0 and no languages. Ties, as
    in an unknown script, go to the language with the most training rows. Rows are classified
    independently, without a shuffle.

    Args:
        penalty: The log likelihood gain required to add a language, on top of half the logarithm
            of the word count. The default requires about four clearly foreign words.
    """
    predict = partial(model.identify, penalty=penalty)
    slice_size = _CELLS_PER_SLICE // max(len(model.languages), 4)
    return with_udf_fields(
        docs, predict, _PREDICTION_SCHEMA, sanitize_text(), size=slice_size
    )
