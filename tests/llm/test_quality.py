"""Tests for the additive model and quality scoring, evaluated on held-out data."""

from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from fareline.llm import queries
from fareline.llm.additive_model import fit_additive_model
from fareline.llm.quality import (
    SIGNALS,
    drop_low_quality,
    score_quality,
    text_signals,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
    collect_records,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text(seed):
    """Generate prose for an even seed and synthetic low-quality text for an odd seed."""
    sampled_words = words(seed, 40 + seed % 100)
    junk_variants = (
        "!! ".join(sampled_words).upper(),
        "### ".join(sampled_words),
        " ".join(sorted(sampled_words[:5] * 20)),
    )
    return (
        junk_variants[seed % 3]
        if seed % 2
        else generate_prose(seed, len(sampled_words))
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n)) for n in range(100, 500)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [(1, 0), (8, 0), (8, 1), (None, 1), (4, None), (5, 7), (999, 1)]
    return docs_df, spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(100, 500)] + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(fitted_model):
        return np.mean(
            (fitted_model.probabilities(features[4000:]) >= 0.5) == labels[4000:]
        )

    pairwise_model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        compute_accuracy(fit_additive_model(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_text_signals_match_expected_values(spark):
    signal_values = (
        make_documents_df(spark, [(1, "Go go go!\nA #1\n\nA #1")])
        .select(text_signals())
        .first()[0]
    )
    signals = dict(zip(SIGNALS, signal_values, strict=True))
    expected = {
        "upper_share": 3 / 20,
        "symbol_share": 2 / 20,
        "exclamation_share": 1 / 20,
        "words": 7,
        "words_per_line": 7 / 3,
        "repeated_line_share": 1 / 3,
        "repeated_word_share": 2 / 7,
        "top_word_share": 2 / 7,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)


def test_drops_unseen_low_quality_documents_even_with_clean_prefix(spark, model):
    clean_prefix_doc = (1, f"{generate_prose(1, 500)} {'### '.join(words(1, 20_000))}")
    docs_df = make_documents_df(
        spark, [clean_prefix_doc, *((n, generate_text(n)) for n in range(600, 700))]
    )
    assert collect_multiset(drop_low_quality(docs_df, model), "doc_id") == {
        (n,): 1 for n in range(600, 700, 2)
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    baseline_model, repartitioned_model = (
        train_quality_model(df, labels_df, max_rows=20)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert max(len(edges) for term in baseline_model.terms for edges in term.edges) < 20
    for term, repartitioned_term in zip(
        baseline_model.terms, repartitioned_model.terms, strict=True
    ):
        assert np.array_equal(term.table, repartitioned_term.table)


def test_scores_edge_case_rows_and_preserves_input_columns(odd_docs, no_docs, model):
    rows = collect_records(score_quality(odd_docs, model))
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and collect_records(score_quality(no_docs, model)) == []
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert collect_multiset(filtered_df, "SCORE") == {
        ("theirs",): sum(row["predicted"] for row in rows)
    }


def test_scores_default_to_one_half_without_labels(spark, odd_docs):
    untrained_model = train_quality_model(
        odd_docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    scored_df = score_quality(odd_docs, untrained_model)
    assert collect_multiset(scored_df, "score", "predicted") == {
        (0.5, 1): len(EDGE_CASE_ROWS)
    }


def test_quality_scores_query_predicts_held_out_labels(spark, generated_extract):
    labels_df = queries.read_table(spark, generated_extract, "labels")
    rows = collect_records(
        queries.quality_scores(spark, generated_extract).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert (
        fmean(row["predicted"] == row["quality"] for row in rows if row["held_out"])
        > 0.97
    )
