"""Tests for language identification and mixture proportions on held-out texts."""

from statistics import fmean
from zlib import crc32

import pytest

from fareline.llm import queries
from fareline.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
    collect_records,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 200, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    edge_cases = [
        (90, None, "north"),
        (91, "", "north"),
        (92, generate_prose(92, 5000, "east"), None),
    ]
    return train_language_model(make_documents_df(spark, rows + edge_cases))


def test_estimates_language_proportions_of_mixed_texts(spark, model):
    mixtures = [
        {"south": 1.0},
        {"north": 0.7, "south": 0.3},
        {"east": 0.95, "north": 0.05},
        {"south": 0.5, "east": 0.3, "north": 0.2},
    ]
    texts = [
        " ".join(
            generate_prose("new", int(400 * share), lang)
            for lang, share in mixture.items()
        )
        for mixture in mixtures
    ]
    for row in collect_records(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    ):
        expected = mixtures[row["doc_id"]]
        actual = {entry["lang"]: entry["share"] for entry in row["languages"]}
        assert list(actual) == list(expected) and actual == pytest.approx(
            expected, abs=0.02
        )
        assert row["score"] == pytest.approx(expected[row["lang_pred"]], abs=0.02)


def test_penalty_controls_detection_of_minor_language(spark, model):
    docs = make_documents_df(
        spark, [(1, f"{generate_prose('new', 60)} {generate_prose('new', 2, 'east')}")]
    )
    assert len(identify_languages(docs, model).first()["languages"]) == 1
    assert len(identify_languages(docs, model, penalty=0).first()["languages"]) == 2


def test_long_text_is_not_truncated(spark, model):
    docs = make_documents_df(
        spark,
        [(1, f"{generate_prose(1, 100_000)} {generate_prose(1, 150_000, 'south')}")],
    )
    assert identify_languages(docs, model).first()["lang_pred"] == "south"


def test_unknown_script_tie_resolves_to_most_common_language(spark, model):
    row = identify_languages(make_documents_df(spark, [(1, "漢字")]), model).first()
    assert (row["lang_pred"], row["score"]) == ("north", pytest.approx(1 / 3))


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(
    odd_docs, no_docs, model
):
    rows = collect_records(identify_languages(odd_docs, model))
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and collect_records(identify_languages(no_docs, model)) == []
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert (
            0 < row["score"] <= 1
            if has_letter
            else (row["score"], row["languages"]) == (0, [])
        )


def test_model_trained_without_labels_predicts_undetermined(odd_docs):
    rows = collect_records(identify_languages(odd_docs, train_language_model(odd_docs)))
    assert {(row["lang_pred"], row["score"]) for row in rows} == {("und", 0)}


def test_rejects_too_many_languages(spark):
    docs = make_documents_df(
        spark, [(n, "a", f"l{n}") for n in range(MAX_LANGUAGES + 1)]
    )
    with pytest.raises(ValueError, match="more than"):
        train_language_model(docs)


def test_classifies_held_out_documents_accurately(spark, generated_extract):
    docs = queries.read_table(spark, generated_extract, "documents")
    rows = collect_records(
        queries.language_mixtures(spark, generated_extract).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        fmean(row["lang_pred"] == row["lang"] for row in rows if row["held_out"]) > 0.97
    )
