"""Tests for passage deduplication against a brute-force sliding-window reference."""

import re
from collections import Counter
from random import Random

import pytest

from fareline.llm import queries
from fareline.llm.repeated_passages import cut_repeated_passages, drop_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
    collect_records,
    with_conflicting_columns,
    words,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def brute_force_remove_repeats(texts, window_size):
    """Map each document ID to its total, repeated and removed word counts and remaining text."""
    words_by_doc = {
        doc_id: WORD_PATTERN.findall(text) for doc_id, text in texts.items()
    }
    windows = {}
    for doc_id, doc_words in words_by_doc.items():
        stripped = [word.rstrip(" \t\n\v\f\r") for word in doc_words]
        windows[doc_id] = [
            tuple(stripped[i : i + window_size])
            for i in range(len(stripped) - window_size + 1)
        ]
    window_counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen, results = set(), {}
    for doc_id in sorted(texts):
        repeated, removed = set(), set()
        for start, window in enumerate(windows[doc_id]):
            repeated.update(
                range(start, start + window_size) if window_counts[window] > 1 else ()
            )
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        remaining_words = (
            word for i, word in enumerate(words_by_doc[doc_id]) if i not in removed
        )
        remaining_text = re.match(r"[ \t-\r]*", texts[doc_id])[0] + "".join(
            remaining_words
        )
        results[doc_id] = (
            len(words_by_doc[doc_id]),
            len(repeated),
            len(removed),
            remaining_text,
        )
    return results


def assert_matches_brute_force(result_df, texts, window_size):
    actual = {}
    for row in collect_records(result_df):
        remaining_text = texts[row["doc_id"]]
        for span in reversed(row["removed_spans"]):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["end"] :]
            )
        assert remaining_text == row["text"]
        actual[row["doc_id"]] = (
            row["n_words"],
            row["repeated_words"],
            row["removed_words"],
            remaining_text,
        )
    assert actual == brute_force_remove_repeats(texts, window_size)


@pytest.mark.parametrize(("length", "per_part"), [(1, 512), (12, 100_000), (12, 5)])
def test_matches_brute_force_on_small_vocabulary(spark, length, per_part):
    rng = Random(length)
    fragments = ["a ", "a\n", "é ", "é  "]
    texts = {
        n: "".join(rng.choices(fragments, k=rng.randrange(60)))[n % 2 :]
        for n in range(200)
    }
    result_df = cut_repeated_passages(
        make_documents_df(spark, texts.items()), length, per_part
    )
    assert_matches_brute_force(result_df, texts, length)


def test_deduplicates_frequent_passage_across_partitions(spark):
    passage = words("passage", 130)

    def build_text(n):
        shared_words = passage[n % 40 : 130 - n % 47] if n % 3 == 0 else []
        return " ".join(words(n, n % 70) + shared_words + words(-n, n % 9))

    texts = {n: build_text(n) for n in range(1, 600)}
    for n, shared_length in enumerate([49, 49, 50, 50]):
        texts[700 + n] = " ".join(
            [f"start{n}", *words(shared_length, shared_length, "east")]
        )
    texts |= {800: "ha " * 300, 801: " ".join(words("chorus", 31) * 9), 802: texts[68]}
    result_df = cut_repeated_passages(
        make_documents_df(spark, texts.items()), suffixes_per_part=16
    )
    assert_matches_brute_force(result_df, texts, 50)
    boundary_df = result_df.filter("doc_id between 700 and 703")
    assert [
        row["removed_words"] for row in collect_records(boundary_df.sort("doc_id"))
    ] == [0, 0, 0, 50]


def test_edge_case_rows_are_unchanged_except_duplicate_with_null_id(odd_docs, no_docs):
    expected = (
        Counter(EDGE_CASE_ROWS)
        - Counter([(None, generate_prose("twice", 80))])
        + Counter([(None, "")])
    )
    assert (
        collect_multiset(cut_repeated_passages(odd_docs), "doc_id", "text") == expected
    )
    assert collect_records(cut_repeated_passages(no_docs)) == []


def test_drops_fully_duplicated_documents_and_preserves_other_columns(spark):
    passage = generate_prose(1, 60)
    rows = [
        (1, passage),
        (2, passage),
        (3, f"Own words. {passage}"),
        (4, ""),
        (5, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, passage), (3, "Own words. "), (4, ""), (5, None)]
    assert collect_multiset(deduplicated_df, "doc_id", "text", "n_words") == {
        (*row, "theirs"): 1 for row in expected
    }


def test_repeated_passages_query_matches_brute_force(spark, generated_extract):
    docs_df = queries.read_table(spark, generated_extract, "documents")
    texts = {row["doc_id"]: row["text"] for row in collect_records(docs_df)}
    assert_matches_brute_force(
        queries.repeated_passages(spark, generated_extract), texts, 50
    )
