"""Tests for incremental token counts against a full re-encode of the edited text."""

import re
from operator import itemgetter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareline.llm import queries
from fareline.llm.token_counts import (
    apply_edits,
    count_tokens,
    edit_report,
    regex_replacement_edits,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_records,
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    " ",
    "\n",
    "word",
    "a",
    "7",
    ".",
    "é",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture
def count(library):
    library.encode_special_tokens = True
    return lambda text: len(library.encode(text or ""))


def make_edit_script(*edits):
    edit_structs = [F.struct(*map(F.lit, edit)) for edit in edits]
    return F.array(*edit_structs).cast(
        "array<struct<keep: int, delete: int, insert: string>>"
    )


@pytest.mark.parametrize("most", [4, 150])
def test_counts_and_tree_sums_stay_exact_after_multiple_edits(
    spark, tokenizer, count, most
):
    rng = Random(1)

    def generate_text(fragment_limit):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))

    def generate_edits():
        return [
            dict(
                keep=rng.randrange(120),
                delete=rng.choice([0, 1, 2, 90]),
                insert=generate_text(most),
            )
            for _ in range(rng.randrange(6))
        ]

    rows = [
        {"text": generate_text(300), "history": [generate_edits() for _ in range(3)]}
        for _ in range(1500)
    ]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)
    counted_df = count_tokens(docs_df.withColumn("original", F.col("text")), tokenizer)
    for revision in range(3):
        counted_df = apply_edits(counted_df, F.col("history")[revision], tokenizer)

    for row in collect_records(counted_df):
        expected = row["original"]
        for edits in row["history"]:
            processed, remaining = "", expected
            for keep, delete, insert in map(
                itemgetter("keep", "delete", "insert"), edits
            ):
                processed = processed + remaining[:keep] + insert
                remaining = remaining[keep + delete :]
            expected = processed + remaining
        assert (row["text"], row["n_tokens"]) == (expected, count(expected))
        assert row["count_tree"]["characters"][1] == len(expected)
        for sums in row["count_tree"].values():
            assert all(
                sums[i] == sums[2 * i] + sums[2 * i + 1]
                for i in range(1, len(sums) // 2)
            )


def test_small_edit_to_stored_tree_reencodes_few_characters(
    spark, tmp_path, tokenizer, count
):
    docs_df = make_documents_df(spark, [(1, generate_prose(1, 50_000))])
    count_tokens(docs_df, tokenizer).write.parquet(f"{tmp_path}/t")
    stored_df = spark.read.parquet(f"{tmp_path}/t")
    (row,) = collect_records(
        apply_edits(
            stored_df, make_edit_script((1000, 5, "new"), (90_000, 0, " ")), tokenizer
        )
    )
    assert row["n_tokens"] == count(row["text"])
    assert 0 < row["reencoded_chars"] < 500


def test_small_edit_within_long_insertion_reencodes_few_characters(
    spark, tokenizer, count
):
    docs_df = make_documents_df(
        spark, [(1, generate_prose(1, 300)), (2, ""), (3, generate_prose(3, 40))]
    ).coalesce(1)
    insertions = make_edit_script(
        (0, 0, generate_prose(4, 5_000)), (700, 90, generate_prose(5, 5_000))
    )
    edited_df = apply_edits(count_tokens(docs_df, tokenizer), insertions, tokenizer)
    for row in collect_records(
        apply_edits(
            edited_df, make_edit_script((9_000, 3, "new"), (30_000, 0, " ")), tokenizer
        )
    ):
        assert row["n_tokens"] == count(row["text"])
        assert 0 < row["reencoded_chars"] < 500


def test_counts_are_exact_with_missing_or_stale_trees_and_malformed_edits(
    spark, tokenizer, count
):
    counted_df = count_tokens(
        make_documents_df(spark, [(n, "one two") for n in range(3)]), tokenizer
    )
    doc_id = F.col("doc_id")
    corrupted_df = counted_df.withColumns(
        {
            "count_tree": F.when(doc_id != 0, F.col("count_tree")),
            "text": F.when(doc_id == 1, "one two three").otherwise(F.col("text")),
        }
    )
    edits = F.when(
        doc_id < 2, make_edit_script((None, -3, "a "), (4, 99, None), (99, None, "end"))
    )
    rows = collect_records(
        apply_edits(corrupted_df, edits, tokenizer).orderBy("doc_id")
    )
    assert [row["text"] for row in rows] == ["a one end", "a one end", "one two"]
    assert all(row["n_tokens"] == count(row["text"]) for row in rows)


def test_counts_tokens_in_edge_case_rows_before_and_after_edits(
    odd_docs, no_docs, tokenizer, count
):
    def collect_edited_rows(docs_df):
        counted_df = count_tokens(docs_df, tokenizer)
        snapshot_df = counted_df.withColumns(
            {"old_text": F.col("text"), "old_count": F.col("n_tokens")}
        )
        return collect_records(
            apply_edits(snapshot_df, regex_replacement_edits("\n|😀", "; "), tokenizer)
        )

    rows = collect_edited_rows(odd_docs)
    assert len(rows) == len(EDGE_CASE_ROWS) and collect_edited_rows(no_docs) == []
    for row in rows:
        assert row["text"] == (row["old_text"] or "").replace("\n", "; ").replace(
            "😀", "; "
        )
        assert (row["old_count"], row["n_tokens"]) == (
            count(row["old_text"]),
            count(row["text"]),
        )


def test_edit_report_has_original_and_edited_counts_for_each_document(
    spark, generated_extract, tokenizer, count
):
    docs_df = queries.read_table(spark, generated_extract, "documents")
    report_df = edit_report(
        docs_df.withColumn("edits", regex_replacement_edits(r"[\r\n]+", " ")), tokenizer
    )
    rows = collect_records(report_df.join(docs_df, "doc_id"))
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row["n_tokens"] == count(row["text"])
        assert row["n_tokens_edited"] == count(re.sub("[\r\n]+", " ", row["text"]))
