"""Tests for encoding and decoding, using the tokenizers library as the reference."""

from hashlib import sha256
from random import Random
from string import ascii_letters
from time import process_time

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.llm import queries
from fareline.llm.tokens import decode, encode, load_tokenizer
from tests.compare import get_formatted_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, collect_records

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "'v",
    "e",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "aa",
    "7",
    ".",
    "é",
]
FRAGMENT_STRATEGY = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|"]
) | st.characters(codec="utf-8")


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.lists(FRAGMENT_STRATEGY, max_size=20).map("".join), max_size=8),
    st.booleans(),
)
def test_arbitrary_text_matches_reference_ids_and_round_trips(
    tokenizer, library, texts, added_tokens
):
    library.encode_special_tokens = not added_tokens
    ids = tokenizer.encode(pa.array(texts, pa.string()), added_tokens)
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encodes_million_character_word_correctly_within_time_limit(tokenizer, library):
    word = "".join(Random(1).choices(ascii_letters + "é漢字", k=1_000_000))
    start_time = process_time()
    ids = tokenizer.encode(pa.array([word]))
    assert process_time() - start_time < 10
    assert ids.to_pylist() == [library.encode(word).ids]


def test_edge_case_rows_match_reference_ids_and_round_trip(
    odd_docs, tokenizer, library
):
    encoded_df = odd_docs.withColumn("ids", encode("text", tokenizer))
    rows = collect_records(encoded_df.withColumn("back", decode("ids", tokenizer)))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "").ids
        assert row["back"] == (row["text"] or "")


def test_decoding_malformed_and_unknown_ids_matches_reference(
    spark, tokenizer, library
):
    id_lists = [[n, n + 61, 50256, n + 7] for n in range(100, 200)] + [
        [64, 999_999, 65],
        [],
    ]
    ids_df = spark.createDataFrame(
        list(zip([*id_lists, None, [None, -1, 64]])), "ids array<int>"
    )
    actual = [
        row["text"]
        for row in collect_records(
            ids_df.select(decode("ids", tokenizer).alias("text"))
        )
    ]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_encodes_invalid_utf8_bytes_as_replacement_characters(
    spark, tokenizer, library
):
    # The text deliberately contains invalid UTF-8.
    corrupted_df = make_documents_df(spark, [(1,)]).withColumn(
        "text", F.lit(b"a\xffb").cast("string")
    )
    assert (
        corrupted_df.select(encode("text", tokenizer)).first()[0]
        == library.encode("a�b").ids
    )


def test_empty_input_produces_no_rows(no_docs, tokenizer):
    assert (
        collect_records(no_docs.select(decode(encode("text", tokenizer), tokenizer)))
        == []
    )


def test_rejects_unsupported_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="normalizer"):
        load_tokenizer(tokenizer_path.with_name("word_bpe_49k.json"))


def test_bpe_round_trip_query_returns_expected_hashes_for_each_document(
    spark, generated_extract, library
):
    result_df = queries.bpe_round_trip(spark, generated_extract)
    assert "Exchange" not in get_formatted_plan(result_df)
    actual = {
        row.pop("doc_id"): tuple(row.values()) for row in collect_records(result_df)
    }
    for row in collect_records(
        queries.read_table(spark, generated_extract, "documents")
    ):
        ids = library.encode(row["text"]).ids
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), row["text"])
        )
        assert actual[row["doc_id"]] == (len(ids), *digests)
