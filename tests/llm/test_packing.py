"""Tests that sequence packing preserves all tokens, respects limits and minimises padding."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest

from fareline.llm import queries
from fareline.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_documents,
)
from tests.compare import get_formatted_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    collect_records,
)

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def group_and_validate_sequences(pieces, limits):
    """Group pieces by sequence and assert that each sequence is contiguous and within limits."""
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for segments in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece["length"] for piece in segments), initial=0
        )
        assert offsets == [piece["offset"] for piece in segments]
        assert total_tokens <= limits.tokens and len(segments) <= limits.segments
        assert (
            sum(piece.get("loss_tokens", 0) for piece in segments) <= limits.loss_tokens
        )
    return sequences


def unpack_token_ids(piece):
    return np.frombuffer(piece["ids"], "<u4").tolist()


def test_packs_each_token_of_edge_case_rows_exactly_once(
    odd_docs, no_docs, tokenizer, library
):
    pieces = collect_records(pack_documents(odd_docs, tokenizer).coalesce(1))
    group_and_validate_sequences(pieces, SequenceLimits())
    packed_tokens = Counter(
        (piece["doc_id"], *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece), piece["start"])
    )
    encoded = [
        (doc_id, [*library.encode(text or "").ids, 0])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert packed_tokens == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )
    assert collect_records(pack_documents(no_docs, tokenizer)) == []


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(512, 64, 512),
        SequenceLimits(512, 64, 150),
        SequenceLimits(4096, 3, 4096),
    ],
)
def test_packs_conversations_unsplit_into_near_minimal_sequence_count(
    spark, tokenizer, library, limits
):
    # Synthetic chat turns.
    rng = Random(2)
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            generate_prose((conv_id, turn), rng.randint(1, 14)),
        )
        for conv_id in range(300)
        for turn in range(rng.choice([2, 4]))
    ]
    pieces = collect_records(
        pack_conversations(spark.createDataFrame(turns, TURN_SCHEMA), tokenizer, limits)
    )
    assert len(pieces) == 300
    for piece in pieces:
        messages = [
            (role, text)
            for conv_id, _, role, text in turns
            if conv_id == piece["conv_id"]
        ]
        encoded = [(role, [*library.encode(text).ids, 0]) for role, text in messages]
        expected = [
            (token, role == "assistant") for role, ids in encoded for token in ids
        ]
        assert (
            list(zip(unpack_token_ids(piece), piece["loss_mask"], strict=True))
            == expected
        )
    min_sequences = max(
        sum(piece["length"] for piece in pieces) / limits.tokens,
        sum(piece["loss_tokens"] for piece in pieces) / limits.loss_tokens,
        len(pieces) / limits.segments,
    )
    assert len(group_and_validate_sequences(pieces, limits)) <= 1.05 * min_sequences + 1


def test_packs_malformed_and_oversized_conversations_within_limits(spark, tokenizer):
    # Synthetic chat turns.
    long_conversation = [(1, turn, "assistant", "yes") for turn in range(600)]
    malformed_turns = [
        (2, 0, None, None),
        (2, 1, "user", "a"),
        (2, 1, "user", "b c"),
        (None, 0, "user", "a"),
    ]
    turns_df = spark.createDataFrame(
        [
            *long_conversation,
            *long_conversation,
            *malformed_turns,
            (3, None, "user", "a"),
        ],
        TURN_SCHEMA,
    )
    pieces = collect_records(
        pack_conversations(turns_df, tokenizer, SequenceLimits(100, 4, 30))
    )
    group_and_validate_sequences(pieces, SequenceLimits(100, 4, 30))
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece["conv_id"], piece["chapter"]] += piece["length"]
    assert token_counts == {(1, 0): 512, (1, 1): 512, (1, 2): 176, (2, 0): 3}


def test_assemble_sequences_pads_ids_and_loss_mask(spark, tokenizer):
    limits = SequenceLimits(8, 4, 8)
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a b c")]).coalesce(1)
    (row,) = collect_records(
        assemble_sequences(pack_documents(docs_df, tokenizer, limits), limits, pad_id=9)
    )
    assert unpack_token_ids(row) == [64, 275, 269, 0, 64, 0, 9, 9]
    assert (list(row["loss_mask"]), row["segment_lengths"]) == (
        [1] * 6 + [0] * 2,
        [4, 2],
    )


def test_assemble_sequences_truncates_lineage_so_retries_do_not_repack(
    spark, tokenizer
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(n, "a b c") for n in range(9)]), tokenizer
    )
    assert "MapInArrow" in get_formatted_plan(pieces_df)
    assert "MapInArrow" not in get_formatted_plan(assemble_sequences(pieces_df))


def test_rejects_zero_limit():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_packed_documents_query_preserves_tokens_with_minimal_padding(
    spark, generated_extract, library
):
    result_df = queries.packed_documents(spark, generated_extract)
    assert "Exchange" not in get_formatted_plan(result_df)
    pieces = collect_records(result_df)
    capacity = 1024 * len(group_and_validate_sequences(pieces, SequenceLimits()))
    assert sum(piece["length"] for piece in pieces) > 0.995 * capacity
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for row in collect_records(
        queries.read_table(spark, generated_extract, "documents")
    ):
        ids = np.array([*library.encode(row["text"]).ids, 0], "<u4")
        offset = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            expected = offset, len(ids), crc32(ids[offset : offset + piece["length"]])
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == expected
            offset += piece["length"]
        assert offset == len(ids)


def test_packed_conversations_query_packs_all_conversations_within_limits(
    spark, generated_extract, tokenizer
):
    pieces = collect_records(queries.packed_conversations(spark, generated_extract))
    group_and_validate_sequences(pieces, queries.CHAT_LIMITS)
    turns = collect_records(
        queries.read_table(spark, generated_extract, "conversations")
    )
    assert {piece["conv_id"] for piece in pieces} == {turn["conv_id"] for turn in turns}


def test_sequence_ids_do_not_collide_across_tasks_with_inline_table_or_coalesce(
    spark, tokenizer
):
    values_sql = ", ".join(f"({n}, 'text {n}')" for n in range(40))
    pieces_df = pack_documents(
        spark.sql(f"VALUES {values_sql} AS docs(doc_id, text)"), tokenizer
    )
    for result_df in (pieces_df, pieces_df.coalesce(1)):
        positions = [
            (piece["sequence_id"], piece["offset"])
            for piece in collect_records(result_df)
        ]
        assert len(set(positions)) == len(positions) == 40
