"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each step adds the
segment that fits and whose demand vector has the largest dot product with the sequence's remaining
capacity. Each task tokenizes its own partition and packs it in pools of a few megabytes, so tokens
are never shuffled and only the last sequence in a pool can run out of segments.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import (
    flag_run_starts,
    from_lists,
    lengths_to_offsets,
    slices_by_weight,
    segment_sums,
    to_binary,
)
from fareline.llm.byte_bpe import ByteBPE
from fareline.llm.frames import sanitize_text
from fareline.llm.tokens import ENCODING_SLICE_SIZE
from fareline.sources.scratch import materialize

ID_BYTES = 4
TURNS_PER_EXAMPLE = 256

_PIECE_SCHEMA = (
    "start bigint, length bigint, example_tokens bigint, loss_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary, loss_mask binary"
)
_SEQUENCE_BITS = 36


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, example segments, and tokens that contribute to the loss."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _TokenPool:
    """Concatenated tokens of a batch of examples, split into segments that each fit a sequence."""

    def __init__(
        self, offsets: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
    ) -> None:
        self.limits = limits
        self.loss_before = lengths_to_offsets(loss_mask)
        bounds = [0]
        for end in offsets[1:].tolist():
            while bounds[-1] < end:
                bounds.append(
                    min(end, self._reach(bounds[-1], limits.tokens, limits.loss_tokens))
                )
        self.pieces = list(pairwise(bounds))

    def sequences(self, shortest_filler: int | None) -> Iterator[list[tuple[int, int]]]:
        """Yield the token ranges that make up each packed sequence."""
        max_tokens = self.limits.tokens
        yield from (
            [(start, end)] for start, end in self.pieces if end - start == max_tokens
        )
        segments = [
            (start, end) for start, end in self.pieces if end - start < max_tokens
        ]
        if not segments:
            return
        capacity = np.array(astuple(self.limits), float)
        demands = np.array(
            [self._demand(*segment) for segment in segments], float
        ).T.copy()
        # Normalise demand and remaining capacity by each limit; weight the tightest limit highest.
        weights = demands.mean(axis=1) / capacity**3
        tokens, _, loss_tokens = demands
        pending = np.ones(len(segments), bool)

        while pending.any():
            remaining, sequence = capacity.copy(), []
            while remaining[0] and remaining[1] and pending.any():
                fits = (
                    pending & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
                )
                best = ((weights * remaining) @ demands * fits).argmax()
                if fits[best]:
                    pending[best] = False
                    sequence.append(segments[best])
                else:
                    best = np.where(pending, tokens, np.inf).argmin()
                    start, end = segments[best]
                    split_at = self._reach(start, int(remaining[0]), int(remaining[2]))
                    if not shortest_filler or split_at - start < shortest_filler:
                        break
                    segments[best], demands[:, best] = (split_at, end), self._demand(
                        split_at, end
                    )
                    sequence.append((start, split_at))
                remaining -= self._demand(*sequence[-1])
            yield sequence

    def _demand(self, start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, self.loss_before[end] - self.loss_before[start]

    def _reach(self, start: int, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the end offset of the longest range from ``start`` within both limits."""
        loss_prefix_sums = self.loss_before[start : start + max_tokens + 1]
        return (
            start
            + int(
                loss_prefix_sums.searchsorted(
                    loss_prefix_sums[0] + max_loss_tokens, "right"
                )
            )
            - 1
        )


def _tokenize(
    examples: pa.RecordBatch, tokenizer: ByteBPE, separator: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids with a separator after each part, the loss mask, and example offsets."""
    ids, bounds = from_lists(tokenizer.encode(examples["texts"].flatten()))
    loss_flags, part_offsets = from_lists(examples["learned"])
    lengths = np.diff(bounds) + 1
    terminated_ids = np.insert(ids, bounds[1:], separator).astype("<i4", copy=False)
    return (
        terminated_ids,
        np.repeat(loss_flags, lengths),
        lengths_to_offsets(lengths)[part_offsets],
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: ByteBPE,
    limits: SequenceLimits,
    separator: int,
    shortest_filler: int | None,
) -> Iterator[pa.RecordBatch]:
    sequence_counter = count()
    for batch in batches:
        part_sizes = np.asarray(pc.binary_length(batch["texts"].flatten()))
        sizes = segment_sums(
            part_sizes, lengths_to_offsets(np.asarray(batch["texts"].value_lengths()))
        )
        for rows in slices_by_weight(sizes, ENCODING_SLICE_SIZE):
            examples = batch[rows]
            ids, loss_mask, offsets = _tokenize(examples, tokenizer, separator)
            pool = _TokenPool(offsets, loss_mask, limits)
            sequences = zip(
                pool.sequences(shortest_filler), sequence_counter, strict=False
            )
            assignments = [
                (sequence_id, *segment)
                for segments, sequence_id in sequences
                for segment in segments
            ]
            sequence_ids, starts, ends = np.array(assignments, np.int64).T
            packed_offsets = lengths_to_offsets(ends - starts)[:-1]
            positions = packed_offsets - np.maximum.accumulate(
                packed_offsets * flag_run_starts(sequence_ids)
            )

            order = np.argsort(starts)
            bounds = np.append(starts[order], len(ids))
            example_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
            columns = {
                "key": examples["key"].take(example_indices),
                "start": bounds[:-1] - offsets[example_indices],
                "length": np.diff(bounds),
                "example_tokens": np.diff(offsets)[example_indices],
                "loss_tokens": np.diff(pool.loss_before[bounds]),
                "sequence_id": sequence_ids[order],
                "offset": positions[order],
                "ids": to_binary(ids, bounds),
                "loss_mask": to_binary(loss_mask.view(np.uint8), bounds),
            }
            yield pa.record_batch(columns)


def pack(
    examples: DataFrame,
    keys: Sequence[str],
    parts: Column,
    tokenizer: ByteBPE,
    limits: SequenceLimits = SequenceLimits(),
    separator: int = 0,
    shortest_filler: int | None = None,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per segment with its position in a sequence.

    Every token belongs to exactly one segment. An example is split only if it exceeds a limit on
    its own, or to fill a gap that no segment fits. Duplicate rows and null keys are packed
    normally, null text is treated as empty, examples without parts are dropped, and ties go to the
    earlier row. Packing depends on the input partitioning, so materialize the result before reuse.

    Args:
        keys: Key columns to copy to each segment.
        parts: Array of structs with ``text`` and a ``learned`` flag (contributes to the loss).
        separator: Token id appended to each part.
        shortest_filler: Minimum number of tokens to split off to fill a gap, or None to disable.

    Returns:
        The key columns; the segment's ``start`` and ``length`` within an example of length
        ``example_tokens``; ``loss_tokens``; a unique, non-consecutive ``sequence_id`` and the
        ``offset`` in that sequence; ``ids`` as little-endian 32-bit integers; and ``loss_mask``
        with one byte per token.
    """
    df = examples.select(F.struct(*keys).alias("key"), parts.alias("parts"))
    df = df.filter(F.array_size("parts") > 0).select(
        "key",
        F.transform("parts", lambda part: sanitize_text(part["text"])).alias("texts"),
        F.transform("parts", lambda part: part["learned"].eqNullSafe(True)).alias(
            "learned"
        ),
    )
    pack_fn = partial(
        _pack_partition,
        tokenizer=tokenizer,
        limits=limits,
        separator=separator,
        shortest_filler=shortest_filler,
    )
    segments = df.mapInArrow(
        pack_fn, f"{df.select('key').schema.toDDL()}, {_PIECE_SCHEMA}"
    )
    # Read the partition id after mapInArrow; before it, Spark returns 0 for all literal rows.
    base_id = F.shiftleft(F.spark_partition_id().cast("bigint"), _SEQUENCE_BITS)
    segments = segments.withColumn("sequence_id", base_id + F.col("sequence_id"))
    return segments.select("key.*", *segments.columns[1:])


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBPE,
    limits: SequenceLimits = SequenceLimits(),
    separator: int = 0,
    shortest_filler: int | None = 4,
) -> DataFrame:
    """Pack documents by ``doc_id`` using ``pack``, with loss on all tokens and gap filling."""
    parts = F.array(F.struct(F.col("text").alias("text"), F.lit(True).alias("learned")))
    return pack(docs, ["doc_id"], parts, tokenizer, limits, separator, shortest_filler)


def pack_conversations(
    turns: DataFrame,
    tokenizer: ByteBPE,
    limits: SequenceLimits,
    separator: int = 0,
    loss_role: str = "assistant",
) -> DataFrame:
    """Pack chat turns (``conv_id``, ``turn``, ``role``, ``text``) with loss on one role only.

    Each example is a 256-turn ``chapter`` of a conversation (turns 0 to 255, and so on), which
    bounds the group size for very long conversations. An example is not split if it fits in one
    sequence. Rows with a null ``conv_id`` or ``turn`` are dropped. Turns are deduplicated by
    keeping the first row ordered by role and text.
    """
    message = F.struct(F.col("role").alias("role"), sanitize_text().alias("text"))
    valid_turns = turns.select("conv_id", "turn", message.alias("said")).dropna()
    deduped_turns = valid_turns.groupBy("conv_id", "turn").agg(
        F.min("said").alias("said")
    )
    part = F.struct(
        "turn", "said.text", (F.col("said.role") == loss_role).alias("learned")
    )
    chapter = F.floor(F.col("turn") / TURNS_PER_EXAMPLE).alias("chapter")
    examples = deduped_turns.groupBy("conv_id", chapter).agg(
        F.collect_list(part).alias("parts")
    )
    keys = ["conv_id", "chapter"]
    return pack(examples, keys, F.sort_array("parts"), tokenizer, limits, separator)


def assemble_sequences(
    segments: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into one row per sequence: padded ids, loss mask and segment lengths.

    The segments are materialized first. A retried packing task may receive its rows in a different
    order and pack them differently, so a shuffle mixing both attempts would lose or duplicate ids.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = F.aggregate(
            F.col("pieces")[field], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(concatenated, limits.tokens * len(padding), F.lit(padding)).alias(
            field
        )

    sequences = (
        materialize(segments)
        .groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        concat_and_pad("ids", pad_id.to_bytes(ID_BYTES, "little")),
        concat_and_pad("loss_mask", b"\0"),
        F.col("pieces.length").alias("segment_lengths"),
    )
