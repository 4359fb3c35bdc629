"""Encode text columns to token ids and decode them, matching the tokenizers library exactly."""

import json
import os
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.llm.byte_bpe import PRETOKEN_CLASSES, ByteBPE
from fareline.llm.frames import apply_in_slices, sanitize_text
from fareline.llm.texts import character_classes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# BPE merges run once per distinct word in a slice, so larger slices trade memory for speed.
ENCODING_SLICE_SIZE = 4 * 2**20


def _find_unsupported_features(config: Mapping[str, Any]) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    features = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "no split pattern": not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in options},
        **{
            f"added tokens with {option}": any(
                t.get(option) for t in config["added_tokens"]
            )
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    return [feature for feature, used in features.items() if used]


def load_tokenizer(path: str | Path | None = None) -> ByteBPE:
    """Load a byte-level BPE tokenizer from a JSON file in the tokenizers library format.

    Defaults to ``byte_bpe_50k.json`` under ``TOKENIZER_DIR``. The lookup tables are serialized
    with the tasks, so executors do not need access to the file.

    Raises:
        ValueError: The tokenizer uses an unsupported feature that would change the token ids.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config = json.loads(path.read_text("utf-8"))
    if unsupported := _find_unsupported_features(config):
        raise ValueError(
            f"{path.name} is no plain byte-level BPE: it has {', '.join(unsupported)}"
        )
    return ByteBPE(config, character_classes(*PRETOKEN_CLASSES))


def encode(text: Column | str, tokenizer: ByteBPE, added_tokens: bool = True) -> Column:
    """Encode text to token ids without truncation. Null or empty text gives an empty array.

    Added token strings, such as ``<|endoftext|>``, map to their own ids unless ``added_tokens``
    is false. No extra tokens are inserted, and rows are encoded independently with no shuffle.
    """
    batch_fn = partial(tokenizer.encode, added_tokens=added_tokens)
    return apply_in_slices(
        batch_fn, "array<int>", sanitize_text(text), size=ENCODING_SLICE_SIZE
    )


def decode(ids: Column | str, tokenizer: ByteBPE) -> Column:
    """Decode token ids to text, including added tokens. A null or empty array gives "".

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return apply_in_slices(
        tokenizer.decode, "string", F.col(ids) if isinstance(ids, str) else ids
    )
