"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fareline.llm.byte_bpe import ByteBPE
from fareline.llm.tokens import DEFAULT_TOKENIZER, load_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            f"TOKENIZER_DIR must name the folder that holds {DEFAULT_TOKENIZER}"
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: Path) -> ByteBPE:
    return load_tokenizer(tokenizer_path)


@pytest.fixture
def library(tokenizer_path: Path) -> Tokenizer:
    """Load the same tokenizer with the ``tokenizers`` library as a reference implementation."""
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
