"""Synthetic texts, documents and embeddings for tests."""

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "th er on an re he in ed nd st wh ing".split(),
    "south": "ción os as ña do que ra mi ez ado llo".split(),
    "east": "ка то ни про ст во ли да ре щи".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "anchors blocks cell component_id count count_tree digest fingerprint ids key label lang_pred "
    "languages length masked n_links n_shingles n_tokens n_words node parts partition predicted "
    "rank removed_words SCORE shard signals spans start texts vector votes dotted.name"
).split()


def words(seed: object, count: int, language: str = "north") -> list[str]:
    """Generate words in a synthetic language. Different seeds share no phrases."""
    rng = Random(f"{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(seed: object, count: int, language: str = "north") -> str:
    """Generate ``count`` synthetic words, formatted as sentences and lines."""
    word_list = words(seed, count, language)
    sentences = [
        " ".join(word_list[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "x"),
    (5, "12 345 😀 \x00"),
    (6, generate_prose("long", 250_000)),
    (7, "a" * 100_000),
    (8, generate_prose("twice", 80)),
    (8, generate_prose("twice", 80)),
    (8, generate_prose("same id", 80)),
    (None, generate_prose("twice", 80)),
    (None, generate_prose("no id", 80)),
    (None, None),
    (-(2**63), "first of all"),
    (2**63 - 1, "FIRST  of\tall"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang])`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding)`` rows."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as tuples and count the occurrences of each."""
    return Counter(tuple(row.values()) for row in collect_records(df.select(*columns)))
