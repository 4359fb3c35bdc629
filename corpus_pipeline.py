"""Pipeline that cleans raw documents and packs them into training sequences.

Quality filtering runs first to reduce the input to later stages. Near-duplicate removal runs before
passage deduplication, which would otherwise fragment the near-duplicates. PII is then masked and
the result is packed. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains
``documents.parquet`` and ``labels.parquet``. All but the last preserve the columns of ``docs``.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.jaccard_join import drop_near_duplicates
from fareline.llm.packing import pack_documents
from fareline.llm.pii import mask_personal_data, train_detector
from fareline.llm.quality import drop_low_quality
from fareline.llm.queries import quality_model, read_table
from fareline.llm.repeated_passages import drop_repeated_passages
from fareline.llm.tokens import load_tokenizer
from fareline.session import build_session
from fareline.sources import files
from fareline.sources.scratch import materialize
from fareline.sources.tables import SUCCESS_MARKER

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    dtype = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(dtype)) if dtype else docs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the dataset's quality model. Null text is treated as empty."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null and empty texts are not clustered and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence.

    Documents left with no words are dropped. Null and empty input texts pass through unchanged.
    """
    return _refresh_n_chars(drop_repeated_passages(docs))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII with a detector trained on the input documents. No rows are dropped."""
    return _refresh_n_chars(mask_personal_data(docs, train_detector(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a 1,024-token sequence.

    Null or empty text yields only the end-of-text token.
    """
    return pack_documents(docs, load_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result to ``output/<stage name>`` and return row counts by stage.

    An interrupted run resumes from the first stage with incomplete output. All downstream stages
    are rerun too, since their existing output is stale.
    """
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    should_run = False
    for name, stage in STAGES:
        path = f"{output}/{name}"
        should_run = should_run or not files.exists(
            spark, files.escape_glob(f"{path}/{SUCCESS_MARKER}")
        )
        if should_run:
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("folder", help="where documents.parquet and labels.parquet lie")
    parser.add_argument(
        "output", help="where each stage's result is kept; reuse it to resume"
    )
    args = parser.parse_args()
    for name, row_count in run_pipeline(
        build_session(), args.folder, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
