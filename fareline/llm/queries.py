"""Queries that run the corpus operators on full tables with standard parameters.

The data directory contains ``<table>.parquet`` for each table a query reads: ``documents`` (doc_id,
text, lang), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text). Large outputs are returned as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import with_column_no_pushdown
from fareline.llm.additive_model import AdditiveModel
from fareline.llm.exact_search import exact_top_k
from fareline.llm.jaccard_join import link_similar_documents
from fareline.llm.language_id import identify_languages, train_language_model
from fareline.llm.multi_index import build_multi_index, find_nearest_neighbours
from fareline.llm.packing import SequenceLimits, pack_conversations, pack_documents
from fareline.llm.pii import CERTAIN_KINDS, find_personal_data, train_detector
from fareline.llm.quality import score_quality, train_quality_model
from fareline.llm.repeated_passages import cut_repeated_passages
from fareline.llm.tokens import decode, encode, load_tokenizer

NEIGHBOURS = 20
QUERY_STRIDE = 20
CHAT_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Always false for a null ``doc_id``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _read_queries_and_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train a quality model on two thirds of the labels in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(1, 3))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words and report what was removed from each document."""
    deduplicated = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "repeated_words", "removed_words", "removed_spans", "text"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer()
    docs = read_table(spark, data_dir, "documents")
    encoded = with_column_no_pushdown(
        docs.select("doc_id", "text"), "ids", encode("text", tokenizer)
    )
    return encoded.select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, 4)
    scored = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The ``held_out`` labels are excluded from training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out(1, 3).alias("held_out"), "score", "predicted"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), load_tokenizer())
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations for instruction tuning and return each one's position and checksum."""
    turns = read_table(spark, data_dir, "conversations")
    packed = pack_conversations(turns, load_tokenizer(), CHAT_LIMITS)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find the top 20 other vectors by quantised inner product."""
    return exact_top_k(*_read_queries_and_candidates(spark, data_dir), NEIGHBOURS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by word-trigram Jaccard similarity >= 0.9."""
    linked = link_similar_documents(read_table(spark, data_dir, "documents"), 3, 0.9)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find 20 approximate neighbours using an inverted multi-index."""
    queries, embeddings = _read_queries_and_candidates(spark, data_dir)
    return find_nearest_neighbours(build_multi_index(embeddings), queries, NEIGHBOURS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.array_size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(docs, train_detector(docs)).select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
