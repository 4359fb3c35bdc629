"""Tests for the Bloom prefilter, which drops non-matching rows before a shuffle."""

from pyspark.sql import functions as F

from fareline.llm.frames import digest, bloom_prefilter
from tests.compare import get_formatted_plan


def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 10)
    for num_words, max_rows in [(100_000, 2_010), (200, 4_000), (1, 20_000)]:
        matched_ids = [
            row.id for row in bloom_prefilter(df, keys_df, "id", num_words).collect()
        ]
        assert set(matched_ids) >= set(range(0, 20_000, 10))
        assert len(set(matched_ids)) == len(matched_ids) <= max_rows
    assert bloom_prefilter(df, keys_df.limit(0), "id").isEmpty()


def test_bloom_prefilter_evaluates_expensive_key_once(spark):
    df = spark.range(10).select(digest(F.col("id").cast("string")).alias("key"))
    keys_df = spark.range(10).select(
        F.col("id").cast("string").cast("binary").alias("key")
    )
    assert get_formatted_plan(bloom_prefilter(df, keys_df, "key")).count("sha2(") == 1
