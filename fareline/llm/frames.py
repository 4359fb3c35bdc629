"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from fareline.llm.arrays import slices_by_weight

SLICE_SIZE = 2**20
_ROW_OVERHEAD = 64


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a string, for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash rows evenly into buckets. The assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), num_buckets)


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return bucket(2**53, *keys) / 2**53


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"work_{uuid4().hex}"


def row_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list column into row slices of about ``size`` bytes or elements."""
    is_list = pa.types.is_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return slices_by_weight(np.asarray(lengths.fill_null(0)) + _ROW_OVERHEAD, size)


def apply_in_slices(
    function: Callable[..., pa.Array],
    return_type: str,
    *arguments: Column,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply a function as an Arrow UDF over row slices, sized by its first argument.

    Its memory usage depends on ``size`` and the longest row, not on the session's batch size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in row_slices(columns[0], size):
                yield function(*(column[row_slice] for column in columns))

    aliased = [
        argument.alias(f"argument_{index}") for index, argument in enumerate(arguments)
    ]
    return F.arrow_udf(apply, return_type)(F.struct(*aliased))


def with_udf_fields(
    df: DataFrame,
    function: Callable[..., pa.StructArray],
    schema: str,
    *arguments: Column,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply a UDF in slices and add its struct fields as columns, replacing same-named ones."""
    result_col = temp_column_name()
    result = apply_in_slices(function, schema, *arguments, size=size)
    # Wrapping the UDF in explode stops Spark from re-evaluating it in later filters or projections.
    computed = df.select("*", F.explode(F.array(result)).alias(result_col))
    field_names = StructType.fromDDL(schema).names
    return computed.drop(*field_names).select("*", f"{result_col}.*").drop(result_col)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that sees only ``doc_id`` and ``text``, and keep the input's columns."""
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return operator(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def skew_join_totals(df: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join a DataFrame with its own aggregate so that a hot key can be split across tasks.

    Adaptive execution splits a skewed join only where both sides are shuffled for it. A null-safe
    comparison does not reuse the aggregate's partitioning, so it shuffles that small side too.
    """
    totals_key = temp_column_name()
    renamed = totals.withColumnRenamed(key, totals_key)
    return df.join(renamed, F.col(key).eqNullSafe(F.col(totals_key))).drop(totals_key)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df`` and drop most others, to reduce a join's shuffle.

    The keys are broadcast as a Bloom filter of at most ``num_words`` longs, whatever their number.
    The false positive rate is about 5% at ten keys per word, and approaches 100% far beyond that.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    one = F.lit(1).cast("bigint")
    bit_positions = (bucket(64, key, F.lit(salt)).cast("int") for salt in range(3))
    masks = (F.call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), masks)
    bloom_filter = keys_df.groupBy(bucket(num_words, key).alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (bucket(num_words, key) == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(broadcast_if_small(bloom_filter, num_words), might_contain).drop(
        word_col, bits_col
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a unique key, deterministically for any partitioning."""
    fraction = min(1.0, 2 * limit / max(df.count(), 1))
    return (
        df.filter(uniform_hash(key) < fraction)
        .orderBy(uniform_hash(key), key)
        .limit(limit)
    )
