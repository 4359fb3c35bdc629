"""DataFrame helpers shared across the library."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.schemas import Columns
from fareline.session import default_settings

MAX_BROADCAST_ROWS = 500_000

# Let AQE coalesce cached plans; otherwise a small cached aggregate keeps every shuffle partition.
_COALESCE_CACHED_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = [F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(1).select(null_cols).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: Columns
) -> DataFrame:
    """Create a small DataFrame, such as a status report, without starting Python workers."""
    if not rows:
        return empty_frame(spark, schema)

    def row_to_struct(row: Sequence) -> Column:
        fields = zip(row, schema.items(), strict=True)
        return F.struct(
            *(F.lit(value).cast(dtype).alias(name) for value, (name, dtype) in fields)
        )

    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*map(row_to_struct, rows)))
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many later filters use it.

    Predicate pushdown inlines a column's expression into each filter, which would re-parse a JSON
    document for every field tested. Wrapping the expression in ``explode`` blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def broadcast_if_small(lookup_df: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Mark a narrow lookup for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows.

    ``rows`` is a bound that the caller can prove; without one the lookup is counted. A larger
    lookup is left to a shuffle join, whose hot keys adaptive execution splits.
    """
    row_count = lookup_df.count() if row_bound is None else row_bound
    return F.broadcast(lookup_df) if row_count <= MAX_BROADCAST_ROWS else lookup_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    with default_settings(df.sparkSession, _COALESCE_CACHED_CONF):
        df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
