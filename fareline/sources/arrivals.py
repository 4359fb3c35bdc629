"""Streaming sources for files that arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession

from fareline.schemas import Columns, to_ddl

BATCH_BYTES_PER_CORE = 256 * 2**20

_BINARY_FILE_SCHEMA: Columns = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Columns,
    file_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Read incoming files as a stream with a declared schema.

    A backlog is split into micro-batches sized to the cluster, so a failure replays only one batch.
    """
    limits = {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        # By default, Spark ignores new files modified more than a week before the latest file.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(to_ddl(columns)).load(
        path, file_format, **limits, **options
    )


def stream_file_paths(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the ``path`` of each incoming file without opening it."""
    return stream_files(
        spark, path, _BINARY_FILE_SCHEMA, "binaryFile", **options
    ).select("path")
