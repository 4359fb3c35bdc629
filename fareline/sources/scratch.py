"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fareline.session import default_settings
from fareline.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a DataFrame is materialized, its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only local mode may fall back to the temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{uuid4().hex}"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder for this application under the shared checkpoint folder."""
    return files.make_temporary_folder(spark, _get_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    This truncates its lineage and gives downstream joins its actual size instead of an estimate.
    """
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    with files.temporary_folder(spark, _get_checkpoint_dir(spark)) as folder:
        yield lambda df: _materialize_to_parquet(df, folder)
