"""Readers for monthly trip files with schema drift in column case, order, type and count."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import union_by_name
from fareline.functions.clock import utc_clock
from fareline.schemas import TRIP_SCHEMA, TRIP_TIMES, TRIP_ZONES
from fareline.session import run_concurrently
from fareline.sources import files
from fareline.sources.arrivals import stream_file_paths

REQUIRED_COLUMNS = (
    "vendorid",
    *TRIP_TIMES,
    *TRIP_ZONES,
    "passenger_count",
    "trip_distance",
    "fare_amount",
)
_RECURSIVE_PARQUET_OPTIONS = {
    "pathGlobFilter": "*.parquet",
    "recursiveFileLookup": "true",
}


def conform_trips(trips: DataFrame) -> DataFrame:
    """Conform trips to the declared column names, order and types, passing extra columns through.

    Raises:
        ValueError: A required column is missing. Missing optional columns are filled with null.
    """
    trips = trips.toDF(*(name.lower() for name in trips.columns))
    source_types = dict(trips.dtypes)
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in source_types]
    if missing_cols:
        raise ValueError(f"trips lack the required columns {', '.join(missing_cols)}")

    def conform_column(name: str, dtype: str) -> Column | str:
        if source_types.get(name) == dtype:
            return name
        if source_types.get(name) == "timestamp":
            return utc_clock(F.col(name)).alias(name)
        return (
            (F.col(name) if name in source_types else F.lit(None))
            .cast(dtype)
            .alias(name)
        )

    leading_cols = ["file_month"] if "file_month" in source_types else []
    extra_cols = [
        f"`{name}`"
        for name in source_types
        if name not in (*leading_cols, *TRIP_SCHEMA)
    ]
    return trips.select(
        *leading_cols,
        *(conform_column(name, dtype) for name, dtype in TRIP_SCHEMA.items()),
        *extra_cols,
    )


def read_listed_trip_files(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read individual Parquet files into one DataFrame with the union of their columns.

    A single scan cannot read a column that is an integer in one file and a double in another, so
    files are grouped by footer schema and each group is scanned and conformed separately.
    """
    schemas = run_concurrently(
        spark, (partial(files.parquet_layout, spark, path) for path in paths)
    )
    paths_by_schema = defaultdict(list)
    for path, schema in zip(paths, schemas, strict=True):
        paths_by_schema[schema].append(files.escape_glob(path))
    scans = (
        spark.read.options(**options).parquet(*schema_paths)
        for schema_paths in paths_by_schema.values()
    )
    return union_by_name(map(conform_trips, scans))


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files and folders, reconciling their schemas and ignoring non-Parquet files.

    Raises:
        ValueError: No Parquet file is found, or a file is missing a required column.
    """
    folders = [path for path in paths if files.is_folder(spark, path)]
    sources = [([folder], {"basePath": folder}) for folder in folders]
    if file_paths := [path for path in paths if path not in folders]:
        sources.append((file_paths, {}))
    dfs = []
    for roots, options in sources:
        listing = spark.read.load(roots, "binaryFile", **_RECURSIVE_PARQUET_OPTIONS)
        if parquet_paths := sorted(map(unquote, listing.inputFiles())):
            dfs.append(read_listed_trip_files(spark, parquet_paths, **options))
    if not dfs:
        raise ValueError(f"no Parquet file in {', '.join(paths)}")
    return union_by_name(dfs)


def read_trip_file_sets(
    spark: SparkSession, file_sets: Mapping[str, Sequence[str]], label: str
) -> DataFrame:
    """Read named file sets into one DataFrame, with each set's name in the column named by ``label``."""
    return union_by_name(
        read_trip_files(spark, *paths).drop(label).select(F.lit(name).alias(label), "*")
        for name, paths in file_sets.items()
    )


def stream_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the paths of trip files as they arrive under ``path``."""
    return stream_file_paths(spark, path, **_RECURSIVE_PARQUET_OPTIONS)
