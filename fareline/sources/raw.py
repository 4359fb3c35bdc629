"""The raw (bronze) layer: trips by monthly file, weather downloads and the zone snapshot."""

from collections import defaultdict
from collections.abc import Collection
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.frames import empty_frame, union_by_name
from fareline.schemas import (
    RAW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    TRIP_TIMES,
    WEATHER_DOWNLOAD_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
    Columns,
)
from fareline.session import run_concurrently
from fareline.sources import files
from fareline.sources.tables import SUCCESS_MARKER, Table, PartialWriteError

REJECTED_LINE_SCHEMA: Columns = {
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
}

# Spark's partition folder naming: the placeholder for an empty string and the escaped characters.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_CHARS = frozenset("\"#%'*/:=?\\{[]^\x7f") | frozenset(
    map(chr, range(1, 32))
)


def month_of_folder(path: str) -> str:
    """Parse the ``file_month`` value from a partition path."""
    value = path.rpartition("/file_month=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def get_month_partition_name(month: str) -> str:
    """Return the partition folder name that Spark uses for a ``file_month`` value."""
    escaped = "".join(
        f"%{ord(char):02X}" if char in _PARTITION_ESCAPE_CHARS else char
        for char in month
    )
    return f"file_month={escaped or _HIVE_DEFAULT_PARTITION}"


def has_trip_timestamps() -> Column:
    """Return a predicate for non-null pickup and drop-off times, which the raw layer requires."""
    has_pickup, has_dropoff = map(F.isnotnull, TRIP_TIMES)
    return has_pickup & has_dropoff


def collect_file_months(df: DataFrame) -> list[str]:
    """Collect the distinct ``file_month`` values: one per source file, regardless of its size."""
    months = df.select("file_month").dropna().distinct()
    return sorted(row.file_month for row in months.collect())


class MonthCounts(NamedTuple):
    """The number of rows read and written for a monthly file."""

    rows_read: int
    rows_written: int


def _month_count_exprs() -> tuple[Column, Column]:
    return F.count("*").alias("rows_read"), F.count_if(has_trip_timestamps()).alias(
        "rows_written"
    )


class MonthlyTripTable:
    """Raw trips, partitioned by monthly source file.

    A month is complete only once its partition has a success marker, which is written last.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def months(self) -> set[str]:
        """Return the fully loaded months."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/file_month=*/{SUCCESS_MARKER}"
        )
        return {month_of_folder(marker.rpartition("/")[0]) for marker in markers}

    def unfinished_months(self) -> set[str]:
        """Return the months whose load was interrupted. Reads skip them until they are reloaded."""
        folders = files.glob_paths(self.spark, f"{self.path}/file_month=*")
        return set(map(month_of_folder, folders)) - self.months()

    def require_finished(self) -> None:
        """Raise ``PartialWriteError`` if a month is partially loaded, since reads would skip it."""
        if unfinished := ", ".join(sorted(self.unfinished_months())):
            raise PartialWriteError(
                f"the trips of {unfinished} are half loaded; load them again"
            )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the fully loaded months, optionally restricted to ``months``.

        Extra columns may differ in type from month to month, so each distinct schema gets its
        own scan. Schema inference reads one file footer per month.
        """
        loaded_months = self.months()
        selected_months = (
            loaded_months if months is None else loaded_months.intersection(months)
        )
        folders = sorted(map(self._folder, selected_months))
        month_dfs = run_concurrently(
            self.spark, (partial(self.spark.read.parquet, path) for path in folders)
        )
        folders_by_schema = defaultdict(list)
        for folder, month_df in zip(folders, month_dfs, strict=True):
            folders_by_schema[month_df.schema.toDDL()].append(folder)
        scans = [
            self.spark.read.schema(f"{schema}, file_month string")
            .option("basePath", self.path)
            .parquet(*schema_folders)
            for schema, schema_folders in folders_by_schema.items()
        ]
        # Spark reads an empty-string partition value back as null.
        return union_by_name([empty_frame(self.spark, RAW_TRIP_SCHEMA), *scans]).fillna(
            {"file_month": ""}
        )

    def store(self, trips: DataFrame) -> dict[str, MonthCounts]:
        """Overwrite or add each ``file_month`` in ``trips``, dropping rows missing either timestamp.

        A month's existing data stays in place until the new data is fully written.
        """
        counts_df = trips.groupBy("file_month").agg(*_month_count_exprs())
        counts = {
            month: MonthCounts(read, written)
            for month, read, written in counts_df.collect()
        }
        self._write(trips)
        for month, month_counts in counts.items():
            self._finish(month, month_counts)
        return counts

    def store_month(self, month: str, trips: DataFrame) -> MonthCounts:
        """Overwrite or add one month from its source file, which may be empty and is read only once."""
        observation = Observation()
        self._write(
            trips.observe(observation, *_month_count_exprs()).withColumn(
                "file_month", F.lit(month)
            )
        )
        counts = MonthCounts(**observation.get)
        self._finish(month, counts)
        return counts

    def _write(self, trips: DataFrame) -> None:
        table = Table(
            self.spark, self.path, RAW_TRIP_SCHEMA, ("file_month",), gather=False
        )
        table.overwrite_partitions(trips.filter(has_trip_timestamps()))

    def _finish(self, month: str, counts: MonthCounts) -> None:
        if counts.rows_written:
            self._table(month).mark_complete()
        else:
            self._table(month).overwrite(empty_frame(self.spark, TRIP_SCHEMA))

    def _table(self, month: str) -> Table:
        return Table(self.spark, self._folder(month), TRIP_SCHEMA)

    def _folder(self, month: str) -> str:
        return f"{self.path}/{get_month_partition_name(month)}"


class RawLayer:
    """The raw layer's tables under a common root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.trips = MonthlyTripTable(spark, f"{folder}/trips")
        self.weather = Table(
            spark,
            f"{folder}/weather",
            WEATHER_DOWNLOAD_SCHEMA,
            partition_by=("file_month",),
            file_format="json",
            gather=False,
        )
        self.zones = Table(
            spark, f"{folder}/zones", ZONE_LOOKUP_SCHEMA, file_format="csv"
        )
        self.rejected_zone_lines = Table(
            spark, f"{folder}/rejected_zone_lines", REJECTED_LINE_SCHEMA
        )
