"""The landing zone, where downloads are staged before ingestion.

Layout::

    trips/<anything>2024-01.parquet     a month as one or more files, or
    trips/file_month=2024-01/           a month as a partition folder of Parquet files
    weather/<anything>2024-01.json      a weather document for one month
    weather/<any other name>.json       a weather document for a date range
    weather/<anything>.parquet          a batch of downloads, with their IDs and load times
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.frames import empty_frame
from fareline.functions.clock import utc_clock
from fareline.schemas import WEATHER_DOWNLOAD_SCHEMA, to_ddl
from fareline.sources import files
from fareline.sources.raw import month_of_folder
from fareline.sources.trip_files import read_trip_file_sets

_MONTHLY_TRIP_FILE_PATTERN = re.compile(r"(?<!\d)(\d{4}-\d\d)\.parquet$")
_MONTHLY_WEATHER_FILE_PATTERN = r"(?<!\d)(\d{4}-\d\d)\.json$"


def _as_downloads(documents: DataFrame) -> DataFrame:
    """Derive each download's ID, month and load time from its file name and modification time."""
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    month = F.regexp_extract(file_name, _MONTHLY_WEATHER_FILE_PATTERN, 1)
    return documents.select(
        F.xxhash64(file_name, modified_at).alias("doc_id"),
        F.nullif(month, F.lit("")).alias("file_month"),
        utc_clock(modified_at).alias("loaded_at"),
        F.col("value").alias("body"),
    )


@dataclass(frozen=True)
class LandingZone:
    """Read and write access to the downloads in a landing folder."""

    spark: SparkSession
    folder: str

    def trip_months(self) -> dict[str, list[str]]:
        """Return the trip file and folder paths for each published month."""
        paths_by_month = defaultdict(list)
        for path in files.glob_paths(self.spark, f"{self.folder}/trips/*.parquet"):
            if match := _MONTHLY_TRIP_FILE_PATTERN.search(path):
                paths_by_month[match[1]].append(path)
        for path in files.glob_paths(self.spark, f"{self.folder}/trips/file_month=*"):
            paths_by_month[month_of_folder(path)].append(path)
        return dict(paths_by_month)

    def trips(self, months: Collection[str]) -> DataFrame:
        """Read the given months of trips with a ``file_month`` column. Raise if any is missing."""
        paths_by_month = self.trip_months()
        if missing := sorted(set(months) - paths_by_month.keys()):
            raise FileNotFoundError(
                f"no trip file for {', '.join(missing)} in {self.folder}"
            )
        paths = {month: paths_by_month[month] for month in months}
        return read_trip_file_sets(self.spark, paths, "file_month")

    def weather_downloads(self) -> DataFrame:
        """Read all weather downloads. A JSON file's load time is its modification time."""
        folder = f"{self.folder}/weather"
        if not files.exists(self.spark, folder):
            return empty_frame(self.spark, WEATHER_DOWNLOAD_SCHEMA)
        reader = self.spark.read.schema(to_ddl(WEATHER_DOWNLOAD_SCHEMA))
        batches = reader.parquet(folder, pathGlobFilter="*.parquet")
        documents = self.spark.read.text(
            folder, wholetext=True, pathGlobFilter="*.json"
        )
        return batches.unionByName(_as_downloads(documents))

    def deliver_trips(self, trips: DataFrame) -> None:
        """Append trips to the landing zone, partitioned by ``file_month``."""
        trips.write.mode("append").partitionBy("file_month").parquet(
            f"{self.folder}/trips"
        )

    def deliver_weather(self, downloads: DataFrame) -> None:
        """Append weather downloads to the landing zone."""
        downloads.write.mode("append").parquet(f"{self.folder}/weather")


def read_lookup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single small lookup text file into ``line_no`` (1-based) and ``line_text`` columns."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(
        F.posexplode(F.split("value", r"\r?\n")).alias("index", "line_text")
    )
    return lines.select(
        (F.col("index") + 1).cast("bigint").alias("line_no"), "line_text"
    )
