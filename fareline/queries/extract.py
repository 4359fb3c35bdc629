"""Read an extract and use it to set up a scratch lake."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareline import schemas
from fareline.operators import marts
from fareline.operators.cleaning import clean_trips
from fareline.operators.weather import clean_weather, weather_features
from fareline.operators.zones import normalize_zones
from fareline.periods import REPORTING_PERIOD, Period, Season
from fareline.session import run_concurrently
from fareline.sources.arrivals import stream_files
from fareline.sources.lake import Lake
from fareline.sources.raw import RawLayer
from fareline.sources.scratch import create_scratch_folder
from fareline.sources.topics import FolderTopic
from fareline.sources.trip_files import conform_trips, stream_trip_files

# ``trips`` and ``trip_reissues`` (a later redelivery of whole months) may have extra columns.
TABLE_SCHEMAS: dict[str, schemas.Columns] = {
    "trips": schemas.RAW_TRIP_SCHEMA,
    "zones": {
        "locationid": "bigint",
        "borough": "string",
        "zonename": "string",
        "service_zone": "string",
    },
    "zone_lines": {"line_no": "bigint", "line_text": "string"},
    "weather_docs": schemas.WEATHER_DOWNLOAD_SCHEMA,
    "load_requests": schemas.LOAD_REQUEST_SCHEMA,
    "summary_requests": schemas.SUMMARY_REQUEST_SCHEMA,
    "ride_events": schemas.RIDE_EVENT_SCHEMA,
    "ride_messages": schemas.MESSAGE_SCHEMA,
}


@dataclass(frozen=True)
class Extract:
    """A folder in which each feed is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream, with its declared schema."""
        return stream_files(self.spark, self._glob(name), TABLE_SCHEMAS[name])

    def trip_arrivals(self) -> DataFrame:
        """Return a stream of incoming trip files."""
        return stream_trip_files(self.spark, self._glob("trips"))

    def topic(self) -> FolderTopic:
        """Return the ride messages as a file-backed topic."""
        return FolderTopic(self.spark, self._glob("ride_messages"))

    def raw_trips(self, table: str = "trips") -> DataFrame:
        """Read and conform a table of monthly trip files, preserving extra columns."""
        return conform_trips(self.spark.read.parquet(self.path(table)))

    def zone_lookup(self) -> DataFrame:
        """Return the zones with the column names of the published lookup."""
        return self.table("zones").toDF(*schemas.ZONE_LOOKUP_SCHEMA)

    def zones(self) -> DataFrame:
        """Return the zones with the column names used in the marts."""
        return normalize_zones(self.zone_lookup())

    def clean_trips(self) -> DataFrame:
        """Return the cleaned trips for all dates."""
        return clean_trips(self.raw_trips())

    def trips(self, period: Period | Season = REPORTING_PERIOD) -> DataFrame:
        """Return the cleaned trips picked up within a period or season."""
        return self.clean_trips().filter(period.contains("pickup_date"))

    def daily(self, period: Period | Season = REPORTING_PERIOD) -> DataFrame:
        """Compute the daily KPI mart."""
        return marts.kpi_daily(
            marts.aggregate_trip_totals(self.trips(period), by=("day",))
        )

    def zone_days(self, period: Period | Season = REPORTING_PERIOD) -> DataFrame:
        """Aggregate trip counts and revenue by day and pickup zone."""
        return marts.zone_day_revenue(marts.aggregate_trip_totals(self.trips(period)))

    def zone_mart(self) -> DataFrame:
        """Compute the zone KPI mart."""
        return marts.kpi_zone(
            marts.aggregate_trip_totals(self.trips(), by=("zone_id",)), self.zones()
        )

    def weather(self) -> DataFrame:
        """Return the cleaned hourly weather readings."""
        return clean_weather(self.table("weather_docs"))

    def weather_features(self) -> DataFrame:
        """Compute the unrounded mean temperature and total precipitation per date."""
        return weather_features(self.weather())

    def _glob(self, table: str) -> str:
        # The file stream source accepts a folder or a glob, but not a plain path to a single file.
        return f"{self.folder}/{{{table}.parquet}}"


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake for the lifetime of the application."""
    return Lake.under(create_scratch_folder(spark))


def seed_raw_layer(
    raw_dir: str, trips: DataFrame, downloads: DataFrame, zone_lookup: DataFrame
) -> None:
    """Bulk-load a new raw layer, as if every month and download had been ingested."""
    raw = RawLayer(trips.sparkSession, raw_dir)
    writes = [
        partial(raw.trips.store, trips),
        partial(raw.weather.overwrite, downloads),
        partial(raw.zones.overwrite, zone_lookup),
    ]
    run_concurrently(trips.sparkSession, writes)
