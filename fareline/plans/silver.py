"""Silver job: clean the raw data and write it to the silver layer."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.cleaning import (
    clean_trips,
    prepare_trips,
    hide_vendor,
    filter_valid_trips,
)
from fareline.operators.quality import require_non_empty, count_rows_per_day
from fareline.operators.weather import clean_weather, flatten_hours
from fareline.session import run_concurrently
from fareline.sources.lake import SilverLayer
from fareline.sources.raw import RawLayer
from fareline.sources.trip_files import conform_trips


def rebuild_silver(
    silver: SilverLayer,
    trips: DataFrame | None = None,
    downloads: DataFrame | None = None,
) -> None:
    """Clean raw trips, weather downloads or both, and overwrite their silver tables.

    Both inputs are validated before either table is written. Dropping duplicates and superseded
    loads cannot empty a table, so the checks skip those shuffles and stop at the first valid row.

    Raises:
        EmptyTableError: An input has no rows left after cleaning.
    """
    writes = []
    if trips is not None:
        trips = conform_trips(trips)
        require_non_empty(filter_valid_trips(trips), silver.trips.name)
        pseudonymized_table = replace(silver.trips, finish=hide_vendor)
        writes.append(partial(pseudonymized_table.overwrite, prepare_trips(trips)))
    if downloads is not None:
        require_non_empty(flatten_hours(downloads), silver.weather.name)
        writes.append(partial(silver.weather.overwrite, clean_weather(downloads)))
    run_concurrently(silver.trips.spark, writes)


def build_silver(spark: SparkSession, raw_dir: str, silver_dir: str) -> DataFrame:
    """Rebuild both silver tables from the entire raw layer and return their row counts by date.

    A monthly file may contain any pickup date, so no date can be rebuilt from a single file.

    Raises:
        TornTableError: A raw load was interrupted. Silver is left unchanged.
    """
    raw = RawLayer(spark, raw_dir)
    silver = SilverLayer(spark, silver_dir)
    raw.trips.require_finished()
    rebuild_silver(silver, raw.trips.read(), raw.weather.read_or_empty())
    trip_counts = count_rows_per_day(
        silver.trips.name, silver.trips.read(), "pickup_date"
    )
    return trip_counts.union(
        count_rows_per_day(silver.weather.name, silver.weather.read(), "date")
    )


def merge_into_silver(silver_dir: str, incoming: DataFrame) -> None:
    """Clean incoming trips and append those not yet in silver. The result matches a full rebuild.

    Only partitions for the incoming pickup dates are read, and existing files are never rewritten.
    The merge is idempotent: a rerun, even after an interruption, appends only the missing rows.
    """
    silver = SilverLayer(incoming.sparkSession, silver_dir)
    silver.trips.append_missing(clean_trips(conform_trips(incoming)))
