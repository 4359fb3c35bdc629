"""Batch subcommands for ingesting, cleaning and publishing data."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from fareline.cli.options import (
    Command,
    argument,
    lake_from_args,
    lake_options,
    month_options,
    period_from_args,
    period_options,
    warehouse_from_args,
    warehouse_options,
)
from fareline.frames import literal_frame
from fareline.operators.load_requests import create_load_request
from fareline.plans import ingest_trips as trip_loads
from fareline.plans import ingest_weather as weather_loads
from fareline.plans import ingest_zones as zone_loads
from fareline.plans.gold import build_gold, build_revenue_mart, refresh_revenue_mart
from fareline.plans.monthly import STAGES, run_month
from fareline.plans.republish import apply_republished_months
from fareline.plans.silver import build_silver, merge_into_silver
from fareline.plans.warehouse import publish_warehouse
from fareline.sources.landing import LandingZone, read_lookup_lines
from fareline.sources.raw import RawLayer

_RUN_REPORT_SCHEMA = {
    "month": "string",
    "trip_status": "string",
    "weather_status": "string",
    "rebuilt": "boolean",
}


def backfill_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the given months of trips from the landing zone, continuing if a month fails."""
    lake = lake_from_args(args)
    months = args.months or trip_loads.DEFAULT_BACKFILL_MONTHS
    return trip_loads.backfill_trips(spark, lake.landing, lake.raw, months)


def load_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all trips from the landing zone and return control totals for each month."""
    lake = lake_from_args(args)
    return trip_loads.load_landed_trips(spark, lake.landing, lake.raw)


def ingest_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest one month of trips, unless it is already loaded or not yet published."""
    lake = lake_from_args(args)
    request = create_load_request(spark, args.month, args.run_date)
    return trip_loads.ingest_requested_trips(lake.landing, lake.raw, request, args.lag)


def replace_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite loaded months with their republished files in every existing layer."""
    lake = lake_from_args(args)
    jdbc_warehouse = warehouse_from_args(spark, args) if args.jdbc_url else None
    republished_df = LandingZone(spark, lake.landing).trips(args.months)
    return apply_republished_months(
        lake, republished_df, period_from_args(args), jdbc_warehouse
    )


def backfill_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill weather data from the date-range downloads in the landing zone."""
    lake = lake_from_args(args)
    downloads = LandingZone(spark, lake.landing).weather_downloads()
    return weather_loads.backfill_weather(lake.raw, downloads)


def ingest_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest one month of weather data, unless it is already loaded."""
    lake = lake_from_args(args)
    request = create_load_request(spark, args.month, args.run_date)
    downloads = LandingZone(spark, lake.landing).weather_downloads()
    return weather_loads.ingest_requested_weather(
        lake.raw, downloads, request, args.lag
    )


def refresh_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the zone snapshot with a downloaded CSV lookup table."""
    return zone_loads.refresh_zones(
        lake_from_args(args).raw, read_lookup_lines(spark, args.file)
    )


def silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the cleaned trip and weather tables."""
    lake = lake_from_args(args)
    return build_silver(spark, lake.raw, lake.silver)


def merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge months from the raw layer into the silver trips table."""
    lake = lake_from_args(args)
    raw_table = RawLayer(spark, lake.raw).trips
    if missing_months := sorted(set(args.months) - raw_table.months()):
        raise FileNotFoundError(
            f"{raw_table.path} does not hold {', '.join(missing_months)}"
        )
    merge_into_silver(lake.silver, raw_table.read(args.months))


def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the five gold data marts."""
    lake = lake_from_args(args)
    return build_gold(spark, lake.raw, lake.silver, lake.gold, period_from_args(args))


def build_revenue(spark: SparkSession, args: Namespace) -> None:
    """Build the day and zone totals that refresh-revenue keeps current."""
    lake = lake_from_args(args)
    build_revenue_mart(
        lake.gold, RawLayer(spark, lake.raw).trips.read(), period_from_args(args)
    )


def refresh_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply republished months to the day and zone totals. Run it before replace-trips."""
    lake = lake_from_args(args)
    raw_table = RawLayer(spark, lake.raw).trips
    republished_df = LandingZone(spark, lake.landing).trips(args.months)
    return refresh_revenue_mart(
        lake.gold, raw_table.read(), republished_df, period_from_args(args)
    )


def warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the marts as a star schema."""
    return publish_warehouse(
        spark, lake_from_args(args).gold, warehouse_from_args(spark, args)
    )


def monthly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest one month and rebuild all downstream layers, including the warehouse."""
    run = run_month(
        spark,
        lake_from_args(args),
        args.month,
        args.run_date,
        lag=args.lag,
        period=period_from_args(args),
        warehouse=warehouse_from_args(spark, args),
        stop_after=args.stop_after,
        require_weather=args.require_weather,
    )
    return literal_frame(
        spark, [[getattr(run, name) for name in _RUN_REPORT_SCHEMA]], _RUN_REPORT_SCHEMA
    )


_MONTHS = argument("months", nargs="+", metavar="YYYY-MM")
_STOP_AFTER = argument("--stop-after", choices=STAGES, default=STAGES[-1])
_REQUIRE_WEATHER = argument(
    "--require-weather",
    action="store_true",
    help="fail if the weather is absent or broken",
)
_ALL_LAYER_OPTIONS = [lake_options, period_options, warehouse_options]

COMMANDS = (
    Command(
        monthly, [*_ALL_LAYER_OPTIONS, month_options, _STOP_AFTER, _REQUIRE_WEATHER]
    ),
    Command(load_trips, [lake_options]),
    Command(
        backfill_trips, [argument("months", nargs="*", metavar="YYYY-MM"), lake_options]
    ),
    Command(ingest_trips, [lake_options, month_options]),
    Command(replace_trips, [_MONTHS, *_ALL_LAYER_OPTIONS]),
    Command(backfill_weather, [lake_options]),
    Command(ingest_weather, [lake_options, month_options]),
    Command(refresh_zones, [argument("file"), lake_options]),
    Command(silver, [lake_options]),
    Command(merge_silver, [_MONTHS, lake_options]),
    Command(gold, [lake_options, period_options]),
    Command(build_revenue, [lake_options, period_options]),
    Command(refresh_revenue, [_MONTHS, lake_options, period_options]),
    Command(warehouse, [lake_options, warehouse_options]),
)
