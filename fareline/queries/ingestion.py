"""Queries that run the ingestion jobs against an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.plans import ingest_trips, ingest_weather, ingest_zones
from fareline.plans.gold import build_gold
from fareline.plans.republish import apply_republished_months
from fareline.plans.silver import build_silver
from fareline.plans.warehouse import publish_warehouse
from fareline.queries.extract import Extract, create_scratch_lake, seed_raw_layer
from fareline.sources.lake import SilverLayer
from fareline.sources.landing import LandingZone
from fareline.sources.raw import RawLayer
from fareline.sources.scratch import materialize
from fareline.sources.trip_files import read_trip_file_sets
from fareline.sources.warehouses import FolderWarehouse


def trips_backfill(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Backfill the trip files for both first quarters and return the row count per month."""
    lake = create_scratch_lake(spark)
    months = ingest_trips.DEFAULT_BACKFILL_MONTHS
    trips = (
        Extract(spark, extract_dir)
        .raw_trips()
        .filter(F.col("file_month").isin(*months))
    )
    LandingZone(spark, lake.landing).deliver_trips(trips)
    return ingest_trips.backfill_trips(spark, lake.landing, lake.raw, months)


def trips_monthly_ingest(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Process all trip load requests, starting from an empty raw layer."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    LandingZone(spark, lake.landing).deliver_trips(extract.raw_trips())
    requests = extract.table("load_requests")
    return ingest_trips.ingest_requested_trips(lake.landing, lake.raw, requests)


def trips_month_replace(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Apply the republished monthly files to the stored trips and report the changes per month."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    RawLayer(spark, lake.raw).trips.store(extract.raw_trips())
    return ingest_trips.replace_trip_months(
        lake.raw, extract.raw_trips("trip_reissues")
    )


def republished_months_run(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Build a full lake, propagate the republished files through it and report daily totals."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    silver_trips = SilverLayer(spark, lake.silver).trips
    warehouse = FolderWarehouse(spark, lake.warehouse)

    def count_silver_by_day(count_col: str) -> DataFrame:
        return silver_trips.read().groupBy("pickup_date").count().toDF("day", count_col)

    downloads = extract.table("weather_docs")
    seed_raw_layer(lake.raw, extract.raw_trips(), downloads, extract.zone_lookup())
    build_silver(spark, lake.raw, lake.silver)
    build_gold(spark, lake.raw, lake.silver, lake.gold)
    publish_warehouse(spark, lake.gold, warehouse)
    counts_before = materialize(count_silver_by_day("silver_before"))

    apply_republished_months(lake, extract.raw_trips("trip_reissues"))

    silver_counts = counts_before.join(
        count_silver_by_day("silver_after"), "day", "full"
    ).fillna(0)
    facts = warehouse.read("fact_trips").select(
        F.col("date_id").alias("day"), "nb_trips", "total_revenue_usd"
    )
    zone_counts = (
        warehouse.read("dm_performance")
        .groupBy("day")
        .agg(F.count("*").alias("nb_zones"))
    )
    return silver_counts.join(facts, "day", "left").join(zone_counts, "day", "left")


def trip_files_union(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Union the original and republished trip files, which have different schemas."""
    extract = Extract(spark, extract_dir)
    paths = {table: [extract.path(table)] for table in ("trips", "trip_reissues")}
    return read_trip_file_sets(spark, paths, label="source")


def weather_backfill(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Backfill the date-range weather downloads and return the hour count of each."""
    downloads = Extract(spark, extract_dir).table("weather_docs")
    return ingest_weather.backfill_weather(create_scratch_lake(spark).raw, downloads)


def weather_monthly_ingest(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Process all weather load requests, starting from an empty raw layer."""
    extract = Extract(spark, extract_dir)
    return ingest_weather.ingest_requested_weather(
        create_scratch_lake(spark).raw,
        extract.table("weather_docs"),
        extract.table("load_requests"),
    )


def zones_refresh(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Replace the current zone lookup with the newer download and return the stored snapshot."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    RawLayer(spark, lake.raw).zones.overwrite(extract.zone_lookup())
    return ingest_zones.refresh_zones(lake.raw, extract.table("zone_lines"))
