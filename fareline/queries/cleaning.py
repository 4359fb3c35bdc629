"""Cleaning queries and input data quality audits, run on an extract."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import audits, cleaning
from fareline.operators.weather import flatten_hours
from fareline.plans.silver import build_silver, rebuild_silver
from fareline.queries.extract import Extract, create_scratch_lake, seed_raw_layer
from fareline.sources.lake import SilverLayer


def bronze_to_silver(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Seed a raw layer, run the silver job and return the silver row counts by date."""
    extract = Extract(spark, extract_dir)
    lake = create_scratch_lake(spark)
    downloads = extract.table("weather_docs")
    seed_raw_layer(lake.raw, extract.raw_trips(), downloads, extract.zone_lookup())
    return build_silver(spark, lake.raw, lake.silver)


def silver_trips(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the silver trip table and return it."""
    silver = SilverLayer(spark, create_scratch_lake(spark).silver)
    rebuild_silver(silver, trips=Extract(spark, extract_dir).raw_trips())
    return silver.trips.read(all_columns=True)


def silver_weather(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Write the silver weather table and return it."""
    silver = SilverLayer(spark, create_scratch_lake(spark).silver)
    rebuild_silver(silver, downloads=Extract(spark, extract_dir).table("weather_docs"))
    return silver.weather.read()


def weather_hours_flatten(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Flatten weather downloads into complete hourly records without deduplicating overlaps."""
    return flatten_hours(Extract(spark, extract_dir).table("weather_docs")).drop(
        "loaded_at"
    )


def trips_outlier_screen(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return trips that pass the looser outlier filter, with the vendor pseudonymized in place."""
    return cleaning.screen_outliers(Extract(spark, extract_dir).raw_trips())


def trips_impute_missing(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return all raw trips with missing distances imputed as zero."""
    return cleaning.impute_missing(
        Extract(spark, extract_dir).raw_trips(), "trip_distance", 0.0
    )


def trips_dedupe_by_key(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Deduplicate trips by vendor and pickup/dropoff time and zone, adding a row count per key."""
    raw = Extract(spark, extract_dir).raw_trips()
    return cleaning.deduplicate_by(raw, cleaning.RIDE_KEY, count_as="nb_rows")


def silver_quality_gate(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report whether each file month still has both trips and weather after cleaning."""
    extract = Extract(spark, extract_dir)
    return audits.quality_gate(extract.raw_trips(), extract.weather())


def trips_cleaning_funnel(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule, per monthly file."""
    return audits.cleaning_funnel(Extract(spark, extract_dir).raw_trips())


def trips_measure_profile(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Profile the missing values, range and mean of each measure, per monthly file."""
    return audits.profile_measures(Extract(spark, extract_dir).raw_trips())


def late_trips_audit(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count the rows in each monthly file by pickup month."""
    return audits.audit_late_trips(Extract(spark, extract_dir).raw_trips())


def weather_coverage(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the weather load count and completeness for each day of the reporting period."""
    return audits.weather_coverage(
        flatten_hours(Extract(spark, extract_dir).table("weather_docs"))
    )
