"""Zone, route, vendor and weather analytics, computed from an extract."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import vendors, views, weather_demand, zone_insights
from fareline.operators.weather import flatten_hours, keep_latest_download_per_date
from fareline.periods import FIRST_QUARTERS
from fareline.queries.extract import Extract
from fareline.schemas import TRIP_TIMES, TRIP_ZONES


def top_zones_per_day(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the top 15 zones per day, along with the rank of the day itself."""
    return zone_insights.top_zones_per_day(Extract(spark, extract_dir).zone_days())


def zone_year_over_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare each zone's monthly trip counts and revenue across both first quarters."""
    extract = Extract(spark, extract_dir)
    return zone_insights.year_over_year(
        extract.zone_days(FIRST_QUARTERS), extract.zones()
    )


def zone_rolling_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute each zone's daily, rolling 7-day and cumulative revenue."""
    return zone_insights.rolling_revenue(Extract(spark, extract_dir).zone_days())


def zone_hour_profile(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by zone, day of week and hour."""
    return zone_insights.hour_profile(Extract(spark, extract_dir).trips())


def zone_flows(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute trip count, revenue and median duration per origin-destination zone pair."""
    return zone_insights.zone_flows(Extract(spark, extract_dir).trips())


def approx_frequent_routes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips."""
    return zone_insights.frequent_routes(Extract(spark, extract_dir).trips())


def approx_fare_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the approximate median and upper fare percentiles per pickup zone."""
    return zone_insights.fare_quantiles(Extract(spark, extract_dir).trips())


def borough_month_totals(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Register the ``taxi`` and ``zones`` views and aggregate by borough and month in SQL."""
    extract = Extract(spark, extract_dir)
    views.register_views(taxi=extract.clean_trips(), zones=extract.zones())
    return views.borough_month_totals(spark)


def vendor_monthly_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Summarize trips by pseudonymized vendor and month."""
    return vendors.monthly_vendor_summary(Extract(spark, extract_dir).trips())


def zone_rain_sensitivity(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute each zone's mean trip count on days with no, light and heavy rain."""
    extract = Extract(spark, extract_dir)
    return weather_demand.rain_sensitivity(
        extract.zone_days(), extract.weather_features()
    )


def hourly_demand_weather(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare demand and fares in wet and dry weather by hour of day."""
    extract = Extract(spark, extract_dir)
    return weather_demand.wet_and_dry_hours(extract.trips(), extract.weather())


def trips_enriched(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Enrich trips with pickup and dropoff boroughs and the latest weather as of pickup."""
    extract = Extract(spark, extract_dir)
    trips = extract.trips().select(*TRIP_TIMES, *TRIP_ZONES, "fare_amount")
    hourly_weather = keep_latest_download_per_date(
        flatten_hours(extract.table("weather_docs"))
    )
    trips_with_boroughs = weather_demand.with_boroughs(trips, extract.zones())
    return weather_demand.with_latest_weather(trips_with_boroughs, hourly_weather)
