"""Gold-layer data marts.

All marts are derived from trip totals: additive counts and exact, unrounded sums. A single
aggregation of the trips at day and zone grain can therefore feed every mart.

Revenue includes fares only, excluding tips and tolls. ``avg_distance_km`` is the mean distance as
reported by the meters, with no unit conversion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.labels import precipitation_band, temperature_band
from fareline.functions.numbers import to_hundredths, nan_to_null, round_from_hundredths
from fareline.operators.zones import with_zone_names
from fareline.schemas import (
    API_EXPORT_SCHEMA,
    KPI_DAILY_SCHEMA,
    KPI_ZONE_SCHEMA,
    PERFORMANCE_SCHEMA,
    PICKUP_ZONE,
    WEATHER_IMPACT_SCHEMA,
    ZONE_DAY_REVENUE_SCHEMA,
)

_TOTAL_COLUMNS = (
    "nb_trips",
    "fare_sum",
    "distance_sum",
    "passenger_sum",
    "tip_sum",
    "nb_tips",
)


def aggregate_trip_totals(
    trips: DataFrame, by: tuple[str, ...] = ("day", "zone_id")
) -> DataFrame:
    """Count silver trips and sum their measures, in hundredths, by ``day``, ``zone_id`` or both."""
    renamed = trips.withColumnsRenamed({"pickup_date": "day", PICKUP_ZONE: "zone_id"})
    tip = nan_to_null("tip_amount")
    return renamed.groupBy(*by).agg(
        F.count("*").alias("nb_trips"),
        F.sum(to_hundredths("fare_amount")).alias("fare_sum"),
        F.sum(to_hundredths("trip_distance")).alias("distance_sum"),
        F.sum(to_hundredths("passenger_count")).alias("passenger_sum"),
        F.sum(to_hundredths(tip)).alias("tip_sum"),
        F.count(tip).alias("nb_tips"),
    )


def _aggregate_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals by ``keys`` and derive the rounded metrics published in the marts."""
    aggregated = totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    trip_count = F.col("nb_trips")
    return aggregated.withColumns(
        {
            "total_revenue_usd": round_from_hundredths("fare_sum"),
            "avg_fare_usd": round_from_hundredths(F.col("fare_sum") / trip_count),
            "avg_distance_km": round_from_hundredths(
                F.col("distance_sum") / trip_count
            ),
            "avg_passengers": round_from_hundredths(
                F.col("passenger_sum") / trip_count
            ),
            "avg_tip_usd": round_from_hundredths(F.try_divide("tip_sum", "nb_tips")),
        }
    )


def kpi_daily(totals: DataFrame) -> DataFrame:
    """Build the daily mart: trip count, revenue and averages for each pickup day with trips."""
    return _aggregate_metrics(totals, "day").select(*KPI_DAILY_SCHEMA)


def kpi_zone(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the zone mart: trip count, revenue and averages per pickup zone, with zone names."""
    return with_zone_names(_aggregate_metrics(totals, "zone_id"), zones).select(
        *KPI_ZONE_SCHEMA
    )


def zone_day_performance(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the performance mart, used to compare revenue across days and pickup zones."""
    return with_zone_names(_aggregate_metrics(totals, "day", "zone_id"), zones).select(
        *PERFORMANCE_SCHEMA
    )


def zone_day_export(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the downstream export: trip count and average fare by day and pickup zone."""
    return zone_day_performance(totals, zones).select(*API_EXPORT_SCHEMA)


def zone_day_revenue(totals: DataFrame) -> DataFrame:
    """Return trip count and revenue by day and pickup zone, without zone names."""
    return _aggregate_metrics(totals, "day", "zone_id").select(*ZONE_DAY_REVENUE_SCHEMA)


def weather_impact(daily: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Build the weather mart: daily demand joined to weather, banded on the rounded values.

    Days without weather data are kept. Only their null measures distinguish them from dry, mild days.
    """
    bands = {
        "weather_condition": precipitation_band(F.col("total_precip_mm")),
        "temp_category": temperature_band(F.col("avg_temp_c")),
    }
    return (
        daily.join(daily_weather, "day", "left")
        .withColumns(bands)
        .select(*WEATHER_IMPACT_SCHEMA)
    )
