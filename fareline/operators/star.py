"""The warehouse's star schema, projected from the gold marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.cleaning import deduplicate_by

_DEMAND_COLUMNS = ("nb_trips", "avg_fare_usd", "total_revenue_usd")


def dim_date(daily: DataFrame) -> DataFrame:
    """Build the date dimension from days with trips. ``day_of_week`` runs from 1 (Sunday) to 7."""
    days = daily.select(F.col("day").alias("date_id")).distinct()
    date_parts = {
        "year": F.year,
        "month": F.month,
        "day_of_month": F.dayofmonth,
        "day_of_week": F.dayofweek,
    }
    return days.withColumns(
        {name: extract("date_id") for name, extract in date_parts.items()}
    )


def dim_zone(zone_mart: DataFrame) -> DataFrame:
    """Build the zone dimension: one row per pickup zone with overall demand but no names."""
    return deduplicate_by(zone_mart.select("zone_id", *_DEMAND_COLUMNS), ["zone_id"])


def dim_weather(weather_mart: DataFrame) -> DataFrame:
    """Build the weather dimension: one row of measures and bands per day with trips."""
    return deduplicate_by(
        weather_mart.drop(*_DEMAND_COLUMNS).withColumnRenamed("day", "date_id"),
        ["date_id"],
    )


def fact_trips(daily: DataFrame) -> DataFrame:
    """Build the fact table. Its grain is one row per day, not per trip."""
    return daily.withColumnRenamed("day", "date_id")


def performance_table(performance: DataFrame) -> DataFrame:
    """Return the performance mart without zone and borough names."""
    return performance.drop("zone_name", "borough")


def weather_impact_table(weather_mart: DataFrame) -> DataFrame:
    """Return the weather mart without the measures stored only in the weather dimension."""
    return weather_mart.drop("min_temp_c", "max_temp_c", "avg_wind_kmh")


def build_star_schema(
    daily: DataFrame,
    zone_mart: DataFrame,
    performance: DataFrame,
    weather_mart: DataFrame,
) -> dict[str, DataFrame]:
    """Build the six warehouse tables, keyed by table name."""
    return {
        "dim_date": dim_date(daily),
        "dim_zone": dim_zone(zone_mart),
        "dim_weather": dim_weather(weather_mart),
        "fact_trips": fact_trips(daily),
        "dm_performance": performance_table(performance),
        "dm_weather_impact": weather_impact_table(weather_mart),
    }


def demand_by_weather(
    facts: DataFrame, dates: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate daily demand by year, precipitation band and temperature band."""
    joined = facts.join(dates, "date_id").join(weather, "date_id")
    return joined.groupBy("year", "weather_condition", "temp_category").agg(
        F.count("*").alias("days_count"),
        F.sum("nb_trips").alias("nb_trips"),
        F.avg("nb_trips").alias("trips_per_day"),
    )
