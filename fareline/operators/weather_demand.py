"""Join trips and weather at a finer grain than the daily mart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.functions.clock import hour_start
from fareline.functions.labels import rain_category_conditions
from fareline.functions.numbers import to_hundredths, coalesce_zero
from fareline.operators.weather import reading_time, weather_by_clock_hour
from fareline.periods import REPORTING_PERIOD, Period
from fareline.schemas import DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE
from fareline.sources.scratch import materialize

MAX_READING_AGE_HOURS = 3


def zone_days_with_weather(zone_days: DataFrame, features: DataFrame) -> DataFrame:
    """Inner-join trip counts by day and zone to daily weather and materialize the result."""
    return materialize(
        zone_days.select("day", "zone_id", "nb_trips").join(features, "day")
    )


def rain_sensitivity(zone_days: DataFrame, features: DataFrame) -> DataFrame:
    """Return each zone's average trip count on dry, light-rain and heavy-rain days.

    Averages cover all days with weather data and any pickup, even if the zone itself had no trips.
    """
    rain_conditions = rain_category_conditions(F.col("total_precip"))
    joined = zone_days_with_weather(zone_days, features)
    days = joined.select("day", "total_precip").distinct()
    day_counts = days.agg(
        *(F.count_if(cond).alias(name) for name, cond in rain_conditions.items())
    ).first()

    def average_trips(category: str) -> Column:
        trips = coalesce_zero(
            F.sum(F.when(rain_conditions[category], F.col("nb_trips")))
        )
        return F.try_divide(trips, F.lit(day_counts[category])).alias(
            f"{category}_mean"
        )

    zone_averages = joined.groupBy("zone_id").agg(*map(average_trips, rain_conditions))
    return zone_averages.withColumn(
        "heavy_lift", F.try_divide("heavy_mean", "dry_mean")
    )


def wet_and_dry_hours(
    trips: DataFrame, weather: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare demand and fares between wet and dry hours, for each hour of the day.

    Every hour in the period with weather data is included, even if it has no trips.
    """
    hourly_demand = trips.groupBy(
        hour_start(F.col(PICKUP_TIME)).alias("local_hour")
    ).agg(
        F.count("*").alias("trips"), F.sum(to_hundredths("fare_amount")).alias("cents")
    )
    hourly_weather = weather_by_clock_hour(weather.filter(period.contains("date")))
    joined = hourly_weather.join(hourly_demand, "local_hour", "left")
    return joined.groupBy(F.hour("local_hour").alias("hour"), "wet").agg(
        F.count("*").alias("nb_hours"),
        coalesce_zero(F.sum("trips")).alias("nb_trips"),
        F.avg(coalesce_zero("trips")).alias("trips_per_hour"),
        (F.sum("cents") / F.sum("trips") / 100).alias("avg_fare_usd"),
    )


def _bucket_readings_by_hour(readings: DataFrame, max_age_hours: int) -> DataFrame:
    """Assign each reading to the hourly buckets in which it is, at some point, the latest."""
    reading_hour = hour_start(F.col("weather_time"))
    hour_buckets = [
        reading_hour + F.lit(timedelta(hours=age)) for age in range(max_age_hours + 1)
    ]
    exploded = readings.withColumn("weather_time", reading_time()).withColumn(
        "served_hour", F.explode(F.array(*hour_buckets))
    )
    bucket_window = Window.partitionBy("served_hour").orderBy(
        "weather_time", "position"
    )
    hour_end = F.col("served_hour") + F.lit(timedelta(hours=1))
    intervals = exploded.select(
        "served_hour",
        F.coalesce(F.lead("weather_time").over(bucket_window), hour_end).alias(
            "superseded_at"
        ),
        "weather_time",
        "temperature_2m",
        "precipitation",
    )
    return intervals.filter(
        F.col("superseded_at") > F.greatest("served_hour", "weather_time")
    )


def with_latest_weather(
    trips: DataFrame, readings: DataFrame, max_age_hours: int = MAX_READING_AGE_HOURS
) -> DataFrame:
    """Add the latest weather reading at or before each pickup, up to ``max_age_hours`` old.

    ``readings`` must include ``position``; the highest position breaks timestamp ties. This as-of
    join runs as an equi-join on the hour bucket, with about one reading per bucket. Validity
    intervals within a bucket never overlap, so trips are not duplicated, sorted or shuffled.
    """
    bucketed = broadcast_if_small(
        materialize(_bucket_readings_by_hour(readings, max_age_hours))
    )
    pickup_time = F.col(PICKUP_TIME)
    weather_time = F.col("weather_time")
    join_condition = (
        (hour_start(pickup_time) == F.col("served_hour"))
        & pickup_time.between(
            weather_time, weather_time + F.lit(timedelta(hours=max_age_hours))
        )
        & (pickup_time < F.col("superseded_at"))
    )
    return trips.join(bucketed, join_condition, "left").drop(
        "served_hour", "superseded_at"
    )


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` and ``dropoff_borough``, which are null for unmatched zones."""
    boroughs = broadcast_if_small(zones.select("zone_id", "borough"))
    return (
        trips.join(boroughs.toDF(PICKUP_ZONE, "pickup_borough"), PICKUP_ZONE, "left")
        .join(boroughs.toDF(DROPOFF_ZONE, "dropoff_borough"), DROPOFF_ZONE, "left")
        .select(*trips.columns, "pickup_borough", "dropoff_borough")
    )
