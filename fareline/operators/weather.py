"""Transform downloaded weather documents into hourly readings and daily aggregates.

Each document has an ``hourly`` object of parallel arrays: ``time`` and one array per measure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.frames import with_column_no_pushdown
from fareline.functions.clock import day_of_minute_text, hour_start
from fareline.functions.numbers import (
    exact_mean,
    exact_sum,
    coalesce_zero,
    rounded_mean,
    rounded_sum,
)
from fareline.functions.strict_json import parse_json_object
from fareline.schemas import WEATHER_MEASURES

# Parse the weather code as a double too, so that a code written as 3.0 does not null its array.
_MEASURE_ARRAYS_DDL = ", ".join(f"{name}: array<double>" for name in WEATHER_MEASURES)
WEATHER_DOCUMENT_SCHEMA = {
    "hourly": f"struct<time: array<string>, {_MEASURE_ARRAYS_DDL}>"
}
_HOURLY_TIME_SCHEMA = {"hourly": "struct<time: array<string>>"}


def count_hourly_entries(body: Column) -> Column:
    """Count the entries in ``hourly.time``, including invalid ones. Return 0 if it is missing."""
    times = parse_json_object(body, _HOURLY_TIME_SCHEMA)["hourly"]["time"]
    return coalesce_zero(F.array_size(times)).cast("bigint")


def flatten_hours(downloads: DataFrame) -> DataFrame:
    """Explode each download into one row per complete hourly reading, with its array ``position``.

    Readings with an invalid time or a missing measure are dropped. A body that is not a JSON
    object yields no rows. Overlapping downloads are not deduplicated.
    """
    documents = with_column_no_pushdown(
        downloads, "document", parse_json_object(F.col("body"), WEATHER_DOCUMENT_SCHEMA)
    )
    # arrays_zip pads shorter arrays with nulls; the final dropna removes those rows.
    arrays = [
        F.col(f"document.hourly.{name}").alias(name)
        for name in ("time", *WEATHER_MEASURES)
    ]
    entries = documents.select(
        "doc_id",
        "loaded_at",
        F.posexplode(F.arrays_zip(*arrays)).alias("position", "entry"),
    )
    entry = F.col("entry")
    readings = entries.select(
        "doc_id",
        "loaded_at",
        "position",
        entry["time"].alias("datetime"),
        *(
            entry[name].try_cast(dtype).alias(name)
            for name, dtype in WEATHER_MEASURES.items()
        ),
    )
    dated_readings = with_column_no_pushdown(
        readings, "date", day_of_minute_text(F.col("datetime"))
    )
    return dated_readings.dropna(subset=["date", *WEATHER_MEASURES])


def keep_latest_download_per_date(readings: DataFrame) -> DataFrame:
    """Keep only the latest download per date, so overlaps do not double-count precipitation.

    Spark applies the rank limit within each task first, so only one download per date and task is
    shuffled, regardless of how many times a date was loaded.
    """
    recency_window = Window.partitionBy("date").orderBy(
        F.desc("loaded_at"), F.desc("doc_id")
    )
    ranked = readings.withColumn("recency", F.rank().over(recency_window))
    return ranked.filter(F.col("recency") == 1).drop("recency")


def clean_weather(downloads: DataFrame) -> DataFrame:
    """Build the silver weather table from the complete readings in each date's latest download."""
    return keep_latest_download_per_date(flatten_hours(downloads)).select(
        "datetime", *WEATHER_MEASURES, "date"
    )


def reading_time() -> Column:
    """Return the local wall-clock timestamp of a cleaned weather reading."""
    return F.col("datetime").try_cast("timestamp_ntz")


def weather_by_clock_hour(weather: DataFrame) -> DataFrame:
    """Aggregate readings by local hour, merging repeats such as the extra hour when DST ends."""
    return weather.groupBy(hour_start(reading_time()).alias("local_hour")).agg(
        exact_mean("temperature_2m").alias("temperature_2m"),
        exact_sum("precipitation").alias("precipitation"),
        F.bool_or(F.col("precipitation") > 0).alias("wet"),
    )


def weather_daily(weather: DataFrame) -> DataFrame:
    """Aggregate temperature, precipitation and wind by date, rounded to two decimal places."""
    return weather.groupBy(F.col("date").alias("day")).agg(
        rounded_mean("temperature_2m").alias("avg_temp_c"),
        F.round(F.min("temperature_2m"), 2).alias("min_temp_c"),
        F.round(F.max("temperature_2m"), 2).alias("max_temp_c"),
        rounded_sum("precipitation").alias("total_precip_mm"),
        rounded_mean("windspeed_10m").alias("avg_wind_kmh"),
    )


def weather_features(weather: DataFrame) -> DataFrame:
    """Return unrounded daily mean temperature and total precipitation as regression features."""
    return weather.groupBy(F.col("date").alias("day")).agg(
        exact_mean("temperature_2m").alias("avg_temp"),
        exact_sum("precipitation").alias("total_precip"),
    )


def weather_summary(weather: DataFrame) -> DataFrame:
    """Summarise all readings in one row, omitting metrics whose source column is missing."""
    metrics = []
    if "temperature_2m" in weather.columns:
        metrics += [
            rounded_mean("temperature_2m").alias("avg_temperature_c"),
            F.round(F.min("temperature_2m"), 2).alias("min_temperature_c"),
            F.round(F.max("temperature_2m"), 2).alias("max_temperature_c"),
        ]
    if "precipitation" in weather.columns:
        metrics.append(
            coalesce_zero(rounded_sum("precipitation")).alias("total_precipitation_mm")
        )
    return weather.agg(*metrics, F.count("*").alias("records_count"))
