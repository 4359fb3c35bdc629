"""Per-taxi and fleet-wide aggregations of ride events.

Many meters share one default id, so ``taxi_id`` can be heavily skewed. Every operator here
pre-aggregates a taxi's events map-side before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.clock import epoch_micros, hour_start
from fareline.functions.numbers import exact_sum, nan_to_null, coalesce_zero
from fareline.operators.cleaning import drop_missing
from fareline.operators.events import generalize_coordinates
from fareline.operators.weather import weather_by_clock_hour
from fareline.schemas import CITY_TIME_ZONE, RIDE_SCHEMA

SHIFT_GAP = timedelta(minutes=30)
SHIFT_KEY = ("taxi_id", "shift_start")

# 2**14 registers give a standard error of 0.8% in 16 KB at most.
_HLL_LG_CONFIG_K = 14


def latest_rides(events: DataFrame) -> DataFrame:
    """Return each taxi's event count and latest ride by event time, with rounded coordinates."""
    ride = F.struct(
        "event_time", "event_id", "dropoff_lat", "dropoff_lon", "speed", "fare"
    )
    by_taxi = drop_missing(events, ["taxi_id", "event_time"]).groupBy("taxi_id")
    latest = by_taxi.agg(F.max(ride).alias("latest"), F.count("*").alias("nb_events"))
    return generalize_coordinates(latest.select("taxi_id", "latest.*", "nb_events"))


def deduplicate_rides(events: DataFrame) -> DataFrame:
    """Deduplicate rides regardless of event id, then round their coordinates.

    On a stream in update mode, each micro-batch emits only previously unseen rides, with the batch
    timestamp as ``batch_ms``. ``dropDuplicates`` would send every duplicate of a ride to one task;
    this aggregation combines them map-side first.
    """
    timestamped = events.withColumn("seen", F.unix_millis(F.current_timestamp()))
    rides = timestamped.groupBy(*RIDE_SCHEMA).agg(
        F.min("seen").alias("batch_ms"), F.max("seen").alias("last")
    )
    return generalize_coordinates(
        rides.filter(F.col("batch_ms") == F.col("last")).drop("last")
    )


def _aggregate_shift_segments(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate each taxi's events into time buckets of width ``gap``. None can span two shifts."""
    time_bucket = F.floor(
        epoch_micros(F.col("event_time")) / (gap // timedelta(microseconds=1))
    )
    by_bucket = drop_missing(events, ["taxi_id", "event_time"]).groupBy(
        "taxi_id", time_bucket.alias("slice")
    )
    return by_bucket.agg(
        F.min("event_time").alias("shift_start"),
        F.max("event_time").alias("shift_end"),
        F.count("*").alias("nb_events"),
        coalesce_zero(exact_sum(nan_to_null("fare"))).alias("total_fare"),
    ).drop("slice")


def _with_merged_shift_start(segments: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``joined_start``, the start of each segment's merged shift. Segments may overlap."""
    taxi_window = Window.partitionBy("taxi_id").orderBy("shift_start")
    prior_max_end = F.max("shift_end").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_shift_start = prior_max_end.isNull() | (
        F.col("shift_start") - prior_max_end > F.lit(gap)
    )
    marked_segments = segments.withColumn(
        "opening", F.when(is_shift_start, F.col("shift_start"))
    )
    return marked_segments.withColumn(
        "joined_start", F.max("opening").over(taxi_window)
    )


def _merge_shift_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("taxi_id", F.col("joined_start").alias("shift_start")).agg(
        F.max("shift_end").alias("shift_end"),
        F.sum("nb_events").alias("nb_events"),
        exact_sum("total_fare").alias("total_fare"),
    )


def sessionize_shifts(events: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Sessionize each taxi's events into shifts, split by inactivity longer than ``gap``."""
    return _merge_shift_segments(
        _with_merged_shift_start(_aggregate_shift_segments(events, gap), gap)
    )


def get_affected_days(shifts: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Return each ``day`` on which another shift could merge with one of the given shifts."""
    start = F.col("shift_start") - F.lit(gap)
    end = F.col("shift_end") + F.lit(gap)
    days = F.sequence(start.cast("date"), end.cast("date"))
    return shifts.select(F.explode(days).alias("day")).distinct()


def compute_shift_changes(
    existing: DataFrame, new: DataFrame, gap: timedelta = SHIFT_GAP
) -> DataFrame:
    """Compute the changes from merging ``new`` shifts into ``existing`` ones.

    ``new`` holds shifts built only from new events, which may be arbitrarily late. Returns the new
    and extended shifts, plus the existing shifts they replace, flagged as ``removed``.
    """
    segments = new.withColumn("is_new", F.lit(True)).unionByName(
        existing.select(*new.columns, F.lit(False).alias("is_new"))
    )
    has_new_events = F.bool_or("is_new").over(
        Window.partitionBy("taxi_id", "joined_start")
    )
    affected = (
        _with_merged_shift_start(segments, gap)
        .withColumn("has_news", has_new_events)
        .filter("has_news")
    )
    replaced = affected.filter(~F.col("is_new")).select(
        *new.columns, F.lit(True).alias("removed")
    )
    return (
        _merge_shift_segments(affected)
        .withColumn("removed", F.lit(False))
        .unionByName(replaced)
    )


def rides_by_local_hour(
    events: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return the event count and mean speed per local hour in ``time_zone``."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "event_time")
    localized = events.filter(F.isnotnull("event_time")).withColumn(
        "local_time", local_time
    )
    return localized.groupBy(hour_start(F.col("local_time")).alias("local_hour")).agg(
        F.count("*").alias("nb_events"), F.avg("speed").alias("avg_speed")
    )


def with_hourly_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join temperature and precipitation on ``local_hour``; null for hours with no reading."""
    return df.join(weather_by_clock_hour(weather).drop("wet"), "local_hour", "left")


def _estimate_cardinality(sketch: str) -> Column:
    """Estimate a sketch's cardinality. The self-union makes the result independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_active_taxis(events: DataFrame) -> DataFrame:
    """Estimate distinct taxis per borough for each UTC day and its trailing 7-day window.

    Events are reduced to one HyperLogLog sketch per day and borough; a week is the union of seven.
    """
    valid_events = drop_missing(events, ["taxi_id", "event_time", "pickup_borough"])
    daily_sketches = valid_events.groupBy(
        F.col("event_time").cast("date").alias("day"),
        F.col("pickup_borough").alias("borough"),
    ).agg(
        F.count("*").alias("nb_events"),
        F.hll_sketch_agg("taxi_id", _HLL_LG_CONFIG_K).alias("taxis"),
    )
    trailing_week = (
        Window.partitionBy("borough").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.withColumn(
        "week_taxis", F.hll_union_agg("taxis").over(trailing_week)
    ).select(
        "day",
        "borough",
        "nb_events",
        _estimate_cardinality("taxis").alias("taxis_day"),
        _estimate_cardinality("week_taxis").alias("taxis_7d"),
    )
