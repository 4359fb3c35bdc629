"""Data quality audits of the trip and weather feeds: received, rejected and missing data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.clock import format_month, parse_month
from fareline.functions.numbers import exact_mean, nan_to_null, coalesce_zero
from fareline.operators import cleaning
from fareline.operators.weather import reading_time
from fareline.periods import REPORTING_PERIOD, Period
from fareline.schemas import PICKUP_TIME, TRIP_SCHEMA

TRIP_MEASURES = tuple(name for name, dtype in TRIP_SCHEMA.items() if dtype == "double")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count each monthly file's rows by outcome: first failed rule, duplicate or kept.

    When a trip has duplicates, the retained row is attributed to the earliest file.
    """
    rules = {
        "missing_required": cleaning.all_not_null(cleaning.REQUIRED_TRIP_COLUMNS),
        "bad_fare": cleaning.FARE_LIMIT.holds(),
        "bad_distance": cleaning.DISTANCE_LIMIT.holds(),
        "bad_passengers": cleaning.PASSENGER_LIMIT.holds(),
    }
    failed_rule = F.coalesce(
        *(F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
    by_file = raw.select("file_month", failed_rule.alias("fault")).groupBy("file_month")
    validation_counts = by_file.agg(
        F.count("*").alias("raw_rows"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in rules),
        F.count_if(F.isnull("fault")).alias("valid"),
    )

    # min() on a string uses sort aggregation, which is fastest with a nearly unique leading key.
    dedup_keys = [PICKUP_TIME, *raw.drop("file_month", PICKUP_TIME).columns]
    deduplicated = (
        cleaning.filter_valid_trips(raw)
        .groupBy(dedup_keys)
        .agg(F.min("file_month").alias("file_month"))
    )
    retained_counts = deduplicated.groupBy("file_month").count()
    return validation_counts.join(retained_counts, "file_month", "left").select(
        "file_month",
        "raw_rows",
        *rules,
        (F.col("valid") - coalesce_zero("count")).alias("duplicates"),
        coalesce_zero("count").alias("kept"),
    )


def profile_measures(raw: DataFrame) -> DataFrame:
    """Profile each measure per monthly file, to detect drift and missing values before cleaning.

    All measures are aggregated in a single pass, and only the result is unpivoted.
    """

    def build_profile(measure: str) -> Column:
        value = nan_to_null(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("nb_rows"),
            F.count_if(F.isnull(measure)).alias("nb_null"),
            F.count_if(F.isnan(measure)).alias("nb_nan"),
            F.count_if(F.col(measure) < 0).alias("nb_negative"),
            F.count_if(F.col(measure) == 0).alias("nb_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            exact_mean(value).alias("mean_value"),
        )

    file_profiles = raw.groupBy("file_month").agg(
        F.array(*map(build_profile, TRIP_MEASURES)).alias("profiles")
    )
    return file_profiles.select("file_month", F.inline("profiles"))


def audit_late_trips(raw: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Count rows by file month and pickup month, and report the lag between the two.

    ``in_window`` indicates whether the pickup month is included in the marts for ``period``.
    """
    pickup_month = F.trunc(F.col(PICKUP_TIME).cast("date"), "month")
    dated_trips = raw.filter(F.isnotnull(PICKUP_TIME))
    counts = dated_trips.groupBy("file_month", pickup_month.alias("month")).count()

    def to_month_index(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    months_late = to_month_index(parse_month(F.col("file_month"))) - to_month_index(
        F.col("month")
    )
    file_row_count = F.sum("count").over(Window.partitionBy("file_month"))
    return counts.select(
        "file_month",
        format_month("month").alias("pickup_month"),
        F.col("count").alias("nb_rows"),
        months_late.alias("months_late"),
        (F.col("count") / file_row_count).alias("share_of_file"),
        F.col("month")
        .between(period.first.replace(day=1), period.last)
        .alias("in_window"),
    )


def quality_gate(raw: DataFrame, weather: DataFrame) -> DataFrame:
    """Check that each trip file's month has both trip and weather rows after cleaning."""

    def count_by_month(df: DataFrame, date_column: str, count_as: str) -> DataFrame:
        counts = df.groupBy(F.trunc(date_column, "month").alias("first_day")).count()
        return counts.select(
            format_month("first_day").alias("month"), F.col("count").alias(count_as)
        )

    monthly_counts = (
        raw.select(F.col("file_month").alias("month"))
        .distinct()
        .join(
            count_by_month(cleaning.clean_trips(raw), "pickup_date", "trip_rows"),
            "month",
            "left",
        )
        .join(count_by_month(weather, "date", "weather_rows"), "month", "left")
        .fillna(0)
    )
    empty_table = F.when(F.col("trip_rows") == 0, "taxi_clean").when(
        F.col("weather_rows") == 0, "weather_clean"
    )
    return monthly_counts.withColumns(
        {"passed": empty_table.isNull(), "empty_table": empty_table}
    )


def weather_coverage(
    readings: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report the load count and the latest load's missing hours for every date in ``period``.

    ``readings`` holds the flattened hourly readings of all downloads, including superseded ones.
    """
    clock_hour_bit = F.call_function("shiftleft", F.lit(1), F.hour(reading_time()))
    period_readings = readings.filter(period.contains("date")).withColumnRenamed(
        "date", "day"
    )
    loads = period_readings.groupBy("day", "loaded_at", "doc_id").agg(
        F.count("*").alias("nb_hours"),
        F.bit_count(F.bit_or(clock_hour_bit)).alias("clock_hours"),
    )
    daily_loads = loads.groupBy("day").agg(
        F.count("*").alias("nb_docs"),
        F.max(F.struct("loaded_at", "doc_id", "nb_hours", "clock_hours")).alias(
            "newest"
        ),
    )
    coverage = period.calendar(readings.sparkSession).join(daily_loads, "day", "left")
    return coverage.select(
        "day",
        coalesce_zero("nb_docs").alias("nb_docs"),
        "newest.doc_id",
        coalesce_zero("newest.nb_hours").alias("nb_hours"),
        (24 - coalesce_zero("newest.clock_hours"))
        .cast("bigint")
        .alias("missing_hours"),
    )
