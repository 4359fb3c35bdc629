"""Summaries, comparisons and trends over the gold marts.

Multi-day averages are computed from the rounded daily averages and are not weighted by trip count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small, union_by_name
from fareline.functions.clock import format_month, parse_day
from fareline.functions.labels import month_label
from fareline.functions.numbers import (
    exact_mean,
    exact_sum,
    to_hundredths,
    coalesce_zero,
    round_from_hundredths,
)
from fareline.periods import FIRST_QUARTERS, Period, Season

TOP_ZONES = 15
LABEL_LENGTH = 25
OVERLAY_YEAR = 2000


def _daily_summary_terms() -> dict[str, Column]:
    """Return the additive integer expressions used to summarise the daily mart."""
    return {
        "days": F.isnotnull("nb_trips").cast("bigint"),
        "trips": F.col("nb_trips"),
        "distance": to_hundredths("avg_distance_km"),
        "fare": to_hundredths("avg_fare_usd"),
        "revenue": to_hundredths("total_revenue_usd"),
    }


def _summary_metrics(sums: dict[str, Column]) -> list[Column]:
    return [
        sums["trips"].alias("total_trips"),
        round_from_hundredths(F.try_divide(sums["distance"], sums["days"])).alias(
            "avg_distance_km"
        ),
        round_from_hundredths(F.try_divide(sums["fare"], sums["days"])).alias(
            "avg_fare_usd"
        ),
        round_from_hundredths(sums["revenue"]).alias("total_revenue_usd"),
        sums["days"].alias("days_count"),
    ]


def filter_days(
    df: DataFrame,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    column: str = "day",
) -> DataFrame:
    """Filter to an inclusive date range. A ``None`` or empty bound is ignored."""
    if date_from:
        df = df.filter(F.col(column) >= date.fromisoformat(str(date_from)))
    if date_to:
        df = df.filter(F.col(column) <= date.fromisoformat(str(date_to)))
    return df


def trip_summary(
    daily: DataFrame,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
) -> DataFrame:
    """Summarise a date range of the daily mart. An empty range yields zeros and null averages."""
    sums = {
        name: coalesce_zero(F.sum(term))
        for name, term in _daily_summary_terms().items()
    }
    return filter_days(daily, date_from, date_to).agg(*_summary_metrics(sums))


def _running_totals(daily: DataFrame, period: Period) -> DataFrame:
    """Compute running totals over the period. The unpartitioned window has one row per date."""
    cumulative_window = Window.orderBy("day")
    sums = [
        F.sum(term).over(cumulative_window).alias(name)
        for name, term in _daily_summary_terms().items()
    ]
    all_days = period.calendar(daily.sparkSession).join(daily, "day", "left")
    return all_days.select("day", F.struct(*sums).alias("sums"))


def trip_summaries(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``trip_summary`` for each request (``request_id``, ``date_from``, ``date_to``).

    A bound that is not a valid ``yyyy-MM-dd`` date yields status ``error`` and null metrics.

    Range sums are the difference of two running totals (prefix sums). Each request costs two lookups
    in a table with one row per date, regardless of range length, and requests are not shuffled.
    """
    min_day, max_day = daily.agg(F.min("day"), F.max("day")).first()
    # An empty mart can use any placeholder period, since all of its sums are zero.
    period = Period(min_day, max_day) if min_day else Period(date.max, date.max)
    running_totals = broadcast_if_small(_running_totals(daily, period), period.days)

    def parse_bound(name: str, default: date) -> Column:
        return F.when(F.col(name) != "", parse_day(F.col(name))).otherwise(default)

    start = parse_bound("date_from", period.first)
    end = parse_bound("date_to", period.last)
    end_day = F.least(end, F.lit(period.last))
    ranges = requests.select(
        "request_id",
        (start.isNotNull() & end.isNotNull()).alias("valid"),
        F.least(F.date_sub(start, 1), end_day).alias("day_before"),
        end_day.alias("end_day"),
    )
    joined = ranges.join(
        running_totals.toDF("day_before", "before"), "day_before", "left"
    ).join(running_totals.toDF("end_day", "through"), "end_day", "left")
    is_valid = F.col("valid")
    sums = {
        name: F.when(
            is_valid, coalesce_zero(f"through.{name}") - coalesce_zero(f"before.{name}")
        )
        for name in _daily_summary_terms()
    }
    status = F.when(is_valid, "ok").otherwise("error")
    return joined.select("request_id", status.alias("status"), *_summary_metrics(sums))


def with_month_labels(daily: DataFrame) -> DataFrame:
    """Add the chart grouping columns ``year`` (as a string), ``month_num`` and ``month_lbl``."""
    return daily.withColumns(
        {
            "year": F.year("day").cast("string"),
            "month_num": F.month("day"),
            "month_lbl": month_label(F.month("day")),
        }
    )


def filter_season(daily: DataFrame, season: Season = FIRST_QUARTERS) -> DataFrame:
    """Filter to the days in a season and add year and month labels."""
    return with_month_labels(daily.filter(season.contains("day")))


def season_summary(daily: DataFrame, season: Season = FIRST_QUARTERS) -> DataFrame:
    """Aggregate a season's KPIs across all of its years."""
    return filter_season(daily, season).agg(
        coalesce_zero(F.sum("nb_trips")).alias("total_trips"),
        exact_mean("avg_fare_usd").alias("avg_fare_usd"),
        exact_mean("avg_distance_km").alias("avg_distance_km"),
        coalesce_zero(exact_sum("total_revenue_usd")).alias("total_revenue_usd"),
    )


def monthly_comparison(daily: DataFrame, season: Season = FIRST_QUARTERS) -> DataFrame:
    """Aggregate a season by year and month for year-over-year comparison."""
    by_month = filter_season(daily, season).groupBy("year", "month_num", "month_lbl")
    return by_month.agg(
        F.sum("nb_trips").alias("nb_trips"),
        exact_sum("total_revenue_usd").alias("total_revenue"),
        exact_mean("avg_fare_usd").alias("avg_fare"),
        exact_mean("avg_distance_km").alias("avg_distance"),
    ).orderBy("month_num", "year")


def daily_overlay(daily: DataFrame, season: Season = FIRST_QUARTERS) -> DataFrame:
    """Map a season's dates onto a single leap year so that all years share one chart axis."""
    overlay_date = F.make_date(F.lit(OVERLAY_YEAR), F.month("day"), F.dayofmonth("day"))
    return filter_season(daily, season).select(
        "year", overlay_date.alias("day_of_year"), "nb_trips"
    )


def top_zones(zone_mart: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """Rank the top ``k`` zones by revenue. The label falls back to the id for unnamed zones."""
    sort_order = (F.desc("total_revenue_usd"), F.asc("zone_id"))
    name = F.col("zone_name") if "zone_name" in zone_mart.columns else F.lit(None)
    label = F.substring(
        F.coalesce(name, F.col("zone_id").cast("string")), 1, LABEL_LENGTH
    )
    position = F.row_number().over(Window.orderBy(*sort_order))
    top_k = zone_mart.orderBy(*sort_order).limit(k)
    return top_k.select(
        position.alias("position"), "zone_id", label.alias("label"), "total_revenue_usd"
    )


def scaled_metrics(
    daily: DataFrame, zone_mart: DataFrame, season: Season = FIRST_QUARTERS
) -> DataFrame:
    """Return a season's revenue and trips in millions, and the top zones' revenue in thousands.

    ``value`` is unrounded for each ``panel`` and ``item``. In ``label``, revenue is rounded to
    one decimal place (e.g. $1.0M) and trip counts are truncated to two (e.g. 0.20M).
    """
    days = daily.filter(season.contains("day")).withColumn("month", format_month("day"))
    sums = days.rollup("month").agg(
        F.sum(to_hundredths("total_revenue_usd")).alias("cents"),
        F.sum("nb_trips").alias("trips"),
    )
    month = F.col("month")
    cents = F.col("cents")
    trips = F.col("trips")

    def format_millions(units: Column, decimals: int) -> Column:
        return F.concat(
            (units / 10**decimals).cast(f"decimal(20, {decimals})"), F.lit("M")
        )

    panels = [
        sums.select(
            F.when(month.isNull(), "season_revenue").otherwise("month_revenue"),
            F.coalesce(month, F.lit("all")),
            cents / 1e8,
            F.concat(F.lit("$"), format_millions(F.round(cents / 1e7), 1)),
        ),
        sums.filter(month.isNotNull()).select(
            F.lit("month_trips"),
            month,
            trips / 1e6,
            format_millions(F.floor(trips / 1e4), 2),
        ),
        top_zones(zone_mart).select(
            F.lit("zone_revenue"),
            F.col("zone_id").cast("string"),
            to_hundredths("total_revenue_usd") / 1e5,
            F.lit(None),
        ),
    ]
    return union_by_name(
        panel.toDF("panel", "item", "value", "label") for panel in panels
    )


def demand_weather_pairs(daily: DataFrame, features: DataFrame) -> DataFrame:
    """Join daily trip counts to unrounded weather features, dropping days missing from either."""
    return with_month_labels(daily.join(features, "day")).select(
        "day", "year", "month_num", "month_lbl", "nb_trips", "avg_temp", "total_precip"
    )


def demand_trend(pairs: DataFrame, measure: str) -> DataFrame:
    """Fit a linear regression of daily trips on ``avg_temp`` or ``total_precip`` for each year.

    The fit is null if the measure is constant. If only trips are constant, slope = 0 and r2 = 1.
    """
    regression_stats = pairs.groupBy("year").agg(
        F.regr_slope("nb_trips", measure).alias("slope"),
        F.regr_intercept("nb_trips", measure).alias("intercept"),
        F.try_divide(F.var_pop(measure), F.var_pop("nb_trips")).alias("variance_ratio"),
        F.count("*").alias("n"),
    )
    explained_ratio = F.col("slope") * F.col("slope") * F.col("variance_ratio")
    r2 = F.when(F.isnotnull("slope"), F.coalesce(explained_ratio, F.lit(1.0)))
    return regression_stats.select("year", "slope", "intercept", r2.alias("r2"), "n")
