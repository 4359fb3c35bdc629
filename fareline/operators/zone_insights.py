"""Zone revenue rankings, time trends and origin-destination flows.

Trips are always aggregated before window functions run. Window size is then bounded by the number
of zones and dates, so high-volume zones do not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.clock import MICROS_PER_SECOND, micros_between
from fareline.functions.numbers import exact_sum, to_hundredths, coalesce_zero
from fareline.operators.ranks import percentile_rank, upper_middle_rank, values_at_ranks
from fareline.operators.reports import TOP_ZONES
from fareline.operators.zones import with_zone_names
from fareline.periods import FIRST_QUARTERS, Season
from fareline.schemas import DROPOFF_TIME, DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE
from fareline.sources.scratch import materialize

ROUTE_KEY = ("from_zone", "to_zone")
FREQUENT_ROUTE_SHARE = 0.002
FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_route(trips: DataFrame) -> DataFrame:
    """Add each trip's pickup and drop-off zones as ``from_zone`` and ``to_zone``."""
    return trips.withColumns(
        {"from_zone": F.col(PICKUP_ZONE), "to_zone": F.col(DROPOFF_ZONE)}
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per origin-destination pair as ``nb_trips``."""
    return with_route(trips).groupBy(*ROUTE_KEY).agg(F.count("*").alias("nb_trips"))


def top_zones_per_day(zone_days: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """Return each day's top ``k`` zones by revenue, with the day's revenue rank among all days.

    Days are ranked after the top-k filter, so the global window has at most ``k`` rows per date.
    """
    revenue = F.col("total_revenue_usd")
    day_window = Window.partitionBy("day")
    ranked = zone_days.withColumns(
        {
            "position": F.row_number().over(
                day_window.orderBy(revenue.desc(), "zone_id")
            ),
            "day_revenue": F.sum(to_hundredths(revenue)).over(day_window) / 100,
        }
    )
    return ranked.filter(F.col("position") <= k).select(
        "day",
        "position",
        "zone_id",
        revenue,
        (revenue / F.col("day_revenue")).alias("share_of_day"),
        F.dense_rank()
        .over(Window.orderBy(F.desc("day_revenue"), "day"))
        .alias("day_rank"),
    )


def year_over_year(
    zone_days: DataFrame, zones: DataFrame, season: Season = FIRST_QUARTERS
) -> DataFrame:
    """Pivot a season's zone-month totals by year, with the last-to-first-year revenue ratio."""

    def mask_to_year(year: int, measure: str) -> Column:
        return F.when(F.year("day") == year, F.col(measure))

    trips = {
        f"trips_{year}": F.sum(mask_to_year(year, "nb_trips")) for year in season.years
    }
    revenues = {
        f"revenue_{year}": exact_sum(mask_to_year(year, "total_revenue_usd"))
        for year in season.years
    }
    monthly_totals = (
        zone_days.filter(season.contains("day"))
        .groupBy("zone_id", F.month("day").alias("month_num"))
        .agg(
            *(
                coalesce_zero(total).alias(name)
                for name, total in (trips | revenues).items()
            )
        )
    )
    ratio = F.try_divide(f"revenue_{max(season.years)}", f"revenue_{min(season.years)}")
    return with_zone_names(monthly_totals, zones).select(
        "zone_id",
        "month_num",
        "zone_name",
        *trips,
        *revenues,
        ratio.alias("revenue_ratio"),
    )


def rolling_revenue(zone_days: DataFrame) -> DataFrame:
    """Return each zone's daily revenue with 7-day rolling totals, a 7-day lag and a running total.

    Range frames use calendar dates, so days without trips do not extend the 7-day window.
    """
    zone_window = Window.partitionBy("zone_id").orderBy(F.unix_date("day"))

    def sum_revenue(start: int, end: int) -> Column:
        return (
            F.sum(to_hundredths("total_revenue_usd")).over(
                zone_window.rangeBetween(start, end)
            )
            / 100
        )

    return zone_days.select(
        "zone_id",
        "day",
        F.col("total_revenue_usd").alias("revenue_usd"),
        sum_revenue(-6, 0).alias("revenue_7d"),
        F.sum("nb_trips").over(zone_window.rangeBetween(-6, 0)).alias("trips_7d"),
        sum_revenue(-7, -7).alias("revenue_week_before"),
        sum_revenue(Window.unboundedPreceding, 0).alias("revenue_to_date"),
    )


def hour_profile(trips: DataFrame) -> DataFrame:
    """Aggregate each zone's trips and revenue by weekday (Sunday = 1) and hour; flag peak revenue."""
    hourly_totals = trips.groupBy(
        F.col(PICKUP_ZONE).alias("zone_id"),
        F.dayofweek("pickup_date").alias("day_of_week"),
        F.hour(PICKUP_TIME).alias("hour"),
    ).agg(
        F.count("*").alias("nb_trips"),
        exact_sum("fare_amount").alias("total_revenue_usd"),
    )
    zone_window = Window.partitionBy("zone_id")
    rank_window = zone_window.orderBy(
        F.desc("total_revenue_usd"), "day_of_week", "hour"
    )
    return hourly_totals.withColumns(
        {
            "share_of_zone": F.col("nb_trips") / F.sum("nb_trips").over(zone_window),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def zone_flows(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and median duration for each origin-destination pair.

    The median is exact and includes only positive durations. Trips are scanned once and
    pre-aggregated by route and duration.
    """
    duration = micros_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))
    duration_totals = materialize(
        with_route(trips)
        .groupBy(*ROUTE_KEY, duration.alias("value"))
        .agg(F.count("*").alias("count"), exact_sum("fare_amount").alias("revenue"))
    )
    flows = duration_totals.groupBy(*ROUTE_KEY).agg(
        F.sum("count").alias("nb_trips"),
        exact_sum("revenue").alias("total_revenue_usd"),
    )
    median_bounds = values_at_ranks(
        duration_totals.filter(F.col("value") > 0),
        ROUTE_KEY,
        {"lower": percentile_rank(50), "upper": upper_middle_rank},
    )
    origin_total = F.sum("nb_trips").over(Window.partitionBy("from_zone"))
    return flows.join(median_bounds, list(ROUTE_KEY), "left").select(
        *flows.columns,
        (F.col("nb_trips") / origin_total).alias("share_of_origin"),
        ((F.col("lower") + F.col("upper")) / (2 * MICROS_PER_SECOND)).alias(
            "median_seconds"
        ),
    )


def frequent_routes(
    trips: DataFrame, min_share: float = FREQUENT_ROUTE_SHARE
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Counts are exact: one counter per zone pair uses no more task memory than a sketch would.
    """
    routes = route_counts(trips)
    routes_with_total = routes.select(
        *ROUTE_KEY,
        F.col("nb_trips").alias("est_trips"),
        routes.agg(F.sum("nb_trips")).scalar().alias("total_trips"),
    )
    return routes_with_total.filter(
        F.col("est_trips") / F.col("total_trips") >= min_share
    )


def fare_quantiles(trips: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median and upper fare percentiles of each pickup zone from mergeable sketches.

    Each estimate is an observed fare with a relative rank error of at most ``rank_error``.
    """
    accuracy = round(1 / rank_error)
    estimates = F.percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), accuracy
    )
    return trips.groupBy(F.col(PICKUP_ZONE).alias("zone_id")).agg(
        F.count("*").alias("nb_trips"),
        *(estimates[index].alias(name) for index, name in enumerate(FARE_QUANTILES)),
    )
