"""Models trained on an extract. Predictive models are evaluated on its last month."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.models.amount_risk import count_high_amounts, with_high_amount_risk
from fareline.models.demand_forecast import backtest_demand
from fareline.models.fare_estimate import fit_fares
from fareline.models.fare_limits import fare_limits
from fareline.models.flow_rank import flow_rank
from fareline.models.hotspots import find_hotspots
from fareline.models.unusual_rides import fit_ride_baseline
from fareline.models.weather_regression import fit_weather_effects
from fareline.operators.cleaning import with_pickup_date
from fareline.operators.zone_insights import route_counts
from fareline.periods import REPORTING_PERIOD, Period
from fareline.queries.extract import Extract
from fareline.schemas import TRIP_TIMES, TRIP_ZONES
from fareline.session import run_concurrently
from fareline.sources.scratch import materialize

HOLDOUT_PERIOD = Period(date(2025, 3, 1), REPORTING_PERIOD.last)
TRAINING_PERIOD = Period(
    REPORTING_PERIOD.first, HOLDOUT_PERIOD.first - timedelta(days=1)
)


def zone_flow_rank(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute each zone's steady-state share of taxis."""
    return flow_rank(route_counts(Extract(spark, extract_dir).trips()))


def zone_fare_limits(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the fare outlier bounds for each zone."""
    return fare_limits(Extract(spark, extract_dir).trips())


def pickup_hotspots(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cluster live pickup locations and return the 12 cluster centers."""
    return find_hotspots(Extract(spark, extract_dir).table("ride_events"))


def zone_weather_regression(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Regress each zone's daily trip count on temperature, rain and a weekend indicator."""
    extract = Extract(spark, extract_dir)
    return fit_weather_effects(extract.zone_days(), extract.weather_features())


def zone_demand_forecast(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return each zone's predicted and actual daily trip counts for the holdout month."""
    extract = Extract(spark, extract_dir)
    inputs = (extract.zone_days(), extract.weather_features())
    zone_days, features = run_concurrently(
        spark, (partial(materialize, df) for df in inputs)
    )
    return backtest_demand(zone_days, features, TRAINING_PERIOD, HOLDOUT_PERIOD)


def fare_estimate(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the predicted and actual fare for each trip in the holdout month."""
    columns = (*TRIP_TIMES, *TRIP_ZONES, "trip_distance", "fare_amount")
    trips = with_pickup_date(
        materialize(Extract(spark, extract_dir).trips().select(*columns))
    )
    model = fit_fares(
        trips.filter(TRAINING_PERIOD.contains("pickup_date")),
        as_of=TRAINING_PERIOD.last,
    )
    return model.predict(
        trips.filter(HOLDOUT_PERIOD.contains("pickup_date")).select(*columns)
    )


def high_amount_risk(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare predicted and actual high-amount trips by route and hour for the holdout month."""
    is_holdout = HOLDOUT_PERIOD.contains("pickup_date").alias("held_out")
    counts = materialize(
        count_high_amounts(Extract(spark, extract_dir).trips(), is_holdout)
    )
    holdout_counts = counts.filter("held_out")
    training_counts = counts.filter(~F.col("held_out"))
    return with_high_amount_risk(holdout_counts.drop("held_out"), training_counts)


def unusual_ride_scores(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Score each ride event for anomalies in amount, speed and route."""
    events = Extract(spark, extract_dir).table("ride_events")
    return fit_ride_baseline(events).score(events)
