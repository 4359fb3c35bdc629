"""Estimate a trip's typical fare from its distance, duration and route.

Metered fares are a base fare plus distance and time charges. Some routes have a flat fare.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.frames import broadcast_if_small
from fareline.functions.clock import MICROS_PER_SECOND, micros_between
from fareline.functions.numbers import coalesce_zero
from fareline.models.linear import LinearModel, fit_linear
from fareline.operators.zone_insights import ROUTE_KEY, with_route
from fareline.schemas import DROPOFF_TIME, PICKUP_TIME
from fareline.sources.scratch import materialize

_FEATURES = ("trip_distance", "minutes", "untimed_distance")
_MAX_RIDE_MINUTES = 180
_TARIFF_MEMORY_DAYS = 21
_REWEIGHTING_STEPS = 2
_RESIDUAL_SCALE_USD = 2.0
# Prior odds that an outlier is a flat fare, and the probability that metered fares match by chance.
_FLAT_FARE_PRIOR_ODDS = 0.02
_CHANCE_MATCH_PROBABILITY = 0.02


def _with_features(trips: DataFrame) -> DataFrame:
    """Add route and duration features, using distance as a proxy when the duration is invalid."""
    minutes = micros_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME)) / (
        60 * MICROS_PER_SECOND
    )
    has_valid_duration = (minutes > 0) & (minutes <= _MAX_RIDE_MINUTES)
    return with_route(trips).withColumns(
        {
            "minutes": F.when(has_valid_duration, minutes).otherwise(0.0),
            "untimed_distance": F.when(has_valid_duration, 0.0).otherwise(
                F.col("trip_distance")
            ),
        }
    )


@dataclass(frozen=True)
class FareModel:
    """A metered-fare model, plus the ``flat_fare`` and ``certainty`` of likely flat-fare routes."""

    meter: LinearModel
    flat_fares: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted_fare`` without using the trips' monetary columns."""
        flat_fares = broadcast_if_small(self.flat_fares)
        enriched_trips = _with_features(trips).join(flat_fares, list(ROUTE_KEY), "left")
        metered_fare = F.greatest(self.meter.predict(), F.lit(0.0))
        predicted = metered_fare + coalesce_zero(
            F.col("certainty") * (F.col("flat_fare") - metered_fare)
        )
        return enriched_trips.select(*trips.columns, predicted.alias("predicted_fare"))


def _fit_meter(trips: DataFrame, as_of: date) -> LinearModel:
    """Fit a robust metered-fare model using iteratively reweighted least squares.

    Old trips are downweighted because tariffs change, and long trips because a single distance
    outlier would have enough leverage to skew the fit.
    """
    age_days = F.abs(F.datediff(F.lit(as_of), F.col(PICKUP_TIME).cast("date")))
    fare = F.col("fare_amount")
    distance_scale = 1 + F.col("trip_distance")
    weight = F.exp(-age_days / _TARIFF_MEMORY_DAYS) / (distance_scale * distance_scale)
    meter_model = fit_linear(trips, _FEATURES, fare, weight)
    for _ in range(_REWEIGHTING_STEPS):
        residual = (fare - meter_model.predict()) / _RESIDUAL_SCALE_USD
        meter_model = fit_linear(
            trips, _FEATURES, fare, weight / (1 + residual * residual)
        )
    return meter_model


def _detect_flat_fares(trips: DataFrame, meter_model: LinearModel) -> DataFrame:
    """Find routes where most trips share one fare that deviates from the metered prediction.

    Certainty increases with each additional trip at that fare.
    """
    abs_residual = F.abs(F.col("fare_amount") - meter_model.predict())
    fare_stats = trips.groupBy(*ROUTE_KEY, "fare_amount").agg(
        F.count("*").alias("trips"), F.avg(abs_residual).alias("miss")
    )
    route_stats = fare_stats.groupBy(*ROUTE_KEY).agg(
        F.sum("trips").alias("all_trips"),
        F.max(F.struct("trips", "fare_amount", "miss")).alias("usual"),
    )
    mode_count = F.col("usual.trips")
    is_likely_flat = (mode_count * 2 > F.col("all_trips")) & (
        F.col("usual.miss") > _RESIDUAL_SCALE_USD
    )
    certainty = _FLAT_FARE_PRIOR_ODDS / (
        _FLAT_FARE_PRIOR_ODDS + F.pow(_CHANCE_MATCH_PROBABILITY, mode_count - 1)
    )
    return route_stats.filter(is_likely_flat).select(
        *ROUTE_KEY,
        F.col("usual.fare_amount").alias("flat_fare"),
        certainty.alias("certainty")
    )


def fit_fares(trips: DataFrame, as_of: date) -> FareModel:
    """Fit the fare model as of a date. ``trips`` is scanned four times, so materialize it first."""
    training_data = _with_features(trips)
    meter_model = _fit_meter(training_data, as_of)
    return FareModel(
        meter_model, materialize(_detect_flat_fares(training_data, meter_model))
    )
