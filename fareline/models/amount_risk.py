"""Estimate the probability of a high amount by route and hour, so alerts can focus on anomalies.

Most route-hour combinations have few or no trips, so rates are smoothed hierarchically: each
route-hour rate is shrunk towards its route's rate, and each route's rate towards a prior derived
from its two zones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.numbers import nan_to_null, coalesce_zero
from fareline.operators.events import HIGH_AMOUNT_THRESHOLD
from fareline.operators.zone_insights import ROUTE_KEY, with_route
from fareline.schemas import PICKUP_TIME

CELL_KEYS = (*ROUTE_KEY, "hour")

# Prior strength at each level, as a pseudo-count of trips.
_FACTOR_PRIOR_TRIPS = 20
_ROUTE_PRIOR_TRIPS = 4
_CELL_PRIOR_TRIPS = 50


def count_high_amounts(
    trips: DataFrame, *extra_keys: Column, threshold: float = HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """Count trips with an amount and those above ``threshold`` by route, hour and extra keys."""
    trips_with_amount = with_route(trips).filter(
        nan_to_null("total_amount").isNotNull()
    )
    return trips_with_amount.groupBy(
        *ROUTE_KEY, F.hour(PICKUP_TIME).alias("hour"), *extra_keys
    ).agg(
        F.count("*").alias("nb_trips"),
        F.count_if(F.col("total_amount") > threshold).alias("nb_high"),
    )


def _with_smoothed_rate(
    cells: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    prior: Column,
    prior_trips: int,
) -> DataFrame:
    """Add ``rate``: the historical high-amount rate by ``keys``, shrunk towards ``prior``."""
    counts = history.groupBy(*keys).agg(
        F.sum("nb_trips").alias("n"), F.sum("nb_high").alias("high")
    )
    rate = (coalesce_zero("high") + prior * prior_trips) / (
        coalesce_zero("n") + prior_trips
    )
    return (
        cells.join(counts, list(keys), "left")
        .withColumn("rate", rate)
        .drop("n", "high")
    )


def with_high_amount_risk(cells: DataFrame, history: DataFrame) -> DataFrame:
    """Add the high-amount ``probability`` to route-hour rows, including unseen combinations.

    ``history`` is the training data from ``count_high_amounts``. It is scanned multiple times.
    """
    nb_trips, nb_high = history.agg(
        coalesce_zero(F.sum("nb_trips")), coalesce_zero(F.sum("nb_high"))
    ).first()
    base_rate = (nb_high + 0.5) / (nb_trips + 1)
    same_zone = F.col("from_zone") == F.col("to_zone")
    history = history.withColumn("same_zone", same_zone)
    probability = F.col("probability")
    rate = F.col("rate")

    def apply_odds_ratio(df: DataFrame, factor: str) -> DataFrame:
        """Multiply the current odds by the factor's marginal odds ratio."""
        smoothed = _with_smoothed_rate(
            df, history, [factor], F.lit(base_rate), _FACTOR_PRIOR_TRIPS
        )
        positive = probability * rate / base_rate
        negative = (1 - probability) * (1 - rate) / (1 - base_rate)
        return smoothed.withColumn("probability", positive / (positive + negative))

    def update_posterior(
        df: DataFrame, keys: Sequence[str], prior_trips: int
    ) -> DataFrame:
        """Update the estimate with the counts for ``keys``, using its current value as prior."""
        smoothed = _with_smoothed_rate(df, history, keys, probability, prior_trips)
        return smoothed.withColumn("probability", rate)

    return (
        cells.withColumns({"same_zone": same_zone, "probability": F.lit(base_rate)})
        .transform(apply_odds_ratio, "from_zone")
        .transform(apply_odds_ratio, "to_zone")
        .transform(apply_odds_ratio, "same_zone")
        .transform(update_posterior, ROUTE_KEY, _ROUTE_PRIOR_TRIPS)
        .transform(apply_odds_ratio, "hour")
        .transform(update_posterior, CELL_KEYS, _CELL_PRIOR_TRIPS)
        .select(*cells.columns, "probability")
    )
