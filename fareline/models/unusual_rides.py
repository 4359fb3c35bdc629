"""Anomaly scoring of ride events by amount, speed and route, using a baseline fitted to the events.

A fixed threshold flags every long ride and misses a short one that costs four times the usual.
Instead, amount and speed are compared with rides of similar distance, and the route with the
fleet's service area. Scores are robust z-scores: distances from the median, in standard
deviations estimated from the interquartile range (IQR), which is insensitive to outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fareline.functions.numbers import finite
from fareline.operators.events import parse_numeric_columns
from fareline.schemas import COORDINATES

ANOMALY_SCORE_THRESHOLD = 4.0

_EARTH_RADIUS_KM = 6371.0
_IQR_PER_STDDEV = 1.349
# Weight of the overall baseline in each distance band, as an equivalent number of rides.
_PRIOR_RIDES = 3
# Each distance band is a third wider than the last, so fewer than forty cover any route on Earth.
_BAND_GROWTH = 4 / 3

# Minimum spread per measure, so that constant data does not make every other value an outlier.
_MIN_SPREAD = {
    "amount": 1,
    "log_speed": 0.1,
    "route_km": 0.5,
    **dict.fromkeys(COORDINATES, 0.005),
}
_DISTANCE_BANDED_MEASURES = ("amount", "log_speed")


@dataclass(frozen=True)
class Usual:
    """Robust baseline statistics (median and spread) for one measure."""

    median: float
    spread: float

    def score(self, measure: str) -> Column:
        """Return the absolute robust z-score of the ``measure`` column."""
        return F.abs(F.col(measure) - self.median) / self.spread

    def towards(self, other: "Usual", weight: float) -> "Usual":
        """Interpolate towards ``other``. The gap in medians widens the spread, most at midpoint."""
        gap = other.median - self.median
        spread = (
            (1 - weight) * self.spread
            + weight * other.spread
            + weight * (1 - weight) * abs(gap)
        )
        return Usual(self.median + weight * gap, spread)


def _with_measures(events: DataFrame) -> DataFrame:
    """Add the numeric ``amount``, the great-circle ``route_km`` and its distance ``band``.

    Speeds vary multiplicatively, so they are transformed with asinh, which is log-like but
    defined at zero.
    """
    from_lat, from_lon, to_lat, to_lon = map(F.radians, COORDINATES)
    haversine = (
        F.sin((to_lat - from_lat) / 2) ** 2
        + F.cos(from_lat) * F.cos(to_lat) * F.sin((to_lon - from_lon) / 2) ** 2
    )
    return (
        parse_numeric_columns(events)
        .withColumnRenamed("total_amount", "amount")
        .withColumn("log_speed", F.asinh("speed"))
        .withColumns({name: finite(name) for name in COORDINATES})
        .withColumn("arc", F.asin(F.sqrt(haversine)))
        .withColumn("route_km", finite("arc") * 2 * _EARTH_RADIUS_KM)
        .withColumn("band", F.floor(F.log(_BAND_GROWTH, F.col("route_km") + 1)))
    )


@dataclass(frozen=True)
class RideBaseline:
    """Baseline statistics for all rides, and per distance band for amount and speed."""

    overall: dict[str, Usual]
    by_band: dict[int, dict[str, Usual]]

    def score(
        self, events: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
    ) -> DataFrame:
        """Score each event on amount, speed and route.

        ``score`` is the highest component score and ``reason`` names that component. A component
        whose inputs are missing scores null. Scoring is stateless, so a baseline fitted on a
        table can also score a stream.
        """
        component_scores = {
            "amount": self._score("amount"),
            "speed": self._score("log_speed"),
            "route": F.greatest(*map(self._score, ("route_km", *COORDINATES))),
        }
        scored = _with_measures(events).select(
            "event_id",
            "taxi_id",
            "event_time",
            "amount",
            "speed",
            F.round("route_km", 1).alias("route_km"),
            *(score.alias(f"{name}_score") for name, score in component_scores.items()),
        )
        score = F.greatest(*(f"{name}_score" for name in component_scores))
        reason = F.coalesce(
            *(
                F.when(F.col(f"{name}_score") == score, name)
                for name in component_scores
            )
        )
        is_unusual = F.coalesce(score > threshold, F.lit(False))
        return scored.withColumns(
            {"score": score, "reason": reason, "is_unusual": is_unusual}
        )

    def _score(self, measure: str) -> Column:
        candidate_scores = [
            F.when(F.col("band") == band, band_stats[measure].score(measure))
            for band, band_stats in self.by_band.items()
            if measure in band_stats
        ]
        if measure in self.overall:
            candidate_scores.append(self.overall[measure].score(measure))
        return F.coalesce(*candidate_scores, F.lit(None).cast("double"))


def _approx_quartiles(measures: tuple[str, ...]) -> Column:
    sketches = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
        for name in measures
    )
    return F.struct(*sketches).alias("quartiles")


def _compute_robust_stats(quartiles: Row) -> dict[str, Usual]:
    non_null_quartiles = {
        name: values for name, values in quartiles.asDict().items() if values
    }
    return {
        name: Usual(median, max((q3 - q1) / _IQR_PER_STDDEV, _MIN_SPREAD[name]))
        for name, (q1, median, q3) in non_null_quartiles.items()
    }


def fit_ride_baseline(events: DataFrame) -> RideBaseline:
    """Fit the baseline from approximate quartiles.

    Each band's statistics are shrunk towards the overall ones, less so the more rides it has.
    """
    rides = _with_measures(events)
    overall = _compute_robust_stats(
        rides.agg(_approx_quartiles(tuple(_MIN_SPREAD))).first().quartiles
    )
    counts = (F.count(name).alias(name) for name in _DISTANCE_BANDED_MEASURES)
    bands = (
        rides.dropna(subset="band")
        .groupBy("band")
        .agg(_approx_quartiles(_DISTANCE_BANDED_MEASURES), *counts)
    )

    def smooth_band_stats(row: Row) -> dict[str, Usual]:
        return {
            name: overall[name].towards(
                band_stats, row[name] / (row[name] + _PRIOR_RIDES)
            )
            for name, band_stats in _compute_robust_stats(row.quartiles).items()
        }

    return RideBaseline(
        overall, {row.band: smooth_band_stats(row) for row in bands.collect()}
    )
