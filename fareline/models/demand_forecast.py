"""Forecast daily demand per pickup zone from calendar and weather features.

The forecast is the expected citywide trip count times the zone's expected share. The citywide
model pools all zones, so weather and seasonal effects are estimated from large counts. Each zone's
baseline share is adjusted by day-type lifts, which are shrunk towards 1 when data is sparse.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.labels import rain_category_conditions
from fareline.functions.numbers import coalesce_zero
from fareline.models.linear import LinearModel, fit_linear
from fareline.periods import Period

# Smoothing pseudo-count: a zone's observed day-type lift gets half weight at about this many trips.
_PRIOR_TRIPS = 100
_RECENT_WINDOW = timedelta(days=120)
_DAYS_PER_YEAR = 365.25
_RIDGE = 1.0


def _weekday_indicators() -> dict[str, Column]:
    return {f"weekday_{weekday}": F.weekday("day") == weekday for weekday in range(7)}


def _day_type_indicators(training: Period) -> dict[str, Column]:
    """Build indicators for the day types that can affect a zone's share. Types can overlap."""
    is_recent = F.col("day") > training.last - _RECENT_WINDOW
    return {
        **_weekday_indicators(),
        **rain_category_conditions(F.col("total_precip")),
        "recent": is_recent,
    }


def _city_features(training: Period) -> dict[str, Column]:
    """Build the citywide demand features, including a missing-weather indicator."""
    years = F.datediff("day", F.lit(training.last)) / _DAYS_PER_YEAR
    precipitation = F.greatest("total_precip", F.lit(0.0))
    features = {
        **_weekday_indicators(),
        "years": years,
        "season_sine": F.sin(years * math.tau),
        "season_cosine": F.cos(years * math.tau),
        "no_weather": F.isnull("avg_temp"),
        "warmth": coalesce_zero("avg_temp") / 10,
        "wetness": F.log1p(precipitation),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class DemandModel:
    """A citywide log-linear model, plus one row per zone with its share and day-type lifts."""

    training: Period
    city: LinearModel
    zones: DataFrame

    def forecast(self, period: Period, features: DataFrame) -> DataFrame:
        """Return ``predicted_trips`` for every known zone and date, even without weather data."""
        dates = F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
        zone_days = self.zones.withColumn("day", dates).join(features, "day", "left")
        lifts = [
            F.when(indicator, F.col("lifts")[name]).otherwise(1.0)
            for name, indicator in _day_type_indicators(self.training).items()
        ]
        predicted = math.prod(lifts, start=F.exp(self.city.predict()) * F.col("share"))
        return zone_days.withColumns(_city_features(self.training)).select(
            "zone_id", "day", predicted.alias("predicted_trips")
        )


def fit_demand(
    zone_days: DataFrame, features: DataFrame, training: Period
) -> DemandModel:
    """Fit on daily trip counts per zone in ``training``. Both inputs are scanned multiple times.

    A date with no trips is treated as missing data rather than zero demand.
    """
    history = zone_days.filter(training.contains("day")).join(features, "day", "left")
    daily_totals = history.groupBy(features.columns).agg(
        F.sum("nb_trips").alias("nb_trips")
    )
    feature_cols = _city_features(training)
    city_model = fit_linear(
        daily_totals.withColumns(feature_cols),
        list(feature_cols),
        F.log("nb_trips"),
        ridge=_RIDGE,
    )

    trips_by_day_type = {
        name: coalesce_zero(F.sum(F.when(indicator, F.col("nb_trips"))))
        for name, indicator in _day_type_indicators(training).items()
    }
    total_trips, *city_totals = history.agg(
        F.sum("nb_trips"), *trips_by_day_type.values()
    ).first()
    share = F.sum("nb_trips") / F.lit(total_trips)
    lifts = [
        ((zone_total + _PRIOR_TRIPS) / (share * city_total + _PRIOR_TRIPS)).alias(name)
        for (name, zone_total), city_total in zip(
            trips_by_day_type.items(), city_totals, strict=True
        )
    ]
    zones = history.groupBy("zone_id").agg(
        share.alias("share"), F.struct(*lifts).alias("lifts")
    )
    return DemandModel(training, city_model, zones)


def backtest_demand(
    zone_days: DataFrame, features: DataFrame, training: Period, holdout: Period
) -> DataFrame:
    """Forecast a holdout period and return actual and predicted trips by zone and day."""
    forecast = fit_demand(zone_days, features, training).forecast(holdout, features)
    actual = zone_days.filter(holdout.contains("day"))
    return forecast.join(actual, ["zone_id", "day"], "left").select(
        "zone_id",
        "day",
        coalesce_zero("nb_trips").alias("actual_trips"),
        "predicted_trips",
    )
