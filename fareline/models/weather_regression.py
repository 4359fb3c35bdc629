"""Linear regression of daily zone demand on temperature and rain, controlling for weekends."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.clock import is_weekend
from fareline.operators.weather_demand import zone_days_with_weather

_COEFFICIENT_COLUMNS = {
    "avg_temp": "temp_coef",
    "total_precip": "precip_coef",
    "weekend": "weekend_coef",
}
_NUMERICAL_TOLERANCE = 1e-12


def _invert_if_nonsingular(scatter: np.ndarray) -> np.ndarray | None:
    """Invert the scatter matrix, or return ``None`` if features are constant or collinear."""
    scale = np.sqrt(np.diag(scatter))
    if not (scale > 0).all():
        return None
    correlation = scatter / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation).min() < _NUMERICAL_TOLERANCE:
        return None
    return np.linalg.inv(scatter)


def _dot(weights: np.ndarray, columns: list[Column]) -> Column:
    return sum(
        column * weight
        for weight, column in zip(weights.tolist(), columns, strict=True)
    )


def fit_weather_effects(zone_days: DataFrame, features: DataFrame) -> DataFrame:
    """Regress each zone's daily trips on mean temperature, precipitation and a weekend flag.

    All zones are fitted over the same ``n`` days, those with weather data and a pickup in any zone,
    so the 3x3 scatter matrix is inverted only once. A day without trips adds nothing to a zone's
    sums, so empty day and zone combinations are never materialized. If there is no unique
    solution, the coefficients and ``rmse`` are null.
    """
    observations = zone_days_with_weather(zone_days, features).withColumn(
        "weekend", is_weekend("day").cast("double")
    )
    daily_features = observations.select("day", *_COEFFICIENT_COLUMNS).distinct()
    n, means, covariances = daily_features.agg(
        F.count("*"),
        F.array(*map(F.avg, _COEFFICIENT_COLUMNS)),
        F.array(
            *(
                F.array(*(F.covar_pop(x, y) for y in _COEFFICIENT_COLUMNS))
                for x in _COEFFICIENT_COLUMNS
            )
        ),
    ).first()
    nb_days = F.lit(n).cast("bigint").alias("n")
    inverse = _invert_if_nonsingular(np.array(covariances, dtype=float) * n)
    if inverse is None:
        null_columns = ("intercept", *_COEFFICIENT_COLUMNS.values(), "rmse")
        zones = observations.select("zone_id", nb_days).distinct()
        return zones.withColumns(
            dict.fromkeys(null_columns, F.lit(None).cast("double"))
        )

    trips = F.col("nb_trips").cast("double")
    centered = [
        F.col(name) - mean
        for name, mean in zip(_COEFFICIENT_COLUMNS, means, strict=True)
    ]
    zone_stats = observations.groupBy("zone_id").agg(
        (F.sum(trips) / n).alias("mean_trips"),
        F.sum(trips * trips).alias("squares"),
        F.array(*(F.sum(trips * feature) for feature in centered)).alias("products"),
    )
    products = [F.col("products")[index] for index in range(len(centered))]
    slopes = [_dot(row, products) for row in inverse]
    explained_ss = sum(
        slope * product for slope, product in zip(slopes, products, strict=True)
    )
    residual_ss = F.col("squares") - n * F.col("mean_trips") ** 2 - explained_ss
    is_exact_fit = residual_ss <= F.col("squares") * _NUMERICAL_TOLERANCE
    rmse = F.when(is_exact_fit, 0.0).otherwise(F.sqrt(residual_ss / n))
    return zone_stats.select(
        "zone_id",
        nb_days,
        (F.col("mean_trips") - _dot(np.array(means), slopes)).alias("intercept"),
        *(
            slope.alias(name)
            for slope, name in zip(slopes, _COEFFICIENT_COLUMNS.values(), strict=True)
        ),
        rmse.alias("rmse"),
    )
