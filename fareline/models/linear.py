"""Weighted least squares in one aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (
            F.col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    weight: Column | float = 1.0,
    ridge: float = 0.0,
) -> LinearModel:
    """Solve the normal equations from sums that Spark computes in one pass without a shuffle.

    ``ridge`` penalises all coefficients except the intercept. If the system is underdetermined,
    as with an all-zero feature or empty input, the minimum-norm solution is returned.
    """
    terms = [F.lit(1), *map(F.col, features), target]
    training_data = df.select(
        F.lit(weight).alias("w"),
        *(x.cast("double").alias(f"x{i}") for i, x in enumerate(terms)),
    )
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [
        f"coalesce(sum(w * x{i} * x{j}), 0)"
        for i, j in zip(*upper_indices, strict=True)
    ]
    gram = np.zeros((len(terms), len(terms)))
    gram[upper_indices] = gram.T[upper_indices] = training_data.selectExpr(
        sum_exprs
    ).first()

    penalty = np.diag([0.0] + [ridge] * len(features))
    solution = np.linalg.lstsq(gram[:-1, :-1] + penalty, gram[:-1, -1], rcond=None)[0]
    intercept, *coefficients = solution.tolist()
    return LinearModel(intercept, dict(zip(features, coefficients, strict=True)))
