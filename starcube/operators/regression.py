"""Single-pass least squares regression for a small number of features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# A small L2 penalty keeps the fit well defined when features are constant or collinear.
RIDGE = 1e-3
# Floating-point sums vary slightly with row order. Rounding keeps the results reproducible.
COEFFICIENT_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per feature column."""

    intercept: float
    slopes: dict[str, float]

    def predict(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        terms = (col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, lit(self.intercept))


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, weight: str | None = None
) -> LinearModel:
    """Regress `target` on non-null `features`. Empty input gives a model that always predicts 0.

    Spark sums the pairwise column products, and only those sums are collected to the driver.
    """
    columns = ["1D", *features, target]
    upper = np.triu_indices(len(columns))
    products = (
        f"{weight or 1} * {columns[i]} * {columns[j]}"
        for i, j in zip(*upper, strict=True)
    )
    moments = np.zeros((len(columns), len(columns)))
    moments[upper] = df.selectExpr(
        *(f"zeroifnull(sum({expr}))" for expr in products)
    ).first()
    moments += np.triu(moments, 1).T

    penalty = np.diag([0.0, *[RIDGE] * len(features)])
    solution = np.linalg.lstsq(
        moments[:-1, :-1] + penalty, moments[:-1, -1], rcond=None
    )[0]
    intercept, *slopes = solution.round(COEFFICIENT_DECIMALS).tolist()
    return LinearModel(intercept, dict(zip(features, slopes, strict=True)))
