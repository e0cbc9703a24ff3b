"""Weighted ridge regression for a small number of feature columns."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, penalties: Mapping[str, float], label: str, weight: str
) -> Column:
    """Fit on the columns in `penalties` and return the prediction, or 0 without training data.

    A positive L2 penalty shrinks a coefficient towards 0, like adding that much sample weight where
    the feature is 1 and has no effect. The intercept is not regularized. The normal equations are
    aggregated in a single pass.
    """
    terms = ["1D", *penalties]
    sums = ", ".join(
        f"sum({weight} * {a} * {b})" for a in terms for b in [*terms, label]
    )
    flat_moments = df.selectExpr(f"array({sums})").first()[0]
    if not flat_moments[0]:
        return F.lit(0.0)
    moments = np.reshape(flat_moments, (len(terms), -1))
    coefs = np.linalg.solve(
        moments[:, :-1] + np.diag([0, *penalties.values()]), moments[:, -1]
    )
    return F.expr(
        " + ".join(f"{coef!r}D * {term}" for coef, term in zip(coefs.tolist(), terms))
    )
