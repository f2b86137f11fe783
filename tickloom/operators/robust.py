"""Huber regression, which keeps zero-filled bins and bad prices from dominating a two-day model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.regression import with_residuals

# With a smaller delta, most points already lie on the line, leaving no residual scale for identifying outliers.
MIN_DELTA = 1e-9
_MAX_STEPS = 5000
# The loss has zero curvature beyond delta; damping adds a little to keep the Hessian invertible.
_DAMPINGS = (1.0, 1e-2, 1e-4, 1e-8)


def _huber_loss(residuals: np.ndarray, delta: float) -> float:
    clipped = np.minimum(np.abs(residuals), delta)
    return float(clipped @ (np.abs(residuals) - clipped / 2))


def _refit(
    x: np.ndarray, residuals: np.ndarray, delta: float
) -> tuple[float, float, float, float]:
    """Minimise the Huber loss from the OLS fit; return the intercept and slope changes, final loss and initial loss.

    Each iteration takes the best of several steps ranging from iteratively reweighted least squares, which never
    increases the loss, to Newton's method, which reaches the minimum once the outliers are identified.
    """
    x_mean, x_std = x.mean(), x.std()
    design = np.column_stack([np.ones_like(x), (x - x_mean) / x_std])
    coef_change = np.zeros(2)
    initial_loss = loss = _huber_loss(residuals, delta)
    for _ in range(_MAX_STEPS):
        current_residuals = residuals - design @ coef_change
        weights = delta / np.maximum(np.abs(current_residuals), delta)
        neg_gradient = design.T @ (weights * current_residuals)
        curvatures = (
            np.where(weights < 1, damping * weights, 1.0) for damping in _DAMPINGS
        )
        steps = [
            np.linalg.solve((design.T * curvature) @ design, neg_gradient)
            for curvature in curvatures
        ]
        losses = [
            _huber_loss(current_residuals - design @ step, delta) for step in steps
        ]
        if min(losses) >= loss:
            return (
                coef_change[0] - coef_change[1] * x_mean / x_std,
                coef_change[1] / x_std,
                loss,
                initial_loss,
            )
        coef_change = coef_change + steps[np.argmin(losses)]
        loss = min(losses)
    raise RuntimeError(f"a Huber line did not settle in {_MAX_STEPS} steps")


def _refit_all(x: pd.Series, residuals: pd.Series, delta: pd.Series) -> pd.DataFrame:
    fits = [_refit(*model) for model in zip(x, residuals, delta, strict=True)]
    return pd.DataFrame(
        fits, columns=["intercept", "slope", "loss", "least_squares_loss"]
    )


def huber_lines(models: DataFrame) -> DataFrame:
    """Refit each model under Huber loss, with ``delta`` fixed at twice its median absolute residual.

    A model has at most one day of bins, so each is solved within a single row.
    """
    refit_udf = F.pandas_udf(
        _refit_all,
        "intercept double, slope double, loss double, least_squares_loss double",
    )
    abs_residuals = F.sort_array(F.transform("residuals", F.abs))
    n = F.col("pairs")
    twice_median = F.get(abs_residuals, ((n - 1) / 2).cast("int")) + F.get(
        abs_residuals, (n / 2).cast("int")
    )
    return (
        with_residuals(models)
        .withColumn("delta", twice_median)
        .where(F.col("delta") > MIN_DELTA)
        .withColumn("refit", refit_udf("points.x", "residuals", "delta"))
        .select(
            "symbol",
            F.col("pairs").cast("int"),
            "delta",
            (F.col("intercept") + F.col("refit.intercept")).alias("intercept"),
            (F.col("slope") + F.col("refit.slope")).alias("slope"),
            "refit.loss",
            "refit.least_squares_loss",
        )
    )
