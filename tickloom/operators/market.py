"""Market-wide regressions on 15-minute returns (``symbol``, ``slot``, ``r``)."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import in_overlapping_blocks
from tickloom.operators.regression import fit_lines
from tickloom.operators.returns import SLOTS_PER_DAY

LAGS = {"lag_15m": 1, "lag_30m": 2, "lag_45m": 3, "lag_24h": SLOTS_PER_DAY}
# Predictors are collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


def betas(returns: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the mean return of all other symbols.

    The leave-one-out mean is derived from the slot total minus the symbol's own return, avoiding a pairwise join.
    """
    market = returns.groupBy("slot").agg(
        F.sum("r").alias("total"), F.count("symbol").alias("symbols")
    )
    peer_mean = F.try_divide(F.col("total") - F.col("r"), F.col("symbols") - 1)
    observations = lookup_join(returns, market, ["slot"], "inner").withColumns(
        {"x": peer_mean, "y": F.col("r")}
    )
    return (
        fit_lines(observations, ["symbol"])
        .filter(F.col("pairs") > 0)
        .select(
            "symbol",
            "pairs",
            F.col("intercept").alias("alpha"),
            F.col("slope").alias("beta"),
            "r_squared",
        )
    )


def lagged_returns(returns: DataFrame, lags: Mapping[str, int]) -> DataFrame:
    """Add one column per named lag: the symbol's return exactly that many 15-minute slots earlier, or null."""
    max_lag = max(lags.values())
    block_window = Window.partitionBy("symbol", "block").orderBy("slot")
    return (
        in_overlapping_blocks(returns, F.col("slot"), width=10 * max_lag, reach=max_lag)
        .withColumns(
            {
                name: F.max("r").over(block_window.rangeBetween(-lag, -lag))
                for name, lag in lags.items()
            }
        )
        .filter(~F.col("borrowed"))
        .drop("block", "borrowed")
    )


def _solve(moments: Row, num_variables: int) -> tuple[list[float | None], float | None]:
    """Solve for the intercept, slopes and R squared from ``moments``. The last variable is the response."""
    undetermined = [None] * num_variables, None
    if moments.observations < num_variables or not moments.all_vary:
        return undetermined
    upper_cov = np.zeros((num_variables, num_variables))
    upper_cov[np.triu_indices(num_variables)] = moments.covariances
    std_devs = np.sqrt(upper_cov.diagonal())
    correlations = (upper_cov + np.triu(upper_cov, 1).T) / np.outer(std_devs, std_devs)
    predictor_corr = correlations[:-1, :-1]
    response_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] < _RANK_TOLERANCE:
        return undetermined
    standardised_slopes = np.linalg.solve(predictor_corr, response_corr)
    slopes = standardised_slopes * std_devs[-1] / std_devs[:-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [float(intercept), *slopes.tolist()], float(
        standardised_slopes @ response_corr
    )


def pooled_lag_model(returns: DataFrame, lags: Mapping[str, int] = LAGS) -> DataFrame:
    """Fit a pooled least-squares regression of all symbols' returns on their own lags, returning one row per term.

    A single aggregation reduces all observations to their covariances; only that row is collected to the driver.
    """
    variables = [*lags, "r"]
    pairs = combinations_with_replacement(variables, 2)
    observations = lagged_returns(returns, lags).dropna()
    moments = observations.agg(
        F.count("*").alias("observations"),
        F.least(*[F.max(name) > F.min(name) for name in variables]).alias("all_vary"),
        F.array(*[F.avg(name) for name in variables]).alias("means"),
        F.array(*[F.covar_pop(*pair) for pair in pairs]).alias("covariances"),
    ).first()
    coefficients, r_squared = _solve(moments, len(variables))
    terms = pa.table(
        {"term": ["const", *lags], "coefficient": pa.array(coefficients, pa.float64())}
    )
    metrics = {
        "observations": F.lit(moments.observations).cast("bigint"),
        "r_squared": F.lit(r_squared).cast("double"),
    }
    return returns.sparkSession.createDataFrame(terms).withColumns(metrics)
