"""Tests comparing regression statistics with matrix algebra, numerical integration and Spark ML references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx

from tests.comparison import run_sql_to_pandas, to_sorted_pandas
from tickloom.functions.distributions import omnibus, t_critical_value, t_two_sided_p
from tickloom.operators.market import pooled_lag_model
from tickloom.operators.regression import (
    coefficient_tests,
    fit_lines,
    fit_quality,
    collect_points,
)
from tickloom.plans import market, regression
from tickloom.plans.market_sql import BIN_RETURNS
from tickloom.plans.regression_sql import FITTED_VALUES

NODES, WEIGHTS = np.polynomial.legendre.leggauss(400)


def reference_t_p_value(t: float, dof: int) -> float:
    """Compute P(|T| >= |t|) by integrating Student's t density with the substitution theta = atan(t / sqrt(dof))."""
    lower_bound = math.atan(abs(t) / math.sqrt(dof))
    half_width = (math.pi / 2 - lower_bound) / 2
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    p_value = (
        2
        * scale
        * half_width
        * WEIGHTS
        @ np.cos(lower_bound + half_width * (NODES + 1)) ** (dof - 1)
    )
    return p_value if p_value >= 1e-9 else 0.0


def least_squares_fits(data_dir: str) -> dict[str, tuple]:
    """Return the OLS design matrix, y, coefficients and residuals for each symbol, excluding perfect fits."""
    fits = {}
    for symbol, points in (
        run_sql_to_pandas(FITTED_VALUES, data_dir)
        .sort_values("pair_no")
        .groupby("symbol")
    ):
        design = np.column_stack([np.ones(len(points)), points.x])
        y = points.y.to_numpy()
        coefficients = np.linalg.lstsq(design, y)[0]
        residuals = y - design @ coefficients
        if residuals.var() / y.var() >= 1e-12:
            fits[symbol] = design, y, coefficients, residuals
    assert fits
    return fits


def fit_series_models(spark, **series: list[tuple[float, float]]):
    rows = [
        (symbol, i, i, x, y)
        for symbol, points in series.items()
        for i, (x, y) in enumerate(points)
    ]
    points = spark.createDataFrame(
        pd.DataFrame(rows, columns=["symbol", "pair_no", "y_bin", "x", "y"])
    )
    return points, fit_lines(points, ["symbol"], collect_points())


def test_t_distribution(spark):
    cases = pd.DataFrame(
        [(t, n) for t in (0.0, 0.3, -2.0, 6.0, 1e5) for n in (1, 2, 3, 4, 25, 94, 1437)]
    )
    t, dof = F.col("t"), F.col("degrees")
    cases_df = spark.createDataFrame(cases, ["t", "degrees"])
    for row in cases_df.select(
        "*", t_two_sided_p(t, dof), t_critical_value(dof, 0.95)
    ).collect():
        assert row[2] == approx(
            reference_t_p_value(row.t, row.degrees), rel=1e-6, abs=0
        )
        assert reference_t_p_value(row[3], row.degrees) == approx(0.05, rel=1e-9)


def test_coefficient_table_matches_spark_ml(spark):
    points_df, models_df = fit_series_models(
        spark, A=[(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 4.0)]
    )
    features_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        points_df
    )
    summary = LinearRegression(labelCol="y", solver="normal").fit(features_df).summary
    result = to_sorted_pandas(coefficient_tests(models_df), "term")
    assert list(result.coefficient) == approx([1.5, 0.8])
    assert list(result.std_error) == approx(summary.coefficientStandardErrors[::-1])
    assert list(result.p_value) == approx(summary.pValues[::-1])


def test_summary_excludes_perfect_fits_and_constant_or_short_series(spark):
    _, models_df = fit_series_models(
        spark,
        exact=[(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)],
        constant=[(1.0, 3.0), (1.0, 5.0), (1.0, 6.0)],
        short=[(1.0, 3.0), (2.0, 4.0)],
        usable=[(1.0, 3.0), (2.0, 4.0), (3.0, 3.0)],
    )
    assert [
        (row.symbol, row.f_p_value) for row in fit_quality(models_df).collect()
    ] == [("usable", approx(1))]


def test_coefficient_tests(spark, data_dir):
    result = to_sorted_pandas(
        regression.regression_coefficient_tests(spark, data_dir)
    ).set_index(["symbol", "term"])
    fits = least_squares_fits(data_dir)
    assert len(result) == 2 * len(fits)
    for symbol, (design, y, coefficients, residuals) in fits.items():
        dof = len(y) - 2
        std_errors = np.sqrt(
            np.linalg.inv(design.T @ design).diagonal() * (residuals @ residuals) / dof
        )
        for term, coefficient, std_error in zip(
            ("const", "sr"), coefficients, std_errors, strict=True
        ):
            *stats, ci_lower, ci_upper = result.loc[symbol, term]
            assert stats == approx(
                [
                    coefficient,
                    std_error,
                    coefficient / std_error,
                    reference_t_p_value(coefficient / std_error, dof),
                ]
            )
            assert (ci_lower + ci_upper) / 2 == approx(coefficient)
            assert ci_lower < ci_upper and reference_t_p_value(
                (ci_upper - coefficient) / std_error, dof
            ) == approx(0.05)


def test_fit_quality(spark, data_dir):
    result = to_sorted_pandas(
        regression.regression_fit_quality(spark, data_dir)
    ).set_index("symbol")
    fits = least_squares_fits(data_dir)
    assert len(result) == len(fits)
    for symbol, (_, y, _, residuals) in fits.items():
        n, variance = len(y), residuals.var()
        f_value = (y.var() - variance) / variance * (n - 2)
        log_likelihood = np.log(
            np.exp(-(residuals**2) / 2 / variance) / np.sqrt(2 * np.pi * variance)
        ).sum()
        r_squared_values = 1 - variance / y.var(), 1 - residuals.var(ddof=2) / y.var(
            ddof=1
        )
        information_criteria = (
            4 - 2 * log_likelihood,
            2 * math.log(n) - 2 * log_likelihood,
        )
        expected = [
            n,
            1,
            n - 2,
            *r_squared_values,
            f_value,
            reference_t_p_value(math.sqrt(f_value), n - 2),
            log_likelihood,
            *information_criteria,
        ]
        assert list(result.loc[symbol]) == approx(expected)


def test_residual_diagnostics(spark, data_dir):
    result = to_sorted_pandas(
        regression.regression_residual_diagnostics(spark, data_dir)
    ).set_index("symbol")
    fits = least_squares_fits(data_dir)
    assert len(result) == len(fits)
    for symbol, (design, y, _, residuals) in fits.items():
        skew, kurtosis = (
            ((residuals / residuals.std()) ** power).mean() for power in (3, 4)
        )
        jarque_bera = len(y) * (skew**2 / 6 + (kurtosis - 3) ** 2 / 24)
        expected = {
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": jarque_bera,
            "jarque_bera_p": math.exp(-jarque_bera / 2),
            "durbin_watson": (np.diff(residuals) ** 2).sum() / (residuals @ residuals),
            "condition_number": np.linalg.cond(design),
        }
        assert dict(result.loc[symbol, list(expected)]) == approx(
            expected, rel=1e-6, abs=1e-9
        )
        assert math.isnan(result.omnibus[symbol]) == (len(y) < 8)


def test_omnibus_of_normal_samples_follows_chi_square(spark):
    samples = np.random.default_rng(0).standard_normal((40_000, 50))
    z_scores = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    moments_df = spark.createDataFrame(
        pd.DataFrame({"s": (z_scores**3).mean(axis=1), "k": (z_scores**4).mean(axis=1)})
    )
    statistic = to_sorted_pandas(
        moments_df.select(omnibus(F.lit(50), F.col("s"), F.col("k")).alias("value"))
    ).value
    assert statistic.mean() == approx(2, abs=0.05)
    assert (statistic > 5.991).mean() == approx(0.05, abs=0.01)


def test_omnibus_matches_published_example(spark):
    """Check the cholesterol example from D'Agostino, Belanger and D'Agostino (1990). Its moments are rounded."""
    assert spark.range(1).select(omnibus(F.lit(62), F.lit(1.02), F.lit(4.58))).first()[
        0
    ] == approx(14.75, abs=0.1)


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    return np.where(
        abs(residuals) <= delta, residuals**2 / 2, delta * (abs(residuals) - delta / 2)
    ).sum()


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    result = to_sorted_pandas(
        regression.robust_day_pair_regression(spark, data_dir)
    ).set_index("symbol")
    points_by_symbol = dict(
        list(run_sql_to_pandas(FITTED_VALUES, data_dir).groupby("symbol"))
    )
    assert set(result.index) == {
        symbol
        for symbol, points in points_by_symbol.items()
        if 2 * points.residual.abs().median() > 1e-9
    }
    for fit in result.itertuples():
        points = points_by_symbol[fit.Index]
        delta = 2 * points.residual.abs().median()
        residuals = points.y - fit.intercept - fit.slope * points.x
        losses = huber_loss(residuals, delta), huber_loss(points.residual, delta)
        assert (fit.pairs, fit.delta, fit.loss, fit.least_squares_loss) == approx(
            (len(points), delta, *losses)
        )
        # The Huber loss is convex, so a zero gradient implies a global minimum.
        influence = residuals.clip(-delta, delta) / delta
        assert (
            influence.mean(),
            (influence * points.x).mean() / points.x.std(),
        ) == approx((0, 0), abs=1e-6)


def test_pooled_lag_regression(spark, data_dir):
    returns = run_sql_to_pandas(BIN_RETURNS, data_dir)
    return_lookup = {
        (symbol, start): r for symbol, start, r in returns.itertuples(index=False)
    }
    lags = [pd.Timedelta(minutes=minutes) for minutes in (15, 30, 45, 1440)]
    rows = [
        [r, 1, *(return_lookup.get((symbol, start - lag)) for lag in lags)]
        for (symbol, start), r in return_lookup.items()
    ]
    observations = np.array([row for row in rows if None not in row])
    coefficients, (ssr,), *_ = np.linalg.lstsq(observations[:, 1:], observations[:, 0])

    result = to_sorted_pandas(market.pooled_lag_regression(spark, data_dir)).set_index(
        "term"
    )
    assert list(
        result.coefficient[["const", "lag_15m", "lag_30m", "lag_45m", "lag_24h"]]
    ) == approx(coefficients)
    assert list(result.observations) == [len(observations)] * 5
    assert list(result.r_squared) == approx(
        [1 - ssr / len(observations) / observations[:, 0].var()] * 5
    )


@pytest.mark.parametrize(
    "count, r", [(50, "sin(id * id)"), (300, "0.01d"), (300, "id % 2 / 100")]
)
def test_pooled_model_without_a_unique_solution_is_null(spark, count, r):
    model_df = pooled_lag_model(
        spark.range(count).selectExpr("'A' AS symbol", "id AS slot", f"{r} AS r")
    )
    assert [row[1:] for row in model_df.collect()] == [
        (None, max(count - 96, 0), None)
    ] * 5
