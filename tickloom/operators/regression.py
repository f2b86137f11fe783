"""Per-group ordinary least squares (OLS) regression of ``y`` on ``x``, with summary statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.distributions import (
    chi_square_2_p,
    jarque_bera,
    omnibus,
    t_critical_value,
    t_two_sided_p,
)

LINE_COLUMNS = ["intercept", "slope", "r_squared"]
MIN_PAIRS = 3
# A variable whose range is within this tolerance is treated as constant.
CONSTANT_TOLERANCE = 1e-9
# Above this R squared the residuals are rounding noise, so tests on them are meaningless.
EXACT_FIT_THRESHOLD = 1 - 1e-12


def fit_lines(points: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Fit one line per group to the rows with non-null ``x`` and ``y``, in a single aggregation.

    Returns ``pairs``, the ``LINE_COLUMNS`` (null with too few pairs or a constant variable), the moments
    ``mean_x``, ``sxx`` and ``syy``, and any ``extra_aggs``.
    """
    is_complete = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(is_complete, F.col("x"))
    y = F.when(is_complete, F.col("y"))
    n = F.count(x)
    moments = points.groupBy(*keys).agg(
        n.alias("pairs"),
        F.least(F.max(x) - F.min(x), F.max(y) - F.min(y)).alias("narrowest"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (n * F.var_pop(x)).alias("sxx"),
        (n * F.var_pop(y)).alias("syy"),
        (n * F.covar_pop(x, y)).alias("sxy"),
        *extra_aggs,
    )
    can_fit = (F.col("pairs") >= MIN_PAIRS) & (F.col("narrowest") > CONSTANT_TOLERANCE)
    slope = F.when(can_fit, F.try_divide("sxy", "sxx"))
    line_columns = {
        "intercept": F.col("mean_y") - slope * F.col("mean_x"),
        "slope": slope,
        "r_squared": F.try_divide(slope * F.col("sxy"), "syy"),
    }
    return moments.withColumns(line_columns).drop("narrowest", "mean_y", "sxy")


def collect_points() -> Column:
    """Return an aggregate for ``fit_lines`` that collects a day's bins into a sorted ``points`` array.

    The functions below take models with this column, one row per symbol, and need no further shuffle.
    """
    return F.array_sort(F.collect_list(F.struct("pair_no", "y_bin", "x", "y"))).alias(
        "points"
    )


def fitted_values(models: DataFrame) -> DataFrame:
    """Explode each fitted model into one row per point, with its fitted value and residual."""
    return (
        models.filter(F.col("slope").isNotNull())
        .select("*", F.inline("points"))
        .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("x"))
        .withColumn("residual", F.col("y") - F.col("fitted"))
        .drop("points")
    )


def with_residuals(models: DataFrame) -> DataFrame:
    """Filter to fitted models and add a ``residuals`` array in the same order as ``points``."""
    residuals = F.transform(
        "points",
        lambda point: point["y"] - (F.col("intercept") + F.col("slope") * point["x"]),
    )
    return models.filter(F.col("slope").isNotNull()).withColumn("residuals", residuals)


def _power_sum(values: Column | str, power: int) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value**power)


def _inexact_fits(models: DataFrame) -> DataFrame:
    """Filter to models whose residuals can be tested and add ``ssr``, the sum of squared residuals."""
    return with_residuals(
        models.filter(F.col("r_squared") <= EXACT_FIT_THRESHOLD)
    ).withColumn("ssr", _power_sum("residuals", 2))


def coefficient_tests(models: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute the standard error, t-test and confidence interval of each intercept (``const``) and slope (``sr``)."""
    n, sxx = F.col("pairs"), F.col("sxx")
    variance = F.col("ssr") / (n - 2)
    terms = F.stack(
        F.lit(2),
        *(
            F.lit("const"),
            F.col("intercept"),
            F.sqrt(variance * (1 / n + F.col("mean_x") ** 2 / sxx)),
        ),
        *(F.lit("sr"), F.col("slope"), F.sqrt(variance / sxx)),
    )
    coefficient = F.col("coefficient")
    margin = F.col("std_error") * F.col("critical_t")
    return (
        _inexact_fits(models)
        .withColumn("critical_t", t_critical_value(n - 2, confidence))
        .select(
            "symbol",
            "pairs",
            "critical_t",
            terms.alias("term", "coefficient", "std_error"),
        )
        .withColumn("t_value", coefficient / F.col("std_error"))
        .withColumn("p_value", t_two_sided_p(F.col("t_value"), n - 2))
        .withColumns({"ci_low": coefficient - margin, "ci_high": coefficient + margin})
        .drop("pairs", "critical_t")
    )


def fit_quality(models: DataFrame) -> DataFrame:
    """Compute each model's R squared, F-test, log-likelihood and information criteria."""
    n, ssr = F.col("pairs"), F.col("ssr")
    f_value = F.col("slope") ** 2 * F.col("sxx") * (n - 2) / ssr
    log_likelihood = -n / 2 * (math.log(2 * math.pi) + F.log(ssr / n) + 1)
    fits = _inexact_fits(models).withColumn("f_value", f_value)
    return fits.select(
        "symbol",
        n.cast("int").alias("observations"),
        F.lit(1).alias("df_model"),
        (n - 2).cast("int").alias("df_residual"),
        "r_squared",
        (1 - ssr / F.col("syy") * (n - 1) / (n - 2)).alias("adj_r_squared"),
        "f_value",
        # With one predictor, the F-statistic is the square of the slope's t-statistic.
        t_two_sided_p(F.sqrt("f_value"), n - 2).alias("f_p_value"),
        log_likelihood.alias("log_likelihood"),
        (4 - 2 * log_likelihood).alias("aic"),
        (2 * F.log(n) - 2 * log_likelihood).alias("bic"),
    )


def _condition_number() -> Column:
    """Return the condition number of the design matrix.

    For numerical stability, the smaller eigenvalue of X'X is taken as the determinant divided by the larger one.
    """
    n = F.col("pairs")
    mean_x = F.col("mean_x")
    sxx = F.col("sxx")
    sum_squares = sxx + n * mean_x**2
    max_eigenvalue = (n + sum_squares) / 2 + F.hypot((n - sum_squares) / 2, n * mean_x)
    return max_eigenvalue / F.sqrt(n * sxx)


def residual_diagnostics(models: DataFrame) -> DataFrame:
    """Compute each model's residual normality tests, Durbin-Watson statistic and condition number."""
    n = F.col("pairs")
    skew = F.col("skew")
    kurtosis = F.col("kurtosis")
    variance = F.col("ssr") / n
    diffs = F.zip_with(
        F.slice("residuals", 2, n - 1),
        F.slice("residuals", 1, n - 1),
        lambda curr, prev: curr - prev,
    )
    return (
        _inexact_fits(models)
        .withColumn("skew", _power_sum("residuals", 3) / n / variance**1.5)
        .withColumn("kurtosis", _power_sum("residuals", 4) / n / variance**2)
        .withColumns(
            {
                "jarque_bera": jarque_bera(n, skew, kurtosis),
                "omnibus": omnibus(n, skew, kurtosis),
            }
        )
        .select(
            "symbol",
            "skew",
            "kurtosis",
            "jarque_bera",
            chi_square_2_p(F.col("jarque_bera")).alias("jarque_bera_p"),
            "omnibus",
            chi_square_2_p(F.col("omnibus")).alias("omnibus_p"),
            (_power_sum(diffs, 2) / F.col("ssr")).alias("durbin_watson"),
            _condition_number().alias("condition_number"),
        )
    )
