"""Tail probabilities and test statistics for regression summaries."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-9
# Minimum sample size for the omnibus test's approximations.
OMNIBUS_MIN_COUNT = 8
_BISECTION_ITERATIONS = 48


def _t_central_probability(theta: Column, dof: Column) -> Column:
    """Compute P(|T| <= t) for ``theta = atan(t / sqrt(dof))`` using the finite series in Abramowitz & Stegun 26.7.3-4."""
    parity = dof % 2
    sine = F.sin(theta)
    cosine = F.cos(theta)
    powers = F.when(dof > 1, F.sequence(dof - 2, parity, F.lit(-2))).otherwise(
        F.array()
    )
    series = F.aggregate(
        powers,
        F.lit(0.0),
        lambda acc, power: 1 + acc * cosine**2 * (power + 1) / (power + 2),
    )
    return F.when(
        parity == 1, (theta + sine * cosine * series) * 2 / math.pi
    ).otherwise(sine * series)


def zero_small_p_value(p_value: Column) -> Column:
    """Replace p-values below ``MIN_P_VALUE`` with 0, as they are too small to be meaningful."""
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value P(|T| >= |t|) for Student's t with integer degrees of freedom ``dof``."""
    return zero_small_p_value(
        1 - _t_central_probability(F.atan(F.abs(t) / F.sqrt(dof)), dof)
    )


def t_critical_value(dof: Column, confidence: float) -> Column:
    """Use bisection to find the critical value t where P(|T| <= t) equals ``confidence``."""

    def update_lower_bound(low: Column, step: Column) -> Column:
        return F.when(
            _t_central_probability(low + step, dof) <= confidence, low + step
        ).otherwise(low)

    steps = F.transform(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), lambda i: math.pi / 2 / 2**i
    )
    return F.aggregate(
        steps, F.lit(0.0), update_lower_bound, lambda theta: F.tan(theta) * F.sqrt(dof)
    )


def chi_square_2_p(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with two degrees of freedom."""
    return zero_small_p_value(F.exp(-statistic / 2))


def jarque_bera(n: Column, skew: Column, kurtosis: Column) -> Column:
    """Compute the Jarque-Bera normality statistic; ``kurtosis`` is 3 for a normal distribution."""
    return n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)


def _skewness_score(n: Column, skew: Column) -> Column:
    """Transform sample skewness to a z-score (D'Agostino, 1970)."""
    standardised = skew * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = F.sqrt(2 * (beta2 - 1)) - 1
    return F.asinh(standardised * F.sqrt((w_squared - 1) / 2)) / F.sqrt(
        F.log(w_squared) / 2
    )


def _kurtosis_score(n: Column, kurtosis: Column) -> Column:
    """Transform sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / F.sqrt(variance)
    sqrt_beta1 = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + F.sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = F.cbrt(
        F.try_divide(1 - 2 / shape, 1 + standardised * F.sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) / F.sqrt(2 / (9 * shape))


def omnibus(n: Column, skew: Column, kurtosis: Column) -> Column:
    """Compute the D'Agostino-Pearson normality statistic, or null if ``n`` is below ``OMNIBUS_MIN_COUNT``."""
    n = n.cast("double")
    return F.when(
        n >= OMNIBUS_MIN_COUNT,
        _skewness_score(n, skew) ** 2 + _kurtosis_score(n, kurtosis) ** 2,
    )
