"""P-values for t statistics and multiple testing correction."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Above this many degrees of freedom, the normal approximation is more accurate than the
# continued fraction.
_NORMAL_APPROX_MIN_DOF = 1e8
_MAX_TERMS = 20_000


def _log_beta_with_half(a: np.ndarray) -> np.ndarray:
    """Compute log B(a, 1/2) by the asymptotic series (DLMF 5.11.8), shifting ``a`` for accuracy."""
    shift = 24
    z = a + shift
    series = (
        0.5 * np.log(z)
        + np.polyval([17 / 14336, -1 / 640, 1 / 192, -1 / 8], z**-2.0) / z
    )
    shift_correction = math.prod(1 + 0.5 / (a + k) for k in range(shift))
    return math.lgamma(0.5) - series + np.log(shift_correction)


def normal_two_sided_p(z: np.ndarray) -> np.ndarray:
    """Compute two-sided p-values under the standard normal distribution (DLMF 7.6.2 and 7.9.1)."""
    x = np.abs(z) / math.sqrt(2)
    x_small = np.minimum(x, 2)
    x_large = np.maximum(x, 2)
    series, fraction = np.zeros_like(x), x_large
    for term in range(80, 0, -1):
        series = 1 + series * 2 * x_small**2 / (2 * term + 1)
        fraction = x_large + term / 2 / fraction
    density = np.exp(-x * x) / math.sqrt(math.pi)
    return np.where(x < 2, 1 - 2 * x_small * density * series, density / fraction)


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    unconverged = np.ones(len(x), bool)
    for term in range(1, _MAX_TERMS):
        m = term // 2
        numerator = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        coefficient = np.where(
            unconverged, numerator * x / ((a + term - 1) * (a + term)), 0
        )
        c = 1 + coefficient / c
        d = 1 / (1 + coefficient * d)
        value *= c * d
        unconverged &= np.abs(c * d - 1) > 1e-15
        if not unconverged.any():
            break
    return 1 / value


def student_t_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute two-sided p-values under Student's t distribution with ``dof`` degrees of freedom."""
    p_values = np.empty(len(t))
    use_normal = dof > _NORMAL_APPROX_MIN_DOF
    p_values[use_normal] = normal_two_sided_p(t[use_normal])
    t, nu = t[~use_normal], dof[~use_normal]
    half_nu = nu / 2
    x = nu / (nu + t * t)
    one_minus_x = t * t / (nu + t * t)
    prefactor = np.exp(
        -half_nu * np.log1p(t * t / nu) - _log_beta_with_half(half_nu)
    ) * np.sqrt(one_minus_x)

    # The continued fraction converges quickly on one side of the mode; use symmetry for the other.
    use_direct = x < (half_nu + 1) / (half_nu + 2.5)
    a = np.where(use_direct, half_nu, 0.5)
    b = np.where(use_direct, 0.5, half_nu)
    incomplete_beta = (
        prefactor
        * _beta_continued_fraction(a, b, np.where(use_direct, x, one_minus_x))
        / a
    )
    p_values[~use_normal] = np.where(use_direct, incomplete_beta, 1 - incomplete_beta)
    return p_values


def two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if either input is null."""

    @F.pandas_udf("double")
    def p_value_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
        not_null = t.notna() & dof.notna()
        p_values = student_t_two_sided_p(
            t[not_null].to_numpy(float), dof[not_null].to_numpy(float)
        )
        return pd.Series(p_values, index=t.index[not_null]).reindex(t.index)

    return p_value_udf(t, dof)


def with_q_value(df: DataFrame, comparison_cols: Sequence[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` of each non-null ``p_value`` within its comparison."""
    comparison_window = Window.partitionBy(*comparison_cols)
    desc_p_window = comparison_window.orderBy(F.desc_nulls_last("p_value"))
    num_tests = F.count("p_value").over(comparison_window)
    rank = num_tests - F.rank().over(desc_p_window) + 1
    scaled_df = df.withColumn(
        "q_value", F.try_divide(F.col("p_value") * num_tests, rank)
    )
    cumulative_min = F.least(F.min("q_value").over(desc_p_window), F.lit(1.0))
    return scaled_df.withColumn(
        "q_value", F.when(F.isnotnull("p_value"), cumulative_min)
    )
