"""Tail probabilities, which Spark SQL lacks; accurate in relative terms down to the smallest doubles.

The continued fractions and the series are those of Abramowitz and Stegun, 6.5.29, 6.5.31 and 26.5.8, evaluated
from the last term to the first for a whole Arrow batch at once.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# With one shape fixed at 1/2, this many steps reach full precision for any degrees of freedom.
_BETA_ITERATIONS = 60


def _stirling_error(z: np.ndarray) -> np.ndarray:
    """``ln gamma(z)`` less Stirling's approximation, which stays small where ``ln gamma`` itself loses digits."""
    direct = (
        np.array([math.lgamma(v) for v in z])
        - (z - 0.5) * np.log(z)
        + z
        - math.log(2 * math.pi) / 2
    )
    return np.where(z < 50, direct, (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z)


def _student_tail(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    half, ratio = df / 2, t * t / df
    inside = 1 / (1 + ratio)
    outside = 1 / (1 + 1 / ratio)
    is_far = ratio * (half + 1) > 1.5
    a = np.where(is_far, half, 0.5)
    b = np.where(is_far, 0.5, half)
    x = np.where(is_far, inside, outside)
    fraction = 1.0
    for m in range(_BETA_ITERATIONS, -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 - odd / (1 + even / fraction)
    scale = (
        half * np.log1p(0.5 / half)
        - 0.5
        + _stirling_error(half + 0.5)
        - _stirling_error(half)
    )
    part = (
        np.exp(scale - half * np.log1p(ratio))
        * np.sqrt(half * outside / math.pi)
        / (a * fraction)
    )
    return np.where(is_far, part, 1 - part)


def _chi_squared_tail(statistic: np.ndarray, df: np.ndarray) -> np.ndarray:
    a, x = df / 2, statistic / 2
    series, fraction = 1.0, math.inf
    for k in range(100 + int(10 * math.sqrt(np.nanmax(a, initial=0))), 0, -1):
        series = 1 + series * x / (a + k)
        fraction = x + 2 * k - 1 - a + k * (a - k) / fraction
    front = np.exp(a * np.log(x / a) + (a - x) - _stirling_error(a)) * np.sqrt(
        a / (2 * math.pi)
    )
    return np.where(x < a + 1, 1 - front / a * series, front / fraction)


def _p_value_column(
    tail: Callable[[np.ndarray, np.ndarray], np.ndarray], statistic: str, df: str
) -> Column:
    def run(statistics: pa.Array, dfs: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            p = tail(
                statistics.to_numpy(zero_copy_only=False),
                dfs.to_numpy(zero_copy_only=False),
            )
        return pa.array(p, mask=np.isnan(p))

    run.__name__ = tail.__name__
    return F.arrow_udf(run, DoubleType())(
        F.expr(f"double({statistic})"), F.expr(f"double({df})")
    )


def student_p(t: str, df: str) -> Column:
    """The two-sided p-value of Student's ``t``; ``df`` need not be whole. Null if either is."""
    return _p_value_column(_student_tail, t, df)


def chi_squared_p(statistic: str, df: str) -> Column:
    """The upper tail probability of the chi-squared distribution."""
    return _p_value_column(_chi_squared_tail, statistic, df)


def normal_p(z: str) -> Column:
    """The two-sided p-value of a standard normal score."""
    return chi_squared_p(f"pow({z}, 2)", "1")
