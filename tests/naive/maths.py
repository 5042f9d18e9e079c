"""Low-pass filter and statistical tests, implemented directly from their mathematical definitions."""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence


def group_by_key(items: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return dict(groups)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def mean(values: Sequence[float]) -> float | None:
    if not values:
        return None
    return values[0] if min(values) == max(values) else statistics.fmean(values)


def squares(values: Sequence[float]) -> float:
    mean_value = mean(values)
    return math.fsum((value - mean_value) ** 2 for value in values)


def variance(values: Sequence[float]) -> float:
    return squares(values) / (len(values) - 1)


def thresholded_variance(values: Sequence[float]) -> float:
    return 0.0 if variance(values) < 1e-12 else variance(values)


def stdev(values: Sequence[float]) -> float | None:
    return math.sqrt(variance(values)) if len(values) > 1 else None


def compute_symmetry_index(left: float, right: float) -> float | None:
    return safe_divide(200 * (left - right), left + right)


def forward_filter(values: Sequence[float], cutoff: float) -> list[float]:
    k = math.tan(math.pi * cutoff / 2)
    d = 1 + 2 * k + 2 * k**2 + k**3
    a1 = (-3 - 2 * k + 2 * k**2 + 3 * k**3) / d
    a2 = (3 - 2 * k - 2 * k**2 + 3 * k**3) / d
    a3 = (-1 + 2 * k - 2 * k**2 + k**3) / d
    x = [values[0]] * 3 + list(values)
    y = [values[0]] * 3
    for i in range(3, len(x)):
        y.append(
            k**3 / d * (x[i] + 3 * x[i - 1] + 3 * x[i - 2] + x[i - 3])
            - a1 * y[-1]
            - a2 * y[-2]
            - a3 * y[-3]
        )
    return y[3:]


def zero_phase_filter(x: Sequence[float], cutoff: float) -> list[float]:
    padded = (
        [2 * x[0] - x[k] for k in range(12, 0, -1)]
        + list(x)
        + [2 * x[-1] - x[-1 - k] for k in range(1, 13)]
    )
    return forward_filter(forward_filter(padded, cutoff)[::-1], cutoff)[::-1][12:-12]


def slice_variances(values: Sequence[float], size: int = 20) -> list[float]:
    return [
        thresholded_variance(values[i : i + size])
        for i in range(0, len(values) - 1, size)
    ]


def _incomplete_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    total, term, k = 0.0, 1.0, 0
    while term > 1e-18 * total:
        total = total + term
        term = term * x * (a + b + k) / (a + 1 + k)
        k = k + 1
    return (
        total
        / a
        * math.exp(
            a * math.log(x)
            + b * math.log(one_minus_x)
            + math.lgamma(a + b)
            - math.lgamma(a)
            - math.lgamma(b)
        )
    )


def student_p(t: float, dof: float) -> float:
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    if abs(t) > 3:
        return _incomplete_beta(x, one_minus_x, dof / 2, 0.5)
    return 1 - _incomplete_beta(one_minus_x, x, 0.5, dof / 2) if one_minus_x else 1.0


def t_test(left: Sequence[float], right: Sequence[float]) -> tuple:
    """Return the degrees of freedom, t-statistic and two-sided p-value of a pooled two-sample t-test."""
    dof = len(left) + len(right) - 2
    if not left or not right or dof < 1:
        return None, None, None
    mean_diff = mean(left) - mean(right)
    pooled_variance = (squares(left) + squares(right)) / dof
    if pooled_variance == 0:
        return dof, None, 0.0 if mean_diff else None
    t = mean_diff / math.sqrt(pooled_variance * (1 / len(left) + 1 / len(right)))
    return dof, t, student_p(t, dof)


def find_decreasing_root(func, low: float, high: float) -> float:
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) > 0 else (low, mid)
    return low
