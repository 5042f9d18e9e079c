"""Power analysis: the probability of detecting gait asymmetry, by walk duration and number of trials."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXES, PAIR_KEYS
from evenstep.functions.sql import pivot_axes, double, double_array, named_exprs
from evenstep.operators.slices import VALUES_PER_COVERED_SLICE
from evenstep.settings import SAMPLE_RATE_HZ, STANDARD, Protocol

WALK_SECONDS = (40, 60, 120, 300, 600)
TRIAL_COUNTS = (1, 2, 3, 5)


def _log_miss_weight(j: int, half_df: int, q: float) -> float:
    """Return the log probability that a negative binomial count with shape j + 1/2 is below ``half_df`` - j."""
    i = np.arange(1, half_df - j)
    return (j + 0.5) * math.log1p(-q) + np.logaddexp.reduce(
        np.append(0, np.log(q * (i + j - 0.5) / i).cumsum())
    )


def t_test_power(effect_size: str, n_slices: int, alpha: float) -> str:
    """Return a SQL expression for the power of a two-sided t-test at level ``alpha`` with ``n_slices`` per foot.

    The degrees of freedom, 2m, are even, so the noncentral t distribution reduces to a finite sum. With critical
    value c and q = 2m / (2m + c^2), the type II error rate is the sum over j < m of the Poisson probability of j
    times a weight independent of the effect size. The Poisson mean is q/2 times the squared noncentrality.
    """
    half_df, low, high = n_slices - 1, 0.0, 1.0
    for _ in range(60):
        q = (low + high) / 2
        low, high = (
            (q, high)
            if _log_miss_weight(0, half_df, q) > math.log1p(-alpha)
            else (low, q)
        )
    log_weights = double_array(
        _log_miss_weight(j, half_df, q) - math.lgamma(j + 1) for j in range(half_df)
    )
    poisson_mean = (
        f"greatest(pow({effect_size}, 2) * {double(n_slices * q / 4)}, 1e-300d)"
    )
    terms = f"transform({log_weights}, (weight, j) -> exp(weight + j * ln({poisson_mean}) - {poisson_mean}))"
    return f"1 - aggregate({terms}, 0d, (sum, term) -> sum + term)"


def plan_protocols(
    indices: DataFrame,
    walk_seconds: Sequence[int] = WALK_SECONDS,
    trial_counts: Sequence[int] = TRIAL_COUNTS,
    protocol: Protocol = STANDARD,
) -> DataFrame:
    """Estimate the mean probability of flagging each axis, or any axis, as asymmetric, by duration and trial count.

    Each pair in ``indices`` with an ``effect_size`` on all axes represents a subject with that true effect. An axis is
    flagged only if all trials are significant. Axes are assumed independent. With no pairs, the probabilities are null.
    """
    axes = [axis.lower() for axis in AXES]
    power_exprs, aggregates, stack_rows = {}, {}, []
    for seconds in walk_seconds:
        n_slices = (
            seconds * SAMPLE_RATE_HZ - protocol.head_rows - protocol.tail_values
        ) // VALUES_PER_COVERED_SLICE
        if n_slices < 2:
            raise ValueError(f"a walk of {seconds} s is too short to be tested")
        for axis in axes:
            power_exprs[f"{axis}_{seconds}"] = t_test_power(
                f"d_{axis}", n_slices, protocol.verdict_limits[axis.upper()]
            )
        for n_trials in trial_counts:
            flag_probs = [f"pow({axis}_{seconds}, {n_trials})" for axis in axes]
            flag_probs.append(
                f"1 - {' * '.join(f'(1 - {prob})' for prob in flag_probs)}"
            )
            means = {
                f"mean_{len(aggregates) + i}": f"avg({prob})"
                for i, prob in enumerate(flag_probs)
            }
            aggregates |= means
            stack_rows.append(f"{seconds}, {n_trials}, n_pairs, {', '.join(means)}")
    effects = pivot_axes("d", "effect_size")
    pair_powers = (
        indices.groupBy(*PAIR_KEYS)
        .agg(*named_exprs(**effects))
        .dropna(subset=list(effects))
        .select(*named_exprs(**power_exprs))
    )
    columns = ", ".join(
        [
            "walk_s",
            "n_trials",
            "n_pairs",
            *(f"flagged_{suffix}" for suffix in (*axes, "any")),
        ]
    )
    summary = pair_powers.agg(*named_exprs(n_pairs="count(*)", **aggregates))
    return summary.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"
    )
