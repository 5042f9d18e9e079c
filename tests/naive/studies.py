"""Reference implementations of the queries over labelled studies."""

import math
from itertools import product
from statistics import median

import numpy as np

from tests.naive.core import VERDICT_THRESHOLDS, outcome, ttest_pvalue
from tests.naive.maths import (
    find_decreasing_root,
    group_by_key,
    mean,
    safe_divide,
    slice_variances,
    squares,
    stdev,
    student_p,
    t_test,
    variance,
)
from tests.naive.statistics import symmetry_index
from tests.naive.tables import AXES

COHORTS = ("normal", "injury")
ALPHAS = sorted(
    float(f"{digit}e-{power}") for digit in (1, 2, 5) for power in range(1, 13)
)


def pair_pvalues(tables) -> dict[tuple, list]:
    """Return the three per-axis p-values for each (study, cohort, pair number)."""
    return group_by_key((test[:3], test[-1]) for test in ttest_pvalue(tables))


def _abs_indices_by_cohort(tables):
    rows = (
        row
        for row in symmetry_index(tables)
        if row[0] == "study" and row[8] is not None
    )
    for key, values in group_by_key(
        ((row[1], row[5]), (row[2], abs(row[8]))) for row in rows
    ).items():
        yield key, *(
            [abs_index for label, abs_index in values if label == cohort]
            for cohort in COHORTS
        )


def cutoff_sweep(tables):
    for cohort, axis, pct in product(COHORTS, AXES, (10, 20, 35, 50, 70, 90)):
        if recordings := [
            r for r in tables.labelled if r.cohort == cohort and r.trimmed(axis)
        ]:
            raw = [[value for _, value in r.trimmed(axis)] for r in recordings]
            filtered = [r.filtered(axis, cutoff=pct / 100) for r in recordings]
            sq_residuals = [
                (a - b) ** 2
                for before, after in zip(raw, filtered)
                for a, b in zip(before, after)
            ]
            variance_retained = safe_divide(
                sum(map(squares, filtered)), sum(map(squares, raw))
            )
            yield cohort, axis, pct, len(raw), len(sq_residuals), math.sqrt(
                mean(sq_residuals)
            ), variance_retained


def trim_and_slice_sweep(tables):
    pairs = [feet for study in tables.studies for _, *feet in study.pairs("trial")]
    for trim, slice_size, cohort, axis in product(
        (50, 80, 120), (20, 50, 100), COHORTS, AXES
    ):
        samples = (
            [slice_variances(f.filtered(axis, trim), slice_size)[:-1] for f in feet]
            for feet in pairs
            if feet[0].cohort == cohort
        )
        p_values = [
            p for _, _, p in (t_test(*feet) for feet in samples) if p is not None
        ]
        n_significant = sum(p <= 0.05 for p in p_values)
        yield trim, slice_size, cohort, axis, len(p_values), n_significant, safe_divide(
            n_significant, len(p_values)
        )


def threshold_roc(tables):
    p_values = group_by_key(
        ((test[3], test[1]), test[-1])
        for test in ttest_pvalue(tables)
        if test[-1] is not None
    )
    for axis, (step, alpha) in product(AXES, enumerate(ALPHAS, start=1)):
        normal, injury = (p_values.get((axis, cohort), []) for cohort in COHORTS)
        true_pos, false_pos = (
            sum(p <= alpha for p in cohort) for cohort in (injury, normal)
        )
        rates = safe_divide(true_pos, len(injury)), safe_divide(
            len(normal) - false_pos, len(normal)
        )
        yield axis, step, alpha, len(injury), len(normal), true_pos, false_pos, *rates


def cohort_power_spectrum(tables):
    j = np.arange(64)
    hann_dft = np.exp(-2j * np.pi * np.outer(np.arange(33), j) / 64) * (
        0.5 - 0.5 * np.cos(2 * np.pi * j / 64)
    )
    for cohort, side, axis in product(COHORTS, "LR", AXES):
        series = (
            np.array([v for _, v in r.trimmed(axis)])
            for r in tables.labelled
            if (r.cohort, r.side) == (cohort, side)
        )
        if segments := [
            values[i : i + 64]
            for values in series
            for i in range(0, len(values) - 63, 32)
        ]:
            power = np.mean(
                [
                    np.abs(hann_dft @ (segment - segment.mean())) ** 2 / 24
                    for segment in segments
                ],
                axis=0,
            )
            for k in range(33):
                yield (
                    cohort,
                    side,
                    axis,
                    k,
                    k * 10 / 64,
                    len(segments),
                    power[k],
                    safe_divide(power[: k + 1].sum(), power.sum()),
                )


def verdict_confusion(tables):
    for (study, cohort), outcomes in group_by_key(
        (key[:2], outcome(p)) for key, p in pair_pvalues(tables).items()
    ).items():
        n_symmetric, n_asymmetric, n_inconclusive = (
            outcomes.count(name) for name in ("symmetric", "asymmetric", "inconclusive")
        )
        yield (
            study,
            cohort,
            len(outcomes),
            n_symmetric,
            n_asymmetric,
            n_inconclusive,
            safe_divide(
                n_symmetric if cohort == "normal" else n_asymmetric,
                n_symmetric + n_asymmetric,
            ),
        )


def cohort_contrast(tables):
    for key, normal, injury in _abs_indices_by_cohort(tables):
        yield *key, len(normal), len(injury), mean(normal), mean(injury), *t_test(
            injury, normal
        )[1:]


def _pool_effects(
    studies: list[tuple[float, float]], tau2: float
) -> tuple[float, float, float]:
    total_weight = sum(1 / (v + tau2) for _, v in studies)
    effect = sum(y / (v + tau2) for y, v in studies) / total_weight
    return (
        effect,
        total_weight**-0.5,
        sum((y - effect) ** 2 / (v + tau2) for y, v in studies) - (len(studies) - 1),
    )


def random_effects(studies: list[tuple[float, float]]) -> tuple:
    if not studies:
        return 0, None, None, None
    tau2 = (
        find_decreasing_root(lambda x: _pool_effects(studies, x)[2], 0, 1e6)
        if len(studies) > 1
        else 0
    )
    return len(studies), tau2, *_pool_effects(studies, tau2)[:2]


def study_meta_analysis(tables):
    effects = group_by_key(
        (
            axis,
            (
                mean(injury) - mean(normal),
                variance(injury) / len(injury) + variance(normal) / len(normal),
            ),
        )
        for (_, axis), normal, injury in _abs_indices_by_cohort(tables)
        if len(normal) > 1 and len(injury) > 1
    )
    return (
        (axis, *random_effects([(y, v) for y, v in effects.get(axis, []) if v > 1e-12]))
        for axis in AXES
    )


def cohort_variance_rollup(tables):
    series = [
        ((axis, r.cohort, r.side, r.folder), r.inner(axis))
        for r in tables.labelled
        for axis in AXES
        if r.inner(axis)
    ]
    for depth in range(1, 5):
        for key, recordings in group_by_key(
            (key[:depth], values) for key, values in series
        ).items():
            values = [value for recording in recordings for value in recording]
            yield (
                depth,
                *key,
                *[None] * (4 - depth),
                len(recordings),
                len(values),
                mean(values),
                stdev(values),
                median(values),
            )


def compute_power(effects: np.ndarray, n: int, alpha: float) -> np.ndarray:
    """Compute the power of a two-sample t-test by numerical integration.

    Integrates, over the normal numerator of t, the probability that its chi-squared denominator is small enough
    to reject the null hypothesis.
    """
    t_critical = find_decreasing_root(
        lambda t: student_p(t, 2 * n - 2) - alpha, 0, 1000
    )
    z = np.linspace(-10, 10, 2001)
    x = (n - 1) * ((z + effects[:, None] * math.sqrt(n / 2)) / t_critical) ** 2 + 1e-300
    chi2_tail = sum(
        np.exp(k * np.log(x) - x - math.lgamma(k + 1)) for k in range(n - 1)
    )
    return 1 - np.trapezoid(chi2_tail * np.exp(-z * z / 2), z) / math.sqrt(2 * math.pi)


def plan_recording_protocol(tables):
    pairs = group_by_key(
        (row[:5], row[-1])
        for row in symmetry_index(tables)
        if row[2] == "injury" and row[-1] is not None
    )
    effects = np.array(
        [pair_effects for pair_effects in pairs.values() if len(pair_effects) == 3]
    ).reshape(-1, 3)
    for seconds in (40, 60, 120, 300, 600):
        powers = np.array(
            [
                compute_power(axis_effects, seconds // 10 - 2, alpha)
                for axis_effects, alpha in zip(effects.T, VERDICT_THRESHOLDS)
            ]
        )
        for n_trials in (1, 2, 3, 5):
            detection_probs = [
                *powers**n_trials,
                1 - np.prod(1 - powers**n_trials, axis=0),
            ]
            yield seconds, n_trials, len(effects), *(
                mean(probs.tolist()) for probs in detection_probs
            )
