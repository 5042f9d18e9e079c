"""Reference implementations of the statistics computed over full recordings."""

import math
from collections import Counter
from itertools import product
from statistics import linear_regression, median

from tests.naive.core import max_pvalues, outcome
from tests.naive.maths import (
    find_decreasing_root,
    group_by_key,
    compute_symmetry_index,
    mean,
    safe_divide,
    squares,
    student_p,
    t_test,
    variance,
)
from tests.naive.tables import AXES


def samples(tables, min_slices: int):
    """Yield each (subject, trial, axis) key with its left and right slice variances, excluding the last slice."""
    for (subject, trial, left, right), axis in product(tables.trials, AXES):
        if min(len(left.inner(axis)), len(right.inner(axis))) >= min_slices:
            yield (subject, trial, axis), left.inner(axis), right.inner(axis)


def _subject_indices(tables) -> dict[tuple, list[float]]:
    indices = sorted(
        (key, compute_symmetry_index(mean(left), mean(right)))
        for key, left, right in samples(tables, 1)
    )
    return group_by_key(
        ((subject, axis), index)
        for (subject, _, axis), index in indices
        if index is not None
    )


def _subject_pvalues(tables) -> dict[tuple, float]:
    p_values = {key: t_test(left, right)[2] for key, left, right in samples(tables, 1)}
    return {key: p for key, p in p_values.items() if p is not None}


def full_coverage_tests(tables):
    return (
        (folder.kind, folder.id, *test)
        for folder in tables.folders
        for test in folder.tests("inner", "trial")
    )


def symmetry_index(tables):
    for folder in tables.folders:
        for (trial, left_rec, right_rec), axis in product(folder.pairs("trial"), AXES):
            left = left_rec.inner(axis)
            right = right_rec.inner(axis)
            if left and right:
                pooled_var = safe_divide(
                    squares(left) + squares(right), len(left) + len(right) - 2
                )
                effect_size = safe_divide(
                    mean(left) - mean(right), pooled_var and math.sqrt(pooled_var)
                )
                metrics = (
                    mean(left),
                    mean(right),
                    compute_symmetry_index(mean(left), mean(right)),
                    effect_size,
                )
                yield folder.kind, folder.id, left_rec.cohort, trial, left_rec.name, axis, *metrics


def verdict_sensitivity(tables):
    for subject in tables.subjects:
        outcomes = [
            outcome(max_pvalues(subject, *variant))
            for variant in product(("tested", "inner"), ("ordinal", "trial"))
        ]
        yield subject.id, *outcomes, len(set(outcomes)) == 1


def omnibus_statistic(values: list[float]) -> float:
    n, sample_mean = len(values), mean(values)
    m2, m3, m4 = (
        sum((value - sample_mean) ** power for value in values) / n
        for power in (2, 3, 4)
    )
    y = m3 / m2**1.5 * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    w2 = (
        math.sqrt(
            6
            * (n * n + 27 * n - 70)
            * (n + 1)
            * (n + 3)
            / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
            - 2
        )
        - 1
    )
    y /= math.sqrt(2 / (w2 - 1))
    z_skew = math.log(y + math.sqrt(y * y + 1)) / math.sqrt(math.log(math.sqrt(w2)))
    x = (m4 / m2**2 - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z_kurtosis = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) * math.sqrt(4.5 * a)
    return z_skew**2 + z_kurtosis**2


def normality_check(tables):
    for study in tables.studies:
        for r, axis, coverage in product(study.recordings, AXES, ("tested", "inner")):
            if r.side and r.filtered(axis):
                values = study.sample(r, axis, coverage)
                k2 = (
                    omnibus_statistic(values)
                    if len(values) >= 8 and len(set(values)) > 1
                    else None
                )
                yield *r.key, axis, coverage, len(values), k2, k2 and math.exp(-k2 / 2)


def ttest_assumption_check(tables):
    for key, *feet in samples(tables, 3):
        abs_deviations = (
            [abs(value - med) for value in foot]
            for foot, med in zip(feet, map(median, feet))
        )
        autocorrelations = (
            safe_divide(sum((a - m) * (b - m) for a, b in zip(f, f[1:])), squares(f))
            for f, m in zip(feet, map(mean, feet))
        )
        yield *key, t_test(*abs_deviations)[2], *autocorrelations


def welch_tests(tables):
    for key, left, right in samples(tables, 2):
        a = variance(left) / len(left)
        b = variance(right) / len(right)
        t = safe_divide(mean(left) - mean(right), math.sqrt(a + b))
        dof = safe_divide(
            (a + b) ** 2, a * a / (len(left) - 1) + b * b / (len(right) - 1)
        )
        yield *key, len(left), len(right), t, dof, dof and student_p(t, dof)


def rank_sum_tests(tables):
    for key, *feet in samples(tables, 1):
        left, right = ([round(value, 8) for value in foot] for foot in feet)
        n = len(left + right)
        n_pairs = len(left) * len(right)
        u = sum((a > b) + (a == b) / 2 for a, b in product(left, right))
        tie_term = sum(count**3 - count for count in Counter(left + right).values())
        z = safe_divide(
            u - n_pairs / 2,
            math.sqrt(n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))),
        )
        yield *key, len(left), len(right), u, z, (
            None if z is None else math.erfc(abs(z) / math.sqrt(2))
        )


def pause_free_tests(tables):
    for key, *feet in samples(tables, 1):
        left, right = (
            [v for v in foot if v >= med / 4]
            for foot, med in zip(feet, map(median, feet))
        )
        yield *key, len(left), len(right), *t_test(left, right), sum(
            map(len, feet)
        ) - len(left + right)


def _huber_location(values: list[float]) -> float:
    med = median(values)
    scale = 1.4826 * median(abs(value - med) for value in values)
    if scale == 0:
        return med
    return find_decreasing_root(
        lambda m: sum(max(-1.345, min(1.345, (v - m) / scale)) for v in values),
        min(values),
        max(values),
    )


def robust_symmetry_index(tables):
    for key, *feet in samples(tables, 1):
        robust_means = [_huber_location(foot) for foot in feet]
        yield *key, *robust_means, compute_symmetry_index(*robust_means)


def rolling_asymmetry(tables):
    for key, *feet in samples(tables, 10):
        for window_end in range(9, min(map(len, feet))):
            means = [mean(foot[window_end - 9 : window_end + 1]) for foot in feet]
            yield *key, window_end, *means, compute_symmetry_index(*means)


def fdr_adjusted_pvalues(tables):
    for family in group_by_key(
        (key[2], (p, key)) for key, p in _subject_pvalues(tables).items()
    ).values():
        scaled = [
            len(family) * p / rank
            for rank, (p, _) in enumerate(sorted(family), start=1)
        ]
        yield from (
            (*key, p, min(scaled[i:]), min(scaled[i:]) <= 0.05)
            for i, (p, key) in enumerate(sorted(family))
        )


def combined_trial_evidence(tables):
    for key, p_values in group_by_key(
        (key[::2], p) for key, p in _subject_pvalues(tables).items()
    ).items():
        half_chi2 = -sum(math.log(max(p, 1e-300)) for p in p_values)
        combined_p = (
            sum(
                math.exp(k * math.log(half_chi2) - half_chi2 - math.lgamma(k + 1))
                for k in range(len(p_values))
            )
            if half_chi2
            else 1
        )
        yield *key, len(p_values), 2 * half_chi2, combined_p


def asymmetry_trend(tables):
    for key, indices in _subject_indices(tables).items():
        if len(abs_indices := [abs(index) for index in indices]) > 1:
            yield *key, len(abs_indices), abs_indices[0], abs_indices[
                -1
            ], linear_regression(range(len(abs_indices)), abs_indices).slope


def most_asymmetric_subjects(tables):
    median_indices = (
        (axis, (subject, len(v), round(median(v), 6)))
        for (subject, axis), v in _subject_indices(tables).items()
    )
    for axis, rows in group_by_key(median_indices).items():
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-abs(row[2]), row[0]))[:100], start=1
        ):
            yield axis, rank, *row, (
                "right" if row[2] > 0 else "left" if row[2] < 0 else None
            )


def normal_cohort_percentile(tables):
    abs_indices = [
        (*row[:4], row[5], round(abs(row[8]), 6))
        for row in symmetry_index(tables)
        if row[8] is not None
    ]
    baselines = group_by_key(
        (axis, abs_index)
        for _, _, cohort, _, axis, abs_index in abs_indices
        if cohort == "normal"
    )
    for kind, subject, _, trial, axis, abs_index in abs_indices:
        if kind == "subject":
            baseline = baselines.get(axis, [])
            rank = sum(value <= abs_index for value in baseline)
            yield subject, trial, axis, abs_index, len(baseline), rank, safe_divide(
                100 * rank, len(baseline)
            )


def retest_reliability(tables):
    for axis in AXES:
        groups = [
            values
            for key, values in _subject_indices(tables).items()
            if key[1] == axis and len(values) > 1
        ]
        n_subjects = len(groups)
        n_trials = sum(map(len, groups))
        if n_subjects < 2:
            yield axis, n_subjects, n_trials, None, None, None
            continue
        grand_mean = mean(sum(groups, []))
        ms_between = sum(
            len(group) * (mean(group) - grand_mean) ** 2 for group in groups
        ) / (n_subjects - 1)
        ms_within = sum(map(squares, groups)) / (n_trials - n_subjects)
        k = (n_trials - sum(len(group) ** 2 for group in groups) / n_trials) / (
            n_subjects - 1
        )
        yield axis, n_subjects, n_trials, ms_between, ms_within, safe_divide(
            ms_between - ms_within, ms_between + (k - 1) * ms_within
        )
