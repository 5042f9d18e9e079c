"""Reference implementations of the core gait symmetry queries."""

from itertools import zip_longest

from tests.naive.maths import group_by_key, mean
from tests.naive.tables import AXES, Folder

VERDICT_THRESHOLDS = (0.05, 0.01, 0.0001)
FINDING_THRESHOLDS = (0.05, 0.05, 0.0001)


def max_pvalues(folder: Folder, *variant: str) -> list[float | None]:
    p_values_by_axis = (
        [test[-1] for test in folder.tests(*variant) if test[3] == axis]
        for axis in AXES
    )
    return [
        max(p_values) if p_values and None not in p_values else None
        for p_values in p_values_by_axis
    ]


def outcome(p_values: list[float | None]) -> str:
    if None in p_values:
        return "inconclusive"
    return (
        "symmetric"
        if all(p > threshold for p, threshold in zip(p_values, VERDICT_THRESHOLDS))
        else "asymmetric"
    )


def findings(folder: Folder):
    for axis, max_p, threshold in zip(AXES, max_pvalues(folder), FINDING_THRESHOLDS):
        left, right = (
            sum(
                sum(folder.covered(r, axis))
                for r in folder.recordings
                if r.side == side
            )
            for side in "LR"
        )
        dominant = "left" if left > right * (1 + 1e-9) else "right"
        yield (
            folder.id,
            axis,
            max_p,
            left,
            right,
            dominant,
            "symmetric" if max_p is not None and max_p > threshold else dominant,
        )


def recording_catalog(tables):
    for folder in tables.folders:
        for r in folder.recordings:
            yield r.kind, *r.key, len(
                r.lines
            ), r.side, r.cohort, r.trial, folder.ordinal(r)


def pair_sides(tables):
    for folder in tables.folders:
        for pairing in ("ordinal", "trial"):
            for pair_no, left, right in folder.pairs(pairing):
                yield (
                    folder.kind,
                    folder.id,
                    left.cohort,
                    pairing,
                    pair_no,
                    left.name,
                    right.name,
                    left.trial == right.trial,
                )


def trimmed_series(tables):
    return (
        (*r.key, axis, pos, *line)
        for r, axis in tables.series
        for pos, line in enumerate(r.trimmed(axis))
    )


def lowpass_per_axis(tables):
    return (
        (*r.key, axis, *sample)
        for r, axis in tables.series
        for sample in enumerate(r.filtered(axis))
    )


def pivot_recordings(tables):
    for subject in tables.subjects:
        for pair_no, *recordings in subject.pairs("ordinal"):
            for pos, values in enumerate(
                zip_longest(*(r.filtered(axis) for r in recordings for axis in AXES))
            ):
                yield subject.id, pair_no, pos, *values


def trace_envelope(tables):
    for r, axis in tables.series:
        trace = r.filtered(axis)
        for bucket, positions in group_by_key(
            (pos * 200 // len(trace), pos) for pos in range(len(trace))
        ).items():
            values = [trace[pos] for pos in positions]
            yield *r.key, axis, bucket, positions[0], len(values), min(values), max(
                values
            ), mean(values)


def slice_variance(tables):
    for subject in tables.subjects:
        for r in subject.recordings:
            for axis in AXES:
                n_covered = len(subject.covered(r, axis))
                for k, variance in enumerate(r.variances(axis)):
                    n = len(r.filtered(axis)[20 * k : 20 * k + 20])
                    yield *r.key, axis, k, n, variance, k < len(
                        r.variances(axis)
                    ) - 1, k < n_covered, k < n_covered - 1


def ttest_pvalue(tables):
    return [
        (study.id, *test[:2], *test[3:])
        for study in tables.studies
        for test in study.tests()
    ]


def pvalue_array(tables):
    tests = sorted(ttest_pvalue(tables), key=lambda test: test[2])
    for key, p_values in group_by_key(
        ((*test[:2], test[3]), test[-1]) for test in tests
    ).items():
        yield *key, len(p_values), p_values.count(None), p_values


def axis_findings(tables):
    return [row for subject in tables.subjects for row in findings(subject)]


def symmetry_verdict(tables):
    for subject in tables.subjects:
        p_values = max_pvalues(subject)
        yield subject.id, len(subject.tests()) // 3, *p_values, outcome(
            p_values
        ) == "symmetric", None in p_values
