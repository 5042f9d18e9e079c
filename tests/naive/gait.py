"""Reference implementations of the walking bout, stride, cadence and waveform queries."""

import math
from itertools import accumulate, groupby, pairwise, product

import numpy as np

from tests.naive.maths import (
    group_by_key,
    compute_symmetry_index,
    is_finite,
    mean,
    safe_divide,
    stdev,
    variance,
)
from tests.naive.tables import AXES, Recording, group_files_by_folder


def walking_bouts(tables):
    for r in tables.walks:
        blocks = group_by_key(
            ((n - 1) // 20, n)
            for n, fields in r.lines.items()
            if all(map(is_finite, fields[1:]))
        )
        energy = {
            k: sum(variance([r.lines[n][i] for n in line_nos]) for i in (1, 2, 3))
            for k, line_nos in blocks.items()
            if len(line_nos) >= 10
        }
        active_blocks = enumerate(k for k in energy if energy[k] > 1)
        runs = (
            [k for _, k in run]
            for _, run in groupby(active_blocks, key=lambda item: item[1] - item[0])
        )
        for bout_no, run in enumerate((run for run in runs if len(run) >= 3), start=1):
            yield *r.key, bout_no, blocks[run[0]][0], blocks[run[-1]][-1], len(
                run
            ), mean([energy[k] for k in run])


def _binary_segmentation(
    values: np.ndarray, start: int, end: int
) -> list[tuple[int, int]]:
    def cost(a: int, b: int) -> float:
        return values[a:b].var() * (b - a)

    gains = {
        split: cost(start, end) - cost(start, split) - cost(split, end)
        for split in range(start + 5, end - 4)
    }
    best_split = max(gains, key=lambda split: round(gains[split], 6), default=None)
    return (
        _binary_segmentation(values, start, best_split)
        + _binary_segmentation(values, best_split, end)
        if gains and gains[best_split] > 2
        else [(start, end)]
    )


def gait_change_points(tables):
    for r in tables.walks:
        if variances := r.inner("X"):
            for segment_no, (start, end) in enumerate(
                _binary_segmentation(
                    np.log(np.array(variances) + 0.01), 0, len(variances)
                ),
                start=1,
            ):
                yield *r.key, segment_no, start, end - 1, mean(variances[start:end])


def _strides(recording: Recording) -> list[tuple]:
    x = recording.filtered("X")
    x_mean = mean(x)
    peaks = [
        i
        for i in range(3, len(x) - 3)
        if x[i] - x_mean > 1 and x[i] - max(x[i - 3 : i] + x[i + 1 : i + 4]) > 1e-6
    ]
    return [
        (a, b, (b - a) / 10, x[a], min(x[a:b]))
        for a, b in pairwise(peaks)
        if 6 <= b - a <= 20
    ]


def stride_events(tables):
    return ((*r.key, *stride) for r in tables.walks for stride in _strides(r))


def stride_symmetry(tables):
    for subject_id, trial, *recordings in tables.trials:
        strides_by_side = [_strides(r) for r in recordings]
        durations = [[stride[2] for stride in strides] for strides in strides_by_side]
        amplitudes = (
            mean([stride[3] - stride[4] for stride in strides])
            for strides in strides_by_side
        )
        duration_cvs = (
            safe_divide(stdev(values), mean(values)) for values in durations
        )
        yield subject_id, trial, *map(len, strides_by_side), *map(
            mean, durations
        ), *duration_cvs, safe_divide(*amplitudes)


def _velocities(accelerations: list[float]) -> list[float]:
    integral = list(
        accumulate(((a + b) / 20 for a, b in pairwise(accelerations)), initial=0)
    )
    detrended = [
        value - integral[-1] * i / (len(integral) - 1)
        for i, value in enumerate(integral)
    ]
    return [value - min(detrended) for value in detrended]


def stride_length_and_speed(tables):
    def compute_metrics(recording: Recording) -> tuple:
        strides = _strides(recording)
        velocities = [
            _velocities(recording.filtered("X")[start : end + 1])
            for start, end, *_ in strides
        ]
        lengths = [
            sum((a + b) / 20 for a, b in pairwise(profile)) for profile in velocities
        ]
        speed = sum(lengths) / sum(stride[2] for stride in strides) if strides else None
        return (
            float(sum(lengths)),
            mean(lengths),
            speed,
            mean([max(profile) for profile in velocities]),
        )

    for subject_id, trial, *recordings in tables.trials:
        yield subject_id, trial, *(
            value for pair in zip(*map(compute_metrics, recordings)) for value in pair
        )


def _null_safe_diff(left: float | None, right: float | None) -> float | None:
    return None if None in (left, right) else left - right


def stride_smoothness(tables):
    def compute_smoothness(recording: Recording) -> list[float]:
        jerk_costs = [
            (10 * (b - a)) ** 2 / 10 for a, b in pairwise(recording.filtered("X"))
        ]
        return [
            -math.log(duration * sum(jerk_costs[a:b]) / (peak - trough) ** 2)
            for a, b, duration, peak, trough in _strides(recording)
        ]

    for subject_id, trial, *recordings in tables.trials:
        scores = [compute_smoothness(r) for r in recordings]
        yield subject_id, trial, *map(len, scores), *map(mean, scores), _null_safe_diff(
            *map(mean, scores)
        )


def stride_fatigue(tables):
    def compute_trends(recording: Recording) -> list:
        if len(strides := _strides(recording)) < 10:
            return [None, None]
        velocities = [
            _velocities(recording.filtered("X")[start : end + 1])
            for start, end, *_ in strides
        ]
        lengths = [
            sum((a + b) / 20 for a, b in pairwise(profile)) for profile in velocities
        ]
        minutes = [stride[0] / 600 for stride in strides]
        durations = [stride[2] for stride in strides]
        return [
            float(100 * np.polyfit(minutes, values, 1)[0] / mean(values))
            for values in (durations, lengths)
        ]

    for subject_id, trial, *recordings in tables.trials:
        duration_trends, length_trends = zip(*map(compute_trends, recordings))
        yield subject_id, trial, *duration_trends, *length_trends, _null_safe_diff(
            *length_trends
        )


def insole_load_symmetry(tables):
    def compute_metrics(recording: Recording) -> tuple:
        force = {n: value for n, value in recording.lines.items() if is_finite(value)}
        segments = groupby(
            range(max(recording.lines) + 1), lambda n: force.get(n, 0) >= 100
        )
        runs = (list(run) for is_loaded, run in segments if is_loaded)
        valid_runs = (
            run
            for run in runs
            if 3 <= len(run) <= 15 and run[0] - 1 in force and run[-1] + 1 in force
        )
        contacts = [[force[n] for n in run] for run in valid_runs]
        contact_metrics = (
            [agg(contact) / divisor for contact in contacts]
            for agg, divisor in ((len, 10), (max, 1), (sum, 10))
        )
        return len(contacts), *map(mean, contact_metrics)

    rows = tables.rows(
        "insole_samples", "subject_id", "file_name", "line_no", "force_n"
    )
    files = {
        key: dict(lines)
        for key, lines in group_by_key((row[:2], row[2:]) for row in rows).items()
    }
    for subject in group_files_by_folder("subject", files):
        for trial, *recordings in subject.pairs("trial"):
            metric_pairs = list(zip(*map(compute_metrics, recordings)))
            symmetry_index = (
                None
                if None in metric_pairs[-1]
                else compute_symmetry_index(*metric_pairs[-1])
            )
            yield subject.id, trial, *(
                value for pair in metric_pairs for value in pair
            ), symmetry_index


def mean_stride_cycle(tables):
    points = []
    for r in (r for r in tables.walks if r.side):
        x = r.filtered("X")
        for (start, end, *_), phase in product(_strides(r), range(0, 101, 10)):
            pos, offset_pct = divmod(100 * start + (end - start) * phase, 100)
            points.append(
                (
                    (r.folder, r.side, phase),
                    x[pos] + (x[pos + 1] - x[pos]) * offset_pct / 100,
                )
            )
    return (
        (*key, len(values), mean(values), stdev(values))
        for key, values in group_by_key(points).items()
    )


def _standardize(
    recording: Recording, axis: str, min_samples: int
) -> np.ndarray | None:
    values = recording.filtered(axis)
    if len(values) < min_samples or variance(values) < 1e-12:
        return None
    return (np.array(values) - np.mean(values)) / np.std(values)


def cadence_and_regularity(tables):
    for r in tables.walks:
        if (x := _standardize(r, "X", 100)) is not None:
            autocorrelations = {
                lag: x[:-lag] @ x[lag:] / (x @ x) for lag in range(6, 17)
            }
            lag = max(autocorrelations, key=lambda lag: round(autocorrelations[lag], 9))
            yield *r.key, lag, 600 / lag, autocorrelations[lag]


def left_right_correlation(tables):
    for (subject_id, trial, *recordings), axis in product(tables.trials, AXES):
        left, right = (_standardize(r, axis, 100) for r in recordings)
        if left is not None and right is not None:
            overlaps = {
                lag: np.arange(max(0, -lag), min(len(left), len(right) - lag))
                for lag in range(-20, 21)
            }
            correlations = {
                lag: np.mean(left[i] * right[i + lag]) for lag, i in overlaps.items()
            }
            best_lag = max(correlations, key=lambda lag: round(correlations[lag], 9))
            yield subject_id, trial, axis, best_lag, correlations[
                best_lag
            ], correlations[0]


def _dtw_cost(left: list[float], right: list[float]) -> float:
    n, m = len(left), len(right)
    band_radius = 20 * max(n - 1, m - 1)
    prev_row = {-1: 0.0}
    for i in range(n):
        row = {}
        for j in range(
            max(-((band_radius - i * (m - 1)) // (n - 1)), 0),
            min((band_radius + i * (m - 1)) // (n - 1) + 1, m),
        ):
            min_prev_cost = min(
                prev_row.get(j, math.inf),
                prev_row.get(j - 1, math.inf),
                row.get(j - 1, math.inf),
            )
            row[j] = min_prev_cost + abs(left[i] - right[j])
        prev_row = row
    return prev_row[m - 1]


def left_right_warp_distance(tables):
    for subject_id, trial, *recordings in tables.trials:
        left, right = (_standardize(r, "X", 13) for r in recordings)
        if left is not None and right is not None:
            yield (
                subject_id,
                trial,
                len(left),
                len(right),
                _dtw_cost(left.tolist(), right.tolist()) / (len(left) + len(right)),
            )


def features(recordings: list[Recording]) -> dict[tuple, np.ndarray]:
    extractors = (
        stdev,
        lambda x: math.sqrt(np.mean(np.diff(x) ** 2)),
        lambda x: np.quantile(x, 0.75) - np.quantile(x, 0.25),
    )
    valid_recordings = (
        r for r in recordings if r.side and all(r.filtered(axis) for axis in AXES)
    )
    return {
        r.key: np.array(
            [extract(r.filtered(axis)) for extract in extractors for axis in AXES]
        )
        for r in valid_recordings
    }


def recording_features(tables):
    return ((*key, *vector) for key, vector in features(tables.walks).items())
