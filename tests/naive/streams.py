"""Expected results of the streaming queries, computed in batch over the full tables."""

from datetime import timedelta
from itertools import groupby

from tests.naive.core import symmetry_verdict
from tests.naive.maths import (
    thresholded_variance,
    group_by_key,
    compute_symmetry_index,
    is_finite,
    mean,
    forward_filter,
)
from tests.naive.tables import AXES, CUTOFFS, parse_recording

WINDOW = timedelta(seconds=2)


def stream_file_ingest(tables):
    for key, (upload_id, text) in tables.current("subject").items():
        yield from (
            (*key, n, upload_id, *fields) for n, fields in parse_recording(text).items()
        )


def stream_subject_verdicts(tables):
    line_counts = {
        subject.id: sum(len(r.lines) for r in subject.recordings)
        for subject in tables.subjects
    }
    return (
        (subject, line_counts[subject], *verdict)
        for subject, *verdict in symmetry_verdict(tables)
    )


def stream_recording_progress(tables):
    rows = tables.rows(
        "walk_samples", "subject_id", "file_name", "line_no", "received_at"
    )
    for key, arrivals in group_by_key((row[:2], row[2:]) for row in rows).items():
        lines = {n for n, _ in arrivals}
        times = [time for _, time in arrivals]
        yield (
            *key,
            len(times),
            len(lines),
            max(lines),
            max(lines) - len(lines),
            min(times),
            max(times),
            len(lines) >= 173,
        )


def stream_causal_lowpass(tables):
    for r, axis in tables.series:
        if samples := dict(r.usable(axis)):
            yield from (
                (*r.key, axis, *line)
                for line in zip(
                    samples, forward_filter(list(samples.values()), CUTOFFS[axis])
                )
            )


def stream_live_ingest(tables):
    rows = tables.rows(
        "live_samples",
        "subject_id",
        "side",
        "sampled_at",
        "x_axis",
        "y_axis",
        "z_axis",
        "received_at",
    )
    for duplicates in group_by_key(
        ((*row[:3], *(str(v if v is None else v + 0.0) for v in row[3:6])), row)
        for row in rows
    ).values():
        _, side, sampled_at, *values, received_at = reading = min(
            duplicates, key=lambda row: row[-1]
        )
        if (
            side not in ("L", "R")
            or sampled_at is None
            or not any(map(is_finite, values))
        ):
            yield *reading, "invalid"
        else:
            yield *reading, (
                "late" if received_at - sampled_at > timedelta(minutes=10) else "ok"
            )


def _valid_readings(tables) -> list[tuple]:
    return [
        reading for reading in stream_live_ingest(tables) if reading[-1] != "invalid"
    ]


def stream_window_variance(tables):
    values = (
        (
            (
                subject,
                side,
                sampled_at.replace(second=sampled_at.second // 2 * 2, microsecond=0),
                axis,
            ),
            value,
        )
        for subject, side, sampled_at, *rest in _valid_readings(tables)
        for axis, value in zip(AXES, rest)
        if is_finite(value)
    )
    return [
        (*key, len(window), thresholded_variance(window))
        for key, window in group_by_key(values).items()
        if len(window) > 1
    ]


def stream_foot_imbalance(tables):
    axis_variances = group_by_key(
        (row[:3], row[5]) for row in stream_window_variance(tables) if row[4] >= 10
    )
    energy = {
        key: sum(variances)
        for key, variances in axis_variances.items()
        if len(variances) == 3
    }
    for subject, window_start in sorted({key[::2] for key in energy}):
        foot_energies = [energy.get((subject, side, window_start)) for side in "LR"]
        yield subject, window_start, *foot_energies, (
            None if None in foot_energies else compute_symmetry_index(*foot_energies)
        )


def stream_asymmetry_alerts(tables):
    asymmetric = [
        row
        for row in stream_foot_imbalance(tables)
        if row[4] is not None and min(row[2:4]) > 1 and abs(row[4]) >= 30
    ]
    runs = groupby(
        enumerate(asymmetric),
        key=lambda item: (item[1][0], item[1][4] > 0, item[1][1] - item[0] * WINDOW),
    )
    for (subject, is_left, _), run in runs:
        if len(windows := [row for _, row in run]) >= 5:
            time_range = windows[0][1], windows[-1][1] + WINDOW
            yield subject, *time_range, "left" if is_left else "right", len(
                windows
            ), mean([row[4] for row in windows])


def stream_walk_sessions(tables):
    for subject, readings in group_by_key(
        (row[0], (row[2], row[1], row[-1])) for row in _valid_readings(tables)
    ).items():
        sessions = []
        for reading in sorted(readings):
            if not sessions or reading[0] - sessions[-1][-1][0] > timedelta(seconds=30):
                sessions.append([])
            sessions[-1].append(reading)
        for session in sessions:
            times, sides, statuses = zip(*session)
            yield subject, times[0], times[-1], sides.count("L"), sides.count(
                "R"
            ), statuses.count("late")
