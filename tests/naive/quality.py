"""Reference implementations of the data quality checks on the sample archive."""

import re
from itertools import combinations, groupby, pairwise
from statistics import median

from tests.naive.maths import group_by_key, is_finite


def _parse_millis(text: str | None) -> int | None:
    if re.fullmatch(r"[0-9]{1,9}\.[0-9]{3}", text or ""):
        return int(text.replace(".", ""))
    if re.fullmatch(r"([0-9]{2}:){3}[0-9]{3}", text or ""):
        return sum(
            int(part) * unit
            for part, unit in zip(text.split(":"), (3_600_000, 60_000, 1000, 1))
        )
    return None


def sampling_rate_audit(tables):
    for r in tables.walks:
        times = [_parse_millis(fields[0]) for fields in r.lines.values()]
        deltas = [
            b - a for a, b in pairwise(time for time in times if time is not None)
        ]
        summary = (
            (median(deltas), max(deltas), 95 <= median(deltas) <= 105)
            if deltas
            else (None, None, None)
        )
        yield *r.key, len(times), times.count(None), sum(
            delta <= 0 for delta in deltas
        ), *summary


def resample_to_10hz(tables):
    for r, axis in tables.series:
        points = []
        for n, value in r.usable(axis):
            time = _parse_millis(r.lines[n][0])
            if time is not None and (not points or time > points[-1][0]):
                points.append((time, value))
        yield from (
            (*r.key, axis, time, value, False)
            for time, value in points
            if time % 100 == 0
        )
        for (t0, v0), (t1, v1) in pairwise(points):
            if t1 - t0 <= 1000:
                for time in range(t0 // 100 * 100 + 100, t1, 100):
                    yield *r.key, axis, time, v0 + (v1 - v0) * (time - t0) / (
                        t1 - t0
                    ), True


def missing_value_gaps(tables):
    for r, axis in tables.series:
        valid_samples = dict(r.usable(axis))
        for is_valid, run in groupby(
            range(1, max(r.lines) + 1), key=valid_samples.__contains__
        ):
            if not is_valid:
                lines = list(run)
                yield *r.key, axis, lines[0], lines[-1], len(lines), sum(
                    n not in r.lines for n in lines
                )


def stuck_sensor_runs(tables):
    for r, axis in tables.series:
        for value, run in groupby(
            range(1, max(r.lines) + 1), key=dict(r.usable(axis)).get
        ):
            if value is not None and len(lines := list(run)) >= 10:
                yield *r.key, axis, lines[0], lines[-1], len(lines), value


def spike_samples(tables):
    for r, axis in tables.series:
        values = [value for _, value in r.usable(axis)]
        for i, (n, value) in enumerate(r.usable(axis)):
            window = values[max(i - 10, 0) : i + 11]
            med = median(window)
            if abs(value - med) > 15 and abs(value - med) > 8 * (
                mad := median(abs(v - med) for v in window)
            ):
                yield *r.key, axis, n, value, med, mad


def recording_fault_summary(tables):
    missing, stuck = (
        group_by_key((row[:2], row[5]) for row in check(tables))
        for check in (missing_value_gaps, stuck_sensor_runs)
    )
    spikes = group_by_key((row[:2], 1) for row in spike_samples(tables))
    for r in tables.walks:
        counts = [sum(fault.get(r.key, [])) for fault in (missing, stuck, spikes)]
        n_in_header = 3 * (r.lines.get(1) == ("time", None, None, None))
        counts[0] -= n_in_header
        n_expected = 3 * max(r.lines) - n_in_header
        yield *r.key, n_expected, *counts, 1 - sum(counts) / n_expected


def _blocks(recording) -> set[tuple]:
    blocks = set()
    for k in {(n - 1) // 20 for n in recording.lines}:
        lines = tuple(
            recording.lines.get(20 * k + i, (None,) * 4)[1:] for i in range(1, 21)
        )
        if (
            all(is_finite(value) for line in lines for value in line)
            and len(set(lines)) > 1
        ):
            blocks.add((k, lines))
    return blocks


def duplicate_recordings(tables):
    blocks = {
        r.key: _blocks(r)
        for r in sorted(tables.walks, key=lambda r: (r.folder, r.name.encode()))
    }
    for a, b in combinations(blocks, 2):
        if (n_shared := len(blocks[a] & blocks[b])) >= 3:
            yield *a, *b, n_shared, n_shared / min(len(blocks[a]), len(blocks[b]))
