"""Reference implementations of the end-to-end and archive maintenance jobs."""

from datetime import timedelta
from itertools import product

import numpy as np

from evenstep.operators.reports import REPORT_TEXTS
from tests.naive.core import max_pvalues, findings, outcome
from tests.naive.maths import group_by_key, is_finite
from tests.naive.quality import spike_samples, stuck_sensor_runs
from tests.naive.streams import stream_live_ingest, stream_walk_sessions
from tests.naive.tables import (
    AXES,
    FOLDER_KINDS,
    Folder,
    Recording,
    group_files_by_folder,
    parse_recording,
    split_fields,
)


def matrix(studies: list[Folder]):
    for study in studies:
        p_values = {(test[1], test[0], test[3]): test[-1] for test in study.tests()}
        for pair_no in {pair_no for pair_no, _, _ in p_values}:
            yield (
                study.id,
                pair_no,
                *(
                    p_values.get((pair_no, cohort, axis))
                    for cohort in ("normal", "injury")
                    for axis in AXES
                ),
            )


def report_codes(subject: Folder) -> list[str]:
    if outcome(max_pvalues(subject)) == "symmetric":
        return ["title", "symmetric", "message", "closing"]
    axis_codes = (f"{row[1].lower()}_{row[-1]}" for row in findings(subject))
    return [
        "title",
        "asymmetric",
        "warning",
        *axis_codes,
        "causes",
        "advice",
        "closing",
    ]


def build_report_lines(subjects: list[Folder]):
    return (
        (subject.id, n, code, REPORT_TEXTS[code])
        for subject in subjects
        for n, code in enumerate(report_codes(subject), start=1)
    )


def cohort_study(tables):
    return matrix(group_files_by_folder("study", tables.uploaded("study")))


def subject_report(tables):
    return build_report_lines(
        group_files_by_folder("subject", tables.uploaded("subject"))
    )


def archive_cohort_study(tables):
    return matrix(tables.studies)


def archive_subject_report(tables):
    for subject in tables.subjects:
        codes = report_codes(subject)
        yield subject.id, codes[1], codes, "\n".join(
            REPORT_TEXTS[code] for code in codes
        )


def trace_panels(tables):
    for r in (r for folder in tables.folders for r in folder.recordings if r.side):
        for row, axis in enumerate(AXES):
            for point in enumerate(r.filtered(axis)):
                yield r.kind, r.folder, r.cohort or "walking", row, "LR".index(
                    r.side
                ), r.name, *point


def ingest_sensor_files(tables):
    for kind in FOLDER_KINDS:
        for key, lines in tables.uploaded(kind).items():
            yield from ((kind, *key, n, *fields) for n, fields in lines.items())


def validate_sensor_files(tables):
    for kind in FOLDER_KINDS:
        current_ids = {upload_id for upload_id, _ in tables.current(kind).values()}
        for folder_id, name, _, upload_id, text in tables.uploads(kind):
            r, field_counts = Recording(kind, folder_id, name, parse_recording(text)), [
                len(fields) for fields in split_fields(text)
            ]
            n_complete = sum(None not in fields[1:] for fields in r.lines.values())
            error_flags = {
                "bad_name": not r.side,
                "empty": not r.lines,
                "unreadable": not n_complete,
                "too_short": any(len(r.usable(axis, 80)) < 93 for axis in AXES),
            }
            status = next(
                (error for error, failed in error_flags.items() if failed), "ok"
            )
            counts = (
                len(field_counts),
                sum(n < 4 for n in field_counts),
                sum(n > 4 for n in field_counts),
                n_complete,
            )
            yield kind, upload_id, folder_id, name, upload_id in current_ids, *counts, status


def rejects(folders: list[Folder]):
    for folder in folders:
        paired = [
            recording
            for _, *recordings in folder.pairs("ordinal")
            for recording in recordings
        ]
        for r in folder.recordings:
            if not r.side:
                yield r.kind, *r.key, "bad_name", "all"
                continue
            yield from (
                (r.kind, *r.key, "too_short", axis)
                for axis in AXES
                if len(r.usable(axis, 80)) < 93
            )
            if folder.ordinal(r) and r not in paired:
                yield r.kind, *r.key, "unpaired", "all"


def unusable_recordings(tables):
    return rejects(tables.folders)


def _non_empty_uploads(tables, kind: str) -> dict:
    return {key: lines for key, lines in tables.uploaded(kind).items() if lines}


def merge_uploads_into_archive(tables):
    uploads = _non_empty_uploads(tables, "subject")
    for key, lines in (tables.archive("subject") | uploads).items():
        yield from (
            (*key, n, *fields, "upload" if key in uploads else "archive")
            for n, fields in lines.items()
        )


def refresh_cohort_study(tables):
    uploads = _non_empty_uploads(tables, "study")
    changed_ids = {study_id for study_id, _ in uploads}
    return (
        (*row, row[0] in changed_ids)
        for row in matrix(
            group_files_by_folder("study", tables.archive("study") | uploads)
        )
    )


def figure_layout(tables):
    panels = group_by_key((row[:5], row[5:]) for row in trace_panels(tables))
    figures = {key[:3] for key in panels}
    for figure, (row, axis), (column, foot) in product(
        figures, enumerate(AXES), enumerate(("left", "right"))
    ):
        points = panels.get((*figure, row, column), [])
        names, positions, values = zip(*points) if points else ([], [None], [None])
        legend = sorted({name.removesuffix(".csv") for name in names})
        title = f"filtered {foot} foot acceleration in {axis}_axis"
        yield *figure, row, column, axis, foot, title, legend, len(points), max(
            positions
        ), min(values), max(values)


def _interpolate(valid_samples: dict[int, float], n: int) -> float | None:
    before, after = (
        [m for m in range(n + step, n + 4 * step, step) if m in valid_samples]
        for step in (-1, 1)
    )
    if not before or not after or after[0] - before[0] > 4:
        return None
    prev_value = valid_samples[before[0]]
    next_value = valid_samples[after[0]]
    return float(
        np.float32(
            prev_value
            + (next_value - prev_value) * (n - before[0]) / (after[0] - before[0])
        )
    )


def clean_sample_archive(tables):
    faulty_keys = {row[:4] for row in spike_samples(tables)}
    faulty_keys |= {
        (*row[:3], n)
        for row in stuck_sensor_runs(tables)
        for n in range(row[3], row[4] + 1)
    }
    timestamp_rows = tables.rows(
        "walk_samples", "subject_id", "file_name", "line_no", "received_at"
    )
    received_at_by_key = {row[:3]: row[3] for row in timestamp_rows}
    for r in tables.walks:
        valid_by_axis = [
            {
                n: value
                for n, value in r.usable(axis)
                if (*r.key, axis, n) not in faulty_keys
            }
            for axis in AXES
        ]
        cleaned = {
            n: [
                valid[n] if n in valid else _interpolate(valid, n)
                for valid in valid_by_axis
            ]
            for n in r.lines
        }
        if all(
            sum(line[i] is not None for line in list(cleaned.values())[80:]) >= 93
            for i in range(3)
        ):
            for n, (time, *raw) in r.lines.items():
                n_interpolated = sum(
                    n not in valid and value is not None
                    for valid, value in zip(valid_by_axis, cleaned[n])
                )
                n_nulled = sum(
                    is_finite(old) and new is None for old, new in zip(raw, cleaned[n])
                )
                yield *r.key, n, time, *cleaned[n], received_at_by_key[
                    *r.key, n
                ], n_interpolated, n_nulled


def realign_sensor_axes(tables):
    spike_keys = {(*row[:2], row[3]) for row in spike_samples(tables)}
    timestamp_rows = tables.rows(
        "walk_samples", "subject_id", "file_name", "line_no", "received_at"
    )
    received_at_by_key = {row[:3]: row[3] for row in timestamp_rows}
    for r in tables.walks:
        complete = {
            n: fields[1:]
            for n, fields in r.lines.items()
            if all(map(is_finite, fields[1:]))
        }
        fit_samples = np.array(
            [
                complete[n]
                for n in list(r.lines)[80:-80]
                if n in complete and (*r.key, n) not in spike_keys
            ]
        )
        if len(fit_samples) >= 13:
            centroid = fit_samples.mean(axis=0)
            principal_axes = [
                v * np.sign(max(v, key=abs))
                for v in np.linalg.svd(fit_samples - centroid, False).Vh
            ]
            for n, (time, *values) in r.lines.items():
                projected = (
                    np.dot(principal_axes, values - centroid).tolist()
                    if n in complete
                    else [None] * 3
                )
                yield *r.key, n, time, *projected, received_at_by_key[*r.key, n]


def verdict_history(tables):
    for subject_id, uploads in group_by_key(
        (row[0], row[1:]) for row in tables.uploads("subject")
    ).items():
        versions = []
        for day in sorted({uploaded_at.date() for _, uploaded_at, _, _ in uploads}):
            files = {
                name: text
                for name, uploaded_at, _, text in sorted(uploads)
                if uploaded_at.date() <= day
            }
            folder = Folder(
                "subject",
                subject_id,
                {name: parse_recording(text) for name, text in files.items()},
            )
            state = outcome(max_pvalues(folder)), *(row[-1] for row in findings(folder))
            if not versions or versions[-1][2:] != state:
                versions.append((day, len(folder.tests()) // 3, *state))
        for n, (day, *attributes) in enumerate(versions, start=1):
            yield subject_id, n, day, (
                versions[n][0] if n < len(versions) else None
            ), *attributes


def export_live_recordings(tables):
    valid_samples = group_by_key(
        (row[:2], row[2:6])
        for row in stream_live_ingest(tables)
        if row[-1] != "invalid"
    )
    sessions_by_subject = group_by_key(
        (row[0], row[1:3])
        for row in stream_walk_sessions(tables)
        if min(row[3:5]) >= 173
    )
    for subject_id, sessions in sessions_by_subject.items():
        for (trial, (session_start, session_end)), side in product(
            enumerate(sorted(sessions), start=1), "LR"
        ):
            samples = [
                (time, *(v if is_finite(v) else None for v in values))
                for time, *values in valid_samples[subject_id, side]
            ]
            samples = [row for row in samples if session_start <= row[0] <= session_end]
            samples.sort(key=lambda row: [(value is not None, value) for value in row])
            for n, (time, *values) in enumerate(samples, start=1):
                seconds, millis = divmod(
                    (time - session_start) // timedelta(milliseconds=1), 1000
                )
                yield subject_id, f"{side}_sensor_{trial:02}.csv", n, f"{seconds}.{millis:03}", *values
