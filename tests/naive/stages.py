"""Reference implementations of each stage of the standard analysis pipeline."""

from collections import Counter

from tests.naive import core, jobs
from tests.naive.maths import is_finite
from tests.naive.tables import AXES, Recording


def _lines(recording: Recording):
    return (
        (n, *(value if is_finite(value) else None for value in fields[1:]))
        for n, fields in recording.lines.items()
    )


def scan_sensor_csv(tables):
    return (row[1:] for row in jobs.ingest_sensor_files(tables) if row[0] == "subject")


def source_file_lineage(tables):
    return (
        (f"{row[1]}/{row[2]}", *row[3:])
        for row in jobs.ingest_sensor_files(tables)
        if row[0] == "study"
    )


def arrival_order(tables):
    for key, (_, text) in tables.current("subject").items():
        lines = (text or "").removeprefix("\ufeff").replace("\r", "\n").split("\n")
        yield from (
            (*key, *line)
            for line in enumerate(
                (line for line in lines if line.strip(" \t")), start=1
            )
        )


def recording_key(tables):
    return ((*row[:3], *row[4:7]) for row in core.recording_catalog(tables))


def filter_cohort(tables):
    return (
        (r.folder, r.cohort, r.name, *line)
        for r in tables.labelled
        for line in _lines(r)
    )


def filter_side(tables):
    return (
        (r.folder, r.side, r.name, *line)
        for r in tables.walks
        if r.side
        for line in _lines(r)
    )


def sample_rank(tables):
    return (
        (*r.key, seq, *line)
        for r in tables.walks
        for seq, line in enumerate(_lines(r), start=1)
    )


def trim_head(tables):
    return (row for row in sample_rank(tables) if row[2] > 80)


def split_axes(tables):
    return (
        (*row[:4], *value) for row in trim_head(tables) for value in zip(AXES, row[4:])
    )


def drop_null_samples(tables):
    return (row for row in split_axes(tables) if row[-1] is not None)


def compact_positions(tables):
    return (
        (*r.key, axis, pos, *line)
        for r, axis in tables.series
        for pos, line in enumerate(r.usable(axis, 80))
    )


def trim_tail(tables):
    return (
        (*r.key, axis, pos, *line)
        for r, axis in tables.series
        for pos, line in enumerate(r.usable(axis, 80)[:-80])
    )


def lowpass_filter(tables):
    return (
        (*r.key, axis, *value)
        for r, axis in tables.series
        for value in enumerate(r.filtered(axis, cutoff=0.5))
    )


def drop_empty_rows(tables):
    return (
        (*key, n)
        for key, n in Counter(
            (row[0], *row[2:4]) for row in core.trimmed_series(tables)
        ).items()
    )


def frame_length(tables):
    return (
        (s.id, axis, s.frame_length(axis))
        for s in tables.subjects
        for axis in AXES
        if s.frame_length(axis)
    )


def assign_slices(tables):
    return ((*row, row[3] // 20) for row in core.lowpass_per_axis(tables))


def drop_undefined_variances(tables):
    return ((*row[:4], row[5]) for row in core.slice_variance(tables))


def cap_slices(tables):
    return ((*row[:4], row[5]) for row in core.slice_variance(tables) if row[7])


def drop_last_slice(tables):
    return ((*row[:4], row[5]) for row in core.slice_variance(tables) if row[8])


def recording_ordinal(tables):
    return (
        (s.id, r.cohort, r.side, r.name, s.ordinal(r))
        for s in tables.studies
        for r in s.recordings
        if s.ordinal(r)
    )


def ttest_statistic(tables):
    return (row[:-1] for row in core.ttest_pvalue(tables))


def pvalue_matrix(tables):
    return jobs.matrix(tables.studies)


def sink_pvalue_csv(tables):
    return jobs.matrix(tables.studies)


def max_pvalue(tables):
    return (row[:3] for row in core.axis_findings(tables))


def total_variance(tables):
    return ((*row[:2], *row[3:5]) for row in core.axis_findings(tables))


def dominant_side(tables):
    return ((*row[:2], row[5]) for row in core.axis_findings(tables))


def report_lines(tables):
    return jobs.build_report_lines(tables.subjects)


def sink_report_text(tables):
    return ((row[0], row[3]) for row in jobs.archive_subject_report(tables))
