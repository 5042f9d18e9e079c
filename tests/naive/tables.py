"""The input tables as plain Python objects."""

import csv
import re
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.naive.maths import (
    group_by_key,
    is_finite,
    slice_variances,
    t_test,
    zero_phase_filter,
)

AXES = "XYZ"
CUTOFFS = {"X": 0.35, "Y": 0.7, "Z": 0.9}
FOLDER_KINDS = {"subject": "walk", "study": "study"}


def split_fields(text: str | None) -> list[list[str]]:
    lines = re.split("\r\n|\r|\n", (text or "").removeprefix("\ufeff"))
    return [next(csv.reader([line])) for line in lines if line.strip(" \t")]


def _parse_float(field: str) -> float | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    ):
        return None
    return float(np.float32(field)) if abs(float(field)) < 3.4e38 else None


def parse_recording(text: str | None) -> dict[int, tuple]:
    padded = ((*fields, "", "", "") for fields in split_fields(text))
    return {
        n: (fields[0] or None, *map(_parse_float, fields[1:4]))
        for n, fields in enumerate(padded, start=1)
    }


class Recording:
    def __init__(
        self, kind: str, folder_id: int, name: str, lines: dict[int, tuple]
    ) -> None:
        self.kind = kind
        self.folder = folder_id
        self.name = name
        self.lines = dict(sorted(lines.items()))
        match = re.fullmatch(
            rf"([LR])_sensor_{'(normal|injury)_' if kind == 'study' else '()'}([0-9]{{1,9}})\.csv",
            name,
        )
        self.side, self.cohort, self.trial = (
            (match[1], match[2] or None, int(match[3])) if match else (None, None, None)
        )
        self.key = folder_id, name

    def raw(self, axis: str) -> list[tuple[int, float | None]]:
        return [(n, fields[1 + AXES.index(axis)]) for n, fields in self.lines.items()]

    def usable(self, axis: str, skip_rows: int = 0) -> list[tuple[int, float]]:
        return [
            (n, value) for n, value in self.raw(axis)[skip_rows:] if is_finite(value)
        ]

    def trimmed(self, axis: str, trim: int = 80) -> list[tuple[int, float]]:
        samples = self.usable(axis, trim)[:-trim]
        return samples if len(samples) >= 13 else []

    @cache
    def filtered(
        self, axis: str, trim: int = 80, cutoff: float | None = None
    ) -> list[float]:
        values = [value for _, value in self.trimmed(axis, trim)]
        return values and zero_phase_filter(values, cutoff or CUTOFFS[axis])

    @cache
    def variances(self, axis: str) -> list[float]:
        return slice_variances(self.filtered(axis))

    def inner(self, axis: str) -> list[float]:
        return self.variances(axis)[:-1]


class Folder:
    def __init__(self, kind: str, folder_id: int, files: dict[str, dict]) -> None:
        self.kind, self.id = kind, folder_id
        self.recordings = [
            Recording(kind, folder_id, name, files[name])
            for name in sorted(files, key=str.encode)
        ]
        self.candidates = group_by_key(
            ((r.cohort, r.side), r)
            for r in self.recordings
            if r.side and len(r.lines) > 80
        )

    def ordinal(self, recording: Recording) -> int | None:
        group = self.candidates.get((recording.cohort, recording.side), [])
        return group.index(recording) + 1 if recording in group else None

    @cache
    def frame_length(self, axis: str) -> int:
        return max(len(recording.filtered(axis)) for recording in self.recordings)

    def covered(self, recording: Recording, axis: str) -> list[float]:
        return recording.variances(axis)[: self.frame_length(axis) // 100 + 1]

    def sample(self, recording: Recording, axis: str, coverage: str) -> list[float]:
        return (
            self.covered(recording, axis)[:-1]
            if coverage == "tested"
            else recording.inner(axis)
        )

    def pairs(self, pairing: str) -> Iterator[tuple[int, Recording, Recording]]:
        pairs_by_key = {}
        for (cohort, side), recordings in self.candidates.items():
            for ordinal, recording in enumerate(recordings, start=1):
                pair_no = ordinal if pairing == "ordinal" else recording.trial
                pairs_by_key.setdefault((cohort, pair_no), {}).setdefault(
                    side, recording
                )
        return (
            (pair_no, feet["L"], feet["R"])
            for (_, pair_no), feet in pairs_by_key.items()
            if len(feet) == 2
        )

    @cache
    def tests(self, coverage: str = "tested", pairing: str = "ordinal") -> list[tuple]:
        """Return t-test rows of (cohort, pair number, left file, axis, n_left, n_right, degrees of freedom, t, p)."""
        rows = []
        for pair_no, *feet in self.pairs(pairing):
            for axis in AXES:
                left, right = (self.sample(foot, axis, coverage) for foot in feet)
                rows.append(
                    (
                        feet[0].cohort,
                        pair_no,
                        feet[0].name,
                        axis,
                        len(left),
                        len(right),
                        *t_test(left, right),
                    )
                )
        return rows


def group_files_by_folder(
    kind: str, files: dict[tuple[int, str], dict]
) -> list[Folder]:
    by_folder = group_by_key(
        (folder_id, (name, lines)) for (folder_id, name), lines in files.items()
    )
    return [
        Folder(kind, folder_id, dict(folder_files))
        for folder_id, folder_files in by_folder.items()
    ]


class Tables:
    def __init__(self, path: str) -> None:
        self.path = path

    def rows(self, table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{self.path}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    @cache
    def archive(self, kind: str) -> dict[tuple[int, str], dict]:
        rows = self.rows(
            f"{FOLDER_KINDS[kind]}_samples",
            f"{kind}_id",
            "file_name",
            "line_no",
            "time_text",
            "x_axis",
            "y_axis",
            "z_axis",
        )
        return {
            key: dict(lines)
            for key, lines in group_by_key(
                (row[:2], (row[2], row[3:])) for row in rows
            ).items()
        }

    def uploads(self, kind: str) -> list[tuple]:
        return self.rows(
            f"{FOLDER_KINDS[kind]}_files",
            f"{kind}_id",
            "file_name",
            "uploaded_at",
            "upload_id",
            "csv_text",
        )

    def current(self, kind: str) -> dict[tuple[int, str], tuple]:
        """Return the upload ID and CSV text of each file's latest upload."""
        return {
            key: max(versions)[1:]
            for key, versions in group_by_key(
                (row[:2], row[2:]) for row in self.uploads(kind)
            ).items()
        }

    @cache
    def uploaded(self, kind: str) -> dict[tuple[int, str], dict]:
        return {
            key: parse_recording(text) for key, (_, text) in self.current(kind).items()
        }

    @cached_property
    def subjects(self) -> list[Folder]:
        return group_files_by_folder("subject", self.archive("subject"))

    @cached_property
    def studies(self) -> list[Folder]:
        return group_files_by_folder("study", self.archive("study"))

    @property
    def folders(self) -> list[Folder]:
        return self.subjects + self.studies

    @property
    def walks(self) -> list[Recording]:
        return [
            recording for subject in self.subjects for recording in subject.recordings
        ]

    @property
    def series(self) -> list[tuple[Recording, str]]:
        return [(recording, axis) for recording in self.walks for axis in AXES]

    @property
    def labelled(self) -> list[Recording]:
        return [
            recording
            for study in self.studies
            for recording in study.recordings
            if recording.side
        ]

    @property
    def trials(self) -> list[tuple[int, int, Recording, Recording]]:
        return [
            (subject.id, *pair)
            for subject in self.subjects
            for pair in subject.pairs("trial")
        ]
