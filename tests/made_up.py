"""Input tables for the tests. All subjects, recordings and faults are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 1, 23, 50, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_AXIS_FIELDS = dict.fromkeys(("x_axis", "y_axis", "z_axis"), pa.float32())
_LINE_FIELDS = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "time_text": pa.string(),
    **_AXIS_FIELDS,
    "received_at": _TIMESTAMP_TYPE,
}
_UPLOAD_FIELDS = {
    "upload_id": pa.int64(),
    "file_name": pa.string(),
    "uploaded_at": _TIMESTAMP_TYPE,
    "csv_text": pa.string(),
}
SCHEMAS = {
    "walk_samples": {"subject_id": pa.int64(), **_LINE_FIELDS},
    "study_samples": {"study_id": pa.int64(), **_LINE_FIELDS},
    "walk_files": {"subject_id": pa.int64(), **_UPLOAD_FIELDS},
    "study_files": {"study_id": pa.int64(), **_UPLOAD_FIELDS},
    "live_samples": {
        "subject_id": pa.int64(),
        "side": pa.string(),
        "sampled_at": _TIMESTAMP_TYPE,
        **_AXIS_FIELDS,
        "received_at": _TIMESTAMP_TYPE,
    },
    "insole_samples": dict(
        subject_id=pa.int64(),
        file_name=pa.string(),
        line_no=pa.int64(),
        force_n=pa.float32(),
    ),
}

Walk = dict[int, list]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **rows: list[tuple]) -> None:
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )


def walk(
    seed: object,
    n_lines: int,
    gain: float = 1.0,
    interval_ms: int = 100,
    pauses: tuple[range, ...] = (),
) -> Walk:
    """Generate a realistic walking recording as a mapping from line number to ``[time, x, y, z]``."""
    rng = random.Random(str(seed))
    period = rng.uniform(9, 13)
    amplitude = gain * rng.uniform(0.93, 1.07)
    lines = {}
    for line_no in range(1, n_lines + 1):
        phase = 2 * math.pi * line_no / period
        scale = 0.02 if any(line_no in pause for pause in pauses) else amplitude
        signals = (
            5 * math.sin(phase) + math.sin(2 * phase),
            3 * math.cos(2 * phase),
            2 * math.sin(phase + 1),
        )
        millis = line_no * interval_ms + rng.choice((0, 0, 0, 1, 3, -2))
        lines[line_no] = [
            f"{millis / 1000:.3f}",
            *(round(scale * (signal + rng.gauss(0, 0.6)), 2) for signal in signals),
        ]
    return lines


def replace_field(lines: Walk, field: str, value: object, line_nos) -> Walk:
    index = ("time", "x", "y", "z").index(field)
    return {
        n: [*row[:index], value, *row[index + 1 :]] if n in line_nos else row
        for n, row in lines.items()
    }


def drop_lines(lines: Walk, *line_ranges: range) -> Walk:
    return {
        n: row
        for n, row in lines.items()
        if not any(n in line_range for line_range in line_ranges)
    }


def make_archive_rows(folders: dict[int, dict[str, Walk]]) -> list[tuple]:
    """Flatten recordings into randomly ordered table rows, including late arrivals and duplicates."""
    rng, rows = random.Random(1), []
    for folder_id, files in folders.items():
        for name, lines in files.items():
            started_at = START + timedelta(days=rng.randrange(45))
            for line_no, fields in lines.items():
                delay = timedelta(
                    seconds=line_no // 50 * 300, days=2 * (rng.random() < 0.02)
                )
                rows += [(folder_id, name, line_no, *fields, started_at + delay)] * (
                    2 if rng.random() < 0.02 else 1
                )
    rng.shuffle(rows)
    return rows


def to_csv_text(
    lines: Walk, template: str = "{},{},{},{}", line_end: str = "\n"
) -> str:
    return "".join(
        template.format(*("" if field is None else field for field in row)) + line_end
        for row in lines.values()
    )


def _pairs(
    seed: object,
    trials: range,
    n_lines: int,
    left_gain: float = 1.0,
    stem: str = "sensor",
) -> dict[str, Walk]:
    return {
        f"{side}_{stem}_{trial:02}.csv": walk(
            (seed, stem, side, trial), n_lines + 7 * (trial % 5), gain
        )
        for trial in trials
        for side, gain in (("L", left_gain), ("R", 1.0))
    }


def _make_faulty_subject() -> dict[str, Walk]:
    files = _pairs("faulty", range(1, 4), 560, left_gain=1.8)
    left = {**files["L_sensor_01.csv"], 1: ["time", None, None, None]}
    left = replace_field(
        replace_field(left, "y", math.nan, (40, 200, 448)), "z", math.inf, (80, 81, 447)
    )
    left = replace_field(
        replace_field(left, "x", 98.5, (2, 300, 461, 567)), "x", None, range(250, 262)
    )
    right = replace_field(
        replace_field(files["R_sensor_01.csv"], "y", 1.25, range(440, 470)),
        "z",
        0.5,
        range(100, 109),
    )
    right = replace_field(
        replace_field(right, "x", 0.0, range(300, 305)), "x", -0.0, range(305, 310)
    )
    right = replace_field(
        replace_field(right, "time", None, range(90, 95)), "time", "1.000", (130, 448)
    )
    files["L_sensor_01.csv"], files["R_sensor_01.csv"] = (
        drop_lines(left, range(20, 30), range(262, 270)),
        right,
    )
    files["R_sensor_02.csv"] = drop_lines(
        replace_field(files["R_sensor_02.csv"], "z", 2.0, range(200, 230)),
        range(1, 4),
        range(214, 215),
    )
    return files


def _make_long_subject() -> dict[str, Walk]:
    pauses = (range(700, 900), range(1900, 2200))
    return {
        "L_sensor_01.csv": replace_field(
            walk("long left", 3100, pauses=pauses), "y", None, range(400, 1500)
        ),
        "R_sensor_01.csv": drop_lines(
            walk("long right", 3600, 0.7, pauses=pauses), range(30, 1000)
        ),
        # The right series ends just before a chunk boundary that the left series crosses.
        "L_sensor_02.csv": walk("border left", 1101),
        "R_sensor_02.csv": walk("border right", 1075),
        "L_sensor_03.csv": walk("stub", 180),
        "R_sensor_03.csv": walk("against the stub", 1541),
    }


def _make_irregular_subject() -> dict[str, Walk]:
    lengths = {
        "L_sensor_01.csv": 400,
        "L_sensor_001.csv": 420,
        "L_sensor_03.csv": 173,
        "L_sensor_100.csv": 201,
    }
    lengths |= {
        "R_sensor_01.csv": 390,
        "R_sensor_02.csv": 202,
        "R_sensor_03.csv": 172,
        "R_sensor_11.csv": 81,
    }
    lengths |= {
        "R_sensor_12.csv": 300,
        "L_sensor_00.csv": 80,
        "L_sensor_12.csv": 2,
        "l_sensor_04.csv": 900,
    }
    lengths |= {
        "L_sensor_0３.csv": 200,
        "L_sensor_05.csv\n": 200,
        "L_sensor_1234567890.csv": 200,
    }
    return {name: walk(name, n_lines) for name, n_lines in lengths.items()}


def _make_subjects() -> dict[int, dict[str, Walk]]:
    symmetric_files = _pairs("even", range(1, 4), 400)
    constant_axis_files = {
        name: replace_field(replace_field(lines, "z", 9.81, lines), "y", None, lines)
        for name, lines in _pairs("flat", range(1, 2), 520).items()
    }
    wall_clock_lines = {
        n: [f"23:59:{n // 20:02}:{n % 20 * 50:03}", *row[1:]]
        for n, row in walk("clock", 380).items()
    }
    variable_rate_lines = {
        n: [f"{n * n // 7 / 1000:.3f}", *row[1:]]
        for n, row in walk("jumpy", 380).items()
    }
    original = symmetric_files["L_sensor_01.csv"]
    duplicate_files = {
        "L_sensor_01.csv": original,
        "R_sensor_01.csv": original,
        "L_sensor_01 (1).csv": drop_lines(original, range(100, 150)),
        "two stretches.csv": {
            **walk("two", 200),
            **{n: original[n] for n in range(21, 61)},
        },
        "three stretches.csv": {
            **walk("three", 200),
            **{n: original[n] for n in (*range(21, 61), *range(101, 121))},
        },
    }
    return {
        1: symmetric_files,
        2: _make_faulty_subject(),
        3: _make_long_subject(),
        4: _make_irregular_subject(),
        5: duplicate_files,
        6: {"notes.csv": {3: ["wet floor", None, None, None]}},
        -7: {"L_sensor_7.csv": wall_clock_lines, "R_sensor_7.csv": variable_rate_lines},
        108: _pairs("many", range(1, 36, 2), 365, left_gain=0.6),
        209: constant_axis_files,
        210: {
            **_pairs("still", range(1, 2), 400),
            "L_sensor_01.csv": replace_field(walk("still", 400), "x", 0.0, range(401)),
        },
    }


def _make_studies() -> dict[int, dict[str, Walk]]:
    def make_study(
        seed: int, n_normal: int, n_injury: int, injury_gain: float
    ) -> dict[str, Walk]:
        normal_files = _pairs(seed, range(1, n_normal + 1), 400, stem="sensor_normal")
        return normal_files | _pairs(
            seed, range(1, n_injury + 1), 430, injury_gain, stem="sensor_injury"
        )

    irregular_study = make_study(3, 3, 4, 1.15) | {
        "L_sensor_normal_00.csv": walk("early", 150),
        "notes_injury_1.csv": walk("notes", 800),
    }
    irregular_study["R_sensor_injury_001.csv"] = walk("twice", 200)
    long_study = make_study(1, 5, 6, 0.6) | _pairs(
        "long", range(9, 10), 1500, stem="sensor_normal"
    )
    return {
        1: long_study,
        -2: make_study(2, 2, 3, 1.3),
        3: irregular_study,
        4: make_study(4, 2, 0, 1.0),
        5: {"L_sensor_normal_01.csv": walk("alone", 300)},
    }


def _make_upload_rows(files: list[tuple[int, str, int, str | None]]) -> list[tuple]:
    return [
        (folder_id, i, name, START + timedelta(minutes=offset), text)
        for i, (folder_id, name, offset, text) in enumerate(files)
    ]


def _make_walk_files() -> list[tuple]:
    # Synthetic CSV text that is deliberately malformed.
    malformed_csv = "\n".join(
        [
            "\ufefftime,ax,ay,az\r\n\r\n \t ",
            "0.2,bad,2,3\r0.3,1,2",
            "0.4,1,2,3,4",
            '"0,5","1.5", 2e0 ,""',
            ",NaN,-Infinity,1e39",
            " 0.7 ,0x1p3,1.5f,−1",
            "0.8;1,5;2,5",
            "0.9,+.5,5.,1.2.3",
            "\x0c",
            "#1,\t1,1d,-0",
            "word," * 30_000 + "end",
        ]
    )
    return _make_upload_rows(
        [
            (
                1,
                "L_sensor_01.csv",
                9,
                to_csv_text(walk("new left", 380), '"{}","{}","{}","{}"', "\r\n"),
            ),
            (1, "L_sensor_01.csv", 1, to_csv_text(walk("superseded", 500))),
            (1, "R_sensor_01.csv", 5, to_csv_text(walk("same instant", 300))),
            (
                1,
                "R_sensor_01.csv",
                5,
                "\ufeff"
                + to_csv_text(walk("new right", 520), "{}, {}, {}, {},mark", "\n\n"),
            ),
            (1, "L_sensor_02.csv", 2, to_csv_text(walk("withdrawn", 200))),
            (1, "L_sensor_02.csv", 7, None),
            (2, "R_sensor_01.csv", 3, "\ufeff \n"),
            (
                20,
                "L_sensor_1.csv",
                4,
                to_csv_text(walk("limp left", 620, 2.0)).rstrip(),
            ),
            (
                20,
                "R_sensor_1.csv",
                6,
                to_csv_text(walk("limp right", 400), line_end="\r"),
            ),
            (20, "R_sensor_2.csv", 8, to_csv_text(walk("short", 172))),
            (
                20,
                "L_sensor_3.csv",
                8,
                to_csv_text(walk("commas", 50), "{};{};{};{}").replace(".", ",")[:-1],
            ),
            (21, "L_sensor_01.csv", 3, malformed_csv),
            *(
                (21, name, 4, "0.1,1,2,3\n")
                for name in (
                    "_a b+c%41.csv",
                    ".x/../y:z*",
                    "",
                    "ö" * 200,
                    "a._COPYING_",
                    "b.gz",
                )
            ),
            (22, "L_sensor_01.csv", 2, ""),
        ]
    )


def _make_study_files() -> list[tuple]:
    new_files = _pairs("new", range(1, 3), 380, stem="sensor_normal") | _pairs(
        "new", range(1, 4), 480, 0.5, stem="sensor_injury"
    )
    return _make_upload_rows(
        [
            *((30, name, 1, to_csv_text(lines)) for name, lines in new_files.items()),
            (
                -2,
                "L_sensor_normal_00.csv",
                1,
                to_csv_text(walk("shifts the pairs", 700)),
            ),
            (4, "L_sensor_normal_01.csv", 1, "aborted\n"),
            (4, "L_sensor_normal_02.csv", 1, "aborted\n"),
            (3, "L_sensor_normal_01.csv", 1, None),
        ]
    )


def _make_live_samples() -> list[tuple]:
    rng, rows = random.Random(2), []

    def add_sample(
        subject_id: int,
        side: str | None,
        sampled_at: datetime | None,
        values,
        delay_s: float = 1,
    ) -> None:
        rows.append(
            (
                subject_id,
                side,
                sampled_at,
                *values,
                (sampled_at or START) + timedelta(seconds=delay_s),
            )
        )

    walk_specs = [
        (1, 0, 700, 1.6),
        (1, 200, 150, 0.5),
        (2, 0, 200, 1.0),
        (3, 10, 60, None),
    ]
    for subject_id, start_s, n_lines, left_gain in walk_specs:
        for side, gain in (("L", left_gain), ("R", 1.0)):
            lines = (
                walk(
                    (subject_id, start_s, side),
                    n_lines,
                    gain,
                    pauses=(range(200, 240),),
                )
                if gain
                else {}
            )
            for n, (_, *values) in replace_field(
                replace_field(lines, "x", math.nan, (5, 50)), "z", None, range(400, 412)
            ).items():
                sampled_at = START + timedelta(
                    seconds=start_s, milliseconds=100 * n + 37 * (side == "R")
                )
                for _ in range(2 if n == 5 or rng.random() < 0.1 else 1):
                    add_sample(
                        subject_id,
                        side,
                        sampled_at,
                        values,
                        rng.choice((1, 1, 1, 1, 1, 1, 2, -5, 601, 200_000)),
                    )
    for offset_s, delay_s in (
        (0, 600),
        (30, 600.000001),
        (60.000001, 1),
        (120, 1),
        (90.000001, 100_000),
    ):
        add_sample(
            4, "L", START + timedelta(seconds=offset_s), (1.0, None, math.inf), delay_s
        )
    for side in ("l", " L", "?", None, None):
        add_sample(4, side, START, (1.0, 2.0, 3.0), rng.randrange(9))
    add_sample(4, "R", None, (1.0, 2.0, 3.0))
    add_sample(4, "R", START, (None, math.nan, -math.inf))
    add_sample(5, "R", START, (0.0, 2.0, 3.0))
    add_sample(5, "R", START, (-0.0, 2.0, 3.0), 5000)
    add_sample(5, "R", START, (0.5, 2.0, 3.0))
    return rows


def _make_insole_samples() -> list[tuple]:
    rng, rows = random.Random(3), []
    faults = {
        200: None,
        333: math.nan,
        447: math.inf,
        458: -math.inf,
        515: 900.0,
        700: -4.0,
    }
    recording_specs = [
        (3, "L_sensor_01.csv", 700),
        (3, "R_sensor_01.csv", 500),
        (1, "L_sensor_01.csv", 600),
    ]
    for subject_id, name, newtons in (
        *recording_specs,
        (1, "R_sensor_01.csv", 0),
        (2, "L_sensor_01.csv", 600),
    ):
        for n in (n for n in range(1, 1200) if not 600 <= n < 650):
            force = faults.get(
                n,
                newtons * (n < 60 or n % 11 < 7) * rng.uniform(0.8, 1.2)
                + rng.gauss(10, 8),
            )
            rows += [(subject_id, name, n, force)] * (2 if rng.random() < 0.02 else 1)
    return rows


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    return {
        "walk_samples": make_archive_rows(_make_subjects()),
        "study_samples": make_archive_rows(_make_studies()),
        "walk_files": _make_walk_files(),
        "study_files": _make_study_files(),
        "live_samples": _make_live_samples(),
        "insole_samples": _make_insole_samples(),
    }
