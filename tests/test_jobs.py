"""Tests for batch job outputs and idempotent reruns."""

import csv
import random
import re
from datetime import timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from evenstep import jobs
from evenstep.__main__ import main
from evenstep.operators.reports import REPORT_TEXTS
from evenstep.plans import core, stages
from evenstep.plans import jobs as plans
from evenstep.settings import Limits
from evenstep.sources import sinks
from evenstep.sources.folders import read_sensor_files, scan_lines, write_sensor_files
from evenstep.sources.versions import AppendTable, ReplaceTable, UpsertTable
from tests.helpers import assert_result, collect_rows, settings, write_files
from tests.made_up import START, make_archive_rows, to_csv_text, walk, write_tables
from tests.naive import jobs as naive
from tests.naive import stages as naive_stages
from tests.naive.streams import stream_walk_sessions
from tests.naive.tables import Tables


def get_single_file(folder: Path, pattern: str) -> Path:
    (path,) = folder.glob(pattern)
    return path


def study_files(study: str, n_pairs: int) -> dict[str, str]:
    names = (
        f"{study}/{side}_sensor_{cohort}_{n:03}.csv"
        for side in "LR"
        for cohort in ("normal", "injury")
        for n in range(n_pairs)
    )
    return {name: to_csv_text(walk(name, 380)) for name in names}


def test_study_job_writes_outputs_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = tmp_path / "out"
    jobs.run_study(
        spark,
        write_files(tmp_path / "first", study_files("spring", 1)),
        str(output_dir),
    )
    files = study_files("autumn trial", 11) | {"autumn trial/notes.csv": "strap loose"}
    jobs.run_study(spark, write_files(tmp_path / "second", files), str(output_dir))

    pvalues_path = get_single_file(output_dir, "pvalues/*/*.csv")
    header, *rows = csv.reader(pvalues_path.read_text().splitlines())
    assert pvalues_path.parent.name == "study_id=autumn trial"
    assert header == [
        "pair_no",
        "normal_X",
        "normal_Y",
        "normal_Z",
        "injury_X",
        "injury_Y",
        "injury_Z",
    ]
    assert [int(row[0]) for row in rows] == list(range(1, 12))
    figure_df = sinks.read_figure(
        spark, f"{output_dir}/traces", "study", "autumn trial", "injury"
    )
    assert_result(
        figure_df.groupBy("axis", "foot").count(),
        product("XYZ", ("left", "right"), [11 * 220]),
    )
    assert spark.read.parquet(f"{output_dir}/traces").count() == 44 * 3 * 220
    assert collect_rows(
        spark.read.parquet(str(output_dir / "rejects")).select("file_name", "reason")
    ) == [("notes.csv", "bad_name")]


@pytest.mark.usefixtures("spark")
def test_cli_writes_report_for_single_folder(tmp_path):
    files = {
        "L_sensor_01.csv": to_csv_text(walk("limp", 700, gain=3)),
        "R_sensor_01.csv": to_csv_text(walk("sound", 700)),
    }
    main(
        [
            "subject",
            write_files(tmp_path / "person-1", files),
            str(tmp_path / "out"),
            "--coverage",
            "inner",
        ]
    )
    codes = [
        "title",
        "asymmetric",
        "warning",
        "x_left",
        "y_left",
        "z_left",
        "causes",
        "advice",
        "closing",
    ]
    report_path = get_single_file(tmp_path, "out/reports/subject_id=person-1/*.txt")
    assert report_path.read_text().splitlines() == [
        REPORT_TEXTS[code] for code in codes
    ]


def read_rejects(spark, output_dir: Path) -> set[tuple]:
    return set(
        collect_rows(
            spark.read.parquet(str(output_dir / "rejects")).select(
                "folder_id", "file_name", "reason"
            )
        )
    )


def test_report_job_rejects_empty_and_hidden_files_and_keeps_nested_folders_separate(
    spark, tmp_path
):
    normal_csv = to_csv_text(walk("sound", 700))
    limp_csv = to_csv_text(walk("limp", 700, gain=3))
    files = {
        "siteA/7/L_sensor_01.csv": normal_csv,
        "siteA/7/R_sensor_01.csv": normal_csv,
        "siteB/7/L_sensor_01.csv": limp_csv,
        "siteB/7/R_sensor_01.csv": normal_csv,
        "siteB/7/_R_sensor_02.csv": normal_csv,
        "siteB/7/.L_sensor_02.csv": "",
        "siteB/7/.L_sensor_01.csv.crc": "",
        "8/L_sensor_01.csv": "",
        "8/R_sensor_01.csv": "",
        "_SUCCESS": "",
    }
    reports_df = jobs.run_reports(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    expected = [
        ("siteA/7", "symmetric"),
        ("siteB/7", "asymmetric"),
        ("8", "asymmetric"),
    ]
    assert_result(reports_df.selectExpr("subject_id", "codes[1]"), expected)
    assert len(list(tmp_path.glob("out/reports/*/*.txt"))) == 3
    assert read_rejects(spark, tmp_path / "out") == {
        ("siteB/7", "_R_sensor_02.csv", "bad_name"),
        ("siteB/7", ".L_sensor_02.csv", "bad_name"),
        ("8", "L_sensor_01.csv", "too_short"),
        ("8", "R_sensor_01.csv", "too_short"),
    }


def test_study_job_rejects_empty_and_hidden_files(spark, tmp_path):
    files = {
        "1/L_sensor_normal_001.csv": "",
        "1/_R_sensor_normal_001.csv": to_csv_text(walk("hidden", 400)),
    }
    with settings(spark, {Limits.WHOLE_FILE_BYTES.key: 1000}):
        assert jobs.run_study(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        ).isEmpty()
    expected = {
        ("1", "L_sensor_normal_001.csv", "too_short"),
        ("1", "_R_sensor_normal_001.csv", "bad_name"),
    }
    assert read_rejects(spark, tmp_path / "out") == expected


def test_export_fails_on_file_count_mismatch(spark, tmp_path):
    duplicate_paths_df = spark.range(2, numPartitions=2).selectExpr(
        "1 AS folder_id", "'a.csv' AS file_name", "'' AS csv_text"
    )
    with pytest.raises(OSError, match="2 files were written"):
        write_sensor_files(duplicate_paths_df, str(tmp_path))


def test_exported_live_recordings_round_trip_as_subject_files(
    spark, odd_tables, empty_tables, tmp_path
):
    plans.export_live_recordings(spark, odd_tables.path, str(tmp_path))
    lines_df = read_sensor_files(spark, f"{tmp_path}/recordings", "subject")
    assert_result(
        lines_df.selectExpr(
            "bigint(folder_id)",
            "file_name",
            "line_no",
            "time_text",
            "x_axis",
            "y_axis",
            "z_axis",
        ),
        naive.export_live_recordings(odd_tables),
    )
    short_sessions = [
        row[:5] for row in stream_walk_sessions(odd_tables) if min(row[3:5]) < 173
    ]
    assert_result(
        spark.read.parquet(f"{tmp_path}/short_sessions").drop("n_late"), short_sessions
    )
    assert plans.export_live_recordings(
        spark, empty_tables.path, str(tmp_path)
    ).isEmpty()
    assert read_sensor_files(spark, f"{tmp_path}/recordings", "subject").isEmpty()


def test_export_rerun_overwrites_previous_output(spark, tmp_path):
    for subjects in ((1, 2), (2, 3)):
        timestamps = [
            START + timedelta(milliseconds=100 * n) for n in range(170 + sum(subjects))
        ]
        live_rows = [
            (subject, side, ts, 1.5, None, 0.0, ts)
            for subject in subjects
            for side in "LR"
            for ts in timestamps
        ]
        write_tables(tmp_path / "data", live_samples=live_rows)
        with settings(
            spark, {Limits.CHUNK_SIZE.key: 50, "spark.sql.files.maxRecordsPerFile": 1}
        ):
            plans.export_live_recordings(
                spark, str(tmp_path / "data"), str(tmp_path / "out")
            )
    files = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.rglob("*.csv")
    }
    expected_csv = "".join(f"{n / 10:.3f},1.5,,0.0\n" for n in range(175))
    assert files == {
        f"out/recordings/{subject}/{side}_sensor_01.csv": expected_csv
        for subject in (2, 3)
        for side in "LR"
    }
    assert {
        path.name
        for path in (tmp_path / "out" / "recordings").iterdir()
        if path.is_dir()
    } == {"2", "3"}


def test_realignment_removes_asymmetry_caused_by_sensor_orientation(spark, tmp_path):
    aligned = walk("straight", 900)
    rotation = np.linalg.qr(np.array([[1, 2, 0], [2, 1, 1], [0, 1, 3]])).Q
    rotated = {
        n: [time, *(rotation @ values).tolist()]
        for n, (time, *values) in aligned.items()
    }
    files = {
        "L_sensor_01.csv": aligned,
        "R_sensor_01.csv": rotated,
        "L_sensor_02.csv": walk("short", 172),
    }
    write_tables(tmp_path / "data", walk_samples=make_archive_rows({1: files}))
    plans.realign_sensor_axes(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    verdicts = [
        core.symmetry_verdict(spark, f"{tmp_path}/{name}").first().is_symmetric
        for name in ("data", "out")
    ]
    assert verdicts == [False, True]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/set_aside")) == [
        (1, "L_sensor_02.csv", 12)
    ]


@pytest.mark.usefixtures("tight_limits")
def test_verdict_history_supports_point_in_time_lookup(spark, tmp_path):
    normal_csv = to_csv_text(walk("sound", 700))
    limp_csv = to_csv_text(walk("limp", 700, gain=3))
    minutes_per_day = 24 * 60
    # Offsets are minutes from 23:50. The uploads cover a limp, a recovery, a day with no change and a withdrawn file.
    uploads = [
        ("L", 0, limp_csv),
        ("R", 5, None),
        ("R", 9, normal_csv),
        ("L", 10, normal_csv),
        ("X", 2 * minutes_per_day, ""),
    ]
    uploads += [
        ("R", 5 * minutes_per_day, ""),
        *(("Y", (6 + n) * minutes_per_day, "made up: notes") for n in range(3)),
    ]
    rows = [
        (1, -n, f"{side}_sensor_1.csv", START + timedelta(minutes=n), text)
        for side, n, text in uploads
    ]
    rows += [
        (
            2,
            1 + n,
            f"{'LR'[n % 2]}_sensor_{n // 2}.csv",
            START + timedelta(days=1),
            normal_csv,
        )
        for n in range(8)
    ]
    write_tables(tmp_path, walk_files=rows)
    history_df = plans.verdict_history(spark, str(tmp_path), str(tmp_path))
    assert_result(history_df, naive.verdict_history(Tables(str(tmp_path))))
    expected = {
        -1: [],
        0: ["asymmetric"],
        4: ["symmetric"] * 2,
        5: ["inconclusive", "symmetric"],
    }
    for n_days, results in expected.items():
        verdicts_df = jobs.read_verdicts_as_of(
            spark, str(tmp_path), START.date() + timedelta(n_days)
        )
        assert_result(
            verdicts_df.select("subject_id", "result"), enumerate(results, start=1)
        )


def test_cleaned_archive_is_queryable_and_rejected_rows_are_quarantined(
    spark, odd_tables, tmp_path
):
    plans.clean_sample_archive(spark, odd_tables.path, str(tmp_path))
    valid_keys = {row[:2] for row in naive.clean_sample_archive(odd_tables)}
    assert_result(
        core.symmetry_verdict(spark, str(tmp_path)).select("subject_id"),
        {key[:1] for key in valid_keys},
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    archived_rows = odd_tables.rows("walk_samples", *quarantine_df.columns)
    assert_result(
        quarantine_df, [row for row in archived_rows if row[:2] not in valid_keys]
    )


def test_read_panels_filters_by_cohort_and_foot(spark, odd_tables, tmp_path):
    plans.figure_layout(spark, odd_tables.path, str(tmp_path))
    layout_df, traces_df = sinks.read_panels(
        spark, str(tmp_path), cohort="injury", foot="right"
    )
    expected = [
        row
        for row in naive.figure_layout(odd_tables)
        if (row[2], row[6]) == ("injury", "right")
    ]
    assert_result(layout_df, expected)
    assert_result(
        traces_df.groupBy("folder_id", "axis").count(),
        [(row[1], row[5], row[9]) for row in expected],
    )


def test_filters_by_cohort_or_side(spark, odd_tables):
    for name, filter_value in (("filter_cohort", "injury"), ("filter_side", "R")):
        expected = [
            row
            for row in getattr(naive_stages, name)(odd_tables)
            if row[1] == filter_value
        ]
        assert_result(
            getattr(stages, name)(spark, odd_tables.path, filter_value), expected
        )
    with pytest.raises(ValueError):
        stages.filter_side(spark, odd_tables.path, "right")


def test_line_order_is_preserved_across_splits(spark, tmp_path):
    text = "".join(f"{n},1,2,3\n" + "\n" * (n % 7 == 0) for n in range(1, 3001))
    root = write_files(tmp_path / "ä b", {"1/a.csv": text, "site 2/1/a.csv": text})
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 4096, Limits.WHOLE_FILE_BYTES.key: 4096},
    ):
        lines_df = read_sensor_files(spark, root, "subject").select(
            "folder_id", "line_no", "time_text"
        )
        assert_result(
            lines_df,
            [
                (folder, n, str(n))
                for folder in ("1", "site 2/1")
                for n in range(1, 3001)
            ],
        )


def test_scan_lines_reads_each_line_once_in_order_for_any_split_size(spark, tmp_path):
    rng = random.Random(0)
    tokens = ["\n", "\r\n", "\r", " ", "\t", "a", "é", "\ufeff", "b" * 20]
    texts = ["".join(rng.choices(tokens, k=n)) for n in range(60)]
    files = {f"1/{'._'[n % 2]}{n}.csv": text for n, text in enumerate(texts)}
    expected = []
    for path, text in files.items():
        lines = [
            line
            for line in re.split("[\r\n]", text.removeprefix("\ufeff"))
            if line.strip(" \t")
        ]
        expected += [(path[2:], *line) for line in enumerate(lines, start=1)] or [
            (path[2:], 0, None)
        ]
    for split_bytes in (1, 7):
        with settings(spark, {Limits.WHOLE_FILE_BYTES.key: split_bytes}):
            lines = scan_lines(
                spark, write_files(tmp_path, files), "subject", keep_empty=True
            )
            assert_result(lines.select("file_name", "line_no", "line"), expected)


def test_large_file_among_small_files_is_read_without_driver_side_listing(
    spark, tmp_path
):
    large_csv = "".join(
        f"{n},1,2,3,{'x' * (200_000 if n % 900 == 0 else 1000)}\n"
        for n in range(1, 5001)
    )
    root = write_files(
        tmp_path,
        {"0/large.csv": large_csv} | {f"{n}/small.csv": "1,1,2,3" for n in range(2000)},
    )
    lines_df = read_sensor_files(spark, root, "subject")
    assert not lines_df.inputFiles()
    assert tuple(
        lines_df.selectExpr("count(*)", "count_if(time_text = line_no)").first()
    ) == (7000, 7000)


def test_result_files_are_read_back_via_manifest(spark, tmp_path):
    ids = ["7", "site A/7", "100% a+b=ö"]
    reports_df = spark.createDataFrame(
        [(subject_id, f"Report\non {subject_id}") for subject_id in ids],
        "subject_id string, report string",
    )
    sinks.save_report_files(reports_df, f"{tmp_path}/reports")
    write_files(
        tmp_path,
        {"reports/subject_id=stray/a.txt": "made up: a file that no run wrote"},
    )
    assert_result(
        stored_df := sinks.read_report_files(spark, f"{tmp_path}/reports"),
        collect_rows(reports_df),
    )
    assert all("/_manifest/" in path for path in stored_df.inputFiles())
    rows = [
        (study_id, n, 10.0 ** (-30 * n) if n % 3 else None)
        for study_id in ids
        for n in range(9)
    ]
    with settings(spark, {Limits.WHOLE_FILE_BYTES.key: 16}):
        pvalues_df = spark.createDataFrame(
            rows, "study_id string, pair_no int, normal_X double"
        )
        assert_result(sinks.save_pvalues(pvalues_df, f"{tmp_path}/pvalues"), rows)
    assert spark.read.csv(f"{tmp_path}/pvalues", header=True).count() == len(rows)


def test_read_figure_scans_only_matching_shard(spark, odd_tables, tmp_path):
    plans.trace_panels(spark, odd_tables.path, str(tmp_path))
    figure_df = sinks.read_figure(spark, f"{tmp_path}/traces", "subject", -7, "walking")
    assert all("/shard=-1/" in path for path in figure_df.inputFiles())
    expected = [
        row[3:] for row in naive.trace_panels(odd_tables) if row[:2] == ("subject", -7)
    ]
    assert_result(
        figure_df.select("panel_row", "panel_col", "file_name", "pos", "filtered"),
        expected,
    )


def test_reports_are_readable_after_rerunning_interrupted_job(
    spark, odd_tables, tmp_path
):
    write_files(
        tmp_path,
        {"reports/part-00000.parquet": "made up: the remains of a run that stopped"},
    )
    assert plans.archive_subject_report(
        spark, odd_tables.path, str(tmp_path)
    ).count() == len(odd_tables.subjects)
    expected = {row[0]: row[3] for row in naive.archive_subject_report(odd_tables)}
    assert sinks.read_report(spark, f"{tmp_path}/reports", 2) == expected[2]
    assert sinks.read_report(spark, f"{tmp_path}/reports", 999) is None


def test_quarantine_preserves_raw_text(spark, odd_tables, tmp_path):
    plans.validate_sensor_files(spark, odd_tables.path, str(tmp_path))
    raw_texts = {
        (kind, upload[3]): upload[4]
        for kind in ("subject", "study")
        for upload in odd_tables.uploads(kind)
    }
    expected = [
        (*row[:2], row[-1], raw_texts[row[:2]])
        for row in naive.validate_sensor_files(odd_tables)
        if row[-1] != "ok"
    ]
    assert_result(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "kind", "upload_id", "status", "csv_text"
        ),
        expected,
    )


@pytest.mark.parametrize("name", ["merge_uploads_into_archive", "refresh_cohort_study"])
def test_applying_uploads_is_idempotent(spark, odd_tables, tmp_path, name):
    getattr(plans, name)(spark, odd_tables.path, str(tmp_path))
    base_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/version=0/*")
    }
    assert_result(
        getattr(plans, name)(spark, odd_tables.path, str(tmp_path)),
        getattr(naive, name)(odd_tables),
    )
    assert base_mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/version=0/*")
    }


def entries(spark, *rows):
    return spark.createDataFrame(list(rows), "folder_id long, value string")


def test_uncommitted_version_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = ReplaceTable(spark, str(tmp_path), ["folder_id"])
    table.write(0, entries(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    replaced_keys_df = entries(spark, (1, None), (2, None))
    table.write(1, entries(spark, (1, "half")), replaced=replaced_keys_df)
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert_result(table.read(), [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    table.write(
        table.next_version(), entries(spark, (1, "new")), replaced=replaced_keys_df
    )
    assert_result(table.read(), [(1, "new"), (3, "d")])


@pytest.mark.parametrize(
    ("table_type", "expected"),
    [
        (AppendTable, [(1, "a"), (2, "b"), (1, "c"), (2, "d")]),
        (UpsertTable, [(1, "c"), (2, "d")]),
        (ReplaceTable, [(1, "c"), (2, "d")]),
    ],
)
def test_compaction_preserves_data(spark, tmp_path, table_type, expected):
    table = table_type(spark, str(tmp_path), ["folder_id"])
    for version, rows in enumerate(([(1, "a"), (2, "b")], [(1, "c")], [(2, "d")])):
        changes_df = entries(spark, *rows)
        table.write(
            version, changes_df, *([changes_df] if table_type is ReplaceTable else [])
        )
        if version == 1:
            table.compact()
    assert_result(table.read(), expected)
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_bulk_key_lookup_fetches_only_matching_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), lookup=["folder_id"])
    table.write(0, spark.range(24_000).selectExpr("id div 2 * 1000 AS folder_id", "id"))
    keys_df = (
        spark.range(12_000).filter("id % 8 > 0").selectExpr("id * 1000 AS folder_id")
    )
    assert_result(
        table.part(keys_df, 0).select("id"), [(n,) for n in range(24_000) if n // 2 % 8]
    )
    assert table.n_fetched.value == 21_000


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, str(tmp_path)).read()
