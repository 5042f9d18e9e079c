"""Tests for listing folders of sensor files and loading their recordings for filtering."""

import os

import pytest

from evenstep.operators.chunks import map_chunks
from evenstep.operators.series import map_filtered
from evenstep.settings import STANDARD, Limits
from evenstep.sources.filesystems import Listing
from evenstep.sources.folders import read_recordings, read_sensor_files
from tests.helpers import (
    assert_result,
    get_final_plan,
    collect_rows,
    settings,
    write_files,
)
from tests.made_up import to_csv_text, walk

# Synthetic CSV covering the kinds of malformed lines a sensor logger can produce.
MALFORMED_CSV = (
    '\ufefftime,x,y,z\r\n\r\n \t\n1,"2.5", 3 ,1e99\r2,err,,-.5e1,9\n'
    "3;1,5;2\n4,1.5f,NaN,0x1p3\n5,1,2,3" + ",7" * 30_000
)


def own_values(chunk):
    return (chunk.values[chunk.own],)


def own_lines(chunk):
    return chunk.line_nos[chunk.own], chunk.values[chunk.own]


def test_listing_finds_data_files_recursively(spark, tmp_path):
    data_files = {
        "top.csv": "1",
        "7/a.csv": "",
        "site/7/.a.csv": "123",
        "a/b/c/d/_e.csv": "12345",
        "x/_SUCCESS/f.csv": "12",
    }
    ignored_paths = (
        "_SUCCESS",
        "site/7/.a.csv.crc",
        "_temporary/0/a.csv",
        "a/b/_temporary/a.csv",
        "7/.DS_Store",
    )
    root = write_files(
        tmp_path, data_files | dict.fromkeys(ignored_paths, "longer than any data")
    )
    os.makedirs(tmp_path / "site/vacant")
    os.mkfifo(tmp_path / "site/pipe")
    listing = Listing.of(spark, root)
    write_files(tmp_path, {"7/late.csv": "arrives after the listing"})
    assert_result(
        listing.files, [(path, len(text)) for path, text in data_files.items()]
    )
    assert listing.max_size == 5


def test_listing_of_skewed_directory_tree_is_spread_across_tasks(spark, tmp_path):
    listing = Listing.of(
        spark, write_files(tmp_path, {f"land/site/{n}/a.csv": "" for n in range(400)})
    )
    files_per_task = [
        n
        for _, n in collect_rows(
            listing.files.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert sum(files_per_task) == 400 and max(files_per_task) < 100


def test_empty_folder_has_no_recordings_and_missing_folder_raises(spark, tmp_path):
    assert_result(
        map_filtered(
            read_recordings(spark, str(tmp_path), "study"),
            own_values,
            "values array<double>",
        ),
        [],
    )
    with pytest.raises(FileNotFoundError):
        read_recordings(spark, f"{tmp_path}/absent", "study")


def test_whole_files_are_filtered_without_shuffle(spark, tmp_path):
    recordings = read_recordings(
        spark,
        write_files(tmp_path, {"1/a.csv": to_csv_text(walk("a", 400))}),
        "subject",
    )
    plan = get_final_plan(map_filtered(recordings, own_values, "values array<double>"))
    downstream_plan, _ = plan.split("MapInArrow read(")
    assert recordings.long is None and "Exchange" not in downstream_plan
    assert downstream_plan.count("from_csv") == 1


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 40_000])
def test_packed_and_line_level_reads_produce_same_chunks(
    spark, tmp_path, whole_file_bytes
):
    files = {
        f"1/{n}.csv": to_csv_text(walk(str(n), n))
        for n in (90, 173, 620, 621, 1080, 2500)
    }
    root = write_files(
        tmp_path,
        files
        | {"2/empty.csv": "", "2/damaged.csv": f"{MALFORMED_CSV}\n{files['1/90.csv']}"},
    )
    with settings(
        spark,
        {Limits.CHUNK_SIZE.key: 460, Limits.WHOLE_FILE_BYTES.key: whole_file_bytes},
    ):
        recordings = read_recordings(spark, root, "subject")
        lines_df = read_sensor_files(spark, root, "subject")
        assert (recordings.long is None) == (whole_file_bytes == 1 << 20)
        for build_chunks in (
            lambda source: map_filtered(source, own_values, "values array<double>"),
            lambda source: map_chunks(
                source,
                own_lines,
                "line_nos array<bigint>, values array<double>",
                STANDARD.untrimmed(),
                with_lines=True,
            ),
        ):
            expected_df = build_chunks(lines_df.checkpoint())
            nulls = [None] * (len(expected_df.columns) - 9)
            key = [
                {"kind": "subject", "folder_id": "2", "file_name": "empty.csv"}[c]
                for c in expected_df.columns[:3]
            ]
            empty_file_rows = [(*key, axis, 0, 0, 0, 0, 0, *nulls) for axis in "XYZ"]
            assert_result(
                build_chunks(recordings), collect_rows(expected_df) + empty_file_rows
            )
