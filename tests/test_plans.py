"""Tests for the physical plans of the queries that process the most data."""

import re

import pytest

from evenstep.plans import core, gait, quality, statistics, studies
from tests.helpers import get_final_plan, track_input_rows


def count(pattern: str, plan: str) -> int:
    return len(re.findall(pattern, plan))


def test_regular_recordings_are_filtered_with_one_shuffle(spark, odd_tables):
    plan = get_final_plan(core.lowpass_per_axis(spark, odd_tables.path))
    assert (
        count("FileScan", plan),
        count("Exchange", plan),
        count("MapInArrow", plan),
    ) == (1, 1, 1)
    assert "partial_collect_list" in plan
    assert "time_text" not in plan and "received_at" not in plan


def test_welch_tests_use_one_scan_and_no_join(spark, odd_tables):
    plan = get_final_plan(statistics.welch_tests(spark, odd_tables.path))
    assert (
        count("FileScan", plan),
        count("MapInArrow", plan),
        count("ArrowEvalPython", plan),
    ) == (1, 1, 1)
    assert "Join" not in plan


def test_stride_events_read_only_forward_axis(spark, odd_tables):
    assert "y_axis" not in get_final_plan(gait.stride_events(spark, odd_tables.path))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "query",
    [core.lowpass_per_axis, quality.stuck_sensor_runs, statistics.rolling_asymmetry],
)
def test_long_recordings_stay_distributed(spark, odd_tables, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython",
        get_final_plan(query(spark, odd_tables.path)),
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (quality.recording_fault_summary, "walk_samples"),
        (studies.trim_and_slice_sweep, "study_samples"),
        (core.pivot_recordings, "walk_samples"),
        (gait.left_right_warp_distance, "walk_samples"),
        (gait.left_right_correlation, "walk_samples"),
        (gait.stride_symmetry, "walk_samples"),
    ],
)
def test_building_and_running_query_scans_tables_at_most_twice(
    spark, odd_tables, query, tables
):
    with track_input_rows(spark) as row_counts:
        query(spark, odd_tables.path).toArrow()
    assert (
        1
        <= sum(row_counts)
        / sum(len(odd_tables.rows(table, "line_no")) for table in tables.split())
        < 2.1
    )
