"""Large tables must increase task count rather than task size, and must not be shuffled unnecessarily."""

import random
import re
from math import inf, nan
from pathlib import Path
from urllib.parse import urlparse

import pytest

from evenstep.operators import alignment, cleaning, series
from evenstep.operators.lines import distinct_lines, number_lines
from evenstep.plans import jobs, stages
from evenstep.settings import Limits
from evenstep.sources.tables import WALK_SAMPLES
from evenstep.streaming.archive import CausalLowpass
from evenstep.streaming.job import read_file_stream
from evenstep.workspace import get_shared_dir
from tests.helpers import assert_result, get_final_plan, settings, stage_totals
from tests.made_up import SCHEMAS, make_archive_rows, walk, write_rows, write_tables
from tests.naive import core as naive_core
from tests.naive import jobs as naive_jobs
from tests.naive import stages as naive_stages
from tests.naive.streams import stream_causal_lowpass
from tests.naive.tables import Tables

TASK_ROWS = 1000
N_LINES = 200


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Sixty short subject recordings and sixty short study recordings."""

    def make_rows(template):
        return make_archive_rows(
            {
                n: {template.format(side): walk((n, side), N_LINES) for side in "LR"}
                for n in range(30)
            }
        )

    folder = tmp_path_factory.mktemp("many_walks")
    write_tables(
        folder,
        walk_samples=make_rows("{}_sensor_1.csv"),
        study_samples=make_rows("{}_sensor_normal_1.csv"),
    )
    return Tables(str(folder))


@pytest.fixture(scope="module")
def scattered_tables(tmp_path_factory):
    """Many recordings with their lines in random order, so adjacent rows rarely belong to the same recording."""
    lines = make_archive_rows(
        {
            n: {f"{side}_sensor_1.csv": walk((n, side), 100) for side in "LR"}
            for n in range(200)
        }
    )
    random.Random(0).shuffle(lines)
    folder = tmp_path_factory.mktemp("scattered_walks")
    write_tables(folder, walk_samples=lines)
    return Tables(str(folder))


@pytest.fixture(scope="module")
def patchy_tables(tmp_path_factory):
    """Long, sparse recordings (every 64th line only), each paired with a short recording, in random order."""

    def make_recordings(n):
        sparse_lines = {
            64 * line_no: fields for line_no, fields in walk((n, "L"), 600).items()
        }
        return {"L_sensor_1.csv": sparse_lines, "R_sensor_1.csv": walk((n, "R"), 100)}

    folder = tmp_path_factory.mktemp("patchy_walks")
    write_tables(
        folder,
        walk_samples=make_archive_rows({n: make_recordings(n) for n in range(10)}),
    )
    return Tables(str(folder))


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Lower the limits so the test data counts as large, and configure too few shuffle partitions for it."""
    limits = {Limits.TASK_ROWS.key: TASK_ROWS, Limits.SORTED_BYTES.key: 0}
    with settings(
        spark,
        limits
        | {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def max_partition_rows(df, partition_expr="spark_partition_id()"):
    return (
        df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def test_realign_uses_one_shuffle_when_frames_exceed_broadcast_limit(spark, tables):
    samples = WALK_SAMPLES.read(spark, tables.path)
    frames = alignment.fit_frames(samples).localCheckpoint()
    with settings(spark, {Limits.BROADCAST_BYTES.key: 0}):
        lines = alignment.realign(samples, frames)
    assert not re.search(
        r"Exchange hashpartitioning\(.*(line_no|_salt)", get_final_plan(lines)
    )
    assert max_partition_rows(lines) <= 3 * TASK_ROWS


@pytest.mark.usefixtures("tight_limits")
def test_large_table_is_packed_during_scan(spark, odd_tables):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        values = series.unpack_chunks(
            series.filtered_chunks(WALK_SAMPLES.read(spark, odd_tables.path))
        ).drop("kind")
        assert "MapInArrow collect(" in get_final_plan(values)
        assert_result(values, naive_core.lowpass_per_axis(odd_tables))


def test_points_in_one_figure_folder_are_split_across_write_tasks(
    spark, tables, tmp_path
):
    with settings(spark, {Limits.TASK_ROWS.key: 3 * TASK_ROWS}):
        points = jobs.trace_panels(spark, tables.path, str(tmp_path))
    assert max_partition_rows(points, "input_file_name()") <= 3 * TASK_ROWS
    assert_result(points, naive_jobs.trace_panels(tables))


@pytest.mark.parametrize(
    ("name", "rows_per_line"),
    [
        ("filter_cohort", 1),
        ("drop_null_samples", 3),
        ("trim_head", 1),
        ("sample_rank", 1),
        ("split_axes", 3),
    ],
)
def test_deduplicated_lines_have_bounded_partition_size(
    spark, tables, name, rows_per_line
):
    result = getattr(stages, name)(spark, tables.path)
    assert max_partition_rows(result) <= 3 * TASK_ROWS * rows_per_line
    assert_result(result, getattr(naive_stages, name)(tables))


@pytest.mark.parametrize(
    "name", ["drop_null_samples", "trim_head", "sample_rank", "split_axes"]
)
def test_line_numbering_avoids_row_level_shuffle_hash_and_sort(spark, tables, name):
    result = getattr(stages, name)(spark, tables.path)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_final_plan(result, "formatted")
    )
    assert (
        max(map(float, shuffle_row_counts))
        < len(tables.rows("walk_samples", "line_no")) / 10
    )
    assert not re.search(r"(keys=|Sort )\[[^\]]*line_no", get_final_plan(result))
    assert_result(result, getattr(naive_stages, name)(tables))


def max_shuffle_buffer_bytes(df):
    """Return the size in bytes of the largest shuffle, i.e. the total buffered across its map tasks."""
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=(\S+) (\w+)", get_final_plan(df, "formatted")
    )
    return max(
        float(size) * 1024 ** ["B", "KiB", "MiB", "GiB"].index(unit)
        for size, unit in sizes
    )


@pytest.mark.parametrize("name", ["trim_head", "sample_rank", "split_axes"])
def test_shuffle_buffers_stay_small_for_randomly_ordered_lines(
    spark, scattered_tables, name
):
    with settings(
        spark,
        {
            Limits.TASK_ROWS.key: 10 * TASK_ROWS,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
        },
    ):
        result = getattr(stages, name)(spark, scattered_tables.path)
        assert max_shuffle_buffer_bytes(result) < 32 * len(
            scattered_tables.rows("walk_samples", "line_no")
        )
        assert_result(result, getattr(naive_stages, name)(scattered_tables))


@pytest.mark.parametrize("broadcast_bytes", [Limits.BROADCAST_BYTES.default, 0])
@pytest.mark.parametrize("name", ["trim_head", "sample_rank", "split_axes"])
def test_long_recordings_are_counted_without_per_line_shuffle_records(
    spark, patchy_tables, name, broadcast_bytes
):
    with settings(spark, {Limits.BROADCAST_BYTES.key: broadcast_bytes}):
        with stage_totals(spark, "shuffleWriteRecords") as shuffle_row_counts:
            assert_result(
                getattr(stages, name)(spark, patchy_tables.path),
                getattr(naive_stages, name)(patchy_tables),
            )
    assert (
        max(shuffle_row_counts)
        < len(patchy_tables.rows("walk_samples", "line_no")) / 10
    )


def test_task_emits_batches_only_after_consuming_all_input(
    spark, scattered_tables, monkeypatch
):
    df_class = type(spark.range(0))
    map_in_arrow, n_before_eof, n_after_eof = (
        df_class.mapInArrow,
        spark.sparkContext.accumulator(0),
        spark.sparkContext.accumulator(0),
    )

    def spy_map_in_arrow(df, func, schema):
        def count_output_batches(batches):
            counter = n_before_eof

            def iter_input():
                nonlocal counter
                yield from batches
                counter = n_after_eof

            for batch in func(iter_input()):
                counter.add(1)
                yield batch

        return map_in_arrow(
            df,
            count_output_batches if ("line_no", "bigint") in df.dtypes else func,
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        assert_result(
            stages.sample_rank(spark, scattered_tables.path),
            naive_stages.sample_rank(scattered_tables),
        )
    assert n_before_eof.value == 0
    assert n_after_eof.value > 1


def test_reduce_task_uses_single_python_worker(spark, tables):
    result = stages.split_axes(spark, tables.path)
    post_shuffle_plan, _ = get_final_plan(result).split("ShuffleQueryStage")
    assert post_shuffle_plan.count("MapInArrow") == 1
    assert_result(result, naive_stages.split_axes(tables))


def test_packed_lines_preserve_gaps_and_nulls_with_duplicates_across_partitions(spark):
    # Synthetic data with conflicting duplicates, non-finite values and null keys.
    rows = [
        ("a", 2**60 + 1, 1.0, inf, None),
        ("a", 0, nan, 2.0, -inf),
        ("a", -70_000, 4.0, 5.0, 6.0),
        ("a", None, 7.0, None, 8.0),
        (None, 3, 9.0, 9.0, 9.0),
        ("a", 0, 3.0, 1.0, None),
    ]
    table_rows = [
        (1, name, line_no, None, *values, None) for name, line_no, *values in rows
    ]
    samples = WALK_SAMPLES.keyed(
        spark.createDataFrame(
            spark.sparkContext.parallelize(table_rows, 3), WALK_SAMPLES.schema
        )
    )
    deduplicated = [
        rows[2],
        ("a", 0, 3.0, 2.0, None),
        ("a", 2**60 + 1, 1.0, None, None),
    ]
    assert_result(
        distinct_lines(samples).drop("folder_id", "kind", "block"),
        [*deduplicated, *rows[3:5]],
    )
    numbered = [
        (name, seq, *line) for seq, (name, *line) in enumerate(deduplicated, start=1)
    ]
    assert_result(number_lines(samples).drop("folder_id", "kind"), numbered)


def checkpointed_bytes(spark):
    get_shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    return sum(path.stat().st_size for path in checkpoint_dir.rglob("part-*"))


def test_figure_layout_does_not_checkpoint_extra_copy_of_values(
    spark, tables, tmp_path
):
    bytes_before = checkpointed_bytes(spark)
    expected = list(naive_jobs.figure_layout(tables))
    with settings(spark, {Limits.TASK_ROWS.key: 10 * TASK_ROWS}):
        assert_result(jobs.figure_layout(spark, tables.path, str(tmp_path)), expected)
    assert checkpointed_bytes(spark) - bytes_before < 4 * sum(
        row[9] for row in expected
    )


def test_typical_recordings_are_refiltered_without_fetching_stored_chunks(
    spark, tables, tmp_path
):
    rows = tables.rows("walk_samples", *SCHEMAS["walk_samples"])
    for n in range(2):
        write_rows(tmp_path / "feed" / f"{n}.parquet", "walk_samples", rows[n::2])
    job = CausalLowpass(spark, str(tmp_path / "job"))
    job.start(
        read_file_stream(spark, WALK_SAMPLES, str(tmp_path / "feed"), bytes_per_batch=1)
    ).awaitTermination()
    assert (job.lines.n_fetched.value, job.chunks.n_fetched.value) == (
        len(rows) // 2,
        0,
    )
    assert_result(job.result().drop("kind", "pos"), stream_causal_lowpass(tables))


def test_new_archive_is_written_with_bounded_partition_size(spark, tables, tmp_path):
    merged = jobs.merge_uploads_into_archive(spark, tables.path, str(tmp_path))
    assert (
        max_partition_rows(
            spark.read.parquet(f"{tmp_path}/archive/version=0"), "input_file_name()"
        )
        <= 3 * TASK_ROWS
    )
    assert_result(merged, naive_jobs.merge_uploads_into_archive(tables))


def test_cleaning_colocates_adjacent_lines_with_bounded_partition_size(spark, tables):
    lines = cleaning.clean_lines(
        WALK_SAMPLES.read(spark, tables.path)
    ).localCheckpoint()
    block_partitions = lines.selectExpr(
        "folder_id", "file_name", "line_no div 64", "spark_partition_id() AS task"
    ).distinct()
    assert block_partitions.count() == block_partitions.drop("task").distinct().count()
    assert max_partition_rows(lines) <= 3 * TASK_ROWS


def test_positions_are_computed_with_bounded_partition_size(spark, tables):
    positions = stages.drop_empty_rows(spark, tables.path).localCheckpoint()
    assert max_partition_rows(positions) <= TASK_ROWS
    assert_result(positions, naive_stages.drop_empty_rows(tables))
