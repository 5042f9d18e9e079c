"""Test helpers for comparing results and temporarily overriding Spark configuration."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from evenstep.settings import Limits
from evenstep.sources.tables import WALK_SAMPLES, Table
from tests import made_up

TIGHT_LIMITS = {
    Limits.CHUNK_SIZE.key: 460,
    Limits.GROUP_ROWS.key: 16,
    Limits.SEGMENT_SLICES.key: 60,
    Limits.WHOLE_FILE_BYTES.key: 11_000,
}

# Probabilities span hundreds of orders of magnitude, so they are compared by relative tolerance only.
_PROBABILITY_COLUMNS = (
    "p_value",
    "q_value",
    "max_p",
    "combined_p",
    "spread_p",
    "normal_",
    "injury_",
    "alpha",
)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sample_dir() -> str:
    """Return the directory of the medium-sized sample dataset, or skip the calling test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@contextmanager
def stage_totals(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with ``metric`` for each stage this thread started inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = []
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = (
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # A long-running session evicts skipped stages immediately. They read no data, so they are safe to ignore.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    totals += (
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def track_input_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Return a context manager that collects the input row count of each stage this thread starts inside the block."""
    return stage_totals(spark, "inputRecords")


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    return str(base_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _values_match(actual: object, expected: object, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, e, abs_tol) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return (
            math.isclose(actual, expected, rel_tol=1e-8, abs_tol=abs_tol)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(
    dtypes: Sequence[tuple[str, str]],
    actual: Iterable[tuple],
    expected: Iterable[tuple],
    abs_tol: float = 1e-9,
) -> None:
    """Assert that rows match in any order, within floating-point tolerance. ``dtypes`` holds (name, type) pairs."""
    sort_indices = [i for i, (_, dtype) in enumerate(dtypes) if "double" not in dtype]
    tolerances = [
        1e-290 if name.startswith(_PROBABILITY_COLUMNS) else abs_tol
        for name, _ in dtypes
    ]
    actual, expected = (
        sorted(
            rows,
            key=lambda row: ["0" if row[i] == 0 else str(row[i]) for i in sort_indices],
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*cell)
            for cell in zip(actual_row, expected_row, tolerances, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_result(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(df.dtypes, collect_rows(df), expected)


def get_final_plan(df: DataFrame, mode: str = "simple") -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def make_samples_df(
    spark: SparkSession,
    folders: dict[int, dict[str, made_up.Walk]],
    table: Table = WALK_SAMPLES,
) -> DataFrame:
    """Build a DataFrame of sensor samples from synthetic recordings."""
    return table.keyed(
        spark.createDataFrame(
            made_up.to_arrow_table(table.name, made_up.make_archive_rows(folders))
        )
    )
