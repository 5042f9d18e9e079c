"""Check each query with a unique correct result against its brute-force reference and its SQL statement, if any."""

import inspect
import os
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import duckdb
import pytest
from pyspark.sql import DataFrame

import evenstep.plans
from evenstep.plans import sql_statements
from tests.helpers import TIGHT_LIMITS, assert_same_rows, collect_rows, settings

PLAN_MODULES = [module.name for module in pkgutil.iter_modules(evenstep.plans.__path__)]


def discover_queries() -> dict[str, tuple[Callable, Callable | None]]:
    """Map each query name to its function and the brute-force reference of the same name, if any."""
    queries = {}
    for module_name in PLAN_MODULES:
        plans = import_module(f"evenstep.plans.{module_name}")
        naive = import_module(f"tests.naive.{module_name}")
        for name, query in inspect.getmembers(plans, inspect.isfunction):
            is_query = (
                query.__module__ == plans.__name__
                and inspect.signature(query).return_annotation is DataFrame
            )
            if is_query and not name.startswith("_"):
                queries[name] = query, getattr(naive, name, None)
    return queries


QUERIES = {
    name: functions for name, functions in discover_queries().items() if functions[1]
}
SQL_STATEMENTS = sql_statements()

SAMPLE_DATA_QUERIES = [
    "cohort_study",
    "subject_report",
    "archive_subject_report",
    "clean_sample_archive",
    "export_live_recordings",
    "lowpass_per_axis",
    "symmetry_index",
    "verdict_history",
    "plan_recording_protocol",
]
EMPTY_TABLE_QUERIES = [
    "export_live_recordings",
    "cohort_study",
    "threshold_roc",
    "retest_reliability",
    "study_meta_analysis",
    "left_right_warp_distance",
    "stream_walk_sessions",
    "verdict_history",
    "realign_sensor_axes",
    "plan_recording_protocol",
]
# These queries store computed values in single precision, so they need a looser tolerance.
SINGLE_PRECISION_QUERIES = {"realign_sensor_axes"}

# The edge-case ("odd") tables run with tight limits to cover both normal-sized and oversized keys.
CASES = [
    *(("odd", name) for name in QUERIES),
    *(("sample", name) for name in [*SAMPLE_DATA_QUERIES, *sorted(SQL_STATEMENTS)]),
    *(("empty", name) for name in EMPTY_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the schema and rows of each selected case.

    Queries run concurrently because planning dominates the runtime of small queries.
    """

    def run_query(dataset: str, name: str, path: str) -> tuple[list, list]:
        session = spark.newSession()
        with settings(session, TIGHT_LIMITS if dataset == "odd" else {}):
            result_df = QUERIES[name][0](session, path)
            return result_df.dtypes, collect_rows(result_df)

    items = (
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    selected = (
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    )
    cases = dict.fromkeys(
        case
        for case in selected
        if case[0] != "sample" or "TEST_DATA_DIR" in os.environ
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        case: pool.submit(
            run_query, *case, request.getfixturevalue(f"{case[0]}_tables").path
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_matches_brute_force(request, results, data, name):
    expected = list(QUERIES[name][1](request.getfixturevalue(f"{data}_tables")))
    assert expected or data == "empty"
    assert_same_rows(
        *results[data, name].result(),
        expected,
        1e-5 if name in SINGLE_PRECISION_QUERIES else 1e-9,
    )


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
@pytest.mark.parametrize("data", ["odd", "sample"])
def test_matches_sql(request, results, data, name):
    data_dir = request.getfixturevalue(f"{data}_tables").path
    with duckdb.connect() as conn:
        for table in ("walk_samples", "study_samples"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_STATEMENTS[name]).fetchall()
    assert_same_rows(*results[data, name].result(), expected)
