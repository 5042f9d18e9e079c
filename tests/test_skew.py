"""Tests that the skew-handling helpers return the same results as plain window functions."""

from itertools import combinations, groupby

import numpy as np
import pytest

from evenstep.operators.duplicates import find_duplicates
from evenstep.operators.groups import (
    Groups,
    SplitGroups,
    exact_quantiles,
    apply_per_group,
    split_by_size,
)
from evenstep.operators.lookups import KeySet, Lookup
from evenstep.operators.series import trimmed_chunks
from evenstep.operators.skew import merge_runs
from evenstep.settings import Limits
from evenstep.sources.tables import with_kind
from tests.helpers import assert_result, get_final_plan, collect_rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where key 0 has half of the rows and a third of all values are identical."""
    return spark.range(60_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, 1 + id % 997) AS key",
        "if(id % 3 = 0, 1d, exp(pmod(xxhash64(id), 100000) / 9000 - 5)) AS v",
    )


def test_split_by_size_isolates_only_hot_keys(skewed):
    regular_df, hot_df = split_by_size(skewed, ["key"], 1000)
    assert collect_rows(hot_df.groupBy("key").count()) == [(0, 30_000)]
    assert regular_df.count() == 30_000
    assert split_by_size(skewed, ["key"], 30_000)[1] is None


def test_split_groups_match_window_functions(spark, skewed):
    group_types = []

    def compute_group_stats(df, groups):
        group_types.append(type(groups))
        df = groups.with_preceding(
            df, ["v", "id"], n=("sum", "1"), low=("min", "id"), previous=("last", "id")
        )
        df = groups.with_totals(groups.with_median(df, "v", "median"), top="max(v)")
        return df.select("id", "n", "low", "previous", "median", "top")

    with settings(spark, {Limits.GROUP_ROWS.key: 1000}):
        result_df = apply_per_group(skewed, ["key"], compute_group_stats)
    assert group_types == [Groups, SplitGroups]
    assert_result(result_df, collect_rows(compute_group_stats(skewed, Groups(["key"]))))


def test_hot_key_quantiles_are_exact(skewed):
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    values_by_key = skewed.toPandas().groupby("key").v
    expected = [
        (key, *np.quantile(values, list(probabilities.values())))
        for key, values in values_by_key
    ]
    assert_result(exact_quantiles(skewed, ["key"], "v", **probabilities), expected)


@pytest.mark.usefixtures("tight_limits")
def test_runs_are_merged_across_buckets(spark):
    points = [
        n
        for n in range(-70, 400)
        if n % 53 and not 100 < n < 140 and n not in (15, 17, 32, 207)
    ]
    intervals_df = spark.createDataFrame(
        [("a", n, n) for n in points], "key string, first long, last long"
    )
    runs = (
        [n for _, n in run]
        for _, run in groupby(enumerate(points), lambda item: item[1] - item[0])
    )
    assert_result(
        merge_runs(intervals_df, ["key"], n=("sum", "1")),
        [("a", run[0], run[-1], len(run)) for run in runs],
    )


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1 << 20, False), (10, True)])
def test_lookups_are_broadcast_only_within_size_limit(
    spark, skewed, limit, is_shuffled
):
    keys_df = spark.range(0, 100, 10).toDF("key")
    expected_count = skewed.where("key < 100 AND key % 10 = 0").count()
    with settings(
        spark, {Limits.BROADCAST_BYTES.key: limit, Limits.GROUP_ROWS.key: 1000}
    ):
        for matched_df in (
            Lookup.of(keys_df).join_to(skewed, ["key"]),
            KeySet(keys_df).within(skewed),
        ):
            assert ("SortMergeJoin" in get_final_plan(matched_df)) == is_shuffled
            assert matched_df.count() == expected_count
        assert KeySet(keys_df).outside(skewed).count() == 60_000 - expected_count


def test_hot_key_is_spread_across_partitions_when_lookup_exceeds_broadcast_limit(
    spark, skewed
):
    conf = {
        Limits.BROADCAST_BYTES.key: 0,
        Limits.GROUP_ROWS.key: 1000,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        joined_df = Lookup.of(spark.range(1000).toDF("key")).join_to(
            skewed, ["key"], "left"
        )
        assert (
            joined_df.selectExpr("key", "spark_partition_id() AS task")
            .where("key = 0")
            .distinct()
            .count()
            > 3
        )


@pytest.mark.usefixtures("tight_limits")
def test_chunking_handles_heavily_duplicated_and_sparse_line_numbers(spark):
    lines_df = spark.range(50_000).selectExpr(
        "least(id, 299) AS n", "1L AS folder_id", "'a' AS file_name"
    )
    samples_df = with_kind(
        lines_df.selectExpr(
            "*",
            "n * n * n * n * n * n AS line_no",
            *(f"float(n) AS {a}_axis" for a in "xyz"),
        ),
        "subject",
    )
    expected = [(axis, 300, [float(n) for n in range(80, 220)]) for axis in "XYZ"]
    assert_result(
        trimmed_chunks(samples_df).select("axis", "n_rows", "values"), expected
    )


def test_find_duplicates_handles_large_group_and_segments_shared_by_all_recordings(
    spark,
):
    # All 700 recordings share two segments. The first 300 share two more, but odd IDs are missing a line from one of them.
    lines_df = spark.range(700 * 100).selectExpr(
        "id div 100 AS folder_id", "'a' AS file_name", "id % 100 + 1 AS line_no"
    )
    x_axis_expr = "float(if(line_no <= 40 OR line_no <= 80 AND folder_id < 300, 0, folder_id + 1))"
    samples_df = lines_df.where("NOT (line_no = 70 AND folder_id % 2 = 1)").selectExpr(
        "*",
        f"{x_axis_expr} AS x_axis",
        "float(line_no) AS y_axis",
        "float(0) AS z_axis",
    )
    duplicates_df = find_duplicates(with_kind(samples_df, "subject")).selectExpr(
        "a.folder_id AS a", "b.folder_id AS b", "n_shared"
    )
    assert_result(
        duplicates_df,
        [(a, b, 3 if a % 2 or b % 2 else 4) for a, b in combinations(range(300), 2)],
    )
