import random
import zlib
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from evenstep.llm import queries
from evenstep.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_result, collect_rows, sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    query_sample_tables,
)


def assert_balanced_and_contiguous(result_df, rows, n_shards):
    result_df = result_df.sparkSession.createDataFrame(result_df.toArrow())
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_result(
        result_df.select("doc_id", "size", "text_crc32"),
        [(i, len(b) + 8, zlib.crc32(b)) for i, b in encoded],
    )
    assignments = collect_rows(result_df.select("shard", "slot", "size"))
    sizes = [size for *_, size in assignments]
    assert {shard for shard, *_ in assignments} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [
            assignment for assignment in assignments if assignment[0] == shard
        ]
        assert sorted(slot for _, slot, _ in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(size for *_, size in shard_rows) - sum(sizes) / n_shards) <= max(
            sizes
        )


@pytest.mark.usefixtures("as_if_huge")
def test_balances_shards_with_skewed_source_ties_nulls_and_duplicates(spark):
    rows = [(i, f"{max(i, 150):400}", "en", "hot", 400) for i in range(300)]
    rows += [
        (300 + i, text, None, f"s{i}", None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", "de", None, -(2**63)),
        rows[0],
        (2**63 - 1, "last", "de", None, 2**63 - 1),
    ]
    result_df = assign_shards(
        documents(spark, rows),
        ["lang", "source", "n_chars"],
        n_shards=5,
        group_copies=False,
    )
    assert_balanced_and_contiguous(result_df, rows, 5)


def reference_tree_shards(points, first_shard, n_leaves, mean_size):
    """Return a key-to-shard mapping for ``points``, a list of (coordinates, key, weight) tuples."""
    if n_leaves == 1 or not points:
        return {key: first_shard for _, key, _ in points}
    widths = [
        max(axis) - min(axis) for axis in zip(*(coords for coords, _, _ in points))
    ]
    points = sorted(
        points, key=lambda point: (point[0][widths.index(max(widths))], point[1])
    )
    n_left = n_leaves // 2
    total = sum(weight for *_, weight in points)
    target = Fraction(total * n_left, n_leaves)
    starts = accumulate((weight for *_, weight in points), initial=0)
    boundary_points = [
        p
        for p, start in zip(points, starts)
        if start < target < start + p[2] and 100 * p[2] > mean_size
    ]
    points, split_index, left_weight = (
        [point for point in points if point not in boundary_points],
        0,
        0,
    )
    while (
        split_index < len(points)
        and left_weight + Fraction(points[split_index][2], 2) < target
    ):
        left_weight = left_weight + points[split_index][2]
        split_index = split_index + 1
    left_shards = reference_tree_shards(
        points[:split_index], first_shard, n_left, mean_size
    )
    return left_shards | reference_tree_shards(
        points[split_index:] + boundary_points,
        first_shard + n_left,
        n_leaves - n_left,
        mean_size,
    )


def test_duplicate_groups_are_never_split_and_shards_match_reference_tree(spark):
    rng = random.Random(0)
    texts = [*["a third of all rows" * 9] * 250, *["a large group" * 9] * 30]
    texts += [f"{i % 390:{1 + i % 390}}" for i in range(470)]
    rows = [
        (i, text, None, None, int(rng.paretovariate(2) * 10))
        for i, text in enumerate(rng.sample(texts, 750))
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    points = [
        ((group[0][0], group[0][4]), group[0][0], len(group) * (len(text) + 8))
        for text, group in groups.items()
    ]
    points.remove(oversized := max(points, key=lambda point: point[2]))
    ranges = [
        (min(axis), max(axis) - min(axis))
        for axis in zip(*(coords for coords, _, _ in points))
    ]
    points = [
        ([(x - low) / width for x, (low, width) in zip(coords, ranges)], *rest)
        for coords, *rest in points
    ]
    shards = reference_tree_shards(
        points, 0, 6, sum(weight for *_, weight in points) / 6
    ) | {oversized[1]: 6}
    result_df = assign_shards(documents(spark, rows), ["doc_id", "n_chars"], n_shards=7)
    assert collect_by_id(result_df, "shard") == {
        row[0]: shards[groups[row[1]][0][0]] for row in rows
    }


def test_shards_stay_balanced_with_large_group_at_median(spark):
    rows = [(i, f"{50 if 50 <= i < 80 else i:92}") for i in range(130)]
    shards = collect_by_id(
        assign_shards(documents(spark, rows), ["doc_id"], n_shards=2), "shard"
    )
    assert shards == {i: int(50 <= i < 80 or i >= 95) for i in range(130)}


def test_kd_tree_splits_along_widest_dimension(spark):
    grid = [
        (16 * x + y, f"{x:x}{y:x}", None, None, y) for x in range(16) for y in range(16)
    ]
    shards = collect_by_id(
        assign_shards(
            documents(spark, grid), ["doc_id", "n_chars"], target_bytes=10 * 64
        ),
        "shard",
    )
    quadrant = {doc_id: (doc_id // 128, y // 8) for doc_id, *_, y in grid}
    assert all(
        (shards[a] == shards[b]) == (quadrant[a] == quadrant[b])
        for a, b in combinations(shards, 2)
    )


def test_duplicate_texts_share_a_shard_regardless_of_source(spark):
    rows = [(i, f"text {i % 40}", "en", f"s{i % 7}") for i in range(200)] + [
        (200, "x" * 70)
    ]
    shards = collect_by_id(
        assign_shards(documents(spark, rows), ["source"], n_shards=4), "shard"
    )
    assert len(set(shards.values())) == 4 and all(
        shards[i] == shards[i % 40] for i in range(200)
    )


def test_write_shards_splits_at_weighted_median(spark, tmp_path):
    rows = [(0, "x" * 999_992), *((i, f"{i:9992}") for i in range(1, 101))]
    write_shards(
        documents(spark, rows), str(tmp_path / "shards"), ["doc_id"], n_shards=2
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "document.doc_id", "document.text", "shard"
    )
    assert_result(
        written_df, [(doc_id, text, int(doc_id > 0)) for doc_id, text in rows]
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert assign_shards(documents(spark, []), ["lang"], n_shards=2).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["lang"])


def test_sample_corpus_shards_are_balanced_and_contiguous(spark):
    assert_balanced_and_contiguous(
        queries.shard_assignment(spark, sample_dir()),
        query_sample_tables("FROM documents"),
        24,
    )
