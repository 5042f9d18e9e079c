"""Tests for the similarity join on near-duplicate clusters: exact connected components and verification cost."""

import math
import random
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import SparkSession

from evenstep.llm import verification
from evenstep.llm.jaccard import Similarity, drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_result, settings
from tests.llm.conftest import LARGE_SCALE_CONF, FEW_PARTITIONS
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_words, make_prose
from tests.llm.test_jaccard import brute_force

SCENARIOS: dict[str, tuple[Callable, dict]] = {}
CLUSTER_SIZES = (2500, 5000, 10_000)


def scenario(conf: dict) -> Callable:
    """Register a scenario. It receives a session with ``conf`` and a list of block pair counts per verification."""
    return lambda scenario_fn: SCENARIOS.setdefault(
        scenario_fn.__name__, (scenario_fn, conf)
    )


@scenario(LARGE_SCALE_CONF)
def families_chains_ties_and_odd_texts_equal_brute_force(spark, n_pairs):
    base = make_prose("base", 150)
    passage = make_prose("passage", 70)
    long_text = make_prose("long", 6000)
    chain_words = make_prose("chain", 400).split()
    unique_words = [f"t{i}" for i in range(23)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE two",
        *["many exact copies of one short text"] * 40,
        *(replace_words(base, i, 1 + i % 4) for i in range(60)),
        *(f"{passage} {make_prose(i, 1 + i)}" for i in range(30)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 120, 6)),
        long_text,
        replace_words(long_text, 0, 40),
        # Sharing 17 of 20 shingles puts the Jaccard similarity exactly at the threshold.
        " ".join(unique_words),
        " ".join(unique_words[:20]),
        " ".join(unique_words[4:]),
    ]
    rows = list(zip(random.Random(1).sample(range(-1000, 1000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, rows),
        Similarity(4, 0.85, class_bounds=(4, 25)),
        count_links=True,
    )
    assert_result(result_df, brute_force(rows, 4, 85))


@scenario(LARGE_SCALE_CONF)
def a_crowd_of_near_copies_is_thinned_without_verifying_all_its_pairs(spark, n_pairs):
    base = make_prose("crowd", 600)
    texts = [
        *(f"{base} end{i}" for i in range(400)),
        *(replace_words(base, i, 8 + i) for i in range(12)),
        make_prose("other", 50),
    ]
    rows = list(enumerate([*texts, replace_words(texts[403], "once removed", 10)]))
    expected = {(component,) for _, _, component, _ in brute_force(rows, 5, 80)}
    assert_result(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), expected
    )
    n_blocks = len(rows) // 8
    assert len(expected) > 3 and sum(n_pairs) < 4 * n_blocks


@scenario(LARGE_SCALE_CONF)
def the_links_of_a_crowd_are_counted_without_verifying_all_its_pairs(spark, n_pairs):
    base = make_prose("crowd", 300)
    texts = [
        *(replace_words(base, i, 1 + i % 2) for i in range(400)),
        *(replace_words(base, -i, 3 + i // 2) for i in range(1, 9)),
    ]
    rows = list(enumerate([texts[402], *texts, *texts[:20], make_prose("other", 50)]))
    assert_result(
        find_near_duplicates(documents(spark, rows), count_links=True),
        brute_force(rows, 5, 80),
    )
    n_blocks = len(rows) // 8
    assert sum(n_pairs) < 6 * n_blocks


@scenario(LARGE_SCALE_CONF)
def filled_in_forms_just_under_the_threshold_are_not_compared_with_each_other(
    spark, n_pairs
):
    form = make_prose("form", 104)
    other_form = make_prose("other form", 104)
    entries = [" ".join(f"entry{i}x{k}" for k in range(20)) for i in range(400)]
    filled_forms = [
        f"{form if i % 4 else other_form} {entry}" for i, entry in enumerate(entries)
    ]
    # Filled-in forms meet the similarity threshold only with their blank form, not with each other.
    rows = list(enumerate([*filled_forms, form]))
    expected = brute_force(rows, 5, 80)
    assert {n_links for *_, n_links in expected} == {0, 1, 300}
    n_blocks = len(rows) // 8
    assert_result(
        find_near_duplicates(documents(spark, rows), count_links=True), expected
    )
    assert n_pairs.pop() < n_blocks
    assert_result(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"),
        {(row[2],) for row in expected},
    )
    assert sum(n_pairs) < 4 * n_blocks


def make_filled_forms(n_copies):
    """Generate copies of a 300-word form whose 12 fields each take one of four values. Return the rows and values."""
    values = np.random.default_rng(0).integers(4, size=(n_copies, 12))
    words = [f"w{i}" for i in range(300)]
    rows = []
    for doc_id, doc_values in enumerate(values):
        words[10:290:24] = (
            f"field{i}value{value}" for i, value in enumerate(doc_values)
        )
        rows.append((doc_id, " ".join(words)))
    return rows, values


def expected_form_components(values, max_differences):
    """Compute the expected connected components of the filled-in forms.

    Each field appears in four shingles, so whether two forms match depends only on the number of differing fields.
    """
    roots = np.full(len(values), -1)
    for start_id in range(len(values)):
        stack = [start_id] if roots[start_id] < 0 else []
        roots[stack] = start_id
        while stack and len(unvisited := np.flatnonzero(roots < 0)):
            neighbors = unvisited[
                (values[unvisited] != values[stack.pop()]).sum(axis=1)
                <= max_differences
            ]
            roots[neighbors] = start_id
            stack += neighbors.tolist()
    return [(doc_id, 297, int(root)) for doc_id, root in enumerate(roots)]


@scenario({verification.BLOCK_DOCUMENTS.key: 8, verification.TILE_BLOCKS.key: 3})
def a_thinly_linked_crowd_takes_several_rounds_and_loses_no_link(spark, n_pairs):
    rows, values = make_filled_forms(700)
    outlier_values = np.random.default_rng(1).integers(4, 9, size=(12, 12))
    outlier_values[:, :6] = values[:12, :6]
    for doc_values in outlier_values:
        words = rows[0][1].split()
        words[10:290:24] = (
            f"field{i}value{value}" for i, value in enumerate(doc_values)
        )
        rows.append((len(rows), " ".join(words)))
    expected = expected_form_components(np.vstack([values, outlier_values]), 5)
    assert_result(
        find_near_duplicates(documents(spark, rows), Similarity(4, 0.87)), expected
    )
    assert len({root for *_, root in expected}) > 10
    assert len(n_pairs) > 2 and sum(n_pairs) < math.comb(len(rows) // 8, 2)


def a_crowd_at_the_threshold(n_copies, spark, n_pairs):
    rows, values = make_filled_forms(n_copies)
    assert_result(
        find_near_duplicates(documents(spark, rows), Similarity(4, 0.85)),
        expected_form_components(values, 6),
    )
    return sum(n_pairs)


@pytest.fixture(scope="module")
def outcomes(spark: SparkSession) -> Iterator[dict[str | int, Future]]:
    """Yield a future per scenario and cluster size. They run concurrently, as each mostly waits on small stages."""
    pair_counts_by_session = defaultdict(list)
    original_links = verification._links

    def spy_links(sets_df, assignments_df, pairs_df, threshold):
        pair_counts_by_session[sets_df.sparkSession].append(pairs_df.count())
        return original_links(sets_df, assignments_df, pairs_df, threshold)

    def run_scenario(scenario_fn: Callable, conf: dict) -> int | None:
        with settings(session := spark.newSession(), FEW_PARTITIONS | conf):
            return scenario_fn(session, pair_counts_by_session[session])

    cases = SCENARIOS | {
        size: (partial(a_crowd_at_the_threshold, size), {}) for size in CLUSTER_SIZES
    }
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        len(cases)
    ) as pool:
        monkeypatch.setattr(verification, "_links", spy_links)
        yield {name: pool.submit(run_scenario, *case) for name, case in cases.items()}


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(outcomes, name):
    outcomes[name].result()


def test_verification_cost_scales_linearly_for_cluster_at_threshold(outcomes):
    pair_counts = [outcomes[size].result() for size in CLUSTER_SIZES]
    assert all(
        0 < current <= 2.5 * previous for previous, current in pairwise(pair_counts)
    )
