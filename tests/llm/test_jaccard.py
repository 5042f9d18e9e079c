import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from evenstep.llm import queries, statements, verification
from evenstep.llm.components import find_component_roots
from evenstep.llm.jaccard import Similarity, drop_near_duplicates, find_near_duplicates
from evenstep.llm.shingles import has_low_overlap, prefix_signatures
from tests.helpers import assert_result, sample_dir
from tests.llm.made_up import (
    documents,
    replace_words,
    lower_words,
    make_prose,
    query_sample_tables,
)


def brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = {}
    for doc_id, words in ((doc_id, lower_words(text)) for doc_id, text in rows):
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    n_links = Counter()
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            n_links.update((a, b))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(components[doc_id]), n_links[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def compute_signatures(token_sets, threshold, class_bounds):
    counts = Counter(token for tokens in token_sets for token in tokens)
    shared_tokens = [
        (i, token, counts[token])
        for i, tokens in enumerate(token_sets)
        for token in tokens
        if counts[token] > 1
    ]
    signatures = [set() for _ in token_sets]
    sizes = np.array([len(tokens) for tokens in token_sets])
    for i, signature in zip(
        *prefix_signatures(sizes, *np.array(shared_tokens).T, threshold, class_bounds)
    ):
        signatures[i].add(signature)
    return signatures


@pytest.mark.parametrize("percent", [30, 60, 80, 85, 100])
@pytest.mark.parametrize("class_bounds", [(), (2,), (3, 12), (2, 2, 20)])
def test_similar_sets_always_share_a_signature(percent, class_bounds):
    rng, sets = random.Random(percent), []
    for size in (1, 2, 3, 5, 8, 15, 17, 31, 34, 64, 130):
        base = rng.sample(range(200), size)
        for _ in range(12):
            n_dropped, n_added = (
                rng.randint(0, size * (110 - percent) // 150) for _ in range(2)
            )
            sets.append(
                {*rng.sample(base, size - n_dropped), *rng.sample(range(2000), n_added)}
            )
    signatures = compute_signatures(sets, Fraction(percent, 100), class_bounds)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100
    assert all(signatures[a] & signatures[b] for a, b in similar_pairs)


def test_token_combinations_yield_fewer_candidates_than_single_frequent_tokens():
    rng = random.Random(0)
    sets = [set(rng.sample(range(300), 40)) for _ in range(300)]
    n_single_candidates, n_triple_candidates = (
        sum(
            bool(a & b)
            for a, b in combinations(
                compute_signatures(sets, Fraction(4, 5), bounds), 2
            )
        )
        for bounds in ((), (2, 2))
    )
    assert n_triple_candidates < n_single_candidates / 2


@pytest.mark.parametrize("percent", [30, 60, 80, 85, 100])
def test_proximity_accepts_only_similar_pairs_and_low_overlap_prunes_only_dissimilar_pairs(
    percent,
):
    rng = random.Random(percent)
    threshold = Fraction(percent, 100)
    n_edits = (105 - percent) // 2
    sets = [set(range(60)), set(range(60))]
    for i in range(1, 150):
        unique_shingles = range(1000 * i, 1000 * i + rng.randint(0, 2 * n_edits))
        sets.append(
            {
                *rng.sample(range(60), 60 - rng.randint(0, n_edits // 2)),
                *unique_shingles,
            }
        )
    arrays = [np.array(sorted(shingles)) for shingles in sets]
    majority = verification.majority_shingles(arrays[:20])
    scores = [
        verification.proximity_score(shingles, majority, threshold)
        for shingles in arrays
    ]
    is_low_overlap = has_low_overlap(
        *np.array([(len(shingles), (shingles < 60).sum()) for shingles in arrays]).T,
        threshold
    )
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    accepted_pairs = {(a, b) for a, b in pairs if scores[a] + scores[b] >= 0}
    pruned_pairs = {(a, b) for a, b in pairs if is_low_overlap[a] and is_low_overlap[b]}
    assert accepted_pairs and accepted_pairs <= similar_pairs
    assert pruned_pairs and pruned_pairs.isdisjoint(similar_pairs)


def test_handles_duplicate_and_null_ids(spark):
    text = make_prose("twin", 100)
    docs_df = documents(
        spark,
        [
            (4, text),
            (4, text),
            (None, replace_words(text, 0, 1)),
            (None, "alone"),
            (9, None),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_result(
        deduplicated_df.select("doc_id", "text"),
        [(4, text), (None, "alone"), (9, None), (9, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in pairwise(nodes)], "key long, root long"
    )
    assert_result(find_component_roots(edges_df), [(node, 0) for node in range(1, 200)])


def test_sample_corpus_matches_reference_sql(spark):
    assert_result(
        queries.near_duplicates(spark, sample_dir()),
        query_sample_tables(statements.NEAR_DUPLICATES_SQL),
    )
    link_counts_df = queries.near_duplicates(spark, sample_dir(), count_links=True)
    assert_result(
        link_counts_df, query_sample_tables(statements.NEAR_DUPLICATES_WITH_LINKS_SQL)
    )
