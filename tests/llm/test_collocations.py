import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from evenstep.llm import queries
from evenstep.llm.collocations import PhraseConfig, select_top_phrases, find_phrases
from evenstep.llm.stripes import OTHER_WORD_ID, count_stripes, merge_stripes
from tests.helpers import assert_result, collect_rows, sample_dir, settings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    query_sample_tables,
)


def iter_ngrams(words, max_words):
    return (
        tuple(words[i : i + n])
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    )


def brute_force(rows, config, top_k):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(re.findall(r"[^ \t]+", segment), config.max_words)
            )
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        subphrase_pairs = (
            (sub, parent)
            for parent in candidates
            for sub in iter_ngrams(parent, len(parent) - 1)
        )
        subsumed, scored = {
            sub
            for sub, parent in subphrase_pairs
            if 100 * counts[parent] >= config.subsumed_percent * counts[sub]
        }, []
        for phrase in candidates - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, n_left, n_right = min(
                (2_000_000 * counts[phrase] // (split[1] + split[2]), *split)
                for split in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], n_left, n_right, n_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


def test_stripes_are_sharded_by_word_and_summed_across_batches(spark):
    prefixes, words = np.random.default_rng(0).integers(-20, 20, (2, 6, 500))
    prefixes[:, :250] = 7
    stripes = pa.Table.from_batches(
        count_stripes(*batch, pd.Series([4], [7])) for batch in zip(prefixes, words)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        merged = collect_rows(
            merge_stripes(spark.createDataFrame(stripes), min_count=3)
        )
    totals = Counter()
    for prefix, total, _ in merged:
        totals[prefix] += total
    pair_counts = Counter(zip(prefixes.flat, words.flat))
    assert totals == Counter(prefixes.flat) and len(merged) == len(totals) + 3
    assert {
        (prefix, word): n for prefix, _, extensions in merged for word, n in extensions
    } == {
        pair: n
        for pair, n in pair_counts.items()
        if n >= 3 and pair[1] != OTHER_WORD_ID
    }


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_on_edge_cases_duplicates_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "la " * 50,
        "ends here. New\tYork: new  york,new york",
        *["z \uffff", "z \U0001f9b6"] * 3,
    ]
    rows = [
        (i % 5 or None, text, lang)
        for i, text in enumerate(texts)
        for lang in ("en", "", None)
    ]
    rows += [(1, "new york", "und"), (2, make_prose("long", 40_000, 12), "de")]
    rows += [(i, make_prose(i, 60, 9), "fr") for i in range(30)]
    config = PhraseConfig(min_count=3)
    assert_result(
        select_top_phrases(find_phrases(documents(spark, rows), config), 700),
        brute_force(rows, config, 700),
    )


def test_drops_prefix_and_suffix_phrases_at_exact_subsumption_threshold(spark):
    texts = [
        *["a b c"] * 8,
        *["a b"] * 2,
        *["b c"] * 3,
        *["x y z"] * 8,
        *["x y"] * 3,
        *["y z"] * 2,
        *["p q r s t"] * 5,
    ]
    phrases_df = find_phrases(
        documents(spark, [(0, text) for text in texts]),
        PhraseConfig(max_words=5, min_count=5),
    )
    assert_result(
        phrases_df.select("phrase", "a"),
        [("a b c", 8), ("b c", 11), ("x y z", 8), ("x y", 11), ("p q r s t", 5)],
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert select_top_phrases(find_phrases(documents(spark, [])), 10).isEmpty()
    with pytest.raises(ValueError):
        PhraseConfig(max_words=1)


def test_matches_brute_force_on_sample_corpus(spark):
    expected = list(
        brute_force(
            query_sample_tables("SELECT doc_id, text, lang FROM documents"),
            PhraseConfig(),
            2000,
        )
    )
    assert len(expected) > 100
    assert_result(queries.top_collocations(spark, sample_dir()), expected)
