import hashlib
import random
import re
from collections import defaultdict

import pytest

from evenstep.llm import decontamination, queries, statements
from evenstep.llm.decontamination import OverlapConfig, drop_leaks, find_leaks
from tests.helpers import assert_result, collect_rows, sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    replace_words,
    make_prose,
    query_sample_tables,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def runs(words, length):
    length = min(length or len(words), len(words))
    return (
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        if words
        else []
    )


def expected_exact_matches(rows, items, probe_length=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(tokenize(text), probe_length):
            ngram_index[ngram].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        ngrams = (
            (i, ngram)
            for n in set(map(len, ngram_index))
            for i, ngram in enumerate(runs(words, n))
        )
        matches = [(i, ngram) for i, ngram in ngrams if ngram in ngram_index]
        hit_positions = {i + k for i, ngram in matches for k in range(len(ngram))}
        yield doc_id, len(words), len(hit_positions), sorted(
            {match_id for _, ngram in matches for match_id in ngram_index[ngram]}
            - {None}
        )


def expected_containment_matches(rows, items, probe_length, shingle_size, min_percent):
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for item_id, probe in (
            (i, probe)
            for i, text in items
            for probe in runs(tokenize(text), probe_length)
        ):
            probe_shingles, n = set(runs(probe, shingle_size)), min(
                shingle_size, len(probe)
            )
            matches = [
                (i, shingle)
                for i, shingle in enumerate(runs(words, n))
                if shingle in probe_shingles
            ]
            for start in range(len(words) if matches else 0):
                window_matches = [
                    (i, shingle)
                    for i, shingle in matches
                    if start <= i <= start + len(probe) - n
                ]
                if 100 * len(
                    {shingle for _, shingle in window_matches}
                ) >= min_percent * len(probe_shingles):
                    hit_positions.update(
                        range(window_matches[0][0], window_matches[-1][0] + n)
                    )
                    item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.usefixtures("as_if_huge")
def test_exact_leaks_match_brute_force_on_edge_cases_duplicates_and_long_texts(spark):
    question = make_prose("question", 30)
    long_text = make_prose("long", 900)
    nine_gram, ten_gram = (" ".join(tokenize(question)[5 : 5 + n]) for n in (9, 10))
    items = [
        *enumerate(
            [
                question,
                long_text,
                "Two words",
                "one",
                "la " * 12,
                f"{ten_gram} and so on",
                None,
                "?!",
                EDGE_CASE_TEXTS[5],
            ],
            8,
        ),
        (8, question),
        (8, "an id used twice"),
        (None, "an item without an id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_prose(i, 20)} {question.upper().replace(' ', ' - ')} {make_prose(-i, i)}"
            for i in range(40)
        ),
        *(
            nine_gram,
            ten_gram,
            f"{ten_gram} {ten_gram} gap {ten_gram}",
            "la " * 9,
            "la " * 700,
            "an id used twice",
            "AN item, without an id",
        ),
        # A match must not span document boundaries.
        *(" ".join(tokenize(question)[:7]), " ".join(tokenize(question)[7:14])),
        f"{make_prose('before', 50_000)} {replace_words(long_text, 0, 3)}",
    ]
    rows = [*enumerate(texts), (None, ten_gram), (3, "one"), (3, "clean")]
    assert_result(
        find_leaks(documents(spark, rows), benchmark(spark, items)).select(*COLUMNS),
        expected_exact_matches(rows, items),
    )


@pytest.mark.parametrize(
    ("length", "width", "percent"), [(None, 2, 60), (8, 3, 50), (None, 1, 100)]
)
def test_containment_matches_brute_force(spark, length, width, percent):
    rng = random.Random(percent)
    items = [
        (i, make_prose(i, n_words, 25))
        for i, n_words in enumerate([1, 2, 5, 9, 14, 21, 30])
    ]
    leaks = (replace_words(rng.choice(items)[1], i, i % 5) for i in range(60))
    rows = [
        (i, f"{make_prose(-i, 15, 25)} {leak} {make_prose(i / 2, 9, 25)}")
        for i, leak in enumerate(leaks)
    ]
    rows.append((60, " ".join(replace_words(items[-1][1], i, 2) for i in range(25))))
    result_df = find_leaks(
        documents(spark, rows),
        benchmark(spark, items),
        OverlapConfig(length, width, percent / 100),
    )
    assert_result(
        result_df.select(*COLUMNS),
        expected_containment_matches(rows, items, length, width, percent),
    )


def test_generates_candidates_from_rarest_probe_shingle_only(spark, monkeypatch):
    candidate_counts = []
    verify = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    common_prefix = "which of the following statements is true of the"
    items = [(i, f"{common_prefix} topic{i}") for i in range(50)]
    result_df = find_leaks(
        documents(spark, [(i, f"So: {text}?") for i, text in items[:30]]),
        benchmark(spark, items),
    )
    assert_result(
        result_df, [(i, 11, 10, [i], [{"start": 1, "end": 11}]) for i in range(30)]
    )
    assert candidate_counts == [30]


def test_reordered_shingles_are_not_an_exact_match(spark):
    docs_df = documents(
        spark, [(1, "a b c a b d a b"), (2, "a b d a b c a b"), (2, None)]
    )
    clean_df = drop_leaks(docs_df, benchmark(spark, [(0, "a b c a b d a b")]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_result(
        clean_df.select("doc_id", "text"), [(2, "a b d a b c a b"), (2, None)]
    )


def test_handles_empty_inputs_and_rejects_invalid_config(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, "text")])).isEmpty()
    assert collect_rows(
        find_leaks(documents(spark, [(1, "some text")]), benchmark(spark, []))
    ) == [(1, 2, 0, [], [])]
    with pytest.raises(ValueError):
        OverlapConfig(containment=0)


def test_matches_brute_force_and_reference_sql_on_sample_corpus(spark):
    matches = expected_exact_matches(
        query_sample_tables("SELECT doc_id, text FROM documents"),
        query_sample_tables("FROM benchmark"),
    )
    expected = [
        (
            *fields,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(ids),
        )
        for *fields, ids in matches
    ]
    assert any(row[-1] for row in expected)
    assert sorted(query_sample_tables(statements.BENCHMARK_LEAKS_SQL)) == sorted(
        expected
    )
    assert_result(queries.benchmark_leaks(spark, sample_dir()), expected)
