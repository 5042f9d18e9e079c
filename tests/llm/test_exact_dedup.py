import hashlib
import re

import pytest

from evenstep.llm import queries, statements
from evenstep.llm.exact_dedup import (
    FingerprintConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprints,
)
from tests.helpers import assert_result, sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_prose,
    query_sample_tables,
)


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(
            doc_id
        )
    return [
        (i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_handles_edge_cases_skewed_groups_and_multi_chunk_texts(spark):
    long_text = make_prose("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        " ",
        "one ",
        "One\ntwo",
        "one two",
        long_text,
        long_text.replace(" ", " \t"),
        f"{long_text[:-1]}!",
    ]
    rows = [(50 - i, text) for i, text in enumerate(texts + ["hot"] * 80)]
    assert_result(find_exact_duplicates(documents(spark, rows)), brute_force(rows))


def test_resolves_fingerprint_collisions_by_comparing_text(spark):
    rows = list(enumerate(["abcdxy", "abcdyx", "abcdxy", "dcbaxy", "abcdyx"]))
    colliding_config = FingerprintConfig(prime=2, bases=(1,), chunk_bytes=4)
    assert_result(
        find_exact_duplicates(documents(spark, rows), colliding_config),
        brute_force(rows),
    )


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    text = "größer als ein Stück, " * 20
    config = FingerprintConfig(chunk_bytes=chunk_bytes)
    expected = [
        sum(byte * base**i for i, byte in enumerate(text.encode())) % config.prime
        for base in config.bases
    ]
    texts_df = documents(spark, [(1, text)]).selectExpr("doc_id AS key", "text")
    assert collect_by_id(fingerprints(texts_df, config), "fingerprint") == {1: expected}


def test_sha256_covers_full_normalised_text_regardless_of_chunking(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "größer \t als\nein Stück"),
        (3, "größer als ein Stück"),
        (None, make_prose(0, 200)),
    ]
    expected = [
        (i, hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest())
        for i, text in rows
    ]
    duplicates_df = find_exact_duplicates(
        documents(spark, rows), FingerprintConfig(chunk_bytes=7), with_sha256=True
    )
    assert_result(duplicates_df.select("doc_id", "text_sha256"), expected)


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(spark, [(7, "a"), (7, "a"), (None, "a"), (7, "b"), (None, "c")])
    expected = [
        (7, 7, 3, True),
        (7, 7, 3, False),
        (None, 7, 3, False),
        (7, 7, 1, True),
        (None, None, 1, True),
    ]
    assert_result(find_exact_duplicates(docs_df), expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_result(
        deduplicated_df.select("doc_id", "text", "key"),
        [(7, "a", "extra"), (7, "b", "extra"), (None, "c", "extra")],
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark):
    assert_result(
        queries.exact_duplicates(spark, sample_dir()),
        query_sample_tables(statements.EXACT_DUPLICATES_SQL),
    )
