from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from evenstep.llm import bpe, queries
from evenstep.llm.merge_tree import BpeMerger, build_merge_table
from tests.helpers import assert_result, get_final_plan, sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_prose,
    query_sample_tables,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merger_matches_tiktoken_across_tree_widths(ranks):
    merger = BpeMerger(ranks, build_merge_table(ranks))
    unsplit_encoding = tiktoken.Encoding(
        "whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )
    piece_strategy = st.one_of(
        st.text(max_size=20),
        st.text("aet h", max_size=200),
        st.integers(0, 300).map("a".__mul__),
    )

    @settings(max_examples=150, deadline=None)
    @given(st.lists(piece_strategy, max_size=12))
    def assert_matches_tiktoken(pieces):
        token_ids, lengths = merger.encode([text.encode() for text in pieces])
        encoded = [
            piece_ids.tolist()
            for piece_ids in np.split(token_ids, np.cumsum(lengths))[:-1]
        ]
        assert encoded == [unsplit_encoding.encode_ordinary(text) for text in pieces]

    assert_matches_tiktoken()


def test_edge_case_and_long_texts_round_trip(spark, ranks, library):
    long_piece = "".join(
        letter * (i % 3 + 1) for i, letter in enumerate("theinrsa" * 4000)
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, make_prose("long", 500_000), long_piece, " " * 5000]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_result(
        bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks), expected
    )


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(
    spark, ranks, library
):
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    # After a letter or digit, the apostrophe starts a contraction; after any other symbol, it is grouped with it.
    rows = [
        (i, "".join(f"{character}'s " for character in characters[i::7]))
        for i in range(7)
    ]
    expected = [(doc_id, library.encode_ordinary(text)) for doc_id, text in rows]
    assert collect_by_id(bpe.encode(documents(spark, rows), ranks), "ids") == dict(
        expected
    )


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    rows = [
        (1, None),
        (2, [None]),
        (3, [-1]),
        (4, [len(ranks)]),
        (5, []),
        (6, [ranks[b"\xff"], ranks[b"a"]]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), ranks
    )
    assert collect_by_id(decoded_df, "decoded") == {
        1: None,
        2: None,
        3: None,
        4: None,
        5: b"",
        6: b"\xffa",
    }


def test_handles_empty_input_and_null_text(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).isEmpty()
    assert_result(
        bpe.decode(bpe.encode(documents(spark, [(1, None)]), ranks), ranks),
        [(1, [], b"")],
    )


def test_encodes_sample_corpus_without_shuffle(spark, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = queries.bpe_round_trip(spark, sample_dir())
    assert_result(
        result_df,
        [
            build_expected_row(*row)
            for row in query_sample_tables("SELECT doc_id, text FROM documents")
        ],
    )
    assert "Exchange" not in get_final_plan(result_df)
