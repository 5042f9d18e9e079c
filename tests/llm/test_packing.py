import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from evenstep.llm import queries
from evenstep.llm.packing import pack_documents
from evenstep.llm.words import WordEncoder, Words
from tests.helpers import assert_result, collect_rows, sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    query_sample_tables,
)


def brute_force(rows, tokenizer_name=queries.PACKING_TOKENIZER, max_length=4096):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(token_ids), np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_splits_edge_case_and_long_texts_into_power_of_two_chunks(spark, name, by_word):
    edge_case_text = (
        "ΟΔΟΣ İ e\u0301 \u0301x DON'T .'s a's' 3.14, <|EndOfText|> (Up)!? Ǆ ≮ <\u0338"
    )
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, edge_case_text, make_prose("long", 30_000), "a " * 63]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        queries.resolve_tokenizer_path(name),
        2,
        max_length=64,
        by_word=by_word,
    )
    assert_result(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids"),
        brute_force(rows, name, 64),
    )
    sequences = sorted(
        collect_rows(packed_df.selectExpr("-length", "slot", "sequence_id", "offset"))
    )
    assert [row[2:] for row in sequences] == [(i, 0) for i in range(len(sequences))]
    for length in {row[0] for row in sequences}:
        slots = [row[1] for row in sequences if row[0] == length]
        assert slots == list(range(len(slots)))


def test_encoding_by_word_matches_tokenizer_on_random_characters(spark):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x600)), *"ab Z.,'s" * 150, *"\u1100\u1161\u2028ﬁ"]
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(40)))) for i in range(3000)
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        2,
        by_word=True,
    )
    assert_result(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids"),
        brute_force(rows),
    )
    with pytest.raises(ValueError, match="word by word"):
        pack_documents(
            documents(spark, rows),
            queries.resolve_tokenizer_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )


def test_full_word_cache_does_not_change_encoding():
    def encode_as_bytes(words):
        return np.frombuffer(b"".join(words), np.uint8), np.array(
            [len(word) for word in words]
        )

    encoder = WordEncoder(encode_as_bytes, max_bytes=500)
    for text in (make_prose(seed, 200, 300) for seed in range(5)):
        assert encoder(Words.of_texts(pa.array([text]))).to_pylist() == [
            list("".join(text.split()).encode())
        ]


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    assert pack_documents(documents(spark, []), path, 2).isEmpty()
    assert (
        pack_documents(documents(spark, [(1, None)]), path, 2, by_word=True).count()
        == 1
    )
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), path, 2, max_length=1000)


def test_sample_corpus_matches_brute_force(spark):
    chunks = brute_force(query_sample_tables("SELECT doc_id, text FROM documents"))
    result_df = queries.packed_pieces(spark, sample_dir()).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert_result(
        result_df,
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks],
    )
