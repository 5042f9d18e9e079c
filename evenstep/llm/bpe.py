"""Byte-level BPE encoding and decoding of whole corpora, with token ids that match tiktoken.

Neither operation shuffles. The vocabulary is broadcast; its size depends on the rank file, not on the corpus.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from evenstep.llm.arrays import Batches, blocks
from evenstep.llm.merge_tree import BpeMerger, build_merge_table
from evenstep.llm.splitting import RegexSplitter, recent_characters
from evenstep.llm.words import WordEncoder, Words

# Standard pre-tokenization pattern for byte-level BPE: contractions; letters, digits or symbols after an optional
# space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_SIZE = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a rank file with one base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and ``ids`` for every row, even if ``doc_id`` is null or duplicated.

    Each match of ``pattern`` is encoded independently, with no length limit or special tokens. Null or empty text
    yields no ids, invalid UTF-8 is replaced with U+FFFD, and the leftmost of equally ranked pairs is merged first.
    """
    splitter = RegexSplitter(pattern, recent_characters())
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_table(ranks))
    )

    def encode_blocks(batches: Batches) -> Batches:
        encoder = WordEncoder(BpeMerger(*broadcast_vocab.value).encode)
        for block in blocks(batches, "text", _BLOCK_SIZE):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": encoder(Words.of_lists(splitter(block["text"]))),
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(string(text), '')) AS text"
    )
    return texts.mapInArrow(encode_blocks, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded`` for each row.

    The result is binary because tokens may end mid-character. It is null if ``ids`` is null or has a null or unknown id.
    """
    tokens = np.full(max(ranks.values()) + 1, None)
    tokens[list(ranks.values())] = np.array(list(ranks), object)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        pa.array(tokens, pa.binary())
    )

    def decode_blocks(batches: Batches) -> Batches:
        for block in blocks(batches, "ids", _BLOCK_SIZE):
            id_lists = block["ids"]
            ids = id_lists.flatten()
            offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
            is_in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(broadcast_vocab.value))
            )
            token_bytes = broadcast_vocab.value.take(pc.if_else(is_in_range, ids, None))
            token_lists = pa.ListArray.from_arrays(
                offsets, token_bytes, mask=id_lists.is_null()
            )
            yield block.append_column("decoded", pc.binary_join(token_lists, b""))

    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(
        decode_blocks, "doc_id long, ids array<int>, decoded binary"
    )
