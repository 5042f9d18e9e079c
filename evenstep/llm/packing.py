"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into full-length sequences, and the remainder into powers of two: 4,107 tokens become 4,096 + 8 +
2 + 1. Each piece is a separate sequence, bucketed by length. Sequences never cross document boundaries or need padding,
and each training batch is sampled from a single bucket.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenstep.llm.arrays import Batches, as_binaries, blocks, lengths_to_offsets
from evenstep.llm.frames import store, with_slots
from evenstep.llm.words import WordEncoder, Words

# Latin, Greek and Cyrillic, whose letters are normalised independently of the surrounding characters.
_SIMPLE_SCRIPT_CODEPOINTS = range(0x530)
# A tokenizer that supports ``by_word`` must encode this text to the same ids with and without it.
_PROBE_TEXT = "Don't STOP,  e.g. at 3.14km\n(Éa)!? x"


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into words.

    To reduce the number of distinct words, lowercase ASCII letters and split before a period or comma that follows one.
    """
    lowered = pc.ascii_lower(texts)
    offsets = lengths_to_offsets(pc.binary_length(lowered).to_numpy())
    data = np.frombuffer(lowered.buffers()[2], np.uint8, count=offsets[-1])
    punct_pos = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    split_pos = punct_pos[
        (data[punct_pos - 1] >= ord("a")) & (data[punct_pos - 1] <= ord("z"))
    ]
    spaced = as_binaries(
        np.insert(data, split_pos, ord(" ")),
        np.diff(offsets + np.searchsorted(split_pos, offsets)),
    )
    return Words.of_texts(spaced.view(pa.string()))


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each simple-script letter to its normalised, pre-tokenized form, omitting letters that split a word."""
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    letters = filter(str.isalpha, map(chr, _SIMPLE_SCRIPT_CODEPOINTS))
    pre_tokens = {
        letter: tokenizer.pre_tokenizer.pre_tokenize_str(normalise(f"a{letter}a"))
        for letter in letters
    }
    return {
        ord(letter): splits[0][0][1:-1]
        for letter, splits in pre_tokens.items()
        if len(splits) == 1
    }


def _encode_words(
    tokenizer: Tokenizer, spellings: dict[int, str], words: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count per word.

    Words made of simple-script letters bypass the normaliser and pre-tokenizer, which cost more than merging.
    """
    tokenize_word = tokenizer.model.tokenize
    is_simple = frozenset(map(chr, spellings)).issuperset
    ids, offsets = [], [0]
    for word in words:
        if word.isalpha():
            ids += [token.id for token in tokenize_word(word.decode())]
        elif is_simple(text := word.decode(errors="replace")):
            ids += [token.id for token in tokenize_word(text.translate(spellings))]
        else:
            ids += tokenizer.encode(text, add_special_tokens=False).ids
        offsets.append(len(ids))
    return np.array(ids, np.int32), np.diff(offsets)


def _make_encoder(
    tokenizer: Tokenizer, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as lists of token ids."""
    if by_word:
        encode_words = WordEncoder(
            partial(_encode_words, tokenizer, _build_char_map(tokenizer))
        )
        return lambda texts: encode_words(_split_normalised_words(texts))
    return lambda texts: pa.array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ],
        pa.list_(pa.int32()),
    )


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` (token ids followed by ``eos_id``, as little-endian uint32) for each document.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver. Special token strings are encoded as ordinary
    text, and a null or empty text yields only ``eos_id``. Set ``by_word`` if the tokenizer folds case, drops whitespace
    and splits at the end of each run of letters. Each distinct word is then encoded once per task, which gives the same
    ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load(tokenizer_json)
    probe = pa.array([_PROBE_TEXT])
    if _make_encoder(tokenizer, by_word)(probe) != _make_encoder(
        tokenizer, by_word=False
    )(probe):
        raise ValueError(f"{tokenizer_path} cannot be used word by word")
    # Safe to broadcast: the vocabulary is a few megabytes regardless of corpus size.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches: Batches) -> Batches:
        encode_texts = _make_encoder(_load(tokenizer_broadcast.value), by_word)
        for block in blocks(batches, "text"):
            id_lists = encode_texts(block["text"])
            offsets = id_lists.offsets.to_numpy()
            ids = np.insert(
                id_lists.flatten().to_numpy().astype("<u4"), offsets[1:], eos_id
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": as_binaries(ids, np.diff(offsets) + 1),
                }
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


def decompose(tokenized: DataFrame, max_length: int = 4096) -> DataFrame:
    """Split the output of ``tokenize`` into power-of-two pieces: ``doc_id, start, length, doc_tokens, ids``.

    Each document is split longest piece first, and every token belongs to exactly one piece. Duplicate rows produce
    duplicate pieces; rows without ids produce none.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    length_expr = f"explode(array({', '.join(f'{1 << bit}L' for bit in range(max_length.bit_length()))})) AS length"
    is_max_length = f"length = {max_length}"
    n_pieces_expr = f"if({is_max_length}, doc_tokens div length, doc_tokens div length % 2) AS n_pieces"
    first_start_expr = (
        f"if({is_max_length}, 0L, doc_tokens - doc_tokens % (2 * length)) AS first"
    )
    return (
        tokenized.selectExpr("doc_id", "ids", "bigint(length(ids) div 4) AS doc_tokens")
        .selectExpr("*", length_expr)
        .selectExpr("*", n_pieces_expr, first_start_expr)
        .filter("n_pieces > 0")
        .selectExpr(
            "*",
            "explode(sequence(first, first + (n_pieces - 1) * length, length)) AS start",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "substring(ids, int(4 * start + 1), int(4 * length)) AS ids",
        )
    )


def bucket_sequences(pieces: DataFrame) -> DataFrame:
    """Assign each piece from ``decompose`` a ``slot`` within its length bucket, a ``sequence_id`` and ``offset`` 0.

    Slots are contiguous and deterministically shuffled. Sequence ids are consecutive across buckets, longest first.
    All other columns are preserved and go through a single shuffle.
    """
    pieces = store(pieces, "pieces")
    bucket_offset = F.lit(0).cast("long")
    n_sequences = 0
    # Safe to collect: there is only one bucket per power of two.
    for length, bucket_size in sorted(
        pieces.groupBy("length").count().collect(), reverse=True
    ):
        bucket_offset = F.when(F.col("length") == length, n_sequences).otherwise(
            bucket_offset
        )
        n_sequences += bucket_size
    numbered = with_slots(
        pieces.drop("slot"), "length", ["doc_id", "start", "doc_tokens"]
    )
    return numbered.withColumns(
        {"sequence_id": bucket_offset + F.col("slot"), "offset": F.lit(0).cast("long")}
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Build training sequences from ``docs`` by running ``tokenize``, ``decompose`` and ``bucket_sequences``."""
    return bucket_sequences(
        decompose(tokenize(docs, tokenizer_path, eos_id, by_word), max_length)
    )
