"""Word tokenization, hashing and encoding. Words are split on ASCII separators (whitespace by default)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenstep.llm.arrays import (
    as_binaries,
    as_lists,
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are rare and hashed individually.
_SHORT_WORD_BYTES = 32


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in target_bytes for byte in range(256))),
        bool,
    )


@dataclass(frozen=True)
class WordSpans:
    """The byte spans in ``data`` of the words in a batch of texts, with word ``counts`` per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array, separators: bytes = WHITE_SPACE) -> "WordSpans":
        """Lowercase ASCII letters and split on the ASCII ``separators``, which must include the space character."""
        prefixed = pc.binary_join_element_wise(
            "", pc.ascii_lower(texts).fill_null(""), " "
        )
        offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.pad(
            np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1]),
            (0, 8),
            constant_values=ord(" "),
        )
        is_separator = _byte_mask(data, separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        starts = boundaries[::2].copy()
        return WordSpans(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data = self.data
        starts = self.starts
        lengths = self.lengths
        int64_windows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

        def update_hash(
            state: np.ndarray, offsets: np.ndarray, n_remaining: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                state ^ int64_windows[offsets] << 8 * np.maximum(8 - n_remaining, 0)
            )

        hashes, pending = update_hash(
            lengths * 0x2545F4914F6CDD1D, starts, lengths
        ), np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = update_hash(
                hashes[pending], starts[pending] + offset, lengths[pending] - offset
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes.view(np.uint64)[pending] = [
            xxhash.xxh3_64_intdigest(data[starts[i] :][: lengths[i]]) for i in pending
        ]
        return hashes

    def open_a_piece(self, delimiters: bytes) -> np.ndarray:
        """Return a mask of the words that come first in their text or first after one of the ``delimiters``."""
        is_first = np.zeros(len(self.starts) + 1, bool)
        is_first[lengths_to_offsets(self.counts)] = True
        is_first[
            np.searchsorted(
                self.starts, np.flatnonzero(_byte_mask(self.data, delimiters))
            )
        ] = True
        return is_first[:-1]

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Extract the bytes from each word index in ``first`` through the matching index in ``last``, inclusive."""
        sizes = self.starts[last] + self.lengths[last] - self.starts[first]
        return as_binaries(
            self.data[np.repeat(self.starts[first], sizes) + positions_in_runs(sizes)],
            sizes,
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word in a batch of texts, and the word count per text."""
    spans = WordSpans.of(texts)
    return spans.hashes(), spans.counts


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: the ``distinct`` words, each word's ``index`` there, and ``counts`` per text."""

    distinct: pa.Array
    index: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of_lists(word_lists: pa.Array) -> "Words":
        """Build from pre-tokenized texts, treating null lists as empty."""
        encoded = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @staticmethod
    def of_texts(texts: pa.Array) -> "Words":
        """Build from raw texts by splitting on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        return Words.of_lists(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )


class WordEncoder:
    """Encodes texts word by word, caching up to ``max_bytes`` of words and token IDs to reduce repeated encoding.

    ``encode_words`` returns a flat array of token IDs for the given words, and the number of tokens per word.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = 32 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, words: Words) -> pa.Array:
        """Return the list of token IDs for each text."""
        cache_indices = self._learn(words.distinct.cast(pa.binary()))
        ids_per_word = self._ids.take(cache_indices).take(words.index)
        word_offsets = lengths_to_offsets(
            pc.binary_length(ids_per_word).to_numpy() // 4
        )
        ids = np.frombuffer(ids_per_word.buffers()[2], np.int32, count=word_offsets[-1])
        # Frequent words tend to be cached early, so evict the newer half of the cache.
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return as_lists(ids, np.diff(word_offsets[lengths_to_offsets(words.counts)]))

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each word."""
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if uncached := distinct_words.filter(cache_indices < 0):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached)
            )
            ids, lengths = self._encode_words(
                uncached.to_numpy(zero_copy_only=False).tolist()
            )
            self._words = pa.concat_arrays([self._words, uncached])
            self._ids = pa.concat_arrays(
                [self._ids, as_binaries(ids.astype(np.int32), lengths)]
            )
        return cache_indices
