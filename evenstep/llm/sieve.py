"""A size-bounded Bloom filter, built with Spark and probed with NumPy, for map-side filtering of tokens."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from evenstep.functions.sql import named_exprs
from evenstep.settings import Limits

# Each of these six-bit fields of a hash sets one bit, all within the 64-bit word selected by the remaining bits.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter with no false negatives and a false positive rate of about 0.1%."""

    words: Broadcast

    @staticmethod
    def of(df: DataFrame, column: str) -> "Sieve":
        """Build a Bloom filter from the well-mixed 64-bit hashes in ``column`` of a materialized DataFrame.

        The filter size is capped at the broadcast limit. Beyond that, more members raise the false positive rate but
        never cause false negatives.
        """
        n_words = (
            1
            << max(
                1, min(2 * df.count(), Limits.BROADCAST_BYTES.of(df) // 8)
            ).bit_length()
            - 1
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        by_word_idx = df.groupBy(
            *named_exprs(place=f"shiftright({column}, {_WORD_SHIFT}) & {n_words - 1}")
        )
        nonzero_words = by_word_idx.agg(
            *named_exprs(word=f"bit_or({bitmask})")
        ).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return Sieve(df.sparkSession.sparkContext.broadcast(words))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        words = self.words.value
        word = words[hashes >> _WORD_SHIFT & len(words) - 1]
        might_contain = 1
        for shift in _BIT_SHIFTS:
            might_contain &= word >> (hashes >> shift & 63)
        return might_contain.astype(bool)
