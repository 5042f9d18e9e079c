"""A blocked Bloom filter that is built by an aggregation and probed by a broadcast join.

A value hashes to one 512-bit block (a cache line) and sets one bit in each of the block's eight words
(Putze, Sanders and Singler, 2007). A probe therefore costs one lookup.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.settings import Limits
from evenstep.workspace import materialize

_WORDS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 512
# Size of a block in a broadcast table, including its index and row header.
_BLOCK_BYTES = 96


def _block(column: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({column}), {n_blocks}) AS _block"


def _bit_mask_sql(column: str, word_index: int) -> str:
    return (
        f"shiftleft(1L, int(shiftright(xxhash64({column}, 1), {6 * word_index}) & 63))"
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. Only non-empty blocks are stored in ``blocks``."""

    blocks: DataFrame
    n_blocks: int

    @staticmethod
    def max_blocks(df: DataFrame) -> int:
        """Return the maximum number of blocks that fit in the broadcast limit of ``df``'s session."""
        return max(1, Limits.BROADCAST_BYTES.of(df) // _BLOCK_BYTES)

    @staticmethod
    def of(members: DataFrame, column: str, bits_per_value: int = 16) -> "BloomFilter":
        """Build a filter from ``column``. At 16 bits per value, the false positive rate is about 0.1%.

        Size is capped at the broadcast limit. Beyond it, the false positive rate rises, but false negatives never occur.
        """
        required_blocks = math.ceil(members.count() * bits_per_value / _BLOCK_BITS)
        n_blocks = max(1, min(required_blocks, BloomFilter.max_blocks(members)))
        word_exprs = (
            F.expr(f"bit_or({_bit_mask_sql(column, i)}) AS {name}")
            for i, name in enumerate(_WORDS)
        )
        return BloomFilter(
            materialize(
                members.groupBy(F.expr(_block(column, n_blocks))).agg(*word_exprs)
            ),
            n_blocks,
        )

    def possible_members(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` matches the filter, including false positives, without a shuffle."""
        joined = df.selectExpr("*", _block(column, self.n_blocks)).join(
            F.broadcast(self.blocks), "_block"
        )
        all_bits_set = " AND ".join(
            f"{name} & {_bit_mask_sql(column, i)} != 0" for i, name in enumerate(_WORDS)
        )
        return joined.filter(all_bits_set).select(df.columns)
