"""The stripes pattern: for each prefix, a map from the words that follow it to their counts (Lin and Dyer, 2010).

A stripes DataFrame has the columns ``prefix``, ``shard`` and ``stripe``. Tasks pre-aggregate counts into stripes before
the shuffle, and stripes with the same prefix are then summed element-wise. The stripe of a very frequent prefix is
sharded by word so that it never has to fit in a single task.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from evenstep.llm.arrays import (
    Batches,
    lengths_to_offsets,
    run_lengths,
    run_starts,
    sum_by,
)
from evenstep.operators.skew import spread

STRIPE_SCHEMA = "prefix long, shard long, stripe map<long, long>"
# Catch-all id for continuations that are not counted individually, so that a stripe sums to its prefix's count.
OTHER_WORD_ID = 0

_ENTRIES_PER_BATCH = 1 << 20


def _as_maps(sizes: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.MapArray.from_arrays(
        pa.array(lengths_to_offsets(sizes), pa.int32()),
        pa.array(words),
        pa.array(counts),
    )


def _entries(stripes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size of each stripe and the flattened words and counts of all stripes."""
    offsets = stripes.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    return (
        np.diff(offsets),
        stripes.keys[entry_slice].to_numpy(),
        stripes.items[entry_slice].to_numpy(),
    )


def count_stripes(
    prefixes: np.ndarray, words: np.ndarray, n_shards: pd.Series
) -> pa.RecordBatch:
    """Aggregate (prefix, word) occurrences into stripes. Prefixes missing from ``n_shards`` get one shard."""
    (prefix_idx, prefixes), (word_idx, vocab) = pd.factorize(prefixes), pd.factorize(
        words
    )
    shard_counts = n_shards.reindex(prefixes, fill_value=1).to_numpy()
    offsets = lengths_to_offsets(shard_counts)
    stripe_idx = offsets[prefix_idx] + words % shard_counts[prefix_idx]
    pairs, counts = np.unique(stripe_idx << 32 | word_idx, return_counts=True)
    nonempty = pairs[run_starts(pairs >> 32)] >> 32
    prefix_ids = np.searchsorted(offsets, nonempty, side="right") - 1
    stripes = _as_maps(run_lengths(pairs >> 32), vocab[pairs & 0xFFFFFFFF], counts)
    return pa.record_batch(
        {
            "prefix": prefixes[prefix_ids],
            "shard": nonempty - offsets[prefix_ids],
            "stripe": stripes,
        }
    )


def _sum_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Sum consecutive stripes with the same prefix and shard element-wise."""
    keys = stripes["prefix"].to_numpy(), stripes["shard"].to_numpy()
    starts, (sizes, words, counts) = run_starts(*keys), _entries(stripes["stripe"])
    word_idx, vocab = pd.factorize(words)
    pair_idx, pairs = pd.factorize(
        np.repeat(np.arange(len(starts)), np.add.reduceat(sizes, starts)) << 32
        | word_idx
    )
    sums = _as_maps(
        run_lengths(pairs >> 32),
        vocab[pairs & 0xFFFFFFFF],
        sum_by(pair_idx, len(pairs), counts),
    )
    return (
        stripes.select(["prefix", "shard"])
        .take(starts)
        .append_column(stripes.field("stripe"), sums)
    )


def _summarise_stripes(stripes: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    sizes, words, counts = _entries(stripes["stripe"])
    stripe_idx = np.repeat(np.arange(len(sizes)), sizes)
    is_frequent = (counts >= min_count) & (words != OTHER_WORD_ID)
    n_frequent = np.bincount(stripe_idx[is_frequent], minlength=len(sizes))
    extensions = _as_maps(n_frequent, words[is_frequent], counts[is_frequent])
    totals = sum_by(stripe_idx, len(sizes), counts)
    return pa.record_batch(
        {"prefix": stripes["prefix"], "total": totals, "extensions": extensions}
    )


def merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Merge stripes by ``prefix`` and shard.

    Each output row has the ``total`` count and, in ``extensions``, the words that occur at least ``min_count`` times.
    """

    def merge_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            start = 0
            for n_rows in run_lengths(
                batch["stripe"].offsets.to_numpy()[:-1] // _ENTRIES_PER_BATCH
            ):
                sums = _sum_stripes(
                    pa.concat_batches([*pending, batch.slice(start, n_rows)])
                )
                start = start + n_rows
                pending = [sums.slice(len(sums) - 1)]
                yield _summarise_stripes(sums.slice(0, len(sums) - 1), min_count)
        yield from (_summarise_stripes(last, min_count) for last in pending)

    sorted_stripes = spread(stripes, "prefix", "shard").sortWithinPartitions(
        "prefix", "shard"
    )
    return sorted_stripes.mapInArrow(
        merge_partition, "prefix long, total long, extensions map<long, long>"
    )
