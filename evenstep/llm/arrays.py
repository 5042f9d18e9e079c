"""NumPy and Arrow helpers for processing data within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = 4 << 20
) -> Batches:
    """Split batches by row into blocks of about ``max_size``: the bytes, list elements or integer sum of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = (
            (values if pa.types.is_integer(values.type) else length_fn(values))
            .fill_null(0)
            .to_numpy()
        )
        for start, stop in pairwise(
            [*run_starts(lengths_to_offsets(sizes)[:-1] // max_size), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_first)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal rows."""
    return np.diff(run_starts(*columns), append=len(columns[0]))


def sum_by(group_ids: np.ndarray, n_groups: int, values: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each group."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 step, a pseudorandom bijection."""
    bits = values.astype(np.int64, copy=False).view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= factor
    bits ^= bits >> 31
    return bits.view(np.int64)


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive runs of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of consecutive runs of ``values``."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
