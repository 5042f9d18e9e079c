"""Shingle sets and prefix-filter signatures that similar sets are guaranteed to share (after Wang et al., 2016).

All sets use the same global order, rarest shingle first. If a matching set may lack ``m`` of a set's shingles, the
prefix must be long enough that ``m`` mismatches leave at least one signature intact. A rare shingle is a signature by
itself. Frequent shingles would produce long posting lists, so their signatures are k-combinations, at the cost of a
longer prefix: n shingles of such a frequency class tolerate only n - k mismatches. To limit the number of combinations,
each class is hash-partitioned into cells and only shingles in the same cell are combined.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from evenstep.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    run_lengths,
    run_starts,
    splitmix64,
)
from evenstep.llm.words import hash_words


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the hash count per text.

    Only letters A to Z are lower-cased. A text with fewer than ``n_words`` words yields one shingle, or none if it has
    no words.
    """
    words, lengths = hash_words(texts)
    text_idx = np.arange(len(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1] + n_words, np.int64)
    padded[np.repeat(text_idx * n_words, lengths) + np.arange(len(words))] = words
    hashes = padded[: starts[-1]]
    for shift in range(1, n_words):
        hashes = splitmix64(hashes) ^ padded[shift : shift + starts[-1]]
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = hashes[np.repeat(starts[:-1], counts) + positions_in_runs(counts)]
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    distinct_idx = run_starts(set_ids := np.repeat(text_idx, counts), hashes)
    return hashes[distinct_idx], np.bincount(
        set_ids[distinct_idx], minlength=len(texts)
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap each set needs for a match, which is also the minimum size of a matching set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def has_low_overlap(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each set has too few shared shingles to match another low-overlap set.

    Matching sets overlap in at least t / (1 + t) of their combined size, so the smaller set shares at least twice that
    fraction of its own shingles.
    """
    return (
        n_shared * (threshold.denominator + threshold.numerator)
        < 2 * sizes * threshold.numerator
    )


def _n_cells(min_size: int, threshold: Fraction, n_classes: int) -> int:
    """Return the cells per class for sets of at least ``min_size`` shingles, or 0 if too small to extend a prefix."""
    overlap = math.ceil(min_size * threshold)
    n_cells = max(1, (min_size - overlap + 1) // 2)
    return n_cells if n_cells * math.comb(n_classes, 2) < overlap else 0


def _combinations(
    group_sizes: np.ndarray, arity: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last member's index and the hash sum of every ``arity``-combination within each contiguous group."""
    n_following = (
        np.repeat(group_sizes, group_sizes) - positions_in_runs(group_sizes) - 1
    )
    last_idx = np.arange(len(hashes))
    hash_sums = hashes
    complete = []
    for n_chosen in range(1, arity.max(initial=1) + 1):
        is_complete = arity[last_idx] == n_chosen
        complete.append((last_idx[is_complete], hash_sums[is_complete]))
        n_next = np.where(is_complete, 0, n_following[last_idx])
        last_idx = np.repeat(last_idx, n_next) + positions_in_runs(n_next) + 1
        hash_sums = np.repeat(hash_sums, n_next) + hashes[last_idx]
    return tuple(map(np.concatenate, zip(*complete)))


def prefix_signatures(
    sizes: np.ndarray,
    set_ids: np.ndarray,
    shingle: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
    class_bounds: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and signatures. Any two sets that meet ``threshold`` share a signature.

    ``set_ids``, ``shingle`` and ``frequency`` describe the shingles that occur in more than one set. Unique shingles
    come first in their set's prefix but cannot match, so a set with enough of them has no signatures. A shingle whose
    frequency is at or above the i-th value in ``class_bounds`` is combined with i others.
    """
    n_shared = np.bincount(set_ids, minlength=len(sizes))
    # One more than the number of shared shingles that a matching set may lack.
    min_coverage = n_shared - _min_overlap(sizes, threshold) + 1
    eligible = np.flatnonzero(min_coverage[set_ids] > 0)
    eligible = eligible[
        np.lexsort((shingle[eligible], frequency[eligible], set_ids[eligible]))
    ]
    # Matching sets must use the same cells, so derive them from the smaller size, rounded down to a power of two.
    min_band, max_band = (
        np.frexp(n)[1][set_ids[eligible]] - 1
        for n in (_min_overlap(sizes, threshold), sizes)
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for band in range(min_band.min(initial=63), max_band.max(initial=0) + 1):
        rows = eligible[(min_band <= band) & (band <= max_band)]
        n_cells = _n_cells(1 << band, threshold, len(class_bounds) + 1)
        arity = (
            np.searchsorted(
                class_bounds if n_cells else [], frequency[rows], side="right"
            )
            + 1
        )
        hashes = splitmix64(splitmix64(shingle[rows]) + band)
        cell = hashes % max(n_cells, 1)
        by_cell = np.lexsort((cell, arity, set_ids[rows]))
        pos_in_cell = np.empty(len(rows), np.int64)
        pos_in_cell[by_cell] = positions_in_runs(
            run_lengths(set_ids[rows][by_cell], arity[by_cell], cell[by_cell])
        )
        coverage = lengths_to_offsets(pos_in_cell >= arity - 1)[:-1]
        coverage -= np.repeat(
            coverage[run_starts(set_ids[rows])], run_lengths(set_ids[rows])
        )
        prefix = by_cell[(coverage < min_coverage[set_ids[rows]])[by_cell]]
        cell_sizes = run_lengths(set_ids[rows][prefix], arity[prefix], cell[prefix])
        last_idx, signatures = _combinations(cell_sizes, arity[prefix], hashes[prefix])
        results.append((set_ids[rows][prefix][last_idx], signatures))
    return tuple(map(np.concatenate, zip(*results)))
