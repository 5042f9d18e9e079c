"""Rotate recordings onto their principal axes so that phone orientation is not mistaken for gait asymmetry."""

from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import finite_or, named_exprs
from evenstep.operators.faults import spike_indices, spikes
from evenstep.operators.groups import split_by_size
from evenstep.operators.layout import BLOCK_KEYS, block_index, count_lines
from evenstep.operators.lines import (
    sorted_unique_indices,
    number_lines,
    pack_lines,
    deduplicate_lines,
)
from evenstep.operators.lookups import Lookup
from evenstep.settings import STANDARD, Limits, Protocol

_LINE_KEYS = [*RECORDING_KEYS, "line_no"]
_COLUMNS = list(AXIS_COLUMNS.values())
_FRAME_FIELDS = "n_fitting bigint, mean array<double>, directions array<double>"


def _frame(n_fitting: int, mean: np.ndarray, covariance: np.ndarray) -> Iterator[tuple]:
    """Compute the flattened eigenvectors by descending eigenvalue, each with its largest-magnitude entry positive.

    Scaling ``covariance`` by a positive factor does not change the result.
    """
    if not n_fitting:
        yield (0,)
        return
    directions = np.linalg.eigh(covariance.reshape(len(mean), -1)).eigenvectors.T[::-1]
    largest_entries = np.take_along_axis(
        directions, abs(directions).argmax(axis=1, keepdims=True), axis=1
    )
    yield n_fitting, mean, (directions * np.sign(largest_entries)).ravel()


def _aggregate_long_moments(samples: DataFrame, protocol: Protocol) -> DataFrame:
    """Aggregate the count, mean and covariance of recordings that are too large for a single task."""
    lines = Lookup.of(count_lines(samples)).join_to(
        number_lines(samples), RECORDING_KEYS
    )
    is_inner = f"seq > {protocol.head_rows} AND seq <= n_rows - {protocol.tail_values}"
    fit_filter = f"FILTER (WHERE {is_inner} AND {' + '.join(_COLUMNS)} IS NOT NULL)"
    moments = named_exprs(
        n_fitting=f"count(*) {fit_filter}",
        mean=f"array({', '.join(f'avg({column}) {fit_filter}' for column in _COLUMNS)})",
        covariance=f"array({', '.join(f'covar_pop({a}, {b}) {fit_filter}' for a, b in product(_COLUMNS, repeat=2))})",
    )
    return (
        lines.join(spikes(samples), _LINE_KEYS, "left_anti")
        .groupBy(*RECORDING_KEYS)
        .agg(*moments)
    )


def fit_frames(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Compute each recording's ``mean`` and principal ``directions`` from ``n_fitting`` lines, or null if there are none.

    The fit uses lines with three finite values and no spike, after the protocol's head and tail trims (counted in lines).
    """

    def fit_recording(line_nos: np.ndarray, **axes: np.ndarray) -> Iterator[tuple]:
        values = np.array(list(axes.values()), np.float64)[
            :, sorted_unique_indices(line_nos)
        ]
        fit_mask = np.isfinite(values).all(axis=0)
        fit_mask[: protocol.head_rows] = fit_mask[
            max(len(fit_mask) - protocol.tail_values, 0) :
        ] = False
        for axis in values if fit_mask.any() else ():
            finite_indices = np.flatnonzero(np.isfinite(axis))
            fit_mask[finite_indices[spike_indices(axis[finite_indices])]] = False
        fit_values = values[:, fit_mask]
        mean = fit_values.sum(axis=1) / max(fit_values.shape[1], 1)
        centered = fit_values - mean[:, None]
        yield from _frame(fit_values.shape[1], mean, centered @ centered.T)

    short_df, long_df = split_by_size(
        samples, RECORDING_KEYS, Limits.CHUNK_SIZE.of(samples)
    )
    frames = flat_map_rows(
        pack_lines(short_df, RECORDING_KEYS),
        RECORDING_KEYS,
        fit_recording,
        _FRAME_FIELDS,
    )
    if long_df is None:
        return frames
    return frames.unionByName(
        flat_map_rows(
            _aggregate_long_moments(long_df, protocol),
            RECORDING_KEYS,
            _frame,
            _FRAME_FIELDS,
        )
    )


def realign(samples: DataFrame, frames: DataFrame) -> DataFrame:
    """Deduplicate, center and rotate the lines of the recordings in ``frames``. Incomplete lines get null values."""
    centered = [
        f"({finite_or(column)} - mean[{i}])" for i, column in enumerate(_COLUMNS)
    ]
    rotated = (
        f"float({' + '.join(f'{value} * directions[{len(centered) * row + i}]' for i, value in enumerate(centered))})"
        for row in range(len(centered))
    )
    # Replicate each frame to every block of its recording, so lines are shuffled once regardless of the frame count.
    block_expr = block_index(samples)
    block_frames = (
        samples.select(*RECORDING_KEYS, *named_exprs(block=block_expr))
        .distinct()
        .join(frames, list(RECORDING_KEYS))
    )
    lines = deduplicate_lines(samples, block_expr).join(
        block_frames.hint("shuffle_hash"), list(BLOCK_KEYS)
    )
    return lines.select(
        *_LINE_KEYS,
        "time_text",
        *named_exprs(**dict(zip(_COLUMNS, rotated))),
        "received_at",
    )
