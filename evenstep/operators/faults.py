"""Detect sensor and transmission faults that the analysis would otherwise silently ignore."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions.sql import unpivot_axes, finite_or, named_exprs
from evenstep.operators.chunks import Chunk, map_chunks
from evenstep.operators.layout import block_index, line_masks
from evenstep.operators.lines import with_preceding_lines
from evenstep.operators.skew import merge_runs, with_preceding
from evenstep.settings import UNTRIMMED
from evenstep.workspace import materialize

# Minimum number of consecutive lines with the same value for a sensor to count as stuck.
STUCK_LINES = 10
# Hampel spike test: distance from the local median (absolute and in MADs), and number of neighbours on each side.
SPIKE_DISTANCE = 15
SPIKE_DEVIATIONS = 8
SPIKE_RADIUS = 10
FAULT_MARGIN = max(SPIKE_RADIUS, STUCK_LINES - 1)


def find_missing_runs(samples: DataFrame) -> DataFrame:
    """Find maximal runs of lines that are missing or have no finite value, per axis; ``n_lost`` counts missing lines."""
    columns = AXIS_COLUMNS.values()
    masks = materialize(
        line_masks(
            samples.filter("line_no > 0"),
            first_line="min(line_no)",
            last_line="max(line_no)",
        )
    )
    is_complete = " AND ".join(
        f"bit_count({column}) = last_line - before" for column in columns
    )
    # Only explode bitmask words with a fault. Each line covers its own values and any missing lines directly before it.
    gaps = (
        with_preceding(
            masks,
            RECORDING_KEYS,
            ["word"],
            block_index(masks, "word"),
            before=("max", "last_line"),
        )
        .fillna({"before": 0})
        .filter(f"NOT ({is_complete})")
        .selectExpr(
            "*",
            "filter(sequence(first_line, last_line), n -> getbit(present, int(n & 63)) = 1) AS line_no",
        )
        .selectExpr(
            "*", "slice(array_prepend(line_no, before), 1, size(line_no)) AS previous"
        )
        .selectExpr(*RECORDING_KEYS, *columns, "inline(arrays_zip(previous, line_no))")
        .selectExpr(
            *RECORDING_KEYS,
            "previous + 1 AS first",
            "line_no - previous - 1 AS n_lost",
            unpivot_axes(last="line_no - getbit({0}, int(line_no & 63))"),
        )
        .filter("first <= last")
    )
    return merge_runs(gaps, SERIES_KEYS, n_lost=("sum", "n_lost")).selectExpr(
        *SERIES_KEYS,
        "first AS first_line",
        "last AS last_line",
        "last - first + 1 AS n_lines",
        "n_lost",
    )


def find_stuck_runs(samples: DataFrame, min_lines: int = STUCK_LINES) -> DataFrame:
    """Find maximal runs of at least ``min_lines`` consecutive lines with the same finite value, per axis."""
    columns = AXIS_COLUMNS.values()
    previous_values = {
        f"previous_{c}": ("last", f"coalesce({c}, float('NaN'))") for c in columns
    }
    repeated_value_expr = finite_or("if({0} = previous_{0}, {0} + 0d, NULL)")
    repeats = (
        with_preceding_lines(
            samples.select(*RECORDING_KEYS, "line_no", *columns), **previous_values
        )
        .filter(
            f"previous_line + 1 = line_no AND ({' OR '.join(f'{c} = previous_{c}' for c in columns)})"
        )
        .selectExpr(
            *RECORDING_KEYS,
            "line_no AS first",
            "line_no AS last",
            unpivot_axes(accel=repeated_value_expr),
        )
        .filter("accel IS NOT NULL")
    )
    runs = merge_runs(repeats, SERIES_KEYS, accel=("min", "accel")).selectExpr(
        *SERIES_KEYS,
        "first - 1 AS first_line",
        "last AS last_line",
        "last - first + 2 AS n_lines",
        "accel",
    )
    return runs.filter(f"n_lines >= {min_lines}")


def row_medians(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the median of the smallest ``counts`` values in each row."""
    sorted_rows = np.sort(rows, axis=1)
    row_indices = np.arange(len(rows))
    return (
        sorted_rows[row_indices, (counts - 1) // 2]
        + sorted_rows[row_indices, counts // 2]
    ) / 2


def _hampel(
    values: np.ndarray, radius: int, min_distance: float, min_deviations: float
) -> tuple[np.ndarray, ...]:
    """Return the spike indices in ``values``, with the local median and median absolute deviation (MAD) of each."""
    if np.ptp(values) <= min_distance:
        return np.empty(0, np.int64), np.empty(0), np.empty(0)
    windows = sliding_window_view(
        np.pad(values, radius, constant_values=np.inf), 2 * radius + 1
    )
    positions = np.arange(len(values))
    counts = np.minimum(positions, radius) + 1 + np.minimum(positions[::-1], radius)
    medians = row_medians(windows, counts)
    candidates = np.flatnonzero(np.abs(values - medians) > min_distance)
    deviations = row_medians(
        np.abs(windows[candidates] - medians[candidates, None]), counts[candidates]
    )
    is_spike = (
        np.abs(values[candidates] - medians[candidates]) > min_deviations * deviations
    )
    return candidates[is_spike], medians[candidates[is_spike]], deviations[is_spike]


def spike_indices(values: np.ndarray) -> np.ndarray:
    """Return the spike indices in the finite ``values`` of a series, using the default Hampel parameters."""
    return _hampel(values, SPIKE_RADIUS, SPIKE_DISTANCE, SPIKE_DEVIATIONS)[0]


def spikes(
    samples: DataFrame,
    radius: int = SPIKE_RADIUS,
    min_distance: float = SPIKE_DISTANCE,
    min_deviations: float = SPIKE_DEVIATIONS,
) -> DataFrame:
    """Find outliers using the Hampel test over a centred window with ``radius`` neighbours on each side."""

    def find_spikes(chunk: Chunk) -> tuple:
        indices, medians, deviations = _hampel(
            chunk.values, radius, min_distance, min_deviations
        )
        is_owned = (indices >= chunk.own.start) & (indices < chunk.own.stop)
        return (
            chunk.line_nos[indices[is_owned]],
            chunk.values[indices[is_owned]],
            medians[is_owned],
            deviations[is_owned],
        )

    fields = "line_no array<bigint>, accel array<double>, local_median array<double>, local_mad array<double>"
    chunks = map_chunks(
        samples, find_spikes, fields, UNTRIMMED, margin=radius, with_lines=True
    )
    return chunks.selectExpr(
        *SERIES_KEYS, "inline(arrays_zip(line_no, accel, local_median, local_mad))"
    )


def find_faults(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the stuck values and spikes in an untrimmed chunk. Needs a margin of ``FAULT_MARGIN``."""
    run_ids = np.append(
        0, np.cumsum((np.diff(chunk.values) != 0) | (np.diff(chunk.line_nos) != 1))
    )
    is_spike = np.zeros(len(run_ids), bool)
    is_spike[spike_indices(chunk.values)] = True
    return np.bincount(run_ids)[run_ids] >= STUCK_LINES, is_spike


def fault_totals(samples: DataFrame) -> DataFrame:
    """Return one row per recording with its fault counts and the fraction of expected values that are valid.

    Every line up to the last is expected to have three values, unless it is a header.
    """

    def count_faults(chunk: Chunk) -> tuple:
        return tuple(
            int(flags[chunk.own].sum())
            for flags in (chunk.line_nos > 0, *find_faults(chunk))
        )

    is_header = f"line_no = 1 AND time_text = 'time' AND coalesce({', '.join(AXIS_COLUMNS.values())}) IS NULL"
    n_expected = f"{len(AXIS_COLUMNS)} * (max(line_no) - max(if({is_header}, 1, 0)))"
    counts = materialize(
        samples.groupBy(*RECORDING_KEYS).agg(
            *named_exprs(count="count(*)", n_expected=n_expected)
        )
    )
    count_columns = ("n_finite", "n_stuck", "n_spikes")
    fields = ", ".join(f"{name} bigint" for name in count_columns)
    return (
        map_chunks(
            samples,
            count_faults,
            fields,
            UNTRIMMED,
            margin=FAULT_MARGIN,
            with_lines=True,
            counts=counts,
        )
        .groupBy(*RECORDING_KEYS)
        .agg(
            *named_exprs(
                **{name: f"coalesce(sum({name}), 0)" for name in count_columns}
            )
        )
        .join(counts, list(RECORDING_KEYS))
        .selectExpr(
            *RECORDING_KEYS,
            "n_expected",
            "n_expected - n_finite AS n_missing",
            "n_stuck",
            "n_spikes",
        )
        .selectExpr(
            "*",
            "1 - try_divide(n_missing + n_stuck + n_spikes, n_expected) AS sound_share",
        )
    )
