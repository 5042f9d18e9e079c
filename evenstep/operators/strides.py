"""Detect strides from peaks in forward acceleration and estimate gait periodicity."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import FOLDER_KEYS, RECORDING_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.names import with_name_parts
from evenstep.functions.sql import double, named_exprs
from evenstep.functions.vectors import best_of, sum_of_arrays
from evenstep.operators.pairs import pair_recordings
from evenstep.operators.series import filtered_with_moments
from evenstep.settings import (
    ZERO_VARIANCE_THRESHOLD,
    SAMPLE_RATE_HZ,
    STANDARD,
    WHOLE_WALK,
    Protocol,
)

FORWARD = ("X",)

# A peak must exceed its PEAK_TOLERANCE neighbours on each side by PEAK_LEAD, and the series mean by PEAK_HEIGHT.
PEAK_TOLERANCE = 3
PEAK_LEAD = 1e-6
PEAK_HEIGHT = 1.0

# In samples: valid stride lengths, autocorrelation lags to search, and the minimum series length for that search.
STRIDE_LENGTHS = range(6, 21)
RHYTHM_LAGS = range(6, 17)
MIN_RHYTHM_LENGTH = 100

# Minimum number of strides needed to fit a trend.
MIN_TREND_STRIDES = 10

PHASES_PCT = range(0, 101, 10)

IS_MOVING = f"squares >= {double(ZERO_VARIANCE_THRESHOLD)} * (length - 1)"

# Takes a chunk's values and its stride start and end indices, and returns arrays with one value per stride.
Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def _find_strides(
    values: np.ndarray, mean: float, owned_range: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the strides that start within the chunk's ``owned_range``."""
    candidates = values[PEAK_TOLERANCE:-PEAK_TOLERANCE]
    is_peak = candidates - mean > PEAK_HEIGHT
    for offset in range(2 * PEAK_TOLERANCE + 1):
        if offset != PEAK_TOLERANCE:
            is_peak &= (
                candidates - values[offset : offset + len(candidates)] > PEAK_LEAD
            )
    peaks = np.flatnonzero(is_peak) + PEAK_TOLERANCE
    begins, lengths = peaks[:-1], np.diff(peaks)
    mask = (
        np.isin(lengths, STRIDE_LENGTHS)
        & (begins >= owned_range.start)
        & (begins < owned_range.stop)
    )
    return begins[mask], peaks[1:][mask]


def _forward_chunks(samples: DataFrame, protocol: Protocol) -> DataFrame:
    return filtered_with_moments(
        samples, protocol, FORWARD, margin=STRIDE_LENGTHS[-1] + PEAK_TOLERANCE
    )


def _measure_strides(
    samples: DataFrame, protocol: Protocol, measure_fn: Measure, **column_types: str
) -> DataFrame:
    """Return one row per stride with ``start_pos``, ``end_pos``, ``duration_s``, the recording's ``n_rows`` and the
    ``measure_fn`` outputs declared in ``column_types``. A chunk with no strides yields one row with null stride columns.
    """

    def measure_chunk(
        values: np.ndarray, mean: float, first: int, start: int, stop: int
    ) -> Iterator[tuple]:
        if start == stop:
            yield ()
            return
        begins, ends = _find_strides(values, mean, range(start - first, stop - first))
        yield first + begins, first + ends, *measure_fn(values, begins, ends)

    column_types = {"start_pos": "bigint", "end_pos": "bigint", **column_types}
    fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in column_types.items()
    )
    stride_arrays = flat_map_rows(
        _forward_chunks(samples, protocol),
        [*RECORDING_KEYS, "n_rows"],
        measure_chunk,
        fields,
    )
    strides = stride_arrays.selectExpr(
        *RECORDING_KEYS,
        "n_rows",
        f"inline_outer(arrays_zip({', '.join(column_types)}))",
    )
    return strides.selectExpr(
        "*", f"(end_pos - start_pos) / {SAMPLE_RATE_HZ} AS duration_s"
    )


def _aggregate_by_pair(
    strides: DataFrame, protocol: Protocol, **aggregates: str
) -> DataFrame:
    """Aggregate each foot's strides per pair into ``<name>_left`` and ``<name>_right`` columns."""
    return pair_recordings(
        strides.groupBy(*RECORDING_KEYS, "n_rows").agg(*named_exprs(**aggregates)),
        protocol,
        list(aggregates),
    )


def _peaks_and_troughs(
    values: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (
        values[begins],
        np.minimum.reduceat(values, np.column_stack([begins, ends]).ravel())[
            ::2
        ].copy(),
    )


def _lengths_and_peak_speeds(
    values: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Double-integrate each stride. Velocity is drift-corrected to equal endpoints, then shifted to a minimum of zero."""
    n_steps = (ends - begins)[:, None]
    # Pad strides to a common length by repeating the last sample with zero-duration time steps.
    offsets = np.minimum(np.arange(STRIDE_LENGTHS[-1] + 1), n_steps)
    dt = np.diff(offsets) / SAMPLE_RATE_HZ

    def trapezoid_areas(heights: np.ndarray) -> np.ndarray:
        return (heights[:, 1:] + heights[:, :-1]) / 2 * dt

    velocities = np.pad(
        trapezoid_areas(values[begins[:, None] + offsets]).cumsum(axis=1),
        ((0, 0), (1, 0)),
    )
    velocities -= velocities[:, -1:] * offsets / n_steps
    velocities -= velocities.min(axis=1, keepdims=True)
    return trapezoid_areas(velocities).sum(axis=1), velocities.max(axis=1)


def _smoothness(
    values: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each stride's log dimensionless jerk: -ln of its squared jerk, normalized for duration and amplitude."""
    peaks, troughs = _peaks_and_troughs(values, begins, ends)
    squared_jerks = np.add.reduceat(
        np.diff(values) ** 2, np.column_stack([begins, ends]).ravel()
    )[::2]
    return (-np.log((ends - begins) * squared_jerks / (peaks - troughs) ** 2),)


def detect_strides(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Return one row per stride (one peak to the next), with its ``duration_s``, ``peak`` and ``trough``."""
    strides = _measure_strides(
        samples, protocol, _peaks_and_troughs, peak="double", trough="double"
    )
    return strides.filter("start_pos IS NOT NULL").drop("n_rows")


def compare_strides(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compare each pair's feet by stride count, duration (mean and coefficient of variation) and swing amplitude."""
    pair_stats = _aggregate_by_pair(
        _measure_strides(
            samples, protocol, _peaks_and_troughs, peak="double", trough="double"
        ),
        protocol,
        n="count(start_pos)",
        duration="avg(duration_s)",
        cv="stddev_samp(duration_s) / avg(duration_s)",
        swing="avg(peak - trough)",
    )
    return pair_stats.selectExpr("*", "swing_left / swing_right AS swing_ratio")


def compare_speeds(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compute each foot's distance, stride length, speed and peak speed per pair, in metres and seconds."""
    return _aggregate_by_pair(
        _measure_strides(
            samples,
            protocol,
            _lengths_and_peak_speeds,
            metres="double",
            fastest="double",
        ),
        protocol,
        distance="coalesce(sum(metres), 0d)",
        length="avg(metres)",
        speed="sum(metres) / sum(duration_s)",
        peak_speed="avg(fastest)",
    )


def compare_smoothness(
    samples: DataFrame, protocol: Protocol = WHOLE_WALK
) -> DataFrame:
    """Compute each foot's mean stride ``smoothness`` per pair, and the left-minus-right difference.

    A sine wave of any amplitude and frequency scores about -1.6; jerky motion scores lower. Null if there are no strides.
    """
    strides = _measure_strides(samples, protocol, _smoothness, smoothness="double")
    pair_stats = _aggregate_by_pair(
        strides, protocol, n="count(start_pos)", smoothness="avg(smoothness)"
    )
    return pair_stats.selectExpr(
        "*", "smoothness_left - smoothness_right AS smoothness_gap"
    )


def compare_fatigue(samples: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compute each foot's drift in stride duration and length per pair, as a percentage of the mean per minute.

    Drifts are least-squares slopes, null with fewer than ``MIN_TREND_STRIDES`` strides. ``length_drift_gap`` is left
    minus right, so it is negative if the left strides shorten faster.
    """
    elapsed_minutes = f"start_pos / {60 * SAMPLE_RATE_HZ}"
    drift_expr = f"if(count(start_pos) < {MIN_TREND_STRIDES}, NULL, 100 * regr_slope({{0}}, {elapsed_minutes}) / avg({{0}}))".format
    strides = _measure_strides(
        samples, protocol, _lengths_and_peak_speeds, metres="double", fastest="double"
    )
    pair_stats = _aggregate_by_pair(
        strides,
        protocol,
        duration_drift=drift_expr("duration_s"),
        length_drift=drift_expr("metres"),
    )
    return pair_stats.selectExpr(
        "*", "length_drift_left - length_drift_right AS length_drift_gap"
    )


def mean_cycles(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Compute the mean and standard deviation of forward acceleration per folder, foot and stride ``phase_pct``."""

    def interpolate_cycles(
        values: np.ndarray, mean: float, first: int, start: int, stop: int
    ) -> Iterator[tuple]:
        begins, ends = _find_strides(values, mean, range(start - first, stop - first))
        positions = begins[:, None] + np.outer(ends - begins, PHASES_PCT) / 100
        yield (np.interp(positions.ravel(), np.arange(len(values)), values),)

    foot_keys = [*FOLDER_KEYS, "side"]
    chunks = with_name_parts(_forward_chunks(samples, protocol)).filter(
        "side IS NOT NULL AND length > 0"
    )
    return (
        flat_map_rows(chunks, foot_keys, interpolate_cycles, "cycles array<double>")
        .selectExpr(*foot_keys, "posexplode(cycles) AS (i, accel)")
        .groupBy(
            *foot_keys,
            *named_exprs(phase_pct=f"i % {len(PHASES_PCT)} * {PHASES_PCT.step}"),
        )
        .agg(
            *named_exprs(
                n_strides="count(*)",
                mean_accel="avg(accel)",
                sd_accel="stddev_samp(accel)",
            )
        )
    )


def estimate_periodicity(
    samples: DataFrame, protocol: Protocol = STANDARD
) -> DataFrame:
    """Return the peak autocorrelation of forward acceleration for each recording, and the lag at which it occurs."""
    max_lag = RHYTHM_LAGS[-1]

    def sum_lagged_products(
        values: np.ndarray, mean: float, first: int, start: int, stop: int
    ) -> Iterator[tuple]:
        centred = np.concatenate([values[start - first :] - mean, np.zeros(max_lag)])
        yield (
            np.correlate(
                centred[RHYTHM_LAGS[0] : stop - start + max_lag],
                centred[: stop - start],
            ),
        )

    keys = [*RECORDING_KEYS, "squares"]
    series = filtered_with_moments(samples, protocol, FORWARD, margin=max_lag)
    chunks = series.filter(f"length >= {MIN_RHYTHM_LENGTH} AND {IS_MOVING}")
    return (
        flat_map_rows(chunks, keys, sum_lagged_products, "products array<double>")
        .groupBy(*keys)
        .agg(sum_of_arrays("products"))
        .selectExpr(
            *RECORDING_KEYS,
            f"{best_of('transform(products, p -> p / squares)')} AS best",
        )
        .selectExpr(
            *RECORDING_KEYS,
            f"best.index + {RHYTHM_LAGS[0]} AS stride_lag",
            f"{60 * SAMPLE_RATE_HZ} / stride_lag AS strides_per_minute",
            "best.score AS regularity",
        )
    )
