"""Detect walking bouts and change points in movement intensity within recordings."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import double, named_exprs
from evenstep.operators.chunks import concat_chunk_parts
from evenstep.operators.lines import distinct_lines
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import merge_runs, with_preceding, with_row_number
from evenstep.operators.slices import sliced_chunks
from evenstep.settings import STANDARD, Limits, Protocol
from evenstep.workspace import materialize

LINES_PER_EPOCH = 20
EPOCH_INDEX = f"(line_no - 1) div {LINES_PER_EPOCH}"

# A walking epoch needs at least this many complete lines and an energy (sum of per-axis variances) above this threshold.
MIN_ACTIVE_LINES = 10
MIN_ENERGY = 1.0

# Change points are detected on ln(variance + floor). A split must leave this many slices per side and exceed this gain.
VARIANCE_FLOOR = 0.01
MIN_SEGMENT = 5
MIN_GAIN = 2.0
GAIN_DECIMALS = 6

_SEGMENT_KEYS = (*RECORDING_KEYS, "low", "high")


def get_complete_lines(samples: DataFrame) -> DataFrame:
    """Return deduplicated lines with three finite values, adding the two-second epoch index as ``stretch``."""
    lines = distinct_lines(samples.filter("line_no > 0")).dropna(
        subset=list(AXIS_COLUMNS.values())
    )
    return lines.selectExpr("*", f"{EPOCH_INDEX} AS stretch")


def detect_bouts(samples: DataFrame, min_epochs: int = 3) -> DataFrame:
    """Return the maximal runs of at least ``min_epochs`` consecutive active epochs, numbered within each recording."""
    energy_expr = " + ".join(f"var_samp({column})" for column in AXIS_COLUMNS.values())
    active_epochs = (
        get_complete_lines(samples)
        .groupBy(*RECORDING_KEYS, "stretch")
        .agg(
            *named_exprs(
                n="count(*)",
                energy=energy_expr,
                first_line="min(line_no)",
                last_line="max(line_no)",
            )
        )
        .filter(f"n >= {MIN_ACTIVE_LINES} AND energy > {double(MIN_ENERGY)}")
        .selectExpr("*", "stretch AS first", "stretch AS last")
    )
    runs = merge_runs(
        active_epochs,
        RECORDING_KEYS,
        first_line=("min", "first_line"),
        last_line=("max", "last_line"),
        energy=("sum", "energy"),
    )
    run_stats = runs.selectExpr(
        "*", "last - first + 1 AS n_blocks", "energy / n_blocks AS mean_energy"
    )
    bouts = with_row_number(
        run_stats.filter(f"n_blocks >= {min_epochs}"),
        RECORDING_KEYS,
        "first",
        "bout_no",
    )
    return bouts.drop("first", "last", "energy")


def _bisect(first: int, variances: np.ndarray) -> Iterator[tuple]:
    """Run binary segmentation on the slices starting at index ``first``, and yield the final segments in order."""
    log_variances = np.log(variances + VARIANCE_FLOOR)
    cumsums = np.concatenate([[0], np.cumsum(log_variances - log_variances.mean())])
    pending, segment_no = [(0, len(log_variances))], 0
    while pending:
        low, high = pending.pop()
        n = high - low
        k = np.arange(MIN_SEGMENT, high - low - MIN_SEGMENT + 1)
        gains = (
            (cumsums[low + k] - cumsums[low] - k / n * (cumsums[high] - cumsums[low]))
            ** 2
            * n
            / (k * (n - k))
        )
        best = gains.round(GAIN_DECIMALS).argmax() if len(k) else None
        if best is not None and gains[best] > MIN_GAIN:
            pending += [(low + k[best], high), (low, low + k[best])]
        else:
            segment_no += 1
            yield segment_no, first + low, first + high - 1, variances[low:high].mean()


def _bisect_locally(chunks: DataFrame) -> DataFrame:
    """Run binary segmentation on segments that fit in one task. Each row holds ``values`` starting at slice ``first``."""
    segments = chunks.groupBy(*_SEGMENT_KEYS).agg(
        *named_exprs(first="min(first)", variances=concat_chunk_parts())
    )
    return flat_map_rows(
        segments,
        RECORDING_KEYS,
        _bisect,
        "segment_no int, first_slice bigint, last_slice bigint, mean_variance double",
    )


def _find_best_splits(slices: DataFrame) -> DataFrame:
    """Find each segment's best split point (``cut``) from one row per slice, omitting segments with insufficient gain."""
    log_variances = slices.selectExpr(
        "*", f"ln(variance + {double(VARIANCE_FLOOR)}) AS level"
    )
    centered = Lookup.of(
        log_variances.groupBy(*_SEGMENT_KEYS).agg(*named_exprs(mean="avg(level)"))
    ).join_to(log_variances, _SEGMENT_KEYS)
    bucket_expr = f"first div {Limits.GROUP_ROWS.of(slices)}"
    return (
        with_preceding(
            centered,
            _SEGMENT_KEYS,
            ["first"],
            bucket_expr,
            before=("sum", "level - mean"),
        )
        .filter(f"first BETWEEN low + {MIN_SEGMENT} AND high - {MIN_SEGMENT}")
        .selectExpr(
            "*", "before * before * (1 / (first - low) + 1 / (high - first)) AS gain"
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            *named_exprs(
                best=f"min(struct(-round(gain, {GAIN_DECIMALS}) AS loss, first, gain))"
            )
        )
        .filter(f"best.gain > {double(MIN_GAIN)}")
        .selectExpr(*_SEGMENT_KEYS, "best.first AS cut")
    )


def _bisect_across_tasks(chunks: DataFrame, max_slices: int) -> DataFrame:
    """Iteratively split oversized segments using distributed running sums until each is final or fits in one task."""
    slices = chunks.selectExpr("*", "posexplode(values) AS (i, variance)").selectExpr(
        *_SEGMENT_KEYS, "first + i AS first", "variance"
    )
    results = []
    while not slices.isEmpty():
        with_splits = Lookup.of(_find_best_splits(slices)).join_to(
            slices, _SEGMENT_KEYS, "left"
        )
        segmented = materialize(
            with_splits.selectExpr(
                *RECORDING_KEYS,
                "if(first >= cut, cut, low) AS low",
                "if(first < cut, cut, high) AS high",
                "first",
                "variance",
                "cut IS NULL AS is_final",
            )
        )
        final = segmented.filter("is_final").groupBy(
            *RECORDING_KEYS, *named_exprs(first_slice="low", last_slice="high - 1")
        )
        small = segmented.filter(
            f"NOT is_final AND high - low <= {max_slices}"
        ).selectExpr("*", "array(variance) AS values")
        results += [
            final.agg(*named_exprs(mean_variance="avg(variance)")),
            _bisect_locally(small).drop("segment_no"),
        ]
        slices = segmented.filter(f"NOT is_final AND high - low > {max_slices}").drop(
            "is_final"
        )
    return with_row_number(
        reduce(DataFrame.unionByName, results),
        RECORDING_KEYS,
        "first_slice",
        "segment_no",
    )


def detect_change_points(
    samples: DataFrame, protocol: Protocol = STANDARD, axis: str = "X"
) -> DataFrame:
    """Split the inner slices of each recording into segments of stable variance using binary segmentation."""
    max_slices = Limits.SEGMENT_SLICES.of(samples)
    chunks = materialize(
        sliced_chunks(samples, protocol, [axis])
        .filter("first_slice < n_slices - 1")
        .selectExpr(
            *RECORDING_KEYS,
            "0L AS low",
            "n_slices - 1 AS high",
            "first_slice AS first",
            "slice(variances, 1, int(least(size(variances), high - first))) AS values",
        )
    )
    local_segments = _bisect_locally(chunks.filter(f"high <= {max_slices}"))
    oversized = chunks.filter(f"high > {max_slices}")
    return (
        local_segments
        if oversized.isEmpty()
        else local_segments.unionByName(_bisect_across_tasks(oversized, max_slices))
    )
