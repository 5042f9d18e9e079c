"""Trim and low-pass filter sensor series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXES, FOLDER_KEYS, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions import butterworth
from evenstep.functions.sql import named_exprs
from evenstep.operators.chunks import Chunk, Combine, Kernel, map_chunks
from evenstep.operators.lines import Recordings
from evenstep.operators.skew import (
    repartition_skewed_keys,
    repartition_by_row_count,
    with_totals,
)
from evenstep.settings import MIN_SERIES_LENGTH, STANDARD, Protocol
from evenstep.workspace import materialize

MOMENT_FIELDS = "mean double, squares double"
_LINE_FIELDS = "line_nos array<bigint>, values array<double>"

# All chunks of a series except the last are the same size, so their means can be combined unweighted by the
# numerically stable built-in aggregates. The last chunk is then merged in as a second sample.
_LAST_MEAN = "max(if(stop = length, mean, NULL))"
_FULL_MEANS = "if(stop < length, mean, NULL)"
_MEAN_DELTA = f"coalesce(avg({_FULL_MEANS}) - {_LAST_MEAN}, 0)"
_FULL_SHARE = "try_divide(max(start), max(length))"
SERIES_MEAN = f"{_LAST_MEAN} + {_MEAN_DELTA} * {_FULL_SHARE}"
SERIES_SQUARES = f"sum(squares) + max(start) * (coalesce(var_pop({_FULL_MEANS}), 0) + pow({_MEAN_DELTA}, 2) * (1 - {_FULL_SHARE}))"


def moments(values: np.ndarray) -> tuple[float, float]:
    """Return the mean and the sum of squared deviations. Both are exact for constant input."""
    deviations = values - values[0]
    mean_offset = deviations.sum() / len(deviations)
    deviations -= mean_offset
    return values[0] + mean_offset, deviations @ deviations


def filter_margin(protocol: Protocol) -> int:
    """Return the overlap margin needed for per-chunk filtering to match filtering the whole series."""
    return max(map(butterworth.reach, protocol.cutoffs.values()))


def trimmed_chunks(
    samples: DataFrame, protocol: Protocol = STANDARD, counts: DataFrame | None = None
) -> DataFrame:
    """Split each trimmed series into non-overlapping chunks of raw ``values`` and their source ``line_nos``."""

    def extract_raw_values(chunk: Chunk) -> tuple:
        return chunk.line_nos[chunk.own], chunk.values[chunk.own]

    return map_chunks(
        samples,
        extract_raw_values,
        _LINE_FIELDS,
        protocol,
        with_lines=True,
        counts=counts,
    )


def causal_chunks(
    samples: DataFrame | Recordings, protocol: Protocol = STANDARD
) -> DataFrame:
    """Return chunks of all finite values, filtered forward only so that no value depends on a later line."""

    def filter_forward(chunk: Chunk) -> tuple:
        return (
            chunk.line_nos[chunk.own],
            butterworth.forward(chunk.values, protocol.cutoffs[chunk.axis])[chunk.own],
        )

    return map_chunks(
        samples,
        filter_forward,
        _LINE_FIELDS,
        protocol.untrimmed(),
        margin=filter_margin(protocol),
        with_lines=True,
    )


def unpack_lines(
    chunks: DataFrame, id_columns: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode trimmed or causal chunks into one row per ``value``, with ``id_columns``, ``pos`` and ``line_no``."""
    exploded = chunks.selectExpr(
        *id_columns, "start", "posexplode(arrays_zip(line_nos, values)) AS (i, item)"
    )
    return exploded.selectExpr(
        *id_columns,
        "start + i AS pos",
        "item.line_nos AS line_no",
        "item.values AS value",
    )


def count_recordings(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Count the trimmed series with a value at each folder, axis and ``pos`` as ``n_recordings``, omitting zero counts.

    A folder's chunks are co-located before being exploded. Large folders are salted and their partial counts summed.
    """
    counts = materialize(samples.groupBy(*RECORDING_KEYS).count())
    chunk_keys = [*FOLDER_KEYS, "axis", "chunk"]
    sizes = counts.selectExpr(*FOLDER_KEYS, f"{len(AXES)} * count AS n_rows")
    chunks = repartition_skewed_keys(
        trimmed_chunks(samples, protocol, counts),
        sizes,
        FOLDER_KEYS,
        ["file_name", "chunk"],
    )
    partial_counts = (
        unpack_lines(chunks, [*chunk_keys, "part"])
        .groupBy(*chunk_keys, "part", "pos")
        .count()
    )
    n_lines = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    return (
        repartition_by_row_count(partial_counts, n_lines, *chunk_keys)
        .groupBy(*chunk_keys, "pos")
        .agg(*named_exprs(n_recordings="sum(count)"))
        .drop("chunk")
    )


def map_filtered(
    samples: DataFrame | Recordings,
    kernel: Kernel,
    fields: str,
    protocol: Protocol = STANDARD,
    *,
    axes: Sequence[str] = AXES,
    margin: int = 0,
    combine: Combine | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``map_chunks`` on each series after applying the zero-phase low-pass filter for its axis."""
    if protocol.min_length < MIN_SERIES_LENGTH:
        raise ValueError(
            f"the filter needs series of at least {MIN_SERIES_LENGTH} values"
        )

    def filter_and_apply(chunk: Chunk) -> tuple:
        return kernel(
            chunk._replace(
                values=butterworth.zero_phase_filter(
                    chunk.values, protocol.cutoffs[chunk.axis]
                )
            )
        )

    margin += filter_margin(protocol)
    return map_chunks(
        samples,
        filter_and_apply,
        fields,
        protocol,
        axes=axes,
        margin=margin,
        combine=combine,
        counts=counts,
    )


def filtered_chunks(
    samples: DataFrame, protocol: Protocol = STANDARD, counts: DataFrame | None = None
) -> DataFrame:
    """Split each series into non-overlapping chunks of low-pass filtered ``values``."""
    fields = "values array<double>"
    return map_filtered(
        samples,
        lambda chunk: (chunk.values[chunk.own],),
        fields,
        protocol,
        counts=counts,
    )


def unpack_chunks(
    chunks: DataFrame, id_columns: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode non-overlapping chunks into one row per ``value``, with ``id_columns`` and ``pos``."""
    exploded = chunks.selectExpr(
        *id_columns, "start", "posexplode(values) AS (i, value)"
    )
    return exploded.selectExpr(*id_columns, "start + i AS pos", "value")


def filtered_with_moments(
    samples: DataFrame,
    protocol: Protocol = STANDARD,
    axes: Sequence[str] = AXES,
    margin: int = 0,
) -> DataFrame:
    """Return chunks of filtered ``values`` starting at position ``first``, with the series-level ``mean`` and ``squares``.

    An axis with no series keeps its zero-length row, so these chunks can also be used to pair recordings.
    """

    def summarize_chunk(chunk: Chunk) -> tuple:
        extended_slice = chunk.around(margin, margin)
        return (
            chunk.first + extended_slice.start,
            chunk.values[extended_slice],
            *moments(chunk.values[chunk.own]),
        )

    def combine_moments(chunks: DataFrame) -> DataFrame:
        totals = with_totals(
            materialize(chunks),
            SERIES_KEYS,
            "chunk",
            all_mean=SERIES_MEAN,
            all_squares=SERIES_SQUARES,
        )
        return totals.drop("mean", "squares").withColumnsRenamed(
            {"all_mean": "mean", "all_squares": "squares"}
        )

    fields = f"first bigint, values array<double>, {MOMENT_FIELDS}"
    return map_filtered(
        samples,
        summarize_chunk,
        fields,
        protocol,
        axes=axes,
        margin=margin,
        combine=combine_moments,
    )
