"""Measure foot movement as the variance of each short slice of a filtered series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXES, FOLDER_KEYS, SERIES_KEYS
from evenstep.operators.chunks import Chunk
from evenstep.operators.groups import Groups, apply_per_group
from evenstep.operators.pairs import with_ordinal
from evenstep.operators.series import map_filtered
from evenstep.settings import ZERO_VARIANCE_THRESHOLD, STANDARD, Protocol

SLICE_FIELDS = "n_slices bigint, first_slice bigint, variances array<double>"

# The standard analysis covers one slice, plus one per VALUES_PER_COVERED_SLICE values in the folder's longest series.
VALUES_PER_COVERED_SLICE = 100


def measure_slices(chunk: Chunk, slice_size: int) -> tuple:
    """Compute the ``SLICE_FIELDS`` of a chunk. A trailing slice of one value has no variance and is dropped."""
    values = chunk.values[chunk.own]
    starts = np.arange(0, len(values), slice_size)
    counts = np.minimum(slice_size, len(values) - starts)
    deviations = values - np.repeat(values[starts], counts)
    deviations -= np.repeat(np.add.reduceat(deviations, starts) / counts, counts)
    variances = np.add.reduceat(deviations * deviations, starts)[counts > 1] / (
        counts[counts > 1] - 1
    )
    variances[variances < ZERO_VARIANCE_THRESHOLD] = 0
    return (
        (chunk.length + slice_size - 2) // slice_size,
        chunk.start // slice_size,
        variances,
    )


def sliced_chunks(
    samples: DataFrame, protocol: Protocol = STANDARD, axes: Sequence[str] = AXES
) -> DataFrame:
    """Return chunks with their slice ``variances``, their ``first_slice`` index and the series' total ``n_slices``."""
    return map_filtered(
        samples,
        lambda chunk: measure_slices(chunk, protocol.slice_size),
        SLICE_FIELDS,
        protocol,
        axes=axes,
    )


def with_folder_context(chunks: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Add the columns that depend on other files in the folder: ``ordinal`` and the per-axis ``frame_length``.

    ``frame_length`` is the length of the folder's longest series on that axis, regardless of file name.
    """

    def add_context(rows: DataFrame, folder_groups: Groups) -> DataFrame:
        axis_groups = folder_groups.by("axis")
        return with_ordinal(
            axis_groups.with_totals(rows, frame_length="max(length)"),
            axis_groups,
            protocol,
            part="chunk",
        )

    return apply_per_group(chunks, FOLDER_KEYS, add_context)


def unpack_slices(
    chunks: DataFrame, id_columns: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Explode sliced chunks into one row per slice, with ``id_columns``, ``slice_no``, ``variance`` and filter flags.

    ``is_inner`` excludes the last slice, which may be incomplete. If the folder context is present, ``is_covered`` marks
    the slices used by the standard analysis, and ``is_tested`` excludes the last of those. A chunk with no slices
    produces one row with null slice columns and flags.
    """
    flags = ["slice_no < n_slices - 1 AS is_inner"]
    if "frame_length" in chunks.columns:
        last_covered = f"frame_length div {VALUES_PER_COVERED_SLICE}"
        flags += [
            f"slice_no <= {last_covered} AS is_covered",
            f"is_inner AND slice_no < {last_covered} AS is_tested",
        ]
    slices = chunks.selectExpr("*", "posexplode_outer(variances) AS (i, variance)")
    return slices.selectExpr(
        *id_columns, "first_slice + i AS slice_no", "variance", *flags
    )


def slice_variances(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Return one row per slice of each series, with its variance, all three flags and its value count ``n``."""
    slice_size = protocol.slice_size
    slices = unpack_slices(
        with_folder_context(sliced_chunks(samples, protocol), protocol),
        [*SERIES_KEYS, "length"],
    )
    counted = slices.selectExpr(
        "*", f"int(least({slice_size}, length - slice_no * {slice_size})) AS n"
    )
    return counted.filter("variance IS NOT NULL").drop("length")
