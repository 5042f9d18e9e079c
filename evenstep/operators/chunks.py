"""Split series into bounded chunks to distribute signal processing across the cluster.

A *series* is one axis of a recording with duplicate lines and missing values removed and both ends trimmed. Chunk
number ``chunk`` owns positions [``start``, ``stop``) and also includes a margin of values from adjacent chunks.

Nearly every recording fits in one chunk and reaches its kernel in a single shuffle. Longer ones are trimmed block by
block using their layout and regrouped into overlapping chunks, so that no task holds an entire long recording.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.columns import AXES, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import named_exprs
from evenstep.operators.groups import split_by_size
from evenstep.operators.layout import BLOCK_KEYS, compute_layout
from evenstep.operators.lines import (
    Recordings,
    sorted_unique_indices,
    pack_blocks,
    pack_lines,
)
from evenstep.settings import STANDARD, Limits, Protocol

_CHUNK_FIELDS = (
    "axis string, n_rows bigint, length bigint, chunk bigint, start bigint, stop bigint"
)


class Chunk(NamedTuple):
    """Kernel input: the ``values`` starting at position ``first`` in a series of ``length`` values."""

    axis: str
    length: int
    start: int
    stop: int
    first: int
    values: np.ndarray
    line_nos: np.ndarray

    @property
    def own(self) -> slice:
        """The slice of ``values`` owned by this chunk, excluding the margins."""
        return self.around(0, 0)

    def around(self, before: int, after: int) -> slice:
        """Return ``own`` extended by ``before`` and ``after`` positions, up to the series bounds."""
        return slice(
            max(self.start - before, 0) - self.first, self.stop + after - self.first
        )


Kernel = Callable[[Chunk], tuple]
Combine = Callable[[DataFrame], DataFrame]


def chunk_size(df: DataFrame, protocol: Protocol = STANDARD) -> int:
    """Return the configured chunk size, rounded up to a multiple of the slice size so that no slice spans two chunks."""
    return (
        math.ceil(Limits.CHUNK_SIZE.of(df) / protocol.slice_size) * protocol.slice_size
    )


def scatter_to_chunks(
    segments: DataFrame,
    targets: str,
    low: str,
    high: str,
    columns: Sequence[str] = ("values",),
) -> DataFrame:
    """Explode each segment into one row per ``chunk`` in the array ``targets``, sliced to positions [``low``, ``high``).

    A segment is a row whose array ``columns`` cover positions [``first``, ``piece_end``).
    """
    sliced_columns = {
        column: F.expr(f"slice({column}, int(_low - first) + 1, int(_high - _low))")
        for column in columns
    }
    return (
        segments.selectExpr("*", "first + size(values) AS piece_end")
        .selectExpr("*", f"explode({targets}) AS chunk")
        .selectExpr(
            "*", f"greatest(first, {low}) AS _low", f"least(piece_end, {high}) AS _high"
        )
        .filter("_low < _high OR first = piece_end")
        .withColumns({**sliced_columns, "first": F.col("_low")})
        .drop("piece_end", "_low", "_high")
    )


def concat_chunk_parts(column: str = "values", where: str = "true") -> str:
    """Build a SQL aggregate that concatenates the parts of a chunk in position order."""
    return f"flatten(sort_array(collect_list(if({where}, struct(first, {column}), NULL))).{column})"


def _map_packed(
    packed: DataFrame,
    process_chunk: Callable,
    fields: str,
    protocol: Protocol,
    margin: int,
) -> DataFrame:
    """Trim packed recordings and apply ``process_chunk`` to each chunk of their series in the same pass."""
    size = chunk_size(packed, protocol)

    def process_recording(
        line_nos: np.ndarray, **columns: np.ndarray
    ) -> Iterator[tuple]:
        unique_indices = sorted_unique_indices(line_nos)
        after_head = unique_indices[protocol.head_rows :]
        for axis, column in columns.items():
            finite_indices = after_head[np.isfinite(column[after_head])]
            trimmed_length = len(finite_indices) - protocol.tail_values
            series_indices = finite_indices[
                : trimmed_length if trimmed_length >= protocol.min_length else 0
            ]
            for start in range(0, max(len(series_indices), 1), size):
                first = max(start - margin, 0)
                chunk_indices = series_indices[first : start + size + margin]
                yield from process_chunk(
                    axis,
                    len(unique_indices),
                    len(series_indices),
                    start // size,
                    first,
                    column[chunk_indices],
                    line_nos[chunk_indices],
                )

    return flat_map_rows(packed, RECORDING_KEYS, process_recording, fields)


def _split_into_pieces(
    samples: DataFrame, protocol: Protocol, axes: Sequence[str], with_lines: bool
) -> DataFrame:
    """Return each block's segment of each series: the ``values`` starting at position ``first``, and their ``line_nos``.

    An axis that is too short for a series produces one empty segment.
    """

    def split_block(
        places: list[dict], line_nos: np.ndarray, **columns: np.ndarray
    ) -> Iterator[tuple]:
        unique_indices = sorted_unique_indices(line_nos)
        for axis_layout in places:
            axis, skip, take, *metadata = axis_layout.values()
            segment_indices = unique_indices[
                np.isfinite(columns[axis][unique_indices])
            ][skip : skip + take]
            yield axis, *metadata, columns[axis][segment_indices], line_nos[
                segment_indices if with_lines else []
            ]

    block_layouts = (
        compute_layout(samples, protocol, axes)
        .filter("take > 0 OR length = 0 AND lines_before = 0")
        .groupBy(*BLOCK_KEYS)
        .agg(
            *named_exprs(
                places="collect_list((axis, skip, take, n_rows, length, first))"
            )
        )
    )
    blocks = pack_blocks(samples, axes)
    values_type = blocks.schema[axes[0]].dataType.simpleString()
    fields = f"axis string, n_rows bigint, length bigint, first bigint, values {values_type}, line_nos array<bigint>"
    return flat_map_rows(
        blocks.join(block_layouts.hint("shuffle_hash"), list(BLOCK_KEYS)).drop("block"),
        RECORDING_KEYS,
        split_block,
        fields,
    )


def _chunk_long_recordings(
    samples: DataFrame,
    protocol: Protocol,
    axes: Sequence[str],
    margin: int,
    with_lines: bool,
) -> DataFrame:
    """Split recordings of any length into overlapping chunks."""
    size = chunk_size(samples, protocol)
    last_position = f"greatest(least(piece_end + {margin}, length) - 1, 0)"
    targets = f"sequence(greatest(first - {margin}, 0) div {size}, {last_position} div {size})"
    low = f"chunk * {size} - {margin}"
    high = f"(chunk + 1) * {size} + {margin}"
    return (
        scatter_to_chunks(
            _split_into_pieces(samples, protocol, axes, with_lines),
            targets,
            low,
            high,
            ["values", "line_nos"],
        )
        .groupBy(*SERIES_KEYS, "n_rows", "length", "chunk")
        .agg(
            *named_exprs(
                first="min(first)",
                values=concat_chunk_parts("values"),
                line_nos=concat_chunk_parts("line_nos"),
            )
        )
    )


def map_chunks(
    samples: DataFrame | Recordings,
    kernel: Kernel,
    fields: str,
    protocol: Protocol = STANDARD,
    *,
    axes: Sequence[str] = AXES,
    margin: int = 0,
    with_lines: bool = False,
    combine: Combine | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``kernel`` to every chunk of every series and return one row per chunk with the resulting ``fields``.

    Rows also include the recording's ``n_rows`` and the ``length``, ``chunk``, ``start`` and ``stop``. An axis that is
    too short for a series still produces one row, with length 0 and null fields, so no recording is silently dropped.

    Args:
        samples: sensor lines, or ``Recordings`` already packed by their source, which need no shuffle.
        margin: number of overlapping values the kernel needs on each side of a chunk.
        with_lines: whether the kernel reads ``line_nos``.
        combine: merges per-chunk results into per-series results, for long recordings only.
            Requires sensor lines as input, since a pre-packed recording may also have several chunks.
        counts: precomputed row ``count`` per recording, which avoids an extra scan.
    """
    if isinstance(samples, DataFrame):
        short_samples, long_samples = split_by_size(
            samples, RECORDING_KEYS, chunk_size(samples, protocol), counts
        )
        packed = pack_lines(short_samples, RECORDING_KEYS, axes)
    elif combine:
        raise ValueError("results are combined only for recordings that come as lines")
    else:
        packed = samples.packed.select(*RECORDING_KEYS, "line_nos", *axes)
        long_samples = samples.long
    size = chunk_size(packed, protocol)

    def process_chunk(
        axis: str,
        n_rows: int,
        length: int,
        chunk: int,
        first: int,
        values: np.ndarray,
        line_nos: np.ndarray,
    ) -> Iterator[tuple]:
        start = chunk * size
        stop = min((chunk + 1) * size, length)
        result = (
            kernel(
                Chunk(
                    axis,
                    length,
                    start,
                    stop,
                    first,
                    values.astype(np.float64),
                    line_nos,
                )
            )
            if length
            else ()
        )
        yield axis, n_rows, length, chunk, start, stop, *result

    all_fields = f"{_CHUNK_FIELDS}, {fields}"
    packed_results = _map_packed(packed, process_chunk, all_fields, protocol, margin)
    if long_samples is None:
        return packed_results
    long_results = flat_map_rows(
        _chunk_long_recordings(long_samples, protocol, axes, margin, with_lines),
        RECORDING_KEYS,
        process_chunk,
        all_fields,
    )
    return packed_results.unionByName(
        combine(long_results) if combine else long_results, allowMissingColumns=True
    )


def recordings_from_chunks(chunks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per recording, with its ``n_rows`` and the ``columns`` of its first forward-axis chunk."""
    return chunks.filter(f"axis = '{AXES[0]}' AND chunk = 0").select(
        *RECORDING_KEYS, "n_rows", *columns
    )


def label_chunks(chunks: DataFrame, labels: DataFrame) -> DataFrame:
    """Join one row of ``labels`` per recording to its chunks, without shuffling a long recording into a single task.

    ``labels.max_length`` must be an upper bound on the recording's series lengths. Unlabelled recordings are dropped.
    """
    chunk_expr = f"explode(sequence(0L, (max_length - 1) div {Limits.CHUNK_SIZE.of(chunks)})) AS chunk"
    return chunks.join(
        labels.selectExpr("*", chunk_expr).drop("max_length").hint("shuffle_hash"),
        [*RECORDING_KEYS, "chunk"],
    )
