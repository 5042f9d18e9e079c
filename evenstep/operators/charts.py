"""Reshape filtered traces for charts and spreadsheets."""

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXES, PAIR_KEYS, SERIES_KEYS, SIDES
from evenstep.functions.names import with_name_parts
from evenstep.functions.sql import case_by_axis, explode_literals, named_exprs
from evenstep.operators.chunks import Chunk, recordings_from_chunks
from evenstep.operators.pairs import pair_recordings, with_pair
from evenstep.operators.series import filtered_chunks, map_filtered, unpack_chunks
from evenstep.settings import STANDARD, Protocol
from evenstep.workspace import materialize

FIGURE_KEYS = ("kind", "folder_id", "figure")
PANEL_KEYS = (*FIGURE_KEYS, "panel_row", "panel_col")
TRACE_KEYS = (*PANEL_KEYS, "file_name")

_FIGURE_NAME = "coalesce(cohort, 'walking') AS figure"
_AXIS_AND_FOOT = (
    f"array{AXES}[panel_row] AS axis",
    f"array{tuple(SIDES)}[panel_col] AS foot",
)

_BUCKET_COLUMNS = ("bucket_no", "first_pos", "n_values", "low", "high", "total")


def assign_panels(chunks: DataFrame) -> DataFrame:
    """Assign the filtered chunks of validly named recordings to panels, with one row per axis and one column per foot.

    Each subject has a single figure named ``walking``, and each study has one figure per cohort.
    """
    row_expr = case_by_axis({axis: str(index) for index, axis in enumerate(AXES)})
    traces = with_name_parts(chunks).filter("side IS NOT NULL AND length > 0")
    return traces.selectExpr(
        "*", _FIGURE_NAME, f"{row_expr} AS panel_row", "int(side = 'R') AS panel_col"
    )


def estimate_max_points(line_counts: DataFrame) -> DataFrame:
    """Estimate the maximum number of points (``n_rows``) each recording adds to its figure from its line ``count``."""
    plotted = with_name_parts(line_counts).filter("side IS NOT NULL")
    return plotted.selectExpr(
        "kind", "folder_id", _FIGURE_NAME, f"{len(AXES)} * count AS n_rows"
    )


def panel_points(panels: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode panel traces into one row per point, labeled with the panel's ``axis`` and ``foot``."""
    points = unpack_chunks(panels, [*TRACE_KEYS, *extra_columns]).withColumnRenamed(
        "value", "filtered"
    )
    return points.selectExpr("*", *_AXIS_AND_FOOT)


def lay_out_figures(points: DataFrame) -> DataFrame:
    """Return the title, legend and value range for all six panels of each figure, including empty panels."""
    trace_stats = points.groupBy(*TRACE_KEYS).agg(
        *named_exprs(
            n_values="count(*)",
            last_pos="max(pos)",
            low="min(filtered)",
            high="max(filtered)",
        )
    )
    panel_stats = trace_stats.groupBy(*PANEL_KEYS).agg(
        *named_exprs(
            legend="sort_array(collect_set(left(file_name, length(file_name) - length('.csv'))))",
            n_values="sum(n_values)",
            last_pos="max(last_pos)",
            low="min(low)",
            high="max(high)",
        )
    )
    content_expr = "(legend, n_values, last_pos, low, high)"
    panel_map_expr = f"map_from_entries(collect_list(({len(SIDES)} * panel_row + panel_col, {content_expr})))"
    return (
        panel_stats.groupBy(*FIGURE_KEYS)
        .agg(*named_exprs(by_place=panel_map_expr))
        .selectExpr("*", f"{explode_literals(range(len(AXES)))} AS panel_row")
        .selectExpr("*", f"{explode_literals(range(len(SIDES)))} AS panel_col")
        .selectExpr(
            *PANEL_KEYS,
            *_AXIS_AND_FOOT,
            f"by_place[{len(SIDES)} * panel_row + panel_col] AS content",
        )
        .selectExpr(
            *PANEL_KEYS,
            "axis",
            "foot",
            "format_string('filtered %s foot acceleration in %s_axis', foot, axis) AS title",
            "coalesce(content.legend, array()) AS legend",
            "coalesce(content.n_values, 0) AS n_values",
            "content.last_pos",
            "content.low",
            "content.high",
        )
    )


def pivot_pairs(samples: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Pivot each pair's six filtered traces into columns ``left_x`` to ``right_z``, null-padded to the longest trace.

    Traces are grouped as whole chunks and zipped locally, which avoids shuffling one row per value.
    """
    trace_exprs = {
        f"{name}_{axis.lower()}": f"flatten(collect_list(values) FILTER (WHERE side = '{side}' AND axis = '{axis}'))"
        for name, side in SIDES.items()
        for axis in AXES
    }
    chunks = materialize(filtered_chunks(samples, protocol))
    return (
        with_pair(chunks, pair_recordings(recordings_from_chunks(chunks), protocol))
        .groupBy(*PAIR_KEYS, "start")
        .agg(*named_exprs(**trace_exprs))
        .selectExpr(
            *PAIR_KEYS,
            "start",
            f"posexplode(arrays_zip({', '.join(trace_exprs)})) AS (i, point)",
        )
        .selectExpr(*PAIR_KEYS, "start + i AS pos", "point.*")
    )


def compute_envelopes(
    samples: DataFrame, n_buckets: int = 200, protocol: Protocol = STANDARD
) -> DataFrame:
    """Downsample each filtered trace to at most ``n_buckets`` evenly sized buckets with ``low``, ``high`` and ``mean``."""

    def aggregate_chunk(chunk: Chunk) -> tuple:
        values = chunk.values[chunk.own]
        buckets = np.arange(chunk.start, chunk.stop) * n_buckets // chunk.length
        bucket_nos, starts, counts = np.unique(
            buckets, return_index=True, return_counts=True
        )
        aggregates = (
            ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum, np.add)
        )
        return bucket_nos, chunk.start + starts, counts, *aggregates

    def explode_buckets(chunks: DataFrame) -> DataFrame:
        return chunks.selectExpr(
            *SERIES_KEYS, f"inline(arrays_zip({', '.join(_BUCKET_COLUMNS)}))"
        )

    def merge_partial_buckets(chunks: DataFrame) -> DataFrame:
        merge_exprs = named_exprs(
            first_pos="min(first_pos)",
            n_values="sum(n_values)",
            low="min(low)",
            high="max(high)",
            total="sum(total)",
        )
        buckets = (
            explode_buckets(chunks).groupBy(*SERIES_KEYS, "bucket_no").agg(*merge_exprs)
        )
        return buckets.selectExpr(
            *SERIES_KEYS,
            *(f"array({column}) AS {column}" for column in _BUCKET_COLUMNS),
        )

    schema = (
        "bucket_no array<bigint>, first_pos array<bigint>, n_values array<bigint>, "
        "low array<double>, high array<double>, total array<double>"
    )
    buckets = explode_buckets(
        map_filtered(
            samples, aggregate_chunk, schema, protocol, combine=merge_partial_buckets
        )
    )
    return buckets.selectExpr(
        *SERIES_KEYS,
        "int(bucket_no) AS bucket_no",
        "first_pos",
        "n_values",
        "low",
        "high",
        "total / n_values AS mean",
    )
