"""Sample table layout: a compact index of each value's position in its trimmed series.

A value's position depends on all earlier lines in its recording, but a long recording must not end up in one task.
Recordings are therefore split into *blocks* of consecutive line numbers, and the cumulative windows process only
one row of counts per block. The counts come from bitmasks over *words* of 64 line numbers,
which deduplicate lines and shrink the table before the first shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenstep.columns import AXES, AXIS_COLUMNS, RECORDING_KEYS, SERIES_KEYS
from evenstep.functions.sql import is_finite, named_exprs
from evenstep.operators.skew import over_clause
from evenstep.settings import STANDARD, Limits, Protocol

BLOCK_KEYS = (*RECORDING_KEYS, "block")
WORD_INDEX = "shiftright(line_no, 6)"
_LINE_BIT = "shiftleft(1L, int(line_no & 63))"

_LINES_PER_WORD = 64


def lines_per_block(df: DataFrame) -> int:
    """Return the block size in lines, aligned to whole words."""
    return max(Limits.CHUNK_SIZE.of(df) // _LINES_PER_WORD, 1) * _LINES_PER_WORD


def block_index(df: DataFrame, word_expr: str = WORD_INDEX) -> str:
    """Return a SQL expression for the index of the block containing a word."""
    return f"{word_expr} div {lines_per_block(df) // _LINES_PER_WORD}"


def line_masks(
    samples: DataFrame, axes: Sequence[str] = AXES, **aggregates: str
) -> DataFrame:
    """Return one row per ``word``, with a bitmask of the lines ``present`` and a bitmask of finite values per axis."""
    masks = {
        column: f"bit_or(if({is_finite(column)}, {_LINE_BIT}, 0L))"
        for column in map(AXIS_COLUMNS.get, axes)
    }
    return samples.groupBy(*RECORDING_KEYS, *named_exprs(word=WORD_INDEX)).agg(
        *named_exprs(present=f"bit_or({_LINE_BIT})", **masks, **aggregates)
    )


def count_lines(samples: DataFrame) -> DataFrame:
    """Count the distinct lines per recording as ``n_rows``, without reading the value columns."""
    return (
        line_masks(samples, axes=())
        .groupBy(*RECORDING_KEYS)
        .agg(*named_exprs(n_rows="sum(bit_count(present))"))
    )


def _count_blocks(samples: DataFrame, head_rows: int, axes: Sequence[str]) -> DataFrame:
    """Return ``n_lines``, ``n_usable`` and the bitmasks of the leading words (``opening``) per block and axis."""
    columns = {axis: AXIS_COLUMNS[axis] for axis in axes}
    aggregates = named_exprs(
        n_lines="sum(bit_count(present))",
        words=f"slice(sort_array(collect_list(struct(word, present, {', '.join(columns.values())}))), 1, {head_rows})",
        **{column: f"sum(bit_count({column}))" for column in columns.values()},
    )
    blocks = (
        line_masks(samples, axes)
        .groupBy(*RECORDING_KEYS, *named_exprs(block=block_index(samples, "word")))
        .agg(*aggregates)
    )
    structs = ", ".join(
        f"struct('{axis}' AS axis, {c} AS n_usable, words.{c} AS usable)"
        for axis, c in columns.items()
    )
    per_axis = blocks.selectExpr(
        *BLOCK_KEYS, "n_lines", "words.present", f"inline(array({structs}))"
    )
    return per_axis.selectExpr(
        *SERIES_KEYS,
        "block",
        "n_lines",
        "n_usable",
        "arrays_zip(present, usable) AS opening",
    )


def _count_usable_in_head(n_lines: str) -> str:
    """Return a SQL expression that counts the usable values in a block's first ``n_lines`` lines."""
    # Each step of mask & (mask - 1) clears the lowest set bit, which is the earliest remaining line.
    tail_mask = "aggregate(sequence(1, todo.lines), w.present, (mask, step) -> mask & (mask - 1))"
    head_mask = f"CASE WHEN todo.lines <= 0 THEN 0L WHEN todo.lines >= bit_count(w.present) THEN -1L ELSE ~{tail_mask} END"
    merge_expr = f"struct(todo.lines - bit_count(w.present) AS lines, todo.found + bit_count(w.usable & {head_mask}) AS found)"
    return f"aggregate(opening, struct({n_lines} AS lines, 0 AS found), (todo, w) -> {merge_expr}).found"


def compute_layout(
    samples: DataFrame, protocol: Protocol = STANDARD, axes: Sequence[str] = AXES
) -> DataFrame:
    """Compute the positions of the usable values per block and axis, after removing gaps and trimming both ends.

    The head trim drops the first ``skip`` values, and the next ``take`` values start at position ``first``.
    The head trim counts lines, usable or not, while the tail trim counts usable values. ``length`` is the length of
    the trimmed series, or 0 if it is below the minimum. ``n_rows`` counts the lines in the recording and
    ``lines_before`` those in earlier blocks.
    """
    running_window = over_clause(SERIES_KEYS, ["block"])
    series_window = over_clause(SERIES_KEYS)
    skip_expr = _count_usable_in_head(f"{protocol.head_rows} - lines_before")
    return (
        _count_blocks(samples, protocol.head_rows, axes)
        .selectExpr("*", f"sum(n_lines) {running_window} - n_lines AS lines_before")
        .selectExpr("*", f"{skip_expr} AS skip", "n_usable - skip AS n_kept")
        .selectExpr(
            "*",
            f"sum(n_kept) {running_window} - n_kept AS first",
            f"sum(n_kept) {series_window} - {protocol.tail_values} AS remaining",
            f"sum(n_lines) {series_window} AS n_rows",
        )
        .selectExpr(
            *SERIES_KEYS,
            "block",
            "n_rows",
            "lines_before",
            "first",
            "skip",
            f"if(remaining >= {protocol.min_length}, remaining, 0) AS length",
            "int(greatest(least(n_kept, length - first), 0)) AS take",
        )
    )


def series_lengths(layout: DataFrame) -> DataFrame:
    """Return one row per recording and axis, with ``n_rows`` and ``length``."""
    return layout.filter("lines_before = 0").select(*SERIES_KEYS, "n_rows", "length")
