"""Sort and deduplicate the lines of a recording, either as rows or packed into arrays."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.columns import AXES, AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.kernels import collect_by_key, collect_within_partitions
from evenstep.functions.sql import unpivot_axes, finite_or, floor_div, named_exprs
from evenstep.operators.groups import Groups, split_by_size
from evenstep.operators.layout import BLOCK_KEYS, block_index, lines_per_block
from evenstep.operators.lookups import Lookup
from evenstep.operators.skew import (
    Fold,
    over_clause,
    spread,
    repartition_by_row_count,
    required_partitions,
    with_preceding,
)
from evenstep.settings import STANDARD, Limits, Protocol
from evenstep.workspace import materialize

_LINE_COLUMNS = ("line_no", *AXIS_COLUMNS.values())


class Recordings(NamedTuple):
    """Recordings that fit in one task, ``packed`` as by ``pack_lines``, and the lines of any that are too ``long``."""

    packed: DataFrame
    long: DataFrame | None


def assign_blocks(samples: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Add each line's ``block``, deduplicating oversized blocks so that all block sizes are bounded."""
    lines = samples.selectExpr("*", f"{block_index(samples)} AS block")
    regular, oversized = split_by_size(
        lines, BLOCK_KEYS, 2 * Limits.CHUNK_SIZE.of(lines), counts
    )
    return (
        regular
        if oversized is None
        else regular.unionByName(oversized.dropDuplicates([*BLOCK_KEYS, "line_no"]))
    )


def deduplicate_lines(samples: DataFrame, block_expr: str) -> DataFrame:
    """Deduplicate lines without changing their values, partitioned by recording and the SQL ``block_expr``.

    Consecutive lines stay in the same partition, so they compress well in the shuffle and in storage.
    """
    lines = repartition_by_row_count(
        samples.selectExpr("*", f"{block_expr} AS block"), samples.count(), *BLOCK_KEYS
    )
    # Duplicates match on all columns. Including the string column in the keys lets Spark hash instead of sort.
    return lines.dropDuplicates([*BLOCK_KEYS, "line_no", "time_text"])


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _merge_pieces(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    arrays = {
        name: f"flatten(collect_list(`{name}`))"
        for name in partials.columns
        if name not in keys
    }
    return partials.groupBy(*keys).agg(*named_exprs(**arrays))


def _pack(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    # collect_list skips nulls, so replace them with NaN to keep a group's arrays aligned.
    exprs = {"line_nos": "line_no"} | {
        name: f"coalesce({column}, float('NaN'))" for name, column in columns.items()
    }
    if _estimated_bytes(df) <= Limits.SORTED_BYTES.of(df):
        return df.groupBy(*keys).agg(
            *named_exprs(
                **{name: f"collect_list({expr})" for name, expr in exprs.items()}
            )
        )
    # collect_list makes each task sort all its input rows, which would spill on a large input split.
    return _merge_pieces(
        collect_within_partitions(
            df.select(*keys, *named_exprs(**exprs)), keys
        ).repartition(*keys),
        keys,
    )


def pack_lines(
    samples: DataFrame, keys: Sequence[str], axes: Sequence[str] = AXES
) -> DataFrame:
    """Collect ``line_nos`` and each axis's values into unsorted arrays per key. Group sizes must be bounded.

    Packing starts map-side, so the key is not shuffled once per line.
    """
    return _pack(samples, keys, {axis: AXIS_COLUMNS[axis] for axis in axes})


def pack_blocks(samples: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Pack the lines of each block into arrays."""
    return pack_lines(assign_blocks(samples), BLOCK_KEYS, axes)


def pack_overlapping_blocks(
    df: DataFrame, overlap: int, columns: Mapping[str, str]
) -> DataFrame:
    """Pack blocks that own the line range [``own_first``, ``own_stop``) and include ``overlap`` extra lines per side.

    ``columns`` maps each output array name to its source column.
    """
    block_size = lines_per_block(df)
    first_block, last_block = (
        floor_div(f"line_no + {offset}", block_size) for offset in (-overlap, overlap)
    )
    replicated = assign_blocks(df).withColumn(
        "block", F.expr(f"explode(sequence({first_block}, {last_block}))")
    )
    packed = _pack(replicated, BLOCK_KEYS, columns)
    return packed.selectExpr(
        "*",
        f"block * {block_size} AS own_first",
        f"own_first + {block_size} AS own_stop",
    )


def sorted_unique_indices(line_nos: np.ndarray) -> np.ndarray:
    """Return the indices that sort and deduplicate packed lines."""
    return np.unique(line_nos, return_index=True)[1]


def _block_counts(samples: DataFrame) -> DataFrame:
    return materialize(
        samples.groupBy(
            *RECORDING_KEYS, *named_exprs(block=block_index(samples))
        ).count()
    )


def _collect_blocks(
    lines: DataFrame, counts: DataFrame, kernel: Callable[..., tuple] | None = None
) -> DataFrame:
    """Collect each block into unsorted arrays, sizing the partitions from the total line ``count`` in ``counts``."""
    n_rows = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    return collect_by_key(lines, BLOCK_KEYS, required_partitions(lines, n_rows), kernel)


def _distinct_blocks(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Collect each block into sorted, deduplicated arrays. Only one block is sorted at a time."""

    def merge_duplicates(line_no: np.ndarray, **axes: np.ndarray) -> tuple:
        order = line_no.argsort(kind="stable")
        unique_line_nos, starts = np.unique(line_no[order], return_index=True)
        return unique_line_nos, *(
            np.fmax.reduceat(values[order], starts) for values in axes.values()
        )

    values = {
        column: finite_or(column, "float('NaN')") for column in AXIS_COLUMNS.values()
    }
    filled = lines.select(
        *BLOCK_KEYS, *named_exprs(line_no="coalesce(line_no, 0)", **values)
    )
    return _collect_blocks(filled, counts, merge_duplicates)


def _unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Explode ``blocks`` into one row per line, with ``place`` as its zero-based position in the block."""
    block_columns = blocks.drop(*_LINE_COLUMNS).columns
    lines = blocks.selectExpr(
        *block_columns,
        f"posexplode(arrays_zip({', '.join(_LINE_COLUMNS)})) AS (place, line)",
    )
    values = {column: finite_or(f"line.{column}") for column in AXIS_COLUMNS.values()}
    return lines.select(
        *block_columns,
        "place",
        *named_exprs(line_no="if(block IS NULL, NULL, line.line_no)", **values),
    )


def _block_offsets(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Count the distinct lines preceding each block as ``lines_before``, omitting each recording's first block."""
    # On unordered input, a hash aggregate would make every scan task hold the keys of the whole table.
    blocks = _collect_blocks(lines.select(*BLOCK_KEYS, "line_no"), counts)
    sizes = blocks.selectExpr(*BLOCK_KEYS, "size(array_distinct(line_no)) AS n_lines")
    offsets = sizes.selectExpr(
        *BLOCK_KEYS,
        f"sum(n_lines) {over_clause(RECORDING_KEYS, ['block'])} - n_lines AS lines_before",
    )
    return offsets.filter("lines_before > 0")


def _with_lines_before(
    blocks: DataFrame, lines: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add the number of ``lines`` in earlier blocks. Only multi-block recordings need to be counted."""
    recordings = counts.groupBy(*RECORDING_KEYS).agg(
        *named_exprs(n_blocks="count(block)", count="sum(count)")
    )
    multi_block = Lookup.of(recordings.filter("n_blocks > 1").drop("n_blocks"))
    if multi_block.rows.isEmpty():
        return blocks.selectExpr("*", "0L AS lines_before")
    # Without a broadcast, the semi join would sort every line, so in that case all recordings are counted.
    if multi_block.is_small:
        lines = multi_block.join_to(lines, RECORDING_KEYS, "left_semi")
        counts = multi_block.rows
    offsets = Lookup.of(_block_offsets(lines, counts))
    # Each block is one row, so there are no hot keys, and both hash joins stream the arrays without buffering them.
    hinted_offsets = offsets.rows.hint(
        "broadcast" if offsets.is_small else "shuffle_hash"
    )
    return blocks.join(hinted_offsets, list(BLOCK_KEYS), "left").fillna(
        {"lines_before": 0}
    )


def distinct_lines(samples: DataFrame) -> DataFrame:
    """Deduplicate lines and replace non-finite values with null. Each ``block`` stays in one partition."""
    counts = _block_counts(samples)
    return _unpack_blocks(
        _distinct_blocks(assign_blocks(samples, counts), counts)
    ).drop("place")


def number_lines(samples: DataFrame) -> DataFrame:
    """Return ``distinct_lines`` with ``seq``, the one-based row number within each recording."""
    counts = _block_counts(samples)
    lines = assign_blocks(samples, counts).dropna(subset=list(BLOCK_KEYS))
    blocks = _with_lines_before(_distinct_blocks(lines, counts), lines, counts)
    return _unpack_blocks(blocks).selectExpr(
        *RECORDING_KEYS, "lines_before + place + 1 AS seq", *_LINE_COLUMNS
    )


def trim_head(numbered_lines: DataFrame, protocol: Protocol = STANDARD) -> DataFrame:
    """Drop the first ``protocol.head_rows`` lines of each recording, whether or not they contain values."""
    return numbered_lines.filter(f"seq > {protocol.head_rows}")


def split_axes(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per line and ``axis``, with a nullable ``value``."""
    return lines.selectExpr(
        f"* EXCEPT ({', '.join(AXIS_COLUMNS.values())})",
        unpivot_axes(value="double({0})"),
    )


def with_preceding_lines(samples: DataFrame, **folds: Fold) -> DataFrame:
    """Deduplicate lines, adding ``previous_line`` and the ``folds`` aggregates over earlier lines in the recording.

    Duplicates are dropped after aggregation, in the same pass, so a fold must not be a sum.
    """
    folds = {"previous_line": ("max", "line_no"), **folds}
    regular, oversized = split_by_size(
        samples, RECORDING_KEYS, Limits.CHUNK_SIZE.of(samples)
    )
    lines = Groups(RECORDING_KEYS).with_preceding(
        spread(regular, *RECORDING_KEYS), ["line_no"], **folds
    )
    if oversized is not None:
        lines = lines.unionByName(
            with_preceding(
                assign_blocks(oversized), RECORDING_KEYS, ["line_no"], "block", **folds
            ).drop("block")
        )
    return lines.filter("previous_line IS DISTINCT FROM line_no")
