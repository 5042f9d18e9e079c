"""Clean recordings by removing spikes and stuck values and interpolating short gaps."""

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import AXIS_COLUMNS, RECORDING_KEYS
from evenstep.functions.sql import finite_or, is_finite, named_exprs
from evenstep.operators.chunks import Chunk, map_chunks
from evenstep.operators.faults import FAULT_MARGIN, find_faults
from evenstep.operators.layout import (
    BLOCK_KEYS,
    WORD_INDEX,
    compute_layout,
    series_lengths,
)
from evenstep.operators.lines import deduplicate_lines
from evenstep.operators.lookups import KeySet
from evenstep.settings import STANDARD, UNTRIMMED, Protocol

_LINE_KEYS = [*RECORDING_KEYS, "line_no"]


def _compute_repairs(samples: DataFrame, max_step: int) -> DataFrame:
    """Return only the lines needing repair. Per axis, ``new_<column>`` is the interpolated value, or NaN to null it out."""

    def repair_chunk(chunk: Chunk) -> tuple:
        is_owned = np.zeros(len(chunk.values), bool)
        is_owned[chunk.own] = True
        is_valid = ~np.logical_or(*find_faults(chunk))
        valid_lines = chunk.line_nos[is_valid]
        # Assign each gap to the chunk that owns the preceding valid value.
        steps = np.diff(valid_lines)
        gap, offset = np.nonzero(
            (np.arange(1, max_step) < steps[:, None]) & (steps[:, None] <= max_step)
        )
        interpolated_lines = valid_lines[gap] + offset + 1
        nulled_lines = np.setdiff1d(
            chunk.line_nos[is_owned & ~is_valid], interpolated_lines
        )
        before = chunk.values[is_valid][gap]
        after = chunk.values[is_valid][gap + 1]
        interpolated_values = before + (after - before) * (offset + 1) / steps[gap]
        owns_gap = is_owned[is_valid][gap]
        return np.append(interpolated_lines[owns_gap], nulled_lines), np.append(
            interpolated_values[owns_gap], np.full(len(nulled_lines), np.nan)
        )

    fields = "line_no array<bigint>, value array<double>"
    chunks = map_chunks(
        samples,
        repair_chunk,
        fields,
        UNTRIMMED,
        margin=FAULT_MARGIN + max_step,
        with_lines=True,
    )
    pivot_exprs = {
        f"new_{c}": f"float(max(if(axis = '{axis}', value, NULL)))"
        for axis, c in AXIS_COLUMNS.items()
    }
    values = chunks.selectExpr(
        *RECORDING_KEYS, "axis", "inline(arrays_zip(line_no, value))"
    )
    return values.groupBy(_LINE_KEYS).agg(*named_exprs(**pivot_exprs))


def clean_lines(samples: DataFrame, max_step: int = 4) -> DataFrame:
    """Deduplicate and clean lines, counting the values interpolated (``n_mended``) and nulled (``n_blanked``) in each.

    A value is valid if it is finite and neither a spike nor stuck. Invalid values are interpolated between their valid
    neighbours if those are at most ``max_step`` lines apart, and set to null otherwise. Missing lines are not restored.
    """
    columns = AXIS_COLUMNS.values()
    # Each line scans its block's repair map, so limit blocks to one bitmask word.
    repair_map_expr = f"map_from_entries(collect_list((line_no, ({', '.join(f'new_{c}' for c in columns)}))))"
    repairs = (
        _compute_repairs(samples, max_step)
        .groupBy(*RECORDING_KEYS, *named_exprs(block=WORD_INDEX))
        .agg(*named_exprs(by_line=repair_map_expr))
    )
    joined = deduplicate_lines(samples, WORD_INDEX).join(
        repairs.hint("shuffle_hash"), list(BLOCK_KEYS), "left"
    )
    lines = joined.selectExpr("*", "by_line[line_no] AS repair").select("*", "repair.*")
    return lines.selectExpr(
        *_LINE_KEYS,
        "time_text",
        *(f"{finite_or(f'coalesce(new_{c}, {c})')} AS {c}" for c in columns),
        "received_at",
        f"{' + '.join(f'int({is_finite(f'new_{c}')})' for c in columns)} AS n_mended",
        f"{' + '.join(f'int(isnan(new_{c}))' for c in columns)} AS n_blanked",
    )


def find_short_recordings(samples: DataFrame, protocol: Protocol = STANDARD) -> KeySet:
    """Return the keys of recordings in which any axis has too few values for a series."""
    return KeySet(
        series_lengths(compute_layout(samples, protocol))
        .filter("length = 0")
        .select(*RECORDING_KEYS)
    )
