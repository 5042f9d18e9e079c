"""Ground contact detection from pressure insole data."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from evenstep.columns import RECORDING_KEYS
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import named_exprs, symmetry_index
from evenstep.operators.lines import sorted_unique_indices, pack_overlapping_blocks
from evenstep.operators.pairs import pair_recordings
from evenstep.settings import SAMPLE_RATE_HZ, WHOLE_WALK, Protocol

# Force threshold below which the foot is considered off the ground.
LOADED_NEWTONS = 100
# Valid contact durations, in lines. Shorter contacts are noise, and longer ones indicate standing.
CONTACT_LINES = range(3, 16)


def _find_contacts(
    own_first: int, own_stop: int, line_nos: np.ndarray, force: np.ndarray
) -> Iterator[tuple]:
    """Yield a block's line count, and the length, peak force and total force of each contact that starts in it."""
    indices = sorted_unique_indices(line_nos)
    line_nos, force = line_nos[indices], np.where(np.isfinite(force), force, np.nan)[
        indices
    ].astype(np.float64)
    in_block = (line_nos >= own_first) & (line_nos < own_stop)
    # A contact is complete only if it has an unloaded reading immediately before and after, and no missing lines.
    non_contact = np.flatnonzero(~(force >= LOADED_NEWTONS))
    before, after = non_contact[:-1], non_contact[1:]
    is_complete = (line_nos[after] - line_nos[before] == after - before) & np.isfinite(
        force[before] + force[after]
    )
    is_valid = (
        is_complete & np.isin(after - before - 1, CONTACT_LINES) & in_block[before + 1]
    )
    boundaries = np.column_stack([before[is_valid] + 1, after[is_valid]]).ravel()
    peaks, totals = (
        ufunc.reduceat(force, boundaries)[::2].copy() for ufunc in (np.maximum, np.add)
    )
    yield int(in_block.sum()), (after - before - 1)[is_valid], peaks, totals


def compare_loads(insoles: DataFrame, protocol: Protocol = WHOLE_WALK) -> DataFrame:
    """Compute the contact count and the mean duration (s), peak force and impulse (N s) per pair and foot.

    ``load_index`` compares the impulses and is positive if the left foot bears more load. A dead insole has no contacts.
    """
    blocks = pack_overlapping_blocks(insoles, CONTACT_LINES.stop, {"force": "force_n"})
    schema = (
        "n_rows bigint, n_lines array<bigint>, peak array<double>, total array<double>"
    )
    contacts = flat_map_rows(blocks, RECORDING_KEYS, _find_contacts, schema).selectExpr(
        *RECORDING_KEYS,
        "n_rows",
        "posexplode_outer(arrays_zip(n_lines, peak, total)) AS (i, contact)",
    )
    metrics = {
        "n_contacts": "count(contact)",
        "contact_s": f"avg(contact.n_lines) / {SAMPLE_RATE_HZ}",
        "peak_force": "avg(contact.peak)",
        "impulse": f"avg(contact.total) / {SAMPLE_RATE_HZ}",
    }
    recordings = contacts.groupBy(*RECORDING_KEYS).agg(
        *named_exprs(n_rows="sum(if(i > 0, 0, n_rows))", **metrics)
    )
    pairs = pair_recordings(recordings, protocol, list(metrics))
    return pairs.selectExpr(
        "*", f"{symmetry_index('impulse_left', 'impulse_right')} AS load_index"
    )
