"""Gait phase classification: stance (foot on the ground) and swing (foot in the air).

A linear model classifies each line from a one-second window around it. It is trained on the trials with pressure
insoles, in a single pass that accumulates the normal equations, and is then applied to all recordings. The alternative
is a heuristic: a foot in stance has near-zero acceleration, or at least its lowest forward velocity. Every result
includes the ``method`` that produced it.

Offsets and scales are estimated over a rolling window of a few seconds to compensate for sensor drift. Blocks overlap
by more than the combined radius of all windows, so labels do not depend on block boundaries.
"""

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from evenstep.columns import AXES, AXIS_COLUMNS, PAIR_KEYS, RECORDING_KEYS, SIDES
from evenstep.functions.kernels import flat_map_rows
from evenstep.functions.sql import is_finite, named_exprs
from evenstep.operators.activity import MIN_ENERGY
from evenstep.operators.faults import SPIKE_DEVIATIONS, SPIKE_DISTANCE, row_medians
from evenstep.operators.layout import BLOCK_KEYS
from evenstep.operators.lines import pack_overlapping_blocks
from evenstep.operators.pairs import pair_recordings
from evenstep.operators.skew import with_totals
from evenstep.operators.strides import STRIDE_LENGTHS
from evenstep.settings import SAMPLE_RATE_HZ, WHOLE_WALK, Protocol
from evenstep.workspace import materialize

Method = Literal["learnt", "rule"]

# Insole force above this threshold indicates ground contact.
CONTACT_THRESHOLD_NEWTONS = 50
# Valid step lengths, in lines.
STEP_LINES = range(6, 21)

# Window radii, in lines: for offset and scale estimation, for about one stride, and for the model's input context.
_WINDOW_RADIUS = 15
_STRIDE = 6
_CONTEXT_RADIUS = 5
_MARGIN = 3 * _WINDOW_RADIUS + _CONTEXT_RADIUS + 2 * _STRIDE + STRIDE_LENGTHS[-1]

_N_FEATURES = (len(AXES) + 1) * (2 * _CONTEXT_RADIUS + 1) + 1
# Features are scaled by this factor and rounded to integers, so their sums are exact in any order.
_QUANTISATION_SCALE = 64
# Sample weight for training examples from a walking foot with a working insole.
_TRUST = 32
# A foot is at rest while its acceleration is below this fraction of the rolling mean.
_QUIET_SHARE = 0.5


class _MotionFeatures(NamedTuple):
    """Features of a block and its margins, with one entry per line number from ``first``, including missing lines."""

    first: int
    is_present: np.ndarray
    has_value: np.ndarray
    is_walking: np.ndarray
    features: np.ndarray


def _sliding_windows(
    values: np.ndarray, radius: int, fill_value: float = 0
) -> np.ndarray:
    """Return a centred window for each value, with ``radius`` neighbours on each side."""
    return sliding_window_view(
        np.pad(values, radius, constant_values=fill_value), 2 * radius + 1
    )


def _rolling_mean(values: np.ndarray, is_valid: np.ndarray, radius: int) -> np.ndarray:
    return _sliding_windows(values, radius).sum(axis=1) / np.maximum(
        _sliding_windows(is_valid, radius).sum(axis=1), 1
    )


def _rolling_median(values: np.ndarray, radius: int) -> np.ndarray:
    windows = _sliding_windows(values, radius, np.nan)
    return row_medians(windows, np.isfinite(windows).sum(axis=1))


def _reindex_by_line(
    first_line: int, n_lines: int, line_nos: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reindex ``values`` onto consecutive line numbers, with NaN for missing or non-finite values."""
    reindexed = np.full(n_lines, np.nan)
    is_valid = (
        np.isfinite(values)
        & (line_nos >= first_line)
        & (line_nos - first_line < n_lines)
    )
    reindexed[line_nos[is_valid] - first_line] = values[is_valid]
    return reindexed


def _extract_motion_features(
    line_nos: np.ndarray, axes: dict[str, np.ndarray]
) -> _MotionFeatures:
    first_line = line_nos.min()
    is_present = np.bincount(line_nos - first_line) > 0
    has_value = np.zeros_like(is_present)
    power = np.zeros(len(is_present))
    signals = []
    for axis in AXES:
        values = _reindex_by_line(first_line, len(is_present), line_nos, axes[axis])
        has_value |= np.isfinite(values)
        # The median estimates the sensor offset, which includes gravity if the phone failed to remove it.
        centred = np.nan_to_num(values - _rolling_median(values, _WINDOW_RADIUS))
        scale = _rolling_mean(np.abs(centred), np.isfinite(values), _WINDOW_RADIUS)
        is_spike = np.abs(centred) > np.maximum(
            SPIKE_DISTANCE, SPIKE_DEVIATIONS * scale
        )
        centred[is_spike] = 0
        power += centred**2
        signals.append((centred, np.isfinite(values) & ~is_spike))
    signals.append((np.sqrt(power), has_value))
    normalised = (
        x / np.maximum(_rolling_mean(np.abs(x), is_valid, _WINDOW_RADIUS), 1e-9)
        for x, is_valid in signals
    )
    columns = [
        _sliding_windows(np.rint(x.clip(-3, 3) * _QUANTISATION_SCALE), _CONTEXT_RADIUS)
        for x in normalised
    ]
    is_stationary = has_value & (_rolling_mean(power, has_value, _STRIDE) <= MIN_ENERGY)
    is_walking = ~_sliding_windows(is_stationary, _STRIDE).any(
        axis=1
    ) & _sliding_windows(has_value, 1).any(axis=1)
    return _MotionFeatures(
        first_line,
        is_present,
        has_value,
        is_walking,
        np.column_stack([*columns, np.full(len(power), _QUANTISATION_SCALE)]),
    )


def _complete_line_mask(
    motion: _MotionFeatures, line_nos: np.ndarray, axes: dict[str, np.ndarray]
) -> np.ndarray:
    is_complete = np.zeros_like(motion.is_present)
    is_complete[line_nos - motion.first] = np.isfinite(
        [axes[axis] for axis in AXES]
    ).all(axis=0)
    return is_complete


def _sum_examples(
    own_first: int,
    own_stop: int,
    insole_lines: np.ndarray,
    force: np.ndarray,
    line_nos: np.ndarray,
    **axes: np.ndarray,
) -> Iterator[tuple]:
    """Yield the upper triangle of one block's weighted Gram matrix of features and target.

    Uses only complete lines with a force reading, excluding the margins. Walking lines where the insole alternates
    between loaded and unloaded get a much higher weight; elsewhere the wearer is standing or the insole may be stuck.
    """
    motion = _extract_motion_features(line_nos, axes)
    force = _reindex_by_line(motion.first, len(motion.is_present), insole_lines, force)
    is_loaded = force > CONTACT_THRESHOLD_NEWTONS
    is_unloaded = force <= CONTACT_THRESHOLD_NEWTONS
    is_alternating = (
        np.minimum(
            *(
                _sliding_windows(mask, _STRIDE).sum(axis=1)
                for mask in (is_loaded, is_unloaded)
            )
        )
        >= 2
    )
    lines = motion.first + np.arange(len(force))
    train_mask = (
        (lines >= own_first)
        & (lines < own_stop)
        & np.isfinite(force)
        & _complete_line_mask(motion, line_nos, axes)
    )
    examples = np.column_stack(
        [motion.features[train_mask], np.where(is_loaded[train_mask], 1, -1)]
    )
    weighted = (
        examples.T * np.where(is_alternating & motion.is_walking, _TRUST, 1)[train_mask]
    )
    yield ((weighted @ examples)[np.triu_indices(_N_FEATURES + 1)].astype(np.int64),)


def _is_airborne(features: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Predict whether the foot is airborne at each line, using the heuristic if ``weights`` is None."""
    if weights is not None:
        return features @ weights < 0
    forward, *_, magnitude = np.split(
        features[:, :-1] / _QUANTISATION_SCALE, len(AXES) + 1, axis=1
    )
    has_rest_period = (magnitude < _QUIET_SHARE / 3).mean(axis=1) > 1 / 3
    # Forward velocity relative to its local mean: past minus future acceleration, with closer lags weighted higher.
    lags = np.arange(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    is_fast = forward @ (-np.sign(lags) * (_CONTEXT_RADIUS + 1 - np.abs(lags))) > 0
    return np.where(
        has_rest_period, magnitude[:, _CONTEXT_RADIUS] > _QUIET_SHARE, is_fast
    )


def _learn(blocks: DataFrame, insoles: DataFrame) -> np.ndarray | None:
    """Fit least-squares weights on insoles that registered a load. Return None unless both stance and swing occur."""
    is_loaded = f"exists(force, newtons -> newtons > {CONTACT_THRESHOLD_NEWTONS} AND {is_finite('newtons')})"
    forces = pack_overlapping_blocks(insoles, _MARGIN, {"force": "force_n"})
    forces = materialize(
        forces.selectExpr(
            *BLOCK_KEYS,
            "line_nos AS insole_lines",
            "force",
            f"{is_loaded} AS is_loaded",
        )
    )
    valid_forces = with_totals(
        forces, RECORDING_KEYS, "block", works="bool_or(is_loaded)"
    ).filter("works")
    train_blocks = blocks.join(valid_forces, list(BLOCK_KEYS)).drop(
        *BLOCK_KEYS, "is_loaded", "works"
    )
    partial_sums = flat_map_rows(
        train_blocks, [], _sum_examples, "sums array<bigint>"
    ).selectExpr("posexplode(sums) AS (cell, part)")
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(*named_exprs(total="double(sum(cast(part AS decimal(20))))"))
        .toArrow()
    )
    gram = np.zeros((_N_FEATURES + 1, _N_FEATURES + 1))
    rows, columns = (
        index[cell_totals["cell"].to_numpy()]
        for index in np.triu_indices(_N_FEATURES + 1)
    )
    gram[rows, columns] = gram[columns, rows] = cell_totals["total"].to_numpy()
    # The last feature is the constant intercept term, so its product with the target measures class imbalance.
    if abs(gram[-2, -1]) == _QUANTISATION_SCALE * gram[-1, -1]:
        return None
    return np.linalg.solve(
        gram[:-1, :-1] + _TRUST * _QUANTISATION_SCALE**2 * np.eye(_N_FEATURES),
        gram[:-1, -1],
    )


def _prepare_blocks_and_weights(
    samples: DataFrame, insoles: DataFrame | None, method: Method | None
) -> tuple[DataFrame, np.ndarray | None]:
    """Return the packed blocks of ``samples`` and the model weights, which are None when the heuristic is used."""
    if method not in (None, "learnt", "rule"):
        raise ValueError(f"unknown method {method!r}")
    blocks = pack_overlapping_blocks(samples, _MARGIN, AXIS_COLUMNS)
    weights = None
    if insoles is not None and method != "rule":
        blocks = materialize(blocks)
        weights = _learn(blocks, insoles)
    if weights is None and method == "learnt":
        raise ValueError(
            "nothing can be learnt without insole readings of both stance and swing"
        )
    return blocks, weights


def _method_expr(weights: np.ndarray | None) -> str:
    return f"'{'rule' if weights is None else 'learnt'}' AS method"


def _find_phases(
    motion: _MotionFeatures, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-line swing and touchdown masks.

    A phase lasts at least two lines. A touchdown less than the minimum stride after another is discarded as noise.
    """
    is_swing = (
        motion.is_walking & motion.is_present & _is_airborne(motion.features, weights)
    )
    is_swing |= _sliding_windows(is_swing, 1).sum(axis=1) == 2
    is_swing &= _sliding_windows(is_swing, 1).sum(axis=1) >= 2
    is_stance = ~is_swing & motion.is_present & motion.is_walking
    is_touchdown = (
        _sliding_windows(is_swing, 2)[:, :2].all(axis=1)
        & _sliding_windows(is_stance, 1)[:, 1:].all(axis=1)
        & motion.has_value
    )
    has_recent_touchdown = _sliding_windows(is_touchdown, STRIDE_LENGTHS[0] - 1)[
        :, : STRIDE_LENGTHS[0] - 1
    ].any(axis=1)
    return is_swing, is_touchdown & ~has_recent_touchdown


def label_phases(
    samples: DataFrame, insoles: DataFrame | None = None, method: Method | None = None
) -> DataFrame:
    """Return one row per line with ``phase``, ``is_walking`` and ``is_touchdown`` (a swing-to-stance transition).

    ``insoles`` provides ``force_n`` readings for a subset of lines and recordings. Standing counts as stance, and the
    phase is null only if no axis has a finite value. If ``method`` is not specified, the model is trained whenever the
    insole data contains both phases.
    """
    blocks, weights = _prepare_blocks_and_weights(samples, insoles, method)

    def label_block(
        own_first: int, own_stop: int, line_nos: np.ndarray, **axes: np.ndarray
    ) -> Iterator[tuple]:
        motion = _extract_motion_features(line_nos, axes)
        owned_lines = np.unique(
            line_nos[(line_nos >= own_first) & (line_nos < own_stop)]
        )
        masks = motion.has_value, motion.is_walking, *_find_phases(motion, weights)
        yield owned_lines, *(mask[owned_lines - motion.first] for mask in masks)

    flags = ["has_value", "is_walking", "is_swing", "is_touchdown"]
    schema = ", ".join(
        ["line_no array<bigint>", *(f"{flag} array<boolean>" for flag in flags)]
    )
    phase_expr = "if(has_value, if(is_swing, 'swing', 'stance'), NULL)"
    return (
        flat_map_rows(blocks.drop("block"), RECORDING_KEYS, label_block, schema)
        .selectExpr(*RECORDING_KEYS, f"inline(arrays_zip(line_no, {', '.join(flags)}))")
        .selectExpr(
            *RECORDING_KEYS,
            "line_no",
            f"{phase_expr} AS phase",
            "is_walking",
            "is_touchdown",
            _method_expr(weights),
        )
    )


def compare_stance(
    samples: DataFrame,
    insoles: DataFrame | None = None,
    method: Method | None = None,
    protocol: Protocol = WHOLE_WALK,
) -> DataFrame:
    """Return the phase sequence, step count and mean stance and swing durations in seconds for each pair and foot.

    ``phases`` encodes the labels of ``label_phases`` as one character per line: G for ground, A for air, or a hyphen if
    any axis is not finite. A step is a run of A followed by a run of G, between a G and an A, with a valid length and
    no missing lines. ``stance_ratio`` is above 1 if the left foot has the longer stance.
    """
    blocks, weights = _prepare_blocks_and_weights(samples, insoles, method)

    def encode_phases(
        own_first: int, own_stop: int, line_nos: np.ndarray, **axes: np.ndarray
    ) -> Iterator[tuple]:
        motion = _extract_motion_features(line_nos, axes)
        owned_indices = (
            np.unique(line_nos[(line_nos >= own_first) & (line_nos < own_stop)])
            - motion.first
        )
        phase_codes = _complete_line_mask(motion, line_nos, axes) * (
            1 + _find_phases(motion, weights)[0]
        )
        # Lower case marks the first line after a gap.
        follows_gap = np.append(True, ~motion.is_present[:-1])
        yield (
            np.frombuffer(b"-GA-ga", np.uint8)[
                (phase_codes + 3 * follows_gap)[owned_indices]
            ]
            .tobytes()
            .decode(),
        )

    steps_expr = "regexp_extract_all(letters, '(?<=[Gg])[Aa]A*+G++(?=[Aa])', 0)"
    duration_expr = "try_divide(regexp_count(upper(array_join(found, '')), '{}'), size(found) * {}L)".format
    metrics = {"phases": "upper(letters)", "steps": "bigint(size(found))"}
    metrics |= {
        "stance_s": duration_expr("G", SAMPLE_RATE_HZ),
        "swing_s": duration_expr("A", SAMPLE_RATE_HZ),
    }
    recording_metrics = (
        flat_map_rows(blocks, BLOCK_KEYS, encode_phases, "letters string")
        .groupBy(*RECORDING_KEYS)
        .agg(
            *named_exprs(
                letters="array_join(sort_array(collect_list(struct(block, letters))).letters, '')"
            )
        )
        .selectExpr(
            "*",
            f"filter({steps_expr}, step -> length(step) BETWEEN {STEP_LINES[0]} AND {STEP_LINES[-1]}) AS found",
        )
        .select(*RECORDING_KEYS, *named_exprs(n_rows="length(letters)", **metrics))
    )
    return pair_recordings(recording_metrics, protocol, list(metrics)).selectExpr(
        *PAIR_KEYS,
        _method_expr(weights),
        *(f"{name}_{side}" for name in metrics for side in SIDES),
        "stance_s_left / stance_s_right AS stance_ratio",
    )
