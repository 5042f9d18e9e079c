"""Tests for stride metrics on synthetic walks with known expected values."""

import math

import numpy as np
import pytest

from evenstep.operators import strides
from evenstep.sources.tables import with_kind

SECONDS = np.arange(1360) / 10
WAVE = np.cos(2 * np.pi * SECONDS / 1.6)


def trials(spark, *pairs):
    """Build a samples DataFrame with one subject per pair of left and right forward acceleration signals."""
    rows = [
        (subject, f"{side}_sensor_01.csv", line_no, value, 0.0, 0.0)
        for subject, pair in enumerate(pairs)
        for side, values in zip("LR", pair)
        for line_no, value in enumerate(values.tolist(), start=1)
    ]
    schema = "folder_id long, file_name string, line_no long, x_axis float, y_axis float, z_axis float"
    return with_kind(spark.createDataFrame(rows, schema), "subject")


def test_smoothness_is_amplitude_invariant_and_penalizes_jerk(spark):
    harmonic = 0.25 * np.cos(4 * np.pi * SECONDS / 1.6)
    samples = trials(
        spark,
        (6 * WAVE, 2 * WAVE),
        (6 * WAVE, 6 * (WAVE + harmonic)),
        (6 * WAVE, 0 * WAVE),
    )
    low_amplitude, high_jerk, stationary = (
        strides.compare_smoothness(samples).orderBy("folder_id").collect()
    )
    assert low_amplitude.smoothness_left == pytest.approx(
        -math.log(math.pi**2 / 2), abs=0.02
    )
    assert low_amplitude.smoothness_gap == pytest.approx(0, abs=1e-4)
    assert high_jerk.smoothness_gap > 0.1
    assert (stationary.n_right, stationary.smoothness_gap) == (0, None)


def test_stride_length_drift_matches_known_fatigue_rate(spark):
    decay = 1 - 0.1 * (SECONDS - SECONDS.mean()) / 60
    samples = trials(spark, (5 * WAVE * decay, 5 * WAVE), (5 * WAVE[:280], 5 * WAVE))
    long_walk, short_walk = (
        strides.compare_fatigue(samples).orderBy("folder_id").collect()
    )
    assert (long_walk.length_drift_left, long_walk.length_drift_right) == pytest.approx(
        (-10, 0), abs=0.1
    )
    assert long_walk.duration_drift_left == pytest.approx(0, abs=1e-9)
    assert (short_walk.length_drift_left, short_walk.length_drift_gap) == (None, None)
