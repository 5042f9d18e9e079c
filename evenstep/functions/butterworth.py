"""The third-order Butterworth low-pass.

The filter is recursive, but its memory fades geometrically. Past ``reach`` samples not even the largest
32-bit float has any effect left, which is what lets overlapping chunks of a recording be filtered
independently, and each of them by a plain convolution.
"""

import math

import numpy as np

from evenstep.settings import FILTER_PAD_LENGTH

_TRUNCATION_TOLERANCE = 1e-17
_MAX_INPUT = float(np.finfo(np.float32).max)
_impulse_response_cache: dict[float, tuple[np.ndarray, float]] = {}


def _digital_poles(cutoff: float) -> np.ndarray:
    """The analogue poles, prewarped and carried over by the bilinear transform."""
    analogue = math.tan(math.pi * cutoff / 2) * np.exp(
        1j * np.pi * np.array([2, 3, 4]) / 3
    )
    return (1 + analogue) / (1 - analogue)


def _decay_rate(cutoff: float) -> float:
    return math.log(np.abs(_digital_poles(cutoff)).max())


def _settling_samples(decay: float, amplitude: float) -> int:
    return FILTER_PAD_LENGTH + math.ceil(
        math.log(_TRUNCATION_TOLERANCE / max(amplitude, 1.0)) / decay
    )


def reach(cutoff: float) -> int:
    """How many samples away an input can still be felt in the output."""
    return _settling_samples(_decay_rate(cutoff), _MAX_INPUT)


def _get_impulse_response(cutoff: float) -> tuple[np.ndarray, float]:
    """The impulse response (three zeros at Nyquist, three poles, gain 1 for a constant) and its rate of decay."""
    if cutoff not in _impulse_response_cache:
        steps = np.arange(reach(cutoff))
        response = np.array([1, 3, 3, 1]) / 8
        for pole in _digital_poles(cutoff):
            response = np.convolve(response, (1 - pole) * pole**steps)[: len(steps)]
        _impulse_response_cache[cutoff] = response.real.copy(), _decay_rate(cutoff)
    return _impulse_response_cache[cutoff]


def forward(values: np.ndarray, cutoff: float) -> np.ndarray:
    """One causal pass, as if the signal had always held its first value."""
    response, decay = _get_impulse_response(cutoff)
    # Working from the value nearest zero keeps a constant exact, and costs no other value any of its digits.
    base = values[np.abs(values).argmin()]
    change = values - base
    taps = response[: _settling_samples(decay, np.abs(change).max())]
    return base + np.convolve(
        np.concatenate([np.full(len(taps) - 1, change[0]), change]), taps, mode="valid"
    )


def zero_phase_filter(values: np.ndarray, cutoff: float) -> np.ndarray:
    """A pass in each direction, so that nothing is delayed, over the values mirrored about both ends."""
    before = 2 * values[0] - values[FILTER_PAD_LENGTH:0:-1]
    after = 2 * values[-1] - values[-2 : -FILTER_PAD_LENGTH - 2 : -1]
    once = forward(np.concatenate([before, values, after]), cutoff)
    return forward(once[::-1], cutoff)[::-1][FILTER_PAD_LENGTH:-FILTER_PAD_LENGTH]
