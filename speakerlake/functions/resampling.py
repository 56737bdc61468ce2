"""Band-limited, block-wise sample rate conversion.

Each output sample is a sum of nearby input samples, weighted by a Kaiser-windowed sinc (Smith and
Gossett, "A Flexible Sampling-Rate Conversion Method", 1984). With R the lower of the two rates,
frequencies below 0.4 R pass unchanged and those above 0.5 R are attenuated by 90 dB, which prevents
aliasing when downsampling and imaging when upsampling.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Low-pass filter: cutoff as a fraction of R, half-width in samples at R, and Kaiser window shape.
_CUTOFF_RATIO = 0.45
_FILTER_HALF_WIDTH = 32
_KAISER_BETA = 9.0

BLOCK_FRAMES = 1 << 18


class Resampler:
    """Polyphase resampler from a source rate to a target rate.

    The filter weights repeat with a period that is a whole number of frames at both rates. One
    period is stored as a few small dense matrices, so a block of many periods needs only a few
    matrix multiplications.
    """

    def __init__(self, source_rate: int, target_rate: int):
        self._source_rate = source_rate
        self._target_rate = target_rate
        self._stretch = max(1, source_rate / target_rate)
        self._reach = math.ceil(_FILTER_HALF_WIDTH * self._stretch)
        # Each matrix produces the output samples spanning roughly one filter length.
        n_phases = math.ceil(2 * self._reach * target_rate / source_rate)
        rate_gcd = math.gcd(source_rate, target_rate)
        repeats = math.ceil(n_phases * rate_gcd / target_rate)
        self._n_in = source_rate // rate_gcd * repeats
        self._n_out = target_rate // rate_gcd * repeats
        times = np.arange(self._n_out) * self._n_in / self._n_out
        self._filters = [
            self._filter(times[i : i + n_phases])
            for i in range(0, len(times), n_phases)
        ]

    def convert(
        self,
        read: Callable[[int, int], np.ndarray],
        n_samples: int,
        block_frames: int = BLOCK_FRAMES,
    ) -> Iterator[np.ndarray]:
        """Yield the first `n_samples` output samples in blocks of bounded size.

        `read(start, end)` must return that range of input samples, zero-padded outside the signal.
        """
        max_periods = max(1, block_frames // max(self._n_in, self._n_out))
        for offset in range(0, n_samples, max_periods * self._n_out):
            n_periods = min(max_periods, math.ceil((n_samples - offset) / self._n_out))
            start = offset // self._n_out * self._n_in
            yield self._block(read, start, n_periods)[: n_samples - offset]

    def _block(self, read: Callable, start: int, n_periods: int) -> np.ndarray:
        end = start + n_periods * self._n_in
        if self._source_rate == self._target_rate:
            return read(start, end)
        signal = read(start - self._reach, end + self._reach + 1)
        outputs = []
        for offset, weights in self._filters:
            windows = sliding_window_view(signal[offset:], len(weights))[:: self._n_in]
            outputs.append(np.ascontiguousarray(windows[:n_periods]) @ weights)
        return np.hstack(outputs).ravel()

    def _filter(self, times: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the input offset and weights for output samples at `times` (in input frames)."""
        first = math.floor(times[0])
        last = math.ceil(times[-1])
        frames = np.arange(first - self._reach, last + self._reach + 1)
        lags = (frames[:, None] - times) / self._stretch
        taper = np.maximum(1 - (lags / _FILTER_HALF_WIDTH) ** 2, 0)
        window = (
            np.i0(_KAISER_BETA * np.sqrt(taper)) / np.i0(_KAISER_BETA) * (taper > 0)
        )
        return (
            first,
            2
            * _CUTOFF_RATIO
            / self._stretch
            * np.sinc(2 * _CUTOFF_RATIO * lags)
            * window,
        )
