"""Batched extraction of the linear frequency band features that the stored models expect.

Audio is split into 100 ms windows, giving DFT bins 10 Hz apart. Bins 1 to 24 are paired into 12
bands, and a band's level is ln(1 + power). The feature vector is the 12 mean levels across windows,
followed by the 12 standard deviations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speakerlake.functions.wav import SAMPLE_BYTES

WINDOWS_PER_SECOND = 10
N_BANDS = 12
N_FEATURES = 2 * N_BANDS

# Samples are cast to float64 in chunks of this size so the working set fits in the CPU cache.
CHUNK_SAMPLES = 1 << 16


def band_features(pcm: pa.Array, sample_rate: int, channels: int) -> np.ndarray:
    """Return one feature row per `pcm` value. Each value must contain at least one full window."""
    window_size = sample_rate // WINDOWS_PER_SECOND
    window_bytes = window_size * channels * SAMPLE_BYTES
    counts = pc.binary_length(pcm).to_numpy() // window_bytes
    trimmed = (
        value[: n * window_bytes] for value, n in zip(pcm.to_pylist(), counts.tolist())
    )
    samples = np.frombuffer(b"".join(trimmed), "<i2")
    return np.hstack(
        segment_mean_and_std(
            _compute_band_levels(samples.reshape(-1, window_size, channels)), counts
        )
    )


def segment_mean_and_std(
    levels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of consecutive row segments of lengths `counts`."""
    offsets = np.cumsum(counts) - counts
    means = np.add.reduceat(levels, offsets) / counts[:, None]
    squared_deviations = np.square(levels - np.repeat(means, counts, axis=0))
    return means, np.sqrt(
        np.add.reduceat(squared_deviations, offsets) / counts[:, None]
    )


def _compute_band_levels(windows: np.ndarray) -> np.ndarray:
    """Compute band levels by matrix multiplication, which is cheaper than an FFT for 24 bins."""
    n_windows, window_size, channels = windows.shape
    angles = np.outer(np.arange(window_size), np.arange(1, 2 * N_BANDS + 1)) * (
        2 * np.pi / window_size
    )
    sinusoids = np.stack([np.cos(angles), np.sin(angles)], axis=2).reshape(
        window_size, -1
    )
    # Repeat each row per channel so the same multiplication also averages the channels.
    basis = np.repeat(sinusoids, channels, axis=0) / (window_size * channels)

    levels = np.empty((n_windows, N_BANDS))
    step = max(1, CHUNK_SAMPLES // (window_size * channels))
    for start in range(0, n_windows, step):
        chunk = (
            windows[start : start + step]
            .reshape(-1, window_size * channels)
            .astype(np.float64)
        )
        coefficients = (chunk @ basis).reshape(len(chunk), N_BANDS, -1)
        levels[start : start + step] = np.log1p(
            np.einsum("wbp,wbp->wb", coefficients, coefficients)
        )
    return levels
