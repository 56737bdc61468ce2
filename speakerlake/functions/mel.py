"""Log mel-band features covering the frequency range of speech (Davis and Mermelstein, 1980).

Audio is framed into 100 ms Hann windows with 50% overlap. A bank of triangular filters, evenly
spaced on the mel scale, aggregates each window's power spectrum into bands, and a band's log energy
is ln(1 + power). The features are the mean log energies over all windows, followed by their
standard deviations.

Windows and bands are defined in seconds and hertz, so features are comparable across sample rates
without resampling. Bands above the Nyquist frequency are zero.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from speakerlake.functions.spectrum import (
    CHUNK_SAMPLES,
    WINDOWS_PER_SECOND,
    segment_mean_and_std,
)
from speakerlake.functions.wav import SAMPLE_BYTES

# Break frequency of the mel scale: mel(f) = ln(1 + f / _MEL_BREAK_HZ).
_MEL_BREAK_HZ = 700


def mel_band_edges(n_bands: int, top_hz: float) -> np.ndarray:
    """Return band edges in Hz. Band `b` (1-based) peaks at edge `b` and ends at adjacent edges."""
    return _MEL_BREAK_HZ * np.expm1(
        np.linspace(0, np.log1p(top_hz / _MEL_BREAK_HZ), n_bands + 2)
    )


def mel_features(
    pcm: pa.Array, sample_rate: int, channels: int, n_bands: int, top_hz: float
) -> np.ndarray:
    """Compute one feature vector per clip in `pcm`. Each clip must span at least one window."""
    window_size = sample_rate // WINDOWS_PER_SECOND
    hop = max(1, window_size // 2)
    lengths = pc.binary_length(pcm).to_numpy().astype(np.int64) // (
        channels * SAMPLE_BYTES
    )
    window_counts = (lengths - window_size) // hop + 1
    offsets = (
        np.cumsum(lengths) - lengths - (np.cumsum(window_counts) - window_counts) * hop
    )
    starts = np.repeat(offsets, window_counts) + np.arange(window_counts.sum()) * hop

    frames = np.frombuffer(b"".join(pcm.to_pylist()), "<i2").reshape(-1, channels)
    windows = sliding_window_view(frames, window_size, axis=0)
    hann_window = (
        0.5 - 0.5 * np.cos(2 * np.pi * np.arange(window_size) / window_size)
    ) / window_size
    filter_bank = _build_filter_bank(
        mel_band_edges(n_bands, top_hz), sample_rate, window_size
    )

    log_energies = np.empty((len(starts), filter_bank.shape[1]))
    chunk_size = max(1, CHUNK_SAMPLES // (window_size * channels))
    for i in range(0, len(starts), chunk_size):
        spectra = np.fft.rfft(
            windows[starts[i : i + chunk_size]].mean(axis=1) * hann_window
        )
        log_energies[i : i + chunk_size] = np.log1p(
            (spectra.real**2 + spectra.imag**2) @ filter_bank
        )
    padding = [(0, 0), (0, n_bands - filter_bank.shape[1])]
    return np.hstack(
        [
            np.pad(stat, padding)
            for stat in segment_mean_and_std(log_energies, window_counts)
        ]
    )


def _build_filter_bank(
    band_edges: np.ndarray, sample_rate: int, window_size: int
) -> np.ndarray:
    """Return the weight of each FFT bin in each band that starts below the Nyquist frequency."""
    bin_freqs = (np.arange(window_size // 2 + 1) * sample_rate / window_size)[:, None]
    low = band_edges[:-2]
    peak = band_edges[1:-1]
    high = band_edges[2:]
    weights = np.minimum(
        (bin_freqs - low) / (peak - low), (high - bin_freqs) / (high - peak)
    )
    return np.maximum(weights, 0)[:, low < sample_rate / 2]
