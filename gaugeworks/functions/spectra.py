"""Fourier kernels with no native Spark equivalent. Operators call them on batches inside tasks."""

import numpy as np

# Minimum signal length for a meaningful spectrum, and the relative tolerance within which peaks are tied.
MIN_SPECTRUM_SAMPLES = 8
PEAK_TOLERANCE = 1e-9

# Number of frequencies, evenly spaced up to Nyquist, in the common grid used to compare spectra of any length.
SPECTRUM_POINTS = 256


def time_statistics(signals: np.ndarray) -> np.ndarray:
    """Compute the RMS, population standard deviation and peak-to-peak range of each row."""
    peak_to_peak = np.ptp(signals, axis=1)
    rms = np.sqrt(np.mean(signals * signals, axis=1))
    return np.column_stack(
        [rms, np.where(peak_to_peak > 0, signals.std(axis=1), 0.0), peak_to_peak]
    )


def spectral_statistics(signals: np.ndarray) -> np.ndarray:
    """Compute the spectral peak bin, centroid and energy of each mean-centred row; 0 for short or constant rows."""
    statistics = np.zeros((len(signals), 3))
    if signals.shape[1] >= MIN_SPECTRUM_SAMPLES:
        is_varying = np.ptp(signals, axis=1) > 0
        rows = signals[is_varying]
        spectra = np.abs(np.fft.rfft(rows - rows.mean(axis=1, keepdims=True)))
        near_peak = spectra >= spectra.max(axis=1, keepdims=True) * (1 - PEAK_TOLERANCE)
        centroid = (spectra * np.arange(spectra.shape[1])).sum(axis=1) / spectra.sum(
            axis=1
        )
        statistics[is_varying] = np.column_stack(
            [near_peak.argmax(axis=1), centroid, (spectra**2).sum(axis=1)]
        )
    return statistics


def _fft_magnitudes(signals: np.ndarray) -> np.ndarray:
    centred = (signals - signals.mean(axis=1, keepdims=True)) * (
        np.ptp(signals, axis=1, keepdims=True) > 0
    )
    return np.abs(np.fft.rfft(centred)) / signals.shape[1]


def _interpolate_spectra(magnitudes: np.ndarray, length: int) -> np.ndarray:
    lower_bins, remainders = np.divmod(
        np.arange(1, SPECTRUM_POINTS + 1) * length, 2 * SPECTRUM_POINTS
    )
    lower = magnitudes.take(lower_bins, axis=1)
    upper = magnitudes.take(np.minimum(lower_bins + 1, length // 2), axis=1)
    return lower + (upper - lower) * (remainders / (2 * SPECTRUM_POINTS))


def amplitude_spectra(signals: np.ndarray) -> np.ndarray:
    """Interpolate each mean-centred row's length-normalized FFT magnitudes to the common grid; 0 for constant rows."""
    return _interpolate_spectra(_fft_magnitudes(signals), signals.shape[1])


def compact_spectra(signals: np.ndarray) -> np.ndarray:
    """Return :func:`amplitude_spectra`, or the uninterpolated magnitudes if they have fewer points."""
    magnitudes = _fft_magnitudes(signals)
    return (
        magnitudes
        if magnitudes.shape[1] < SPECTRUM_POINTS
        else _interpolate_spectra(magnitudes, signals.shape[1])
    )


def expand_spectra(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reconstruct :func:`amplitude_spectra` from concatenated :func:`compact_spectra` and the signal lengths."""
    lengths = np.minimum(lengths, 2 * SPECTRUM_POINTS)
    counts = np.minimum(lengths // 2 + 1, SPECTRUM_POINTS)
    offsets = np.cumsum(counts) - counts
    spectra = np.empty((len(lengths), SPECTRUM_POINTS))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        compact = values[offsets[rows, None] + np.arange(counts[rows[0]])]
        spectra[rows] = (
            _interpolate_spectra(compact, length)
            if compact.shape[1] < SPECTRUM_POINTS
            else compact
        )
    return spectra


def resample(samples: np.ndarray, length: int) -> np.ndarray:
    """Resample one period of a signal to ``length`` points, keeping the frequencies representable at both lengths."""
    if length == len(samples):
        return samples
    num_bins = (min(len(samples), length) + 1) // 2
    return np.fft.irfft(
        np.fft.rfft(samples, norm="forward")[:num_bins], length, norm="forward"
    )


def half_spectrum(samples: np.ndarray) -> np.ndarray:
    """Return the first ``n // 2`` FFT magnitudes, including the DC bin and excluding the Nyquist bin."""
    return np.abs(np.fft.rfft(samples)[: len(samples) // 2])


def cosine_basis(count: int, length: int) -> np.ndarray:
    """Return the first ``count`` rows of the orthonormal DCT-II matrix for ``length`` points."""
    basis = np.cos(np.pi / length * np.outer(np.arange(count), np.arange(length) + 0.5))
    return basis / np.linalg.norm(basis, axis=1, keepdims=True)


def mel_filters(rate: int, n_fft: int, n_mels: int) -> np.ndarray:
    """Build unit-area triangular filters, evenly spaced on Slaney's mel scale (linear to 1 kHz, logarithmic above)."""
    min_log_mel = 15.0
    hz_per_mel = 200 / 3
    log_step = np.log(6.4) / 27
    max_mel = (
        min(rate / 2 / hz_per_mel, min_log_mel)
        + np.log(max(rate / 2000, 1.0)) / log_step
    )
    mels = np.linspace(0, max_mel, n_mels + 2)
    band_edges = (
        np.minimum(mels, min_log_mel)
        * hz_per_mel
        * np.exp(log_step * np.maximum(mels - min_log_mel, 0))
    )
    bins = np.fft.rfftfreq(n_fft, 1 / rate)
    triangles = np.lib.stride_tricks.sliding_window_view(band_edges, 3)
    return np.array(
        [
            np.interp(bins, points, [0, 2 / (points[2] - points[0]), 0])
            for points in triangles
        ]
    )


class Cepstrum:
    """Compute mel-frequency cepstral coefficients (MFCCs) of centred, zero-padded frames, one row per frame."""

    POWER_FLOOR = 1e-10
    DECIBEL_RANGE = 80.0

    def __init__(
        self,
        rate: int,
        coefficients: int = 13,
        n_fft: int = 2048,
        hop: int = 512,
        n_mels: int = 128,
    ):
        self.hop = hop
        self.taper = np.hanning(n_fft + 1)[:-1]
        self.filters = mel_filters(rate, n_fft, n_mels).T
        self.cosines = cosine_basis(coefficients, n_mels).T

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        padded = np.pad(samples, len(self.taper) // 2)
        frames = np.lib.stride_tricks.sliding_window_view(padded, len(self.taper))[
            :: self.hop
        ]
        power = np.abs(np.fft.rfft(frames * self.taper)) ** 2
        decibels = 10 * np.log10(np.maximum(power @ self.filters, self.POWER_FLOOR))
        return np.maximum(decibels, decibels.max() - self.DECIBEL_RANGE) @ self.cosines
