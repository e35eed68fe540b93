"""Resampling and log-mel feature extraction for a single waveform."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Model input format: 30 seconds at 16 kHz, with 25 ms frames, a 10 ms hop and 80 mel bands.
SAMPLING_RATE = 16_000
WINDOW_SECONDS = 30
FRAME_LENGTH = 400
HOP_LENGTH = 160
N_MELS = 80

WINDOW_SAMPLES = WINDOW_SECONDS * SAMPLING_RATE
MAX_FRAMES = WINDOW_SAMPLES // HOP_LENGTH

# Block size in samples at the higher of the two rates, and the overlap margin on each side in source samples.
# The margin shrinks at large upsampling ratios to keep blocks small.
RESAMPLE_BLOCK = 2**18
WIDEST_MARGIN, NARROWEST_MARGIN = 2**11, 2**6


def rms(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(values, dtype=np.float64))))


def resample(samples: np.ndarray, source_rate: int) -> np.ndarray:
    """Apply band-limited resampling to 16 kHz by truncating or zero-padding the spectra of overlapping blocks."""
    if source_rate == SAMPLING_RATE:
        return samples.astype(np.float32)
    up, down = (
        Fraction(SAMPLING_RATE, source_rate).limit_denominator(2**20).as_integer_ratio()
    )
    # Lengths are measured in periods of `down` source samples, after which the source and target grids realign.
    margin_samples = min(
        WIDEST_MARGIN,
        max(RESAMPLE_BLOCK * down // up, min(NARROWEST_MARGIN, 4 * len(samples))),
    )
    n_periods = -(-len(samples) // down)
    margin = -(-margin_samples // down)
    fft_periods = _next_fast_fft_length(
        min(n_periods, max(-(-RESAMPLE_BLOCK // max(up, down)), margin)) + 2 * margin
    )
    padded = np.pad(samples.astype(np.float32), (margin * down, 0))
    resampled = np.zeros(-(-len(samples) * SAMPLING_RATE // source_rate), np.float32)
    for start in range(0, n_periods, fft_periods - 2 * margin):
        spectrum = np.fft.rfft(
            padded[start * down : (start + fft_periods) * down],
            fft_periods * down,
            norm="forward",
        )
        if up > down and fft_periods * down % 2 == 0:
            # When upsampling, the Nyquist bin is split evenly between its positive and negative frequencies.
            spectrum[-1] /= 2
        block = resampled[start * up : (start + fft_periods - 2 * margin) * up]
        block[:] = np.fft.irfft(spectrum, fft_periods * up, norm="forward")[
            margin * up :
        ][: len(block)]
    return resampled


def _next_fast_fft_length(min_length: int) -> int:
    """Return an FFT length at or just above `min_length` that has only small prime factors."""
    return min(
        odd_factor << (-(-min_length // odd_factor) - 1).bit_length()
        for odd_factor in (1, 3, 5, 9, 15)
    )


def _mel_filters() -> np.ndarray:
    """Build equal-area triangular filters on the Slaney mel scale: linear up to 1 kHz (mel 15), then logarithmic."""
    log_step = np.log(6.4) / 27
    mels = np.linspace(0, 15 + np.log(SAMPLING_RATE / 2 / 1000) / log_step, N_MELS + 2)
    edges = np.where(mels < 15, mels * 1000 / 15, 1000 * np.exp((mels - 15) * log_step))
    fft_freqs = np.fft.rfftfreq(FRAME_LENGTH, 1 / SAMPLING_RATE)
    triangles = sliding_window_view(edges, 3)
    return np.column_stack(
        [
            np.interp(fft_freqs, vertices, [0, 2 / (vertices[2] - vertices[0]), 0])
            for vertices in triangles
        ]
    )


def _mel_blocks(n_bands: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (mel bands, frequency bins, weights) for each filterbank block. Weights outside the blocks are zero."""
    for bands in (slice(start, start + n_bands) for start in range(0, N_MELS, n_bands)):
        nonzero_bins = np.flatnonzero(MEL_FILTERS[:, bands].any(axis=1))
        freq_bins = slice(nonzero_bins[0], nonzero_bins[-1] + 1)
        yield bands, freq_bins, MEL_FILTERS[freq_bins, bands].copy()


MEL_FILTERS = _mel_filters()
MEL_BLOCKS = tuple(_mel_blocks(16))
HANN_WINDOW = np.hanning(FRAME_LENGTH + 1)[:-1]


def log_mel(samples: np.ndarray) -> np.ndarray:
    """Compute log-mel features with shape (n_frames, 80) for the first 30 seconds of a 16 kHz waveform.

    Frames that would contain only zero padding are neither computed nor returned.
    """
    return log_mel_with_pad_value(samples)[0]


def full_log_mel(samples: np.ndarray) -> tuple[np.ndarray, float]:
    """Apply `log_mel_with_pad_value` to consecutive windows, returning all frames and the last window's pad value."""
    windows = [
        log_mel_with_pad_value(samples[start:])
        for start in range(0, len(samples), WINDOW_SAMPLES)
    ]
    return np.concatenate([frames for frames, _ in windows]), windows[-1][1]


def log_mel_with_pad_value(samples: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the `log_mel` features and the value that every band of a padding frame would have."""
    half_frame = FRAME_LENGTH // 2
    n_samples = min(len(samples), WINDOW_SAMPLES)
    window = np.zeros(min(n_samples + FRAME_LENGTH + HOP_LENGTH, WINDOW_SAMPLES))
    window[:n_samples] = samples[:n_samples]
    reflect_padded = np.concatenate(
        [window[half_frame:0:-1], window, window[-2 : -half_frame - 2 : -1]]
    )
    # Frames just past the end still overlap the signal and may contain the peak energy.
    n_signal_frames = min(-(-(n_samples + half_frame) // HOP_LENGTH), MAX_FRAMES)
    spectrum = np.fft.rfft(
        sliding_window_view(reflect_padded, FRAME_LENGTH)[::HOP_LENGTH][
            :n_signal_frames
        ]
        * HANN_WINDOW
    )
    log_energies = np.log10(np.maximum(_mel_energies(spectrum), 1e-10))
    floor = max(log_energies.max() - 8, -10)
    clamped = np.maximum(log_energies[: -(-n_samples // HOP_LENGTH)], floor)
    return ((clamped + 4) / 4).astype(np.float32), (floor + 4) / 4


def _mel_energies(spectrum: np.ndarray) -> np.ndarray:
    """Apply `MEL_FILTERS` to the power of a complex `spectrum`. Overwrites `spectrum` in place."""
    components = spectrum.view(np.float64)
    components *= components
    power = spectrum.real + spectrum.imag
    energies = np.empty((len(spectrum), N_MELS))
    for bands, freq_bins, filters in MEL_BLOCKS:
        np.matmul(power[:, freq_bins], filters, out=energies[:, bands])
    return energies
