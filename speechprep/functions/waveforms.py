"""Speed, noise and volume augmentation for waveform columns and for audio decoded inside a task.

An augmentation with a null parameter leaves the waveform unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    get,
    greatest,
    lit,
    rint,
    sequence,
    transform,
    when,
)

from speechprep.runtime.batches import to_numpy


def change_speed(samples: Column, factor: Column) -> Column:
    """Scale playback speed by `factor` using nearest-neighbour resampling, rounding half to even."""
    n_source = array_size(samples)

    def source_index(i):
        return rint(i * factor).cast("int")

    # This estimate of the last valid output index can be off by one due to rounding ties and floating-point error.
    estimate = ((n_source - 0.5) / factor).cast("int")
    last_index = (
        when(source_index(estimate + 1) < n_source, estimate + 1)
        .when(source_index(estimate) < n_source, estimate)
        .otherwise(estimate - 1)
    )
    resampled = transform(
        sequence(lit(0), last_index), lambda i: get(samples, source_index(i))
    )
    return when(factor.isNull(), samples).otherwise(resampled)


def change_volume(samples: Column, gain: Column) -> Column:
    scaled = transform(samples, lambda value: (value * gain).cast("float"))
    return when(gain.isNull(), samples).otherwise(scaled)


def peak(samples: Column) -> Column:
    return greatest(F.abs(array_max(samples)), F.abs(array_min(samples))).cast("double")


def add_noise(samples: Column, amplitude: Column, noise_seed: Column) -> Column:
    """Add Gaussian noise. Only waveforms with a non-null `amplitude` are serialized from the JVM to Python."""

    @arrow_udf("array<float>")
    def add_noise_udf(
        waveforms: pa.Array, amplitudes: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        results = [
            (
                None
                if waveform is None
                else augmented(waveform, noise_amp=noise_amp, noise_seed=seed)
            )
            for waveform, noise_amp, seed in zip(
                map(to_numpy, waveforms), amplitudes.to_pylist(), seeds.to_pylist()
            )
        ]
        return pa.array(results, pa.list_(pa.float32()))

    return coalesce(
        add_noise_udf(when(amplitude.isNotNull(), samples), amplitude, noise_seed),
        samples,
    )


def augmented(
    samples: np.ndarray,
    speed_factor: float | None = None,
    noise_amp: float | None = None,
    noise_seed: int = 0,
    gain: float | None = None,
) -> np.ndarray:
    """Apply speed, noise and gain in that order, skipping any set to None. Matches the column expressions."""
    if speed_factor is not None:
        indices = np.rint(
            np.arange(int(len(samples) / speed_factor) + 1) * speed_factor
        ).astype(np.int64)
        samples = samples.take(indices[: np.searchsorted(indices, len(samples))])
    if noise_amp is not None:
        noise = np.random.default_rng(noise_seed % 2**64).standard_normal(
            len(samples), np.float32
        )
        samples = samples + np.float32(noise_amp) * noise
    if gain is not None:
        samples = (samples * np.float64(gain)).astype(np.float32)
    return samples
