"""Plan per-sample augmentation without reading any audio, and apply the plan to waveforms."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, when

from speechprep.functions.draws import SEED, bernoulli, random_bits, uniform
from speechprep.functions.waveforms import add_noise, change_speed, change_volume

AUGMENTATION_COLUMNS = ("speed_factor", "noise_amp", "noise_seed", "gain")


@dataclass(frozen=True)
class AugmentationConfig:
    """Samples are selected with probability `share`, then get each transform with its own independent probability."""

    share: float = 0.5
    speed_chance: float = 0.3
    speed_range: tuple[float, float] = (0.9, 1.1)
    noise_chance: float = 0.3
    noise_range: tuple[float, float] = (0.001, 0.01)
    gain_chance: float = 0.0
    gain_range: tuple[float, float] = (0.7, 1.3)


LIGHT = AugmentationConfig()
HEAVY = AugmentationConfig(
    share=0.7, speed_chance=1, speed_range=(0.85, 1.15), noise_chance=1, gain_chance=1
)
OFF = AugmentationConfig(share=0)

SPEED_ONLY = AugmentationConfig(share=1, speed_chance=1, noise_chance=0)
NOISE_ONLY = AugmentationConfig(share=1, speed_chance=0, noise_chance=1)
VOLUME_ONLY = AugmentationConfig(share=1, speed_chance=0, noise_chance=0, gain_chance=1)


def plan_augmentation(
    df: DataFrame,
    key: str,
    config: AugmentationConfig = LIGHT,
    seed: int = SEED,
    eligible: Column | bool = True,
) -> DataFrame:
    """Add `selected` and `AUGMENTATION_COLUMNS`, deterministic per `key`. Skipped transforms get a null parameter."""
    selected = bernoulli(config.share, seed, "selected", key) & eligible

    def sample_parameter(name, probability, value_range):
        is_applied = selected & bernoulli(probability, seed, f"has {name}", key)
        return when(is_applied, uniform(seed, name, key, between=value_range))

    return df.withColumns(
        {
            "selected": selected,
            "speed_factor": sample_parameter(
                "speed", config.speed_chance, config.speed_range
            ),
            "noise_amp": sample_parameter(
                "noise", config.noise_chance, config.noise_range
            ),
            "noise_seed": random_bits(seed, "noise values", key),
            "gain": sample_parameter("gain", config.gain_chance, config.gain_range),
        }
    )


def augment(
    waveforms: DataFrame, key: str, config: AugmentationConfig = LIGHT, seed: int = SEED
) -> DataFrame:
    """Apply speed, noise and gain augmentation to `samples`, and add the lengths before and after.

    The `OFF` config leaves all waveforms unchanged.
    """
    df = plan_augmentation(waveforms, key, config, seed)
    df = df.withColumn("n_source", array_size("samples").cast("bigint"))
    if config.share and config.speed_chance:
        df = df.withColumn("samples", change_speed(col("samples"), col("speed_factor")))
    if config.share and config.noise_chance:
        df = df.withColumn(
            "samples", add_noise(col("samples"), col("noise_amp"), col("noise_seed"))
        )
    if config.share and config.gain_chance:
        df = df.withColumn("samples", change_volume(col("samples"), col("gain")))
    return df.withColumn("n_samples", array_size("samples").cast("bigint"))
