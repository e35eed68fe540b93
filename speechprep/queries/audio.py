"""Audio decoding, resampling, feature extraction and augmentation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from speechprep.functions.waveforms import peak
from speechprep.operators import audio
from speechprep.operators.augment import (
    NOISE_ONLY,
    SPEED_ONLY,
    VOLUME_ONLY,
    augment,
    plan_augmentation,
)
from speechprep.operators.cache import AUDIO, is_kind
from speechprep.plans.prepare import store_waveforms
from speechprep.runtime.scratch import create_scratch_dir, stage
from speechprep.runtime.session import use_small_batches
from speechprep.sources.files import scan_folder
from speechprep.sources.snapshot import Snapshot


def _load_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Snapshot(spark, data_dir)["eval_utterances"]
        .filter(audio.has_audio_samples())
        .select("utterance_id", "audio.samples")
    )


def wav_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every cached WAV file, report its format and signal level, and flag corrupt files."""
    cache_folder = Snapshot(spark, data_dir).unpack_files(
        "cache_files", create_scratch_dir(spark, "cache")
    )
    with use_small_batches(spark):
        return stage(
            audio.measure_audio_levels(
                scan_folder(spark, cache_folder, is_kind(AUDIO))
            ),
            "levels",
        )


def wav_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cached audio as 16 kHz mono waveforms and return per-file statistics."""
    waveforms = store_waveforms(
        Snapshot(spark, data_dir)["cache_files"], create_scratch_dir(spark, "waveforms")
    )
    return waveforms.select("file_name", "source_rate", "n_samples", "rms")


def window_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the truncation and padding caused by the 30-second feature window."""
    return audio.summarize_window_truncation(
        audio.read_audio_formats(Snapshot(spark, data_dir)["cache_files"])
    )


def log_mel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 80-band log-mel frames of every 16 kHz benchmark utterance."""
    valid_utterances = Snapshot(spark, data_dir)["eval_utterances"].filter(
        audio.is_model_input()
    )
    features = audio.extract_waveform_features(
        valid_utterances.select("utterance_id", "audio.samples")
    )
    return features.select(
        "utterance_id", posexplode("features").alias("frame_no", "mel")
    )


def augment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically select rows to augment and their speed and noise parameters, without reading audio."""
    plan = plan_augmentation(Snapshot(spark, data_dir)["manifest"], "row_no")
    return plan.select("row_no", "selected", "speed_factor", "noise_amp")


def augment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply speed perturbation with a random factor to every waveform."""
    augmented = augment(_load_waveforms(spark, data_dir), "utterance_id", SPEED_ONLY)
    return augmented.select(
        "utterance_id", "n_source", "speed_factor", "n_samples", "samples"
    )


def augment_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add Gaussian noise with a random amplitude to every waveform."""
    augmented = augment(_load_waveforms(spark, data_dir), "utterance_id", NOISE_ONLY)
    return augmented.select("utterance_id", "noise_amp", "n_samples", "samples")


def augment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every waveform by a random gain and report its peak amplitude before and after."""
    waveforms = _load_waveforms(spark, data_dir).withColumn(
        "source_peak", peak(col("samples"))
    )
    augmented = augment(waveforms, "utterance_id", VOLUME_ONLY).withColumn(
        "peak", peak(col("samples"))
    )
    return augmented.select(
        "utterance_id", "gain", "n_samples", "source_peak", "peak", "samples"
    )


def augment_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply training augmentation to a random subset of waveforms: optional speed perturbation, then optional noise."""
    augmented = augment(_load_waveforms(spark, data_dir), "utterance_id")
    return augmented.select(
        "utterance_id", "n_source", "speed_factor", "noise_amp", "n_samples", "samples"
    )
