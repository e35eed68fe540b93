"""Extract formats, levels, 16 kHz waveforms and log-mel features from audio files and waveforms.

Each operator is a single narrow stage: decoding, resampling, augmentation and spectrogram computation run in the
same task, and only the final result is returned to Spark.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    least,
    lit,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from speechprep.functions.signal import (
    N_MELS,
    SAMPLING_RATE,
    WINDOW_SECONDS,
    log_mel_with_pad_value,
    resample,
    rms,
    full_log_mel,
)
from speechprep.functions.structs import expand_struct_once
from speechprep.functions.wav import (
    WavHeader,
    parse_header,
    decode_mono_samples,
    plain_format,
)
from speechprep.functions.waveforms import augmented
from speechprep.operators.augment import AUGMENTATION_COLUMNS
from speechprep.operators.cache import AUDIO, is_kind
from speechprep.runtime.batches import map_rows

FORMAT_SCHEMA = "status string, sampling_rate int, channels int, n_samples bigint"
HEADER_SCHEMA = f"{FORMAT_SCHEMA}, is_cut_off boolean"
FEATURE_STATS_SCHEMA = "n_samples bigint, n_frames int, feature_rms double"
FEATURE_SCHEMA = f"{FEATURE_STATS_SCHEMA}, features array<array<float>>"
PACKED_FEATURE_SCHEMA = f"{FEATURE_STATS_SCHEMA}, features binary"
PACKED_DTYPE = "<f4"


def describe_format(header: WavHeader | None) -> dict:
    """Convert a WAV header to a dict of `HEADER_SCHEMA` values."""
    if header is None:
        return {"status": "bad"}
    return {"status": "ok" if header.n_samples else "empty", **header._asdict()}


def _decode_to_16k(content: bytes | None) -> tuple[int, np.ndarray] | None:
    """Return the source sampling rate and the 16 kHz mono waveform, or None if the file is invalid or empty."""
    header = parse_header(content)
    if header is None or not header.n_samples:
        return None
    return header.sampling_rate, resample(
        decode_mono_samples(content, header), header.sampling_rate
    )


def _compute_features(samples: np.ndarray, whole: bool = False) -> dict:
    frames, pad_value = (
        full_log_mel(samples) if whole else log_mel_with_pad_value(samples)
    )
    stats = {
        "n_samples": len(samples),
        "n_frames": len(frames),
        "feature_rms": rms(frames),
    }
    return {**stats, "features": frames, "silence_level": pad_value}


def with_format(files: DataFrame, source: str = "content") -> DataFrame:
    """Replace the WAV bytes in `source` with the `FORMAT_SCHEMA` columns; `status` is 'ok', 'empty' or 'bad'.

    Standard headers are parsed in the JVM. Only files with other layouts are sent to Python, in full, for a chunk scan.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(FORMAT_SCHEMA))

    @arrow_udf(FORMAT_SCHEMA)
    def parse_formats(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                describe_format(parse_header(wav) if wav else None)
                for wav in contents.to_pylist()
            ],
            arrow_type,
        )

    jvm_header = col("plain_format")
    other_columns = [name for name in files.columns if name != source]
    parsed = files.withColumn("plain_format", plain_format(col(source)))
    unparsed_content = when(jvm_header.isNull(), col(source)).alias(source)
    # The generator prevents Spark from buffering the bytes of already parsed files while the Python UDF runs.
    pruned = parsed.select(
        *other_columns, expand_struct_once(struct(jvm_header, unparsed_content))
    )
    status = when(jvm_header.n_samples > 0, "ok").otherwise("empty").alias("status")
    jvm_format = when(jvm_header.isNotNull(), struct(status, "plain_format.*"))
    return pruned.withColumn(
        "format", coalesce(jvm_format, parse_formats(source))
    ).select(*other_columns, "format.*")


def with_header(files: DataFrame) -> DataFrame:
    """Replace `content` with the `HEADER_SCHEMA` columns. `is_cut_off` flags files with less sample data than declared."""
    return map_rows(
        files,
        lambda wav: describe_format(parse_header(wav)),
        ["content"],
        HEADER_SCHEMA,
        ["content"],
    )


def read_audio_formats(files: DataFrame) -> DataFrame:
    """Filter to audio files and apply `with_format`."""
    return with_format(files.where(is_kind(AUDIO)))


def undecodable(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return `file_name` and `status` for invalid or empty audio files, which are those missing from `decoded`."""
    is_known_decodable = coalesce(
        plain_format(col("content")).n_samples > 0, lit(False)
    )
    candidates = files.where(is_kind(AUDIO) & ~is_known_decodable).select(
        "file_name", "content"
    )
    return with_format(candidates.join(decoded, "file_name", "left_anti")).select(
        "file_name", "status"
    )


def measure_audio_levels(files: DataFrame) -> DataFrame:
    """Return the `read_audio_formats` columns plus the `peak` and `rms` of each mono waveform."""

    def measure_levels(content):
        header = parse_header(content)
        if header is None or not header.n_samples:
            return describe_format(header)
        samples = decode_mono_samples(content, header)
        return {
            **describe_format(header),
            "peak": np.abs(samples).max(),
            "rms": rms(samples),
        }

    added_schema = f"{FORMAT_SCHEMA}, peak double, rms double"
    return map_rows(
        files.where(is_kind(AUDIO)),
        measure_levels,
        ["content"],
        added_schema,
        ["content"],
    )


def resample_files(files: DataFrame) -> DataFrame:
    """Decode audio files to full-length 16 kHz mono waveforms, dropping invalid or empty files."""

    def resample_file(content):
        if (decoded := _decode_to_16k(content)) is None:
            return None
        source_rate, samples = decoded
        return {
            "source_rate": source_rate,
            "n_samples": len(samples),
            "rms": rms(samples),
            "samples": samples,
        }

    added_schema = "source_rate int, n_samples bigint, rms double, samples array<float>"
    waveforms = map_rows(
        files.where(is_kind(AUDIO)),
        resample_file,
        ["content"],
        added_schema,
        ["content"],
    )
    return waveforms.withColumn("sampling_rate", lit(SAMPLING_RATE))


def extract_file_features(files: DataFrame) -> DataFrame:
    """Return valid, non-empty audio files with `content` replaced by `source_rate` and the `FEATURE_SCHEMA` columns."""
    return extract_sample_features(files.where(is_kind(AUDIO)))


def extract_sample_features(
    samples: DataFrame,
    source: str = "content",
    loader: Callable[..., bytes] | None = None,
    whole: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Replace the `source` column, which holds WAV bytes or a reference for `loader` to read, with log-mel features.

    Any `AUGMENTATION_COLUMNS` present are applied first; `n_source` is the length before augmentation. Features
    cover the first 30 seconds unless `whole` is set, and `silence_level` is their padding value. If `packed` is set,
    the same floats are stored as one binary value, which Spark copies in bulk instead of element by element.
    """
    augmentation_columns = [
        name for name in AUGMENTATION_COLUMNS if name in samples.columns
    ]

    def extract_features(file, *augmentation_values):
        if (decoded := _decode_to_16k(loader(file) if loader else file)) is None:
            return None
        source_rate, waveform = decoded
        result = _compute_features(
            augmented(waveform, **dict(zip(augmentation_columns, augmentation_values))),
            whole,
        )
        if packed:
            result["features"] = (
                result["features"].astype(PACKED_DTYPE, copy=False).tobytes()
            )
        return {"source_rate": source_rate, "n_source": len(waveform), **result}

    added_schema = f"source_rate int, n_source bigint, {PACKED_FEATURE_SCHEMA if packed else FEATURE_SCHEMA}, silence_level float"
    return map_rows(
        samples,
        extract_features,
        [source, *augmentation_columns],
        added_schema,
        [source],
    )


def to_feature_matrix(features: np.ndarray | bytes) -> np.ndarray:
    """Return one sample's packed or unpacked features as a matrix of shape (frames, mel bands)."""
    return (
        np.frombuffer(features, PACKED_DTYPE).reshape(-1, N_MELS)
        if isinstance(features, bytes)
        else features
    )


def unpack_features(samples: DataFrame) -> DataFrame:
    """Convert packed `features` to arrays of frames. Input that is not packed is returned unchanged."""
    if ("features", "binary") not in samples.dtypes:
        return samples
    packed = samples.withColumnRenamed("features", "_packed")
    added_schema = "features array<array<float>>"
    unpacked = map_rows(
        packed,
        lambda value: {"features": to_feature_matrix(value)},
        ["_packed"],
        added_schema,
        ["_packed"],
    )
    return unpacked.select(samples.columns)


def has_audio_samples() -> Column:
    """Check whether the `audio` struct contains any samples."""
    return coalesce(array_size("audio.samples") > 0, lit(False))


def is_model_input() -> Column:
    """Check whether the `audio` struct contains samples at the sampling rate that feature extraction expects."""
    return has_audio_samples() & col("audio.sampling_rate").eqNullSafe(SAMPLING_RATE)


def extract_waveform_features(waveforms: DataFrame) -> DataFrame:
    """Replace `samples`, which must be non-empty and at 16 kHz, with the `FEATURE_SCHEMA` columns."""
    return map_rows(
        waveforms, _compute_features, ["samples"], FEATURE_SCHEMA, ["samples"]
    )


def stored_rms(features: Column, n_frames: Column) -> Column:
    """Compute the root mean square of the first `n_frames` frames of stored `features`, which may be padded."""
    values = flatten(F.slice(features, 1, n_frames)).cast("array<double>")
    return sqrt(
        aggregate(values, lit(0.0), lambda acc, x: acc + x * x) / (n_frames * N_MELS)
    )


def summarize_window_truncation(formats: DataFrame) -> DataFrame:
    """Aggregate the seconds retained, truncated and padded by the feature window, per sampling rate."""
    seconds = col("n_samples") / col("sampling_rate")
    window = lit(float(WINDOW_SECONDS))
    retained_seconds = least(seconds, window)
    return (
        formats.where(col("status") == "ok")
        .groupBy("sampling_rate")
        .agg(
            count("*").alias("n_files"),
            count_if(seconds > window).alias("n_cut"),
            F.sum(retained_seconds).alias("kept_seconds"),
            F.sum(seconds - retained_seconds).alias("lost_seconds"),
            F.sum(window - retained_seconds).alias("padded_seconds"),
        )
    )
