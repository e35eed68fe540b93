"""Select and validate slices of the speech benchmark."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, try_divide, when

from speechprep.operators.audio import has_audio_samples, is_model_input


@dataclass(frozen=True)
class BenchmarkSlice:
    """A benchmark subset selected by exact match on language and split."""

    lang: str = "hi_in"
    split: str = "test"

    def of(self, utterances: DataFrame) -> DataFrame:
        return utterances.filter(
            (col("lang") == self.lang) & (col("split") == self.split)
        )


TEST_SET = BenchmarkSlice()


def describe_utterances(utterances: DataFrame) -> DataFrame:
    """Return utterance metadata with the sampling rate, sample count and duration instead of the waveform."""
    sampling_rate = col("audio.sampling_rate")
    n_samples = array_size("audio.samples").cast("bigint")
    return utterances.select(
        "utterance_id",
        "gender",
        "raw_transcription",
        sampling_rate,
        n_samples.alias("n_samples"),
        when(sampling_rate > 0, n_samples / sampling_rate).alias("seconds"),
    )


def filter_transcribed(utterances: DataFrame) -> DataFrame:
    return utterances.filter(col("raw_transcription").isNotNull())


def select_usable_utterances(utterances: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `utterance_id`, `raw_transcription`, `samples` and `extra_cols` for utterances valid for evaluation."""
    columns = ["utterance_id", "raw_transcription", "audio.samples", *extra_cols]
    return filter_transcribed(utterances).filter(is_model_input()).select(columns)


def validate_utterances(utterances: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `utterance_id`, `raw_transcription` and `extra_cols` for all rows, with a `reason` for unusable ones."""
    reason = (
        when(col("raw_transcription").isNull(), "no_text")
        .when(~has_audio_samples(), "no_audio")
        .when(~is_model_input(), "wrong_rate")
    )
    return utterances.select(
        "utterance_id", "raw_transcription", *extra_cols, reason.alias("reason")
    )


def select_utterances_with_audio(utterances: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `utterance_id`, `samples`, `sampling_rate` and `extra_cols` for utterances with valid audio.

    Any positive sampling rate is accepted, and no transcription is required.
    """
    columns = ["utterance_id", "audio.samples", "audio.sampling_rate", *extra_cols]
    return utterances.filter(_invalid_audio_reason().isNull()).select(columns)


def validate_audio(utterances: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `utterance_id`, `extra_cols` and `seconds` for all rows, with a `reason` where the audio is invalid."""
    seconds = try_divide(array_size("audio.samples"), "audio.sampling_rate")
    return utterances.select(
        "utterance_id",
        *extra_cols,
        seconds.alias("seconds"),
        _invalid_audio_reason().alias("reason")
    )


def _invalid_audio_reason() -> Column:
    return when(~has_audio_samples(), "no_audio").when(
        coalesce("audio.sampling_rate", lit(0)) <= 0, "no_rate"
    )
