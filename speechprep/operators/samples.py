"""Select training samples from the manifest and report why other rows are rejected.

All functions take the output of `cache.match_files`, whose `transcript` comes from `extract_transcripts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nanvl,
    struct,
    when,
)

from speechprep.functions.numbers import ceil_div, finite_or_null, total
from speechprep.functions.text import word_count
from speechprep.operators.batching import BATCH_SIZE
from speechprep.operators.splits import VALIDATION_FRACTION, validation_size

MIN_SECONDS = 1.0
SECONDS_PER_HOUR = 3600

# Filter outcomes in evaluation order. Rows that reach 'too_short' or later have been loaded as samples.
OUTCOMES = (
    "no_id",
    "no_audio",
    "no_transcript",
    "corrupt_transcript",
    "empty_transcript",
    "too_short",
    "bad_audio",
    "kept",
)
LOADED_OUTCOMES = OUTCOMES[OUTCOMES.index("too_short") :]


def is_too_short(min_seconds: float = MIN_SECONDS) -> Column:
    """Check whether the manifest `duration` is below `min_seconds`; false if the duration is unknown."""
    return coalesce(col("duration") < min_seconds, lit(False))


def outcome() -> Column:
    """Return the first of `OUTCOMES` that applies to a row. Its `audio` must already have been inspected."""
    return (
        when(col("recording_id").isNull(), "no_id")
        .when(col("audio").isNull(), "no_audio")
        .when(col("transcript").isNull(), "no_transcript")
        .when(col("transcript.status") == "corrupt", "corrupt_transcript")
        .when(col("transcript.status") == "empty", "empty_transcript")
        .when(is_too_short(), "too_short")
        .when(col("audio.status") != "ok", "bad_audio")
        .otherwise("kept")
    )


def select_loaded_samples(matched: DataFrame) -> DataFrame:
    """Select the rows that have an audio file and a valid, non-empty transcript."""
    return matched.filter(
        col("audio").isNotNull() & (col("transcript.status") == "ok")
    ).select(
        "row_no",
        "recording_id",
        "speaker_id",
        col("audio.file_name").alias("audio_file"),
        "transcript.transcription",
        nanvl("duration", lit(None)).alias("duration"),
    )


def select_valid_samples(
    matched: DataFrame, min_seconds: float = MIN_SECONDS
) -> DataFrame:
    """Select loaded samples not listed as too short. Long ones are kept, as the feature window truncates them."""
    return select_loaded_samples(matched).filter(~is_too_short(min_seconds))


def find_transcript_rejects(matched: DataFrame) -> DataFrame:
    """Return the audio/transcript pairs rejected for an invalid transcript, with the `reason`."""
    return matched.filter(
        col("audio").isNotNull() & (col("transcript.status") != "ok")
    ).select(
        "row_no",
        "recording_id",
        col("transcript.file_name").alias("transcript_file"),
        "transcript.reason",
    )


def summarize_funnel(matched: DataFrame) -> DataFrame:
    """Return the row count and listed hours per outcome, with zeros for outcomes that have no rows."""
    seconds = when(col("duration") > 0, finite_or_null(col("duration")))

    def aggregate_stage(stage, name):
        has_outcome = col("outcome") == name
        return struct(
            lit(stage).alias("stage"),
            lit(name).alias("outcome"),
            count_if(has_outcome).alias("n_rows"),
            (total(when(has_outcome, seconds)) / SECONDS_PER_HOUR).alias(
                "listed_hours"
            ),
        )

    stages = array(
        *(aggregate_stage(stage, name) for stage, name in enumerate(OUTCOMES, start=1))
    )
    return (
        matched.withColumn("outcome", outcome())
        .agg(stages.alias("stages"))
        .select(inline("stages"))
    )


def count_split_sizes(
    matched: DataFrame, validation_fraction: float = VALIDATION_FRACTION
) -> DataFrame:
    """Return a single row with the loaded, valid, training and validation sample counts."""
    n_valid = count_if(col("outcome") == "kept")
    n_validation = validation_size(n_valid, validation_fraction)
    return matched.withColumn("outcome", outcome()).agg(
        count("*").alias("n_manifest"),
        count_if(col("outcome").isin(*LOADED_OUTCOMES)).alias("n_loaded"),
        n_valid.alias("n_valid"),
        (n_valid - n_validation).alias("n_train"),
        n_validation.alias("n_validation"),
        ceil_div(n_valid - n_validation, BATCH_SIZE).alias("n_train_batches"),
    )


def hours_by_speaker(matched: DataFrame) -> DataFrame:
    """Aggregate valid samples per speaker into sample, recording and word counts and listed hours."""
    seconds = finite_or_null(col("duration"))
    return (
        select_valid_samples(matched)
        .groupBy("speaker_id")
        .agg(
            count("*").alias("n_samples"),
            count_distinct("recording_id").alias("n_recordings"),
            count_if(seconds.isNull()).alias("n_no_duration"),
            (total(seconds) / SECONDS_PER_HOUR).alias("listed_hours"),
            F.sum(word_count(col("transcription"))).alias("n_words"),
        )
    )


def audit_durations(matched: DataFrame) -> DataFrame:
    """Compare listed and actual durations for pairs with valid audio, and flag rows the length filter misclassifies."""
    listed = finite_or_null(col("duration"))
    actual = col("audio.n_samples") / col("audio.sampling_rate")
    verdict = (
        when(is_too_short() & (actual >= MIN_SECONDS), "wrongly_dropped")
        .when(~is_too_short() & (actual < MIN_SECONDS), "wrongly_kept")
        .otherwise("right")
    )
    return matched.filter(
        col("transcript").isNotNull() & (col("audio.status") == "ok")
    ).select(
        "row_no",
        listed.alias("listed_seconds"),
        actual.alias("real_seconds"),
        (listed - actual).alias("gap_seconds"),
        verdict.alias("verdict"),
    )
