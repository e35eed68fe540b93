"""Match cached files to recordings.

Recording ids are parsed from the file names. A recording has at most four files, so they aggregate to one row
per recording without skew, and the manifest needs only one join regardless of duplicate ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    endswith,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    struct,
    when,
)

from speechprep.operators.skew import repartition_by_hash, salted_join
from speechprep.runtime.folder import is_safe_file_name

AUDIO, TRANSCRIPT = "audio", "transcript"

# File name suffixes that follow the recording id, as (standard, variant).
SUFFIXES = {
    AUDIO: (".wav", "_audio.wav"),
    TRANSCRIPT: ("_trans.json", "_transcription.json"),
}

USAGE_STATUSES = ("used", "unpaired", "shadowed", "unlisted")


def is_kind(kind: str) -> Column:
    """Check whether `file_name` ends with a suffix of the given kind (case-sensitive)."""
    standard, variant = SUFFIXES[kind]
    return col("file_name").endswith(standard) | col("file_name").endswith(variant)


def standard_name(recording_id: Column, kind: Column) -> Column:
    return concat(
        recording_id,
        when(kind == AUDIO, SUFFIXES[AUDIO][0]).otherwise(SUFFIXES[TRANSCRIPT][0]),
    )


def list_candidate_names(manifest: DataFrame, kind: str) -> DataFrame:
    """Return every distinct `file_name` under which the manifest's files of this kind may be cached."""
    names = array(*(concat("recording_id", lit(suffix)) for suffix in SUFFIXES[kind]))
    candidates = manifest.select(explode(names).alias("file_name")).filter(
        is_safe_file_name(col("file_name"))
    )
    return repartition_by_hash(candidates.distinct(), "file_name")


def parse_file_names(files: DataFrame) -> DataFrame:
    """Return one row per file and matching suffix, with the parsed `recording_id`, `kind` and suffix `rank`.

    `7_audio.wav` is both the variant name of recording `7` and the standard name of recording `7_audio`.
    """
    suffix_structs = [
        struct(
            lit(kind).alias("kind"),
            lit(rank).alias("rank"),
            lit(suffix).alias("suffix"),
        )
        for kind, suffixes in SUFFIXES.items()
        for rank, suffix in enumerate(suffixes)
    ]
    return (
        files.select("*", inline(array(*suffix_structs)))
        .filter(endswith("file_name", "suffix"))
        .withColumn(
            "recording_id", left("file_name", length("file_name") - length("suffix"))
        )
        .drop("suffix")
    )


def match_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Add each manifest row's preferred files as `audio` and `transcript` structs, or null if there is no match."""
    ranked_file = struct("rank", *files.columns)
    preferred_files = (
        F.min(when(col("kind") == kind, ranked_file)).alias(kind) for kind in SUFFIXES
    )
    files_by_recording = (
        parse_file_names(files).groupBy("recording_id").agg(*preferred_files)
    )
    return salted_join(
        manifest, files_by_recording, ["recording_id"], ["row_no"], "left"
    )


def locate_pairs(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return manifest rows with both an `audio_file` and a `transcript_file`, without validating their contents."""
    return (
        match_files(manifest, files.select("file_name"))
        .select(
            "row_no",
            "recording_id",
            col("audio.file_name").alias("audio_file"),
            col("transcript.file_name").alias("transcript_file"),
        )
        .filter(col("audio_file").isNotNull() & col("transcript_file").isNotNull())
    )


def audit(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each manifest row's audio file as 'match', 'variant' or 'missing'."""
    rank = col("audio.rank")
    return match_files(
        manifest, files.filter(is_kind(AUDIO)).select("file_name")
    ).select(
        "row_no",
        "recording_id",
        standard_name(col("recording_id"), lit(AUDIO)).alias("expected_name"),
        when(rank == 0, "match")
        .when(rank > 0, "variant")
        .otherwise("missing")
        .alias("status"),
        col("audio.file_name").alias("found_name"),
    )


def summarize_audit(audited: DataFrame, files: DataFrame) -> DataFrame:
    """Return a single row with file counts, an example audio file name, and audited row counts by status."""
    combined = files.select("file_name").unionByName(
        audited.select("status"), allowMissingColumns=True
    )
    return combined.agg(
        count("file_name").alias("n_files"),
        count_if(is_kind(AUDIO)).alias("n_wav"),
        F.min(when(is_kind(AUDIO), col("file_name"))).alias("example_file"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in ("match", "variant", "missing")
        ),
    )


def classify_file_usage(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Add a `status` to each file: the first of `USAGE_STATUSES` that applies across the manifest's recordings."""
    window = Window.partitionBy("recording_id")
    best_audio_rank, best_transcript_rank = (
        F.min(when(col("kind") == kind, col("rank"))).over(window)
        for kind in (AUDIO, TRANSCRIPT)
    )
    is_preferred = col("rank") == when(col("kind") == AUDIO, best_audio_rank).otherwise(
        best_transcript_rank
    )
    status_index = (
        when(
            is_preferred
            & best_audio_rank.isNotNull()
            & best_transcript_rank.isNotNull(),
            USAGE_STATUSES.index("used"),
        )
        .when(is_preferred, USAGE_STATUSES.index("unpaired"))
        .otherwise(USAGE_STATUSES.index("shadowed"))
    )
    referenced_files = (
        parse_file_names(files.select("file_name"))
        .join(manifest.select("recording_id").distinct(), "recording_id")
        .select("file_name", status_index.alias("usage"))
        .groupBy("file_name")
        .agg(F.min("usage").alias("usage"))
    )
    status = coalesce(get(lit(list(USAGE_STATUSES)), col("usage")), lit("unlisted"))
    return files.join(referenced_files, "file_name", "left").select(
        *files.columns, status.alias("status")
    )
