"""Queries on transcripts and on samples built by joining the manifest to the cache."""

from pyspark.sql import DataFrame, SparkSession

from speechprep.operators import samples, transcripts
from speechprep.operators.cache import TRANSCRIPT, is_kind
from speechprep.plans.assemble import (
    SAMPLE_COLUMNS,
    assemble_samples,
    write_rejected_transcripts,
    match_cache,
)
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.files import scan_folder
from speechprep.sources.snapshot import Snapshot
from speechprep.sources.tables import read_validated_table


def _load_matched_manifest(
    spark: SparkSession, data_dir: str, with_headers: bool = False
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return match_cache(snapshot["manifest"], snapshot.cache(), with_headers)


def transcript_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract transcript text from cached JSON files, flagging corrupt and empty transcripts."""
    cache_dir = Snapshot(spark, data_dir).unpack_files(
        "cache_files", create_scratch_dir(spark, "cache")
    )
    return transcripts.extract_transcripts(
        scan_folder(spark, cache_dir, is_kind(TRANSCRIPT))
    ).drop("reason")


def transcript_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each transcript's segments and count the words lost by using only the first segment."""
    return transcripts.all_segments(Snapshot(spark, data_dir)["cache_files"])


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize transcripts to Unicode NFC, lowercase and single spaces."""
    valid_transcripts = transcripts.extract_valid_transcripts(
        Snapshot(spark, data_dir)["cache_files"]
    )
    return transcripts.normalize_transcripts(valid_transcripts).select(
        "file_name", "normalized", "changed"
    )


def transcript_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid transcripts, recording the rejection reason so the files can be fixed."""
    return write_rejected_transcripts(
        _load_matched_manifest(spark, data_dir), create_scratch_dir(spark, "rejects")
    )


def training_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sample table (audio file, text, duration, ID). Raise if columns are missing or it is empty."""
    snapshot = Snapshot(spark, data_dir)
    manifest = read_validated_table(
        spark, snapshot.path("manifest"), SAMPLE_COLUMNS, "the manifest"
    )
    return assemble_samples(
        manifest, snapshot.cache(), create_scratch_dir(spark, "samples")
    ).drop("speaker_id")


def valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples that have text, excluding those with a manifest duration under one second."""
    return samples.select_valid_samples(_load_matched_manifest(spark, data_dir)).drop(
        "speaker_id"
    )


def sample_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manifest rows dropped at each stage and those retained for training."""
    return samples.summarize_funnel(
        _load_matched_manifest(spark, data_dir, with_headers=True)
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, valid, training and validation samples without computing features."""
    return samples.count_split_sizes(
        _load_matched_manifest(spark, data_dir, with_headers=True)
    )


def corpus_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid samples by speaker into total hours and sample, recording and word counts."""
    return samples.hours_by_speaker(_load_matched_manifest(spark, data_dir))


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manifest and actual durations to find samples misclassified by the one-second filter."""
    return samples.audit_durations(
        _load_matched_manifest(spark, data_dir, with_headers=True)
    )
