"""Streaming jobs, backfilled from a snapshot in several batches with a restart after each."""

from pyspark.sql import DataFrame, SparkSession

from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.files import with_checksum
from speechprep.sources.snapshot import Snapshot
from speechprep.streaming.backfill import backfill
from speechprep.streaming.downloads import Downloader, WorkList
from speechprep.streaming.landings import (
    AudioFeatures,
    CacheProgress,
    PairsReady,
    TranscriptLabels,
)
from speechprep.streaming.training import RunProgress, ValidationScores


def stream_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build download tasks from the manifest stream, deduplicated by file name."""
    return backfill(
        WorkList(spark, create_scratch_dir(spark, "tasks")),
        Snapshot(spark, data_dir)["manifest"],
        "row_no",
    )


def stream_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download files to the cache as manifest rows arrive and return the newly added files."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "downloader")
    cache_dir = snapshot.unpack_files("cache_files", f"{work_dir}/cache")
    job = Downloader(spark, work_dir, snapshot.store(), cache_dir)
    return with_checksum(
        backfill(job, snapshot["manifest"], "row_no").drop("n_bytes"), cache_dir
    )


def stream_cache_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track download progress as file and byte counts per hour and file kind."""
    job = CacheProgress(spark, create_scratch_dir(spark, "progress"))
    return backfill(job, Snapshot(spark, data_dir)["cache_files"], "modified_at")


def stream_pairs_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recordings whose audio and transcript files have both arrived, in either order."""
    snapshot = Snapshot(spark, data_dir)
    job = PairsReady(spark, create_scratch_dir(spark, "pairs"), snapshot["manifest"])
    return backfill(job, snapshot["cache_files"].drop("content"), "modified_at")


def stream_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and tokenize transcripts as they arrive, quarantining invalid files."""
    snapshot = Snapshot(spark, data_dir)
    job = TranscriptLabels(
        spark, create_scratch_dir(spark, "labels"), snapshot.tokenizer()
    )
    return backfill(job, snapshot["cache_files"], "modified_at")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-mel features once for each incoming audio file."""
    job = AudioFeatures(spark, create_scratch_dir(spark, "features"))
    return backfill(job, Snapshot(spark, data_dir)["cache_files"], "modified_at").drop(
        "features"
    )


def stream_validation_wer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each evaluation's WER, handling late and duplicate token predictions."""
    snapshot = Snapshot(spark, data_dir)
    job = ValidationScores(
        spark, create_scratch_dir(spark, "scores"), snapshot.tokenizer()
    )
    return backfill(job, snapshot["val_predictions"], "logged_at")


def stream_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's progress and best saved checkpoint from the log stream, including resumed runs."""
    job = RunProgress(spark, create_scratch_dir(spark, "runs"))
    return backfill(job, Snapshot(spark, data_dir)["trainer_log"], "logged_at")
