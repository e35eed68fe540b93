"""Queries that plan and run downloads from the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechprep.operators import transfers
from speechprep.plans import assemble, download, repair
from speechprep.runtime.folder import Folder, is_safe_file_name
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.files import with_checksum
from speechprep.sources.snapshot import Snapshot


def transfer_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each recording's two download tasks with their target cache file and repaired URL."""
    return transfers.build_transfer_tasks(Snapshot(spark, data_dir)["manifest"])


def transfer_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct files pending download with their candidate URLs."""
    return transfers.find_pending_files(
        transfer_tasks(spark, data_dir), Snapshot(spark, data_dir)["cache_files"]
    )


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a download and report how many files would be ready and how many bytes would be transferred."""
    corpus = Snapshot(spark, data_dir)
    tasks = transfer_tasks(spark, data_dir)
    requests = transfers.deduplicate_requests(tasks).filter(
        is_safe_file_name(col("file_name"))
    )
    available = corpus.store().available(requests)
    return transfers.summarize_outcomes(
        transfers.resolve_task_outcomes(tasks, corpus.cache_listing(), available)
    )


def _download(spark: SparkSession, data_dir: str) -> download.DownloadReport:
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "download")
    manifest, cache = corpus.unpack(work_dir)
    return download.download_corpus(manifest, corpus.store(), cache, work_dir)


def download_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the manifest's files that are missing from the cache folder and return each task's outcome."""
    return _download(spark, data_dir).outcomes


def download_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download and list permanently failed tasks with their cause and any later row that recovered the file."""
    return _download(spark, data_dir).failed_urls


def download_and_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download missing cache files, then build the sample table and flag the newly added samples."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "assemble")
    cache = corpus.unpack_files("cache_files", f"{work_dir}/cache")
    return assemble.download_and_assemble(
        corpus["manifest"], corpus.store(), cache, work_dir
    ).drop("speaker_id")


def object_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each raw URL into a separate file and return the downloaded file's size and checksum."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "fetch")
    target_folder = Folder.at(spark, f"{work_dir}/objects")
    outcomes = download.fetch_objects(
        corpus["manifest"], corpus.store(), target_folder, work_dir
    )
    return with_checksum(outcomes.drop("raw_url"), target_folder).drop("file_name")


def cache_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace corrupt cache files with valid copies from the object store and report unrecoverable files."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "repair")
    manifest, cache = corpus.unpack(work_dir)
    return repair.repair_cache(
        manifest,
        corpus.store(),
        cache,
        Folder.at(spark, f"{work_dir}/quarantine"),
        work_dir,
    )
