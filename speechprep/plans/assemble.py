"""Build the table of audio and transcript samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from speechprep.errors import InputError
from speechprep.functions.urls import WEB_PREFIX
from speechprep.operators.cache import match_files
from speechprep.operators.samples import select_loaded_samples, find_transcript_rejects
from speechprep.operators.transcripts import extract_transcripts
from speechprep.plans.download import download_corpus
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import checkpoint
from speechprep.sources.caches import Cache, FolderCache
from speechprep.sources.stores import ObjectStore
from speechprep.sources.tables import report_skipped, require_columns, write_table

SAMPLE_COLUMNS = ("row_no", "recording_id", "duration")
NO_PAIRS_MESSAGE = "no valid pair of audio and transcript is left; an audit of the cache shows how its files are named"


def match_cache(
    manifest: DataFrame,
    cache: Cache,
    with_headers: bool = True,
    join_segments: bool = False,
) -> DataFrame:
    """Join each manifest row's sample columns to its inspected `audio` and `transcript`. `speaker_id` is optional."""
    require_columns(manifest.columns, SAMPLE_COLUMNS, "the manifest")
    speaker_id = (
        col("speaker_id")
        if "speaker_id" in manifest.columns
        else lit(None).cast("bigint")
    )
    manifest_rows = manifest.select(*SAMPLE_COLUMNS, speaker_id.alias("speaker_id"))
    files = cache.inspect(manifest_rows, with_headers)
    transcripts = extract_transcripts(files.transcripts, join_segments)
    return match_files(
        manifest_rows, files.audio.unionByName(transcripts, allowMissingColumns=True)
    )


def write_rejected_transcripts(matched: DataFrame, report_dir: str) -> DataFrame:
    """Write the table `rejected_transcripts`."""
    return report_skipped(
        find_transcript_rejects(matched),
        f"{report_dir}/rejected_transcripts",
        "rejected transcripts",
    )


def assemble_samples(manifest: DataFrame, cache: Cache, report_dir: str) -> DataFrame:
    """Return the loaded samples without validating their audio, and report rejected transcripts.

    Raises `InputError` if there are no samples.
    """
    matched = checkpoint(match_cache(manifest, cache, with_headers=False))
    write_rejected_transcripts(matched, report_dir)
    samples = select_loaded_samples(matched)
    if samples.isEmpty():
        raise InputError(NO_PAIRS_MESSAGE)
    return samples


def download_and_assemble(
    manifest: DataFrame,
    store: ObjectStore,
    cache_folder: Folder,
    output_dir: str,
    web_prefix: str = WEB_PREFIX,
) -> DataFrame:
    """Download missing files and write the `samples` table. `is_new` flags samples added by this download."""
    cache = FolderCache(cache_folder)
    existing_samples = select_loaded_samples(
        match_cache(manifest, cache, with_headers=False)
    )
    existing_rows = checkpoint(
        existing_samples.select("row_no", lit(False).alias("is_new"))
    )
    download_corpus(manifest, store, cache_folder, output_dir, web_prefix)
    samples = assemble_samples(manifest, cache, output_dir)
    return write_table(
        samples.join(existing_rows, "row_no", "left").fillna({"is_new": True}),
        f"{output_dir}/samples",
    )
