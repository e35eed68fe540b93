"""Queries over the manifest, its spreadsheet exports and its URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechprep.functions.urls import repair_url
from speechprep.operators import exports, transfers
from speechprep.plans.manifest import StoredManifest, scan_export_folder
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.snapshot import Snapshot


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of CSV exports into one typed table, parsing common missing-value markers as null."""
    work_dir = create_scratch_dir(spark, "exports")
    export_folder = Snapshot(spark, data_dir).unpack_files(
        "sheet_exports", f"{work_dir}/exports"
    )
    return scan_export_folder(spark, export_folder, work_dir)


def manifest_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export, checking for missing columns, no records, ragged records and unparsable values."""
    return exports.check_exports(Snapshot(spark, data_dir)["sheet_exports"])


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer exports into a stored manifest that has one current row per recording."""
    corpus = Snapshot(spark, data_dir)
    stored_manifest = StoredManifest(spark, create_scratch_dir(spark, "manifest"))
    stored_manifest.start_from(corpus["manifest"])
    stored_manifest.merge(corpus["sheet_exports"])
    return stored_manifest.read()


def url_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair both URLs of each row by converting HTTPS URLs to `gs://` and updating the legacy folder name."""
    return Snapshot(spark, data_dir)["manifest"].select(
        "row_no",
        repair_url(col("rec_url_gcp")).alias("rec_url"),
        repair_url(col("transcription_url_gcp")).alias("transcription_url"),
    )


def object_url_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw URL into a bucket and object path, or report the parse error."""
    return transfers.parse_manifest_urls(Snapshot(spark, data_dir)["manifest"]).drop(
        "recording_id", "raw_url"
    )


def url_repair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the URLs in each bucket that the repair fixes, breaks or leaves unreachable."""
    corpus = Snapshot(spark, data_dir)
    return transfers.measure_url_repair_gain(
        corpus["manifest"], corpus.store().readable()
    )
