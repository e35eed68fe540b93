"""Incrementally update a stored manifest from newer sheet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechprep.operators import exports as sheet
from speechprep.runtime.folder import Folder
from speechprep.sources.csv_parts import BLOCK_BYTES, plan_parts, read_parts
from speechprep.sources.files import with_size
from speechprep.sources.listing import list_files
from speechprep.sources.tables import report_skipped
from speechprep.sources.versioned import KeyedTable


def scan_export_folder(
    spark: SparkSession, folder: Folder, report_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the records of all exports in a folder. Files with missing columns are reported in `refused_files`.

    Files larger than `block_bytes` are split across tasks, and file contents are never shuffled.
    """
    parts = plan_parts(
        with_size(list_files(spark, folder), folder).dropna(), folder.open, block_bytes
    )
    rejected_exports = sheet.find_rejected_exports(
        read_parts(parts.filter(col("start") == 0), folder.open)
    )
    report_skipped(rejected_exports, f"{report_dir}/refused_files", "refused exports")
    return sheet.scan_exports(read_parts(parts, folder.open))


class StoredManifest:
    """A table with one current row per recording."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, sheet.CURRENT_SCHEMA, ["recording_id"])

    def start_from(self, manifest: DataFrame) -> None:
        """Initialize the table with the last row of each recording. No-op if it is already initialized."""
        self._table.upsert(sheet.get_current_rows(manifest), version=0)

    def merge(self, exports: DataFrame) -> None:
        """Upsert only the records in `exports` that are newer than the stored rows."""
        self._table.upsert(sheet.get_rows_to_upsert(self._table.read(), exports))

    def read(self) -> DataFrame:
        return sheet.add_lineage(self._table.read())
