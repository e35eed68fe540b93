"""Distributed reads and writes of whole files in flat directories.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`, and Spark has no sink that
writes one named file per row. A cache directory needs all of these, so file names are handled as ordinary rows and
each task opens the files in its own partition. File contents are therefore read last and never shuffled.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession

from speechprep.functions.wav import read_header
from speechprep.operators.audio import HEADER_SCHEMA, describe_format
from speechprep.runtime.batches import map_rows
from speechprep.runtime.folder import Folder
from speechprep.sources.addresses import ADDRESS_COLUMNS, ColumnCursor
from speechprep.sources.listing import list_files

CHECKSUM_BLOCK_BYTES = 4 * 2**20


def with_size(names_df: DataFrame, folder: Folder) -> DataFrame:
    """Add `n_bytes` for each `file_name` without listing the directory. It is null for missing files."""
    return map_rows(
        names_df,
        lambda name: {"n_bytes": folder.size(name)},
        ["file_name"],
        "n_bytes bigint",
    )


def with_checksum(names_df: DataFrame, folder: Folder) -> DataFrame:
    """Add `n_bytes` and `sha256` for each `file_name` in `folder`. Values that cannot be read are null."""

    def compute_checksum(name):
        if (n_bytes := folder.size(name)) is None:
            return {}
        try:
            with folder.open(name) as source:
                digest, n_read, size = hashlib.sha256(), 0, source.size()
                while block := source.read(min(CHECKSUM_BLOCK_BYTES, size - n_read)):
                    digest.update(block)
                    n_read += len(block)
        except PermissionError:
            return {"n_bytes": n_bytes}
        return {"n_bytes": n_read, "sha256": digest.hexdigest()}

    return map_rows(
        names_df, compute_checksum, ["file_name"], "n_bytes bigint, sha256 string"
    )


def read_files(names_df: DataFrame, folder: Folder) -> DataFrame:
    """Add `content` for each `file_name` that exists in `folder`. It is null if access is denied."""

    def read_content(name):
        if folder.size(name) is None:
            return None
        try:
            return {"content": folder.read(name)}
        except PermissionError:
            return {}

    return map_rows(names_df, read_content, ["file_name"], "content binary")


def read_formats(names_df: DataFrame, folder: Folder) -> DataFrame:
    """Add the `HEADER_SCHEMA` columns for each `file_name` that exists in `folder`, without reading audio samples."""

    def read_format(name):
        if folder.size(name) is None:
            return None
        try:
            with folder.open(name) as source:
                return describe_format(read_header(source))
        except PermissionError:
            return describe_format(None)

    return map_rows(names_df, read_format, ["file_name"], HEADER_SCHEMA)


def scan_folder(
    spark: SparkSession, folder: Folder, name_filter: Column | None = None
) -> DataFrame:
    """Return `file_name` and `content` for the files in `folder`, opening only those that match `name_filter`."""
    names_df = list_files(spark, folder)
    return read_files(
        names_df if name_filter is None else names_df.filter(name_filter), folder
    )


def write_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's `content` to its `file_name`, and replace the content with `n_bytes` or an `error`.

    Existing files are skipped and count as written, so task retries are idempotent. Rows without content pass
    through. Rows may reference their content by `ADDRESS_COLUMNS` instead. The same worker then reads and writes each
    file, so a task needs no second worker and never buffers a batch of file contents.
    """
    cursor = ColumnCursor("content")

    def write_file(name, content):
        if content is None:
            return {}
        try:
            if folder.size(name) is None:
                folder.publish(name, content)
        except OSError as error:
            if folder.size(name) is None:
                return {"error": str(error)}
        return {"n_bytes": folder.size(name)}

    def copy_from_address(name, data_file, data_row):
        return (
            {}
            if data_file is None
            else write_file(name, cursor.value(data_file, data_row))
        )

    write_fn, source_cols = (
        (write_file, ["content"])
        if "content" in files_df.columns
        else (copy_from_address, ADDRESS_COLUMNS)
    )
    return map_rows(
        files_df,
        write_fn,
        ["file_name", *source_cols],
        "n_bytes bigint, error string",
        drop=source_cols,
    )
