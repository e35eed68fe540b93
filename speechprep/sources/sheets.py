"""CSV readers and writers for manifests and results."""

import posixpath
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
)

from speechprep.errors import InputError
from speechprep.functions.cells import NULL_MARKERS, parse_double, null_if_missing
from speechprep.operators.exports import REQUIRED_COLUMNS
from speechprep.operators.numbering import number_rows
from speechprep.runtime.folder import SUPPORTED_URI_PATTERN, Folder, open_uri
from speechprep.runtime.lineage import get_scan_size_bytes
from speechprep.runtime.scratch import checkpoint, create_scratch_dir
from speechprep.sources.csv_parts import BLOCK_BYTES, copy_parts, plan_parts
from speechprep.sources.tables import require_columns

TEXT_COLUMNS = ("recording_id", "speaker_id", "rec_url_gcp", "transcription_url_gcp")

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A null sentinel that never occurs in the data stops the reader from parsing quoted empty strings as null.
READ_OPTIONS = {
    **DIALECT,
    "header": "true",
    "multiLine": "true",
    "nullValue": "\0null\0",
}

# File extensions that Spark treats as compressed. These files are not seekable.
COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_manifest(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = NULL_MARKERS,
    multiline: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the recording manifest from a CSV file or a directory of part files, which must have the same header.

    Columns are resolved by name, IDs remain strings, and values listed in `missing` become null. If there is no
    `row_no` column, rows are numbered from 1 in file order. Files larger than `block_bytes` are first split at record
    boundaries for parallel reads. `multiline=False` skips that step, but is only safe if no field contains a newline.
    """
    reader = spark.read.options(**READ_OPTIONS).options(
        multiLine=multiline, enforceSchema=False
    )
    try:
        raw_df = reader.csv(path)
    except AnalysisException as error:
        raise InputError(
            f"cannot read the manifest at {path}: {error.getCondition()}"
        ) from error
    require_columns(raw_df.columns, REQUIRED_COLUMNS, f"the manifest at {path}")
    if multiline and get_scan_size_bytes(raw_df) > block_bytes:
        raw_df = reader.csv(split_large_csv_files(spark, path, block_bytes))

    def get_column_or_null(name):
        return (
            null_if_missing(col(name), missing)
            if name in raw_df.columns
            else lit(None).cast("string")
        )

    value_cols = [get_column_or_null(name).alias(name) for name in TEXT_COLUMNS]
    value_cols.append(
        parse_double(get_column_or_null("duration"), allow_infinite=True).alias(
            "duration"
        )
    )
    # Both branches parse the CSV exactly once, here. Spark validates each part's header when it opens the file.
    try:
        if "row_no" in raw_df.columns:
            return checkpoint(raw_df.select(col("row_no").cast("bigint"), *value_cols))
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        keyed_df = raw_df.select(sort_key.alias("place"), *value_cols)
        return number_rows(keyed_df, ["place"]).select(
            (col("position") + 1).alias("row_no"), *keyed_df.columns[1:]
        )
    except Py4JJavaError as error:
        if "CSV header" not in str(error):
            raise
        raise InputError(
            f"the parts of the manifest at {path} differ in their headers"
        ) from error


def split_large_csv_files(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> str:
    """Split the CSV files at `path` into parts of roughly `block_bytes`, in record order, and return their directory.

    Return `path` unchanged if no file exceeds `block_bytes`, any file is compressed or otherwise not seekable, or the
    input has partition columns.
    """
    listing_df = spark.read.format("binaryFile").load(path)
    files_df = listing_df.select(
        col("_metadata.file_path").alias("file_name"), col("length").alias("n_bytes")
    )
    is_seekable = col("file_name").rlike(f"^{SUPPORTED_URI_PATTERN.pattern}") & ~col(
        "file_name"
    ).rlike(COMPRESSED_FILE_PATTERN)
    (should_split,) = files_df.agg(
        bool_and(is_seekable) & (F.max("n_bytes") > block_bytes)
    ).first()
    if not should_split or listing_df.columns[-1] != "content":
        return path
    parts_df = number_rows(
        plan_parts(files_df, open_uri, block_bytes), ["file_name", "start"]
    )
    folder = Folder.at(spark, create_scratch_dir(spark, "sheet-parts"))
    copy_parts(
        parts_df.withColumn("part_name", format_string("part-%012d.csv", "position")),
        open_uri,
        folder.write,
    )
    return folder.path


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a new directory of CSV part files that round-trips losslessly through `read_manifest(..., missing=())`."""
    manifest.write.options(**DIALECT).csv(path, header=True)


def write_result_sheet(
    results_df: DataFrame, header: Sequence[str], path: str
) -> DataFrame:
    """Write comparison results, one row per model, to a single CSV file and return a DataFrame that reads it back."""
    spark = results_df.sparkSession
    csv_rows = results_df.select(to_csv(struct("*"), DIALECT)).collect()
    text = "".join(
        f"{line}\n" for line in [",".join(header), *(row[0] for row in csv_rows)]
    )
    parent, name = posixpath.split(path)
    Folder.at(spark, parent or ".").create().publish(name, text.encode())
    return spark.read.schema(results_df.schema).options(**READ_OPTIONS).csv(path)
