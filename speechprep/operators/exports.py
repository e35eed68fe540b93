"""Parse and merge CSV exports of the manifest sheet, given as whole files in rows of `file_name` and `content`.

Spark's CSV reader applies one header to all files, skips empty files and does not report a record's cell count.
Exports vary in exactly these ways, so each is split into records with column expressions and keeps its own header.

A large file may span several rows, each with the header and a `records_before` offset; see `csv_parts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lit,
    nanvl,
    posexplode_outer,
    struct,
    transform,
    when,
)

from speechprep.functions.cells import (
    cells,
    parse_double,
    null_if_missing,
    records,
    unquote,
)
from speechprep.functions.numbers import floor_div
from speechprep.functions.structs import expand_struct_once

REQUIRED_COLUMNS = ("recording_id", "rec_url_gcp", "transcription_url_gcp", "duration")

# The task that reads a whole file splits it into records, which are then repartitioned in blocks for parsing.
RECORDS_PER_BLOCK = 2000

CURRENT_SCHEMA = (
    "recording_id string, rec_url_gcp string, transcription_url_gcp string, duration double, "
    "origin struct<exported_at: timestamp, file_name: string, record_no: bigint>, in_manifest boolean"
)


def _parse_header(exports: DataFrame) -> DataFrame:
    """Replace `content` with `records`, the header's `n_columns`, and `places` (required column indices, or -1)."""
    header = transform(cells(coalesce(get("records", 0), lit(""))), unquote)
    indices = transform(
        lit(list(REQUIRED_COLUMNS)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    return (
        exports.withColumn("records", records(col("content").cast("string")))
        .withColumn("header", header)
        .withColumns({"places": indices, "n_columns": array_size("header")})
        .drop("content", "header")
    )


def _parse_records(exports: DataFrame) -> DataFrame:
    """Return one row per record with the required columns' values. Record 0 is the header or an empty file."""
    file_columns = exports.drop("content", "records_before").columns
    record_no = col("record_no")
    raw_records = _parse_header(exports).select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    if "records_before" in exports.columns:
        raw_records = raw_records.withColumn(
            "record_no", when(record_no > 0, record_no + col("records_before"))
        )
    else:
        raw_records = raw_records.drop("records").repartition(
            "file_name", floor_div(record_no, RECORDS_PER_BLOCK)
        )
    parsed_record = struct(
        transform(
            "places", lambda index: null_if_missing(unquote(get("cells", index)))
        ).alias("values"),
        (array_size("cells") != col("n_columns")).alias("is_ragged"),
    )
    return (
        raw_records.withColumn("cells", cells(col("record")))
        .select(*file_columns, "record_no", "places", expand_struct_once(parsed_record))
        .withColumns(
            {name: get("values", index) for index, name in enumerate(REQUIRED_COLUMNS)}
        )
        .withColumn("duration", parse_double(col("duration")))
        .withColumn("record_no", coalesce("record_no", lit(0)).cast("bigint"))
        .drop("values")
    )


def _has_required_columns() -> Column:
    return array_min("places") >= 0


def _missing_columns() -> Column:
    return F.filter(
        lit(list(REQUIRED_COLUMNS)), lambda _, i: get("places", i) < 0
    ).alias("missing_columns")


def find_rejected_exports(exports: DataFrame) -> DataFrame:
    """Return `file_name` and `missing_columns` for files that lack required columns. Only header cells are parsed."""
    headers = _parse_header(exports).select(
        "file_name", expand_struct_once(struct("places"))
    )
    return headers.filter(~_has_required_columns()).select(
        "file_name", _missing_columns()
    )


def scan_exports(exports: DataFrame) -> DataFrame:
    """Return typed records from the files that have all required columns, numbered from 1 within each file."""
    return (
        _parse_records(exports)
        .filter(_has_required_columns() & (col("record_no") > 0))
        .drop("places", "is_ragged")
    )


def check_exports(exports: DataFrame) -> DataFrame:
    """Report each file's missing columns and the number of records that are ragged or lack an id or a duration."""
    is_data_record = col("record_no") > 0
    n_records = count_if(is_data_record)
    status = (
        when(~_has_required_columns(), "missing_columns")
        .when(n_records == 0, "no_records")
        .otherwise("ok")
    )

    def count_nulls(col_name):
        return when(
            _has_required_columns(), count_if(is_data_record & col(col_name).isNull())
        )

    return (
        _parse_records(exports)
        .groupBy("file_name", "places")
        .agg(
            status.alias("status"),
            _missing_columns(),
            n_records.alias("n_records"),
            count_if(is_data_record & col("is_ragged")).alias("n_ragged"),
            count_nulls("recording_id").alias("n_no_id"),
            count_nulls("duration").alias("n_no_duration"),
        )
        .drop("places")
    )


def _get_latest_versions(versions: DataFrame, origin: Column) -> DataFrame:
    version = struct(origin.alias("origin"), *REQUIRED_COLUMNS[1:])
    latest = (
        versions.dropna(subset="recording_id")
        .groupBy("recording_id")
        .agg(F.max(version).alias("latest"))
    )
    return latest.select("recording_id", "latest.*")


def get_current_rows(manifest: DataFrame) -> DataFrame:
    """Return the last manifest row per recording, in `CURRENT_SCHEMA`.

    Its `origin` has a null timestamp, so any export takes precedence.
    """
    origin = struct(
        lit(None).cast("timestamp").alias("exported_at"),
        lit(None).cast("string").alias("file_name"),
        col("row_no").alias("record_no"),
    )
    return _get_latest_versions(manifest, origin).withColumns(
        {"duration": nanvl("duration", lit(None)), "in_manifest": lit(True)}
    )


def get_rows_to_upsert(current: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the rows from `exports` to upsert into the `current` manifest.

    A record is included only if its origin is later than that of the stored row, so merging exports is
    idempotent and order-independent.
    """
    stored = current.select(
        "recording_id", col("origin").alias("stored_origin"), "in_manifest"
    )
    return (
        _get_latest_versions(
            scan_exports(exports), struct("exported_at", "file_name", "record_no")
        )
        .join(stored, "recording_id", "left")
        .filter(col("stored_origin").isNull() | (col("origin") > col("stored_origin")))
        .fillna({"in_manifest": False})
        .drop("stored_origin")
    )


def add_lineage(current: DataFrame) -> DataFrame:
    """Return the current manifest with each row's `source` and merge `action` ('kept', 'updated' or 'inserted')."""
    file_name = col("origin.file_name")
    action = (
        when(file_name.isNull(), "kept")
        .when(col("in_manifest"), "updated")
        .otherwise("inserted")
    )
    return current.select(
        *REQUIRED_COLUMNS,
        coalesce(file_name, lit("manifest")).alias("source"),
        action.alias("action")
    )
