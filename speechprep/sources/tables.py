"""Corpus schemas and helpers for reading and writing Parquet tables."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from speechprep.errors import InputError
from speechprep.runtime.folder import entries, hadoop_path
from speechprep.runtime.session import settings
from speechprep.sources.commits import commit, draft_in, has_pending_commit, split_path

log = logging.getLogger(__name__)

SCHEMAS = {
    "manifest": (
        "row_no bigint, recording_id string, speaker_id bigint, rec_url_gcp string, "
        "transcription_url_gcp string, duration double"
    ),
    "sheet_exports": "file_name string, exported_at timestamp, content string",
    "bucket_objects": "bucket_name string, object_path string, content binary",
    "cache_files": "file_name string, modified_at timestamp, content binary",
    "eval_utterances": (
        "utterance_id bigint, lang string, split string, gender string, raw_transcription string, "
        "audio struct<samples: array<float>, sampling_rate: int>"
    ),
    "test_predictions": (
        "prediction_id bigint, model string, utterance_id bigint, hypothesis string, decoded_at timestamp"
    ),
    "val_predictions": (
        "run_id bigint, step bigint, row_no bigint, pred_ids array<int>, label_ids array<int>, "
        "logged_at timestamp"
    ),
    "trainer_log": "entry_id bigint, run_id bigint, step bigint, loss double, wer double, logged_at timestamp",
    "vocab": "token string, token_id bigint, is_special boolean",
}

# Waveform and spectrogram rows are about 1 MB and unique, so disable dictionary encoding and check page sizes often.
# Readers load at most one row group at a time, so small row groups bound their memory use regardless of their config.
SIGNAL_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
    "parquet.block.size": str(8 * 2**20),
    "parquet.block.row.count.limit": "256",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Waveforms are twice the size of their spectrograms and, unlike them, benefit from a wider zstd match search.
WAVEFORM_OPTIONS = SIGNAL_OPTIONS | {
    "parquet.compression.codec.zstd.level": "5",
    "parquet.page.size": str(4 * 2**20),
}

# Match Spark's output files and their checksums, and the staging directories left by an incomplete write.
TABLE_FILE_PATTERN = re.compile(
    r"\.?(_SUCCESS|part-\d+-[0-9a-f-]{36}[\w.-]*\.parquet)(\.crc)?"
)
STAGING_DIR_PATTERN = re.compile(r"_temporary|\.spark-staging-[0-9a-f-]{36}")

MAX_LOGGED_EXAMPLES = 5


def require_columns(
    columns: Sequence[str], required: Sequence[str], description: str
) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(
            f"{description} lacks the columns {missing}; it has {list(columns)}"
        )


def read_validated_table(
    spark: SparkSession, path: str, required: Sequence[str], description: str
) -> DataFrame:
    """Read an upstream table, raising `InputError` if it is missing, has a pending commit or lacks required columns."""
    if has_pending_commit(spark, path):
        raise InputError(
            f"cannot read {description} at {path}: the job that writes it has not finished"
        )
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(
            f"cannot read {description} at {path}: {error.getCondition()}"
        ) from error
    require_columns(df.columns, required, description)
    return df


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Commit `df` to `path` and read it back. Overwrite an existing table, but fail if `path` has unrelated files."""
    spark = df.sparkSession
    _validate_output_path(spark, path, partition_by)
    with draft_in(spark, split_path(spark, path)[0]) as staging_dir:
        df.write.options(**options).parquet(staging_dir, partitionBy=list(partition_by))
        commit(spark, {path: staging_dir})
    return spark.read.schema(df.schema).parquet(path)


def write_tables(
    df: DataFrame, folder: str, split_by: str, names: Mapping[str, str], **options: str
) -> DataFrame:
    """Like `write_table`, but write multiple tables in a single pass and commit, and read back their union.

    `names` maps every possible value of the `split_by` column to a table name in `folder`. Values must be plain words.
    """
    spark = df.sparkSession
    paths = {value: f"{folder}/{name}" for value, name in names.items()}
    for path in paths.values():
        _validate_output_path(spark, path, ())
    table_key = when(col(split_by).isin(*names), col(split_by)).otherwise(
        raise_error(f"a row's {split_by} names no table")
    )
    # Keeping one writer open per table saves tasks from sorting their rows by table.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(names) + 1)}
    with draft_in(spark, folder) as staging_dir, settings(spark, writer_conf):
        df.withColumn("_table", table_key).write.options(**options).parquet(
            staging_dir, partitionBy="_table"
        )
        staged_paths = {
            path: f"{staging_dir}/_table={value}" for value, path in paths.items()
        }
        for partition_dir in staged_paths.values():
            file_system, partition_path = hadoop_path(spark, partition_dir)
            if not file_system.exists(partition_path):
                df.limit(0).write.parquet(partition_dir)
        commit(spark, staged_paths)
    return spark.read.schema(df.schema).parquet(*paths.values())


def _validate_output_path(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    file_system, target = hadoop_path(spark, path)
    if (
        file_system.isFile(target)
        or file_system.exists(target)
        and not _is_table(spark, path, partition_by)
    ):
        raise InputError(
            f"{path} holds other files than those of a table; choose another output folder"
        )


def _is_table(spark: SparkSession, path: str, partition_by: Sequence[str]) -> bool:
    """Return whether `path` contains only Spark output for a table with the given partition columns."""

    def is_table_entry(name: str, is_dir: bool) -> bool:
        if is_dir and partition_by and name.startswith(f"{partition_by[0]}="):
            return _is_table(spark, f"{path}/{name}", partition_by[1:])
        return bool(
            (STAGING_DIR_PATTERN if is_dir else TABLE_FILE_PATTERN).fullmatch(name)
        )

    return all(is_table_entry(*entry) for entry in entries(spark, path))


def report_skipped(skipped_df: DataFrame, path: str, description: str) -> DataFrame:
    """Write the skipped rows to a table and log its path, row count and a few examples."""
    report_df = write_table(skipped_df, path)
    if log.isEnabledFor(logging.INFO) and (
        examples := report_df.take(MAX_LOGGED_EXAMPLES)
    ):
        log.info(
            "%d %s are listed in %s, such as:", report_df.count(), description, path
        )
        for example in examples:
            log.info("  %s", example.asDict())
    return report_df
