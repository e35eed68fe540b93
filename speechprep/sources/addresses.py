"""Point lookups of large values in a Parquet table, without a full scan.

A row's address (`ADDRESS_COLUMNS`) is its data file and row index, which Spark provides without reading any values.
Rows are range-partitioned and sorted by address, so each task opens only the files and row groups it needs. The cost
scales with the data requested rather than the table size, and the values are never shuffled.
"""

import bisect
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from speechprep.operators.skew import num_tasks_for_files
from speechprep.runtime.batches import map_rows
from speechprep.runtime.folder import SUPPORTED_URI_PATTERN, open_uri
from speechprep.runtime.lineage import has_row_index, is_plain_scan, get_plan_operators
from speechprep.runtime.scratch import checkpoint, stage
from speechprep.runtime.session import parallelism

ADDRESS_COLUMNS = ("data_file", "data_row")

READ_BATCH_SIZE = 16
READ_BUFFER_BYTES = 2**20

# Arrow's memory pool retains freed buffers. Unless released, they grow to twice what the current page requires.
RELEASE_AFTER_BYTES = 4 * 2**20

# Each task decodes a row group from its start, so without a cap on tasks per file the cost is quadratic in file size.
RANGES_PER_FILE_OR_CORE = 4


def with_addresses(df: DataFrame) -> DataFrame:
    """Add `ADDRESS_COLUMNS`, staging `df` first unless its rows are stored unmodified in Parquet that tasks can open."""
    is_stored = has_row_index(df) and get_plan_operators(df) <= {"Filter"}
    stored_df = (
        df
        if is_stored and all(map(SUPPORTED_URI_PATTERN.match, df.inputFiles()))
        else stage(df, "addressed")
    )
    metadata = stored_df.metadataColumn("_metadata")
    return stored_df.withColumns(
        {"data_file": metadata.file_path, "data_row": metadata.row_index}
    )


def repartition_by_address(df: DataFrame, spread_by: str) -> DataFrame:
    """Range-partition rows evenly by `ADDRESS_COLUMNS` and sort them for sequential reads with a `ColumnCursor`.

    `spread_by` breaks ties between rows with the same address, so that a hot key is spread across several tasks.
    """
    df = df if is_plain_scan(df) else checkpoint(df)
    spark, (n_rows, n_files) = (
        df.sparkSession,
        df.agg(count("*"), count_distinct("data_file")).first(),
    )
    n_tasks = min(
        num_tasks_for_files(spark, n_rows),
        RANGES_PER_FILE_OR_CORE * max(n_files, parallelism(spark)),
    )
    return df.repartitionByRange(
        n_tasks, *ADDRESS_COLUMNS, spread_by
    ).sortWithinPartitions(*ADDRESS_COLUMNS)


def read_by_address(df: DataFrame, column: str, spread_by: str) -> DataFrame:
    """Apply `repartition_by_address`, then replace `ADDRESS_COLUMNS` with the source table's binary `column`."""
    sorted_df = repartition_by_address(df, spread_by)
    cursor = ColumnCursor(column)
    added_schema = f"{column} binary"
    return map_rows(
        sorted_df,
        lambda *address: {column: cursor.value(*address)},
        ADDRESS_COLUMNS,
        added_schema,
        ADDRESS_COLUMNS,
    )


class ColumnCursor:
    """Reads one Parquet column in small batches. Sorted lookups decode only the required row groups, once each."""

    def __init__(self, column: str):
        self.column, self._uri = column, None

    def value(self, uri: str, row_index: int) -> bytes | None:
        if uri != self._uri:
            self._open(uri)
        if not self._first <= row_index < self._group_end:
            self._enter_group(bisect.bisect_right(self._group_starts, row_index) - 1)
        while row_index >= self._first + len(self._held):
            self._first, self._held = (
                self._first + len(self._held),
                next(self._batches)[self.column],
            )
            self._decoded_bytes += self._held.nbytes
            if self._decoded_bytes >= RELEASE_AFTER_BYTES:
                self._release()
        return self._held[row_index - self._first].as_py()

    def _open(self, uri: str) -> None:
        self._uri, self._file = uri, pq.ParquetFile(
            open_uri(uri), buffer_size=READ_BUFFER_BYTES, pre_buffer=False
        )
        row_counts = (
            self._file.metadata.row_group(i).num_rows
            for i in range(self._file.num_row_groups)
        )
        self._group_starts = list(itertools.accumulate(row_counts, initial=0))
        self._first = self._group_end = 0

    def _enter_group(self, row_group: int) -> None:
        self._batches = self._file.iter_batches(
            READ_BATCH_SIZE, [row_group], [self.column], use_threads=False
        )
        (self._first, self._group_end), self._held = (
            self._group_starts[row_group : row_group + 2],
            (),
        )
        self._release()

    def _release(self) -> None:
        pa.default_memory_pool().release_unused()
        self._decoded_bytes = 0
