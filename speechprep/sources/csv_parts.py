"""Split large multiline CSV files at record boundaries so that they can be read in parallel.

A newline ends a record unless it is inside quotes, which depends on all preceding quotes. Each block is therefore
scanned twice, assuming it starts inside and outside quotes. A window over the scan summaries propagates quote parity
across blocks, which selects the correct scan and so locates each block's first record. No text is shuffled.
"""

import functools
import io
import re
from codecs import BOM_UTF8
from collections.abc import Callable
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from speechprep.functions.numbers import total
from speechprep.operators.skew import (
    repartition_by_hash,
    num_tasks_for_bytes,
    num_tasks_for_files,
)
from speechprep.runtime.batches import map_rows, for_each_row
from speechprep.runtime.scratch import checkpoint

BLOCK_BYTES = 8 * 2**20

# Only a quote at the start of a field opens a quoted field; elsewhere it is literal. The last one may be unterminated.
QUOTED_CELL = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"?')
RECORD = re.compile(rb"(?:%s|[^\n])*+\n" % QUOTED_CELL.pattern)

Opener = Callable[[str], BinaryIO]


class BlockScan(NamedTuple):
    """A block's first record offset, the number of records that start in it, and whether it ends inside quotes."""

    border: int | None
    n_records: int
    ends_quoted: bool


def plan_parts(
    files_df: DataFrame, open_file: Opener, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split each file (`file_name`, `n_bytes`) into byte ranges (`start`, `end`) of roughly `block_bytes`.

    `records_before` is the number of records in the file's earlier parts, excluding the header and blank lines.
    """
    files_df = checkpoint(files_df.select("file_name", "n_bytes"))
    is_large = col("n_bytes") > block_bytes
    zero = lit(0).cast("bigint")
    unsplit_df = files_df.filter(~is_large).select("file_name", zero, "n_bytes", zero)
    unsplit_df = unsplit_df.toDF("file_name", "start", "end", "records_before")
    if not (n_bytes := files_df.filter(is_large).agg(total("n_bytes")).first()[0]):
        return unsplit_df
    block_offsets = sequence(zero, col("n_bytes") - 1, lit(block_bytes))
    blocks_df = files_df.filter(is_large).withColumn("block", explode(block_offsets))
    partitioned_df = repartition_by_hash(
        blocks_df,
        "file_name",
        "block",
        n_tasks=num_tasks_for_bytes(files_df.sparkSession, n_bytes),
    )
    scan_type = "struct<border bigint, n_records bigint, ends_quoted boolean>"
    scan_block = functools.partial(_scan_both_quote_states, open_file, block_bytes)
    scanned_df = map_rows(
        partitioned_df,
        scan_block,
        ["file_name", "block"],
        f"outside {scan_type}, inside {scan_type}",
    )
    return unsplit_df.union(checkpoint(_build_parts_from_blocks(scanned_df)))


def read_parts(parts_df: DataFrame, open_file: Opener) -> DataFrame:
    """Replace `start` and `end` with `content`: the part as a CSV file with a header, or null if access is denied."""

    def read_content(name: str, start: int, end: int) -> dict:
        try:
            return {"content": _read_part(open_file, name, start, end)}
        except PermissionError:
            return {}

    return map_rows(
        _repartition_parts(parts_df),
        read_content,
        ["file_name", "start", "end"],
        "content binary",
        ["start", "end"],
    )


def copy_parts(
    parts_df: DataFrame, open_file: Opener, write_file: Callable[[str, bytes], None]
) -> None:
    """Write each part as a standalone CSV file named `part_name`, from the same worker that reads it."""

    def copy_part(part_name: str, name: str, start: int, end: int) -> None:
        write_file(part_name, _read_part(open_file, name, start, end))

    for_each_row(
        _repartition_parts(parts_df).select("part_name", "file_name", "start", "end"),
        copy_part,
    )


def _repartition_parts(parts_df: DataFrame) -> DataFrame:
    n_parts, n_bytes = parts_df.agg(
        count("*"), total(col("end") - col("start"))
    ).first()
    n_tasks = max(
        num_tasks_for_files(parts_df.sparkSession, n_parts),
        num_tasks_for_bytes(parts_df.sparkSession, n_bytes),
    )
    return repartition_by_hash(parts_df, "file_name", "start", n_tasks=n_tasks)


def _read_part(open_file: Opener, name: str, start: int, end: int) -> bytes:
    with io.BufferedReader(open_file(name)) as source:
        header = _header(source) if start else b""
        source.seek(start)
        return header + source.read(end - start)


def _build_parts_from_blocks(blocks_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_name").orderBy("block")
    outside_ends_quoted = col("outside.ends_quoted")
    inside_ends_quoted = col("inside.ends_quoted")
    # A block preserves the quote state, toggles it, or resets it to a constant. Only toggles since the last reset count.
    is_odd = (
        count_if(outside_ends_quoted & ~inside_ends_quoted).over(file_window) % 2 == 1
    )
    base_state = last(
        when(
            outside_ends_quoted == inside_ends_quoted,
            outside_ends_quoted != col("is_odd"),
        ),
        True,
    ).over(file_window)
    begins_quoted = lag("ends_quoted", 1, False).over(file_window)
    n_before = col("n_before")
    boundary = col("reading.border")
    return (
        blocks_df.withColumn("is_odd", is_odd)
        .withColumn("ends_quoted", coalesce(base_state, lit(False)) != col("is_odd"))
        .withColumn(
            "reading", when(begins_quoted, col("inside")).otherwise(col("outside"))
        )
        .withColumn(
            "n_before",
            F.sum("reading.n_records").over(file_window) - col("reading.n_records"),
        )
        .filter((col("block") == 0) | (boundary.isNotNull() & (n_before > 0)))
        .select(
            "file_name",
            boundary.alias("start"),
            coalesce(lead(boundary).over(file_window), "n_bytes").alias("end"),
            greatest(n_before - 1, lit(0)).alias("records_before"),
        )
    )


def _scan_both_quote_states(
    open_file: Opener, block_bytes: int, name: str, block: int
) -> dict:
    """Scan the lines that start within the block's byte range, once for each initial quote state."""
    with io.BufferedReader(open_file(name)) as source:
        if block:
            source.seek(block - 1)
            source.readline(block_bytes + 1)
        start = source.tell()
        lines = source.read(block + block_bytes - start)
        if lines and not lines.endswith(b"\n"):
            lines += source.readline()
    lines = lines if block else lines.removeprefix(BOM_UTF8)
    return {
        "outside": scan_lines(lines, start, False)._asdict(),
        "inside": scan_lines(lines, start, True)._asdict(),
    }


def scan_lines(lines: bytes, start: int, begins_quoted: bool) -> BlockScan:
    """Return the `BlockScan` for complete lines that begin at byte offset `start` of their file."""
    if not lines:
        return BlockScan(None, 0, begins_quoted)
    text = b'"' * begins_quoted + lines
    *records, partial_record = QUOTED_CELL.sub(b"x", text).split(b"\n")
    n_records = (
        len(records)
        - records.count(b"")
        - records.count(b"\r")
        + bool(partial_record)
        - begins_quoted
    )
    if begins_quoted:
        start = start + RECORD.match(text).end() - 1 if records else None
    return BlockScan(start, n_records, bool(partial_record))


def _header(source: BinaryIO) -> bytes:
    text = b""
    for line in source:
        text += line
        scan = scan_lines(text.removeprefix(BOM_UTF8), 0, False)
        if scan.n_records and not scan.ends_quoted:
            break
    return text
