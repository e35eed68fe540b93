"""Helpers for building small test inputs and comparing results."""

import contextlib
import functools
import math
import struct
import uuid
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechprep.sources.tables import SCHEMAS

# Token IDs are non-contiguous and special tokens come last, to catch code that assumes the usual layout.
SMALL_VOCAB = [
    {"token": token, "token_id": 10 * index + 7, "is_special": token.startswith("<")}
    for index, token in enumerate(
        ["a", "b", "c", " ", "\t", "aa", "ab", " a", " ab", "abc"]
        + ["<eos>", "<bos>", "<unk>", "<pad>", "<hi>", "<transcribe>"]
    )
]


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a table name; missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def evaluate_expression(spark, column_fn, inputs, data_type: str = "string") -> dict:
    """Apply a column function to each input and return a mapping from input to output."""
    df = make_df(spark, [(value,) for value in inputs], f"input {data_type}")
    return {
        row["input"]: row["output"]
        for row in collect_rows(df.withColumn("output", column_fn(df["input"])))
    }


def make_files_df(spark, contents: dict[str, bytes]) -> DataFrame:
    return make_df(spark, contents.items(), "file_name string, content binary")


def populate_folder(folder: Path, contents: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def _plain(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def assert_same_rows(
    df: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has the expected rows, ignoring row order but not column order."""

    def normalize_and_sort(rows):
        normalized = [
            {name: _plain(value) for name, value in row.items()} for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: [
                repr(value) for value in row.values() if not isinstance(value, float)
            ],
        )

    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def assert_stratified_split(rows, percent: int, stratify_by: str | None = None) -> None:
    """Assert that validation holds `percent` of all rows (rounded up) and of each stratum (to within one row)."""
    sizes = Counter(row.get(stratify_by) for row in rows)
    validation_sizes = Counter(
        row.get(stratify_by) for row in rows if row["split"] == "validation"
    )
    assert {row["split"] for row in rows} == {"train", "validation"}
    assert validation_sizes.total() == -(-sizes.total() * percent // 100)
    assert all(
        abs(validation_sizes[key] * 100 - size * percent) < 100
        for key, size in sizes.items()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def riff_chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def riff(*chunks: bytes) -> bytes:
    return riff_chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def format_chunk(rate=16_000, bits=16, channels=1, encoding=1, extension=b"") -> bytes:
    block_align = channels * bits // 8
    return riff_chunk(
        b"fmt ",
        struct.pack(
            "<HHIIHH", encoding, channels, rate, rate * block_align, block_align, bits
        )
        + extension,
    )


def wav(samples, rate: int = 16_000) -> bytes:
    """Encode samples as a 16-bit mono WAV file."""
    return riff(
        format_chunk(rate),
        riff_chunk(
            b"data", np.rint(np.asarray(samples) * 32767).astype("<i2").tobytes()
        ),
    )


def tone(frequency_hz: float, seconds: float, rate: int = 16_000) -> np.ndarray:
    return 0.5 * np.sin(
        2 * np.pi * frequency_hz * np.arange(int(seconds * rate)) / rate
    )


@contextlib.contextmanager
def jobs_started(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    job_group, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def record_plans(monkeypatch, module, *writer_names: str) -> list[str]:
    """Patch the named writers in `module` and return a list that captures the plan of each DataFrame they receive."""
    plans = []

    def record_and_write(write_fn, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return write_fn(df, *args, **kwargs)

    for name in writer_names:
        monkeypatch.setattr(
            module, name, functools.partial(record_and_write, getattr(module, name))
        )
    return plans
