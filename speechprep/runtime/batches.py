"""Apply a Python function to multi-megabyte rows with bounded memory."""

import functools
import itertools
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechprep.runtime.session import use_small_batches

MAX_BATCH_BYTES = 4 * 2**20


def map_rows(
    df: DataFrame,
    func: Callable[..., dict | None],
    input_cols: Sequence[str],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each row's `input_cols`, adding the columns in `added_ddl` and removing those in `drop`.

    `func` returns a dict, in which missing columns are null, or None to filter out the row. It receives list columns
    as NumPy arrays. A scalar UDF would have to buffer the results for a whole input batch, which takes gigabytes for
    ten thousand file names; here results are flushed to Spark as soon as they fill an output batch.
    """
    return map_rows_batched(
        df, functools.partial(itertools.starmap, func), input_cols, added_ddl, drop
    )


def map_rows_batched(
    df: DataFrame,
    func: Callable[[Iterable[tuple]], Iterable[dict | None]],
    input_cols: Sequence[str],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Like `map_rows`, but `func` takes an iterable of row tuples and returns their results in the same order."""
    passthrough_cols = [name for name in df.columns if name not in drop]
    added_schema = StructType.fromDDL(added_ddl)
    added_fields = list(to_arrow_schema(added_schema))

    def build_output_batch(batch, results):
        row_indexes = pa.array(list(results), pa.int32())
        columns = {name: batch[name].take(row_indexes) for name in passthrough_cols}
        for field in added_fields:
            columns[field.name] = _to_arrow(
                [result.get(field.name) for result in results.values()], field.type
            )
        return pa.record_batch(columns)

    def map_partition(batches):
        for batch in batches:
            results, n_bytes = {}, 0
            for row_index, result in enumerate(
                func(zip(*(_cells(batch[name]) for name in input_cols)))
            ):
                if result is not None:
                    results[row_index] = result
                    n_bytes += sum(map(_estimate_bytes, result.values()))
                if n_bytes >= MAX_BATCH_BYTES:
                    yield build_output_batch(batch, results)
                    results, n_bytes = {}, 0
            if results:
                yield build_output_batch(batch, results)
        # The Python worker outlives the task and would otherwise retain Arrow's freed buffers while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        map_partition,
        StructType(
            [df.schema[name] for name in passthrough_cols] + added_schema.fields
        ),
    )


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call `action` on the executors with the values of each row."""
    with use_small_batches(df.sparkSession):
        force_evaluation(
            map_rows(df, action, df.columns, "unused boolean", drop=df.columns)
        )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate all rows for their side effects and discard the results."""
    df.write.format("noop").mode("append").save()


def to_numpy(cell: pa.ListScalar) -> np.ndarray | None:
    """Convert a list to a vector, or a list of equal-length lists to a matrix, without copying."""
    if not cell.is_valid:
        return None
    if pa.types.is_list(cell.values.type):
        return cell.values.flatten().to_numpy().reshape(len(cell), -1)
    return cell.values.to_numpy()


def _cells(column: pa.Array) -> Iterable:
    if pa.types.is_binary(column.type):
        return (cell.as_py() for cell in column)
    return (
        map(to_numpy, column) if pa.types.is_list(column.type) else column.to_pylist()
    )


def _to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    if not (pa.types.is_list(arrow_type) and pa.types.is_list(arrow_type.value_type)):
        return pa.array(values, arrow_type)
    stacked = np.concatenate(values)
    inner = pa.ListArray.from_arrays(
        np.arange(len(stacked) + 1, dtype=np.int32) * stacked.shape[1], stacked.ravel()
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, values)], dtype=np.int32), inner
    )


def _estimate_bytes(value) -> int:
    return (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 8)
    )
