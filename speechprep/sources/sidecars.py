"""Attach computed columns to rows that are too large to shuffle, such as waveforms and spectrograms.

The values are computed on a narrow projection that carries `POSITION_COLUMNS`, which identify the source data file and
row index. They are written as one small sidecar per data file, and the task that scans a file reads only its sidecar.
This avoids both a shuffle and a broadcast join of the large rows, and takes one job and one scan for any row count.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat_ws, md5
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from speechprep.errors import InputError
from speechprep.functions.numbers import floor_div
from speechprep.runtime.folder import Folder
from speechprep.runtime.lineage import has_row_index
from speechprep.runtime.scratch import create_scratch_dir, stage

POSITION_COLUMNS = ("stored_part", "stored_row")

# Data files with more rows than this get multiple sidecars, which bounds memory use per task.
ROWS_PER_SIDECAR = 1_000_000


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add `POSITION_COLUMNS`, first staging `df` to Parquet if it is not read directly from Parquet files."""
    source_df = df if has_row_index(df) else stage(df, "placed")
    metadata = source_df.metadataColumn("_metadata")
    part_id = md5(
        concat_ws(
            "#", metadata.file_path, floor_div(metadata.row_index, ROWS_PER_SIDECAR)
        )
    )
    return source_df.withColumns(
        {"stored_part": part_id, "stored_row": metadata.row_index}
    )


def attach_sidecar(positioned_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Add the columns of `values_df` to `positioned_df`, matching on `POSITION_COLUMNS` and then dropping them.

    `positioned_df` must come from `with_row_positions`. An unmatched row is an error, because it means that its data
    file changed after the values were computed.
    """
    spark = positioned_df.sparkSession
    folder = Folder.at(spark, f"{create_scratch_dir(spark, 'sidecars')}/parts")
    values_df.repartition("stored_part").write.parquet(
        folder.path, partitionBy="stored_part"
    )
    value_schema = StructType(
        [
            StructField(f.name, f.dataType)
            for f in values_df.drop(*POSITION_COLUMNS).schema
        ]
    )
    arrow_type = to_arrow_type(value_schema)

    @arrow_udf(value_schema)
    def lookup_values(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read = functools.lru_cache(1)(
            lambda part_id: _read_sidecar(folder.below(f"stored_part={part_id}"))
        )
        for part_ids, indices in batches:
            boundaries = np.flatnonzero(pc.not_equal(part_ids[1:], part_ids[:-1])) + 1
            runs = itertools.pairwise([0, *boundaries.tolist(), len(part_ids)])
            matched = pa.concat_tables(
                _look_up(read(part_ids[start].as_py()), indices[start:end])
                for start, end in runs
            )
            yield matched.select(
                value_schema.names
            ).to_struct_array().combine_chunks().cast(arrow_type)

    data_columns = [
        name for name in positioned_df.columns if name not in POSITION_COLUMNS
    ]
    return positioned_df.withColumn(
        "_sidecar", lookup_values(*POSITION_COLUMNS)
    ).select(*data_columns, "_sidecar.*")


def _read_sidecar(folder: Folder) -> pa.Table:
    if not folder.exists():
        raise InputError("a data file was added or changed while the job ran")
    names = (name for name in folder.names() if name.endswith(".parquet"))
    return pa.concat_tables(
        pq.ParquetFile(pa.py_buffer(folder.read(name))).read(use_threads=False)
        for name in names
    )


def _look_up(sidecar: pa.Table, row_indices: pa.Array) -> pa.Table:
    offsets = pc.index_in(row_indices, sidecar["stored_row"])
    if offsets.null_count:
        raise InputError("a data file was changed while the job ran")
    return sidecar.take(offsets)
