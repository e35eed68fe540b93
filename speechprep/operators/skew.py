"""Join and partitioning helpers for skewed data.

Adaptive query execution (AQE) detects skewed partitions only by byte size, and cannot split them when the other
side of the join is an aggregate on the same key. Most lookups here are such aggregates, and a small row can
represent a large file, so hot keys are salted explicitly.
"""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)

from speechprep.functions.draws import SEED
from speechprep.functions.numbers import total
from speechprep.runtime.lineage import is_plain_scan
from speechprep.runtime.scratch import checkpoint
from speechprep.runtime.session import parallelism

MIN_HOT_KEYS = 1000
ROWS_PER_SALT = 100_000
SAMPLED_PER_SALT = 100
FILES_PER_TASK = 1000
BYTES_PER_TASK = 64 * 2**20
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_LISTED_KEYS = 200


def num_tasks_for_files(spark: SparkSession, n_files: int) -> int:
    """Return a task count that uses every core and keeps retries cheap if an executor is lost."""
    return max(parallelism(spark), n_files // FILES_PER_TASK)


def num_tasks_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count that uses every core and limits each task to `BYTES_PER_TASK` of uncompressed data."""
    return max(parallelism(spark), -(-n_bytes // BYTES_PER_TASK))


def repartition_by_hash(
    rows: DataFrame, *key: str, n_tasks: int | None = None
) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as file names, across all cores.

    The key is hashed first. Otherwise Spark would skip the shuffle for rows just grouped by the same columns,
    and then coalesce the small partitions.
    """
    return rows.repartition(n_tasks or parallelism(rows.sparkSession), xxhash64(*key))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join to a `lookup` with few rows per key, salting hot keys by a hash of `spread_by`.

    `rows` is materialised once and sampled to detect hot keys. If there are none, this is a regular join.
    """
    rows = rows if is_plain_scan(rows) else checkpoint(rows)
    salted, replicated, join_keys = _salt(
        rows, lookup, on, spread_by, rows_per_salt, parallelism(rows.sparkSession)
    )
    return salted.join(replicated, join_keys, how).drop("_salt")


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join to `lookup` if it fits the row and byte limits, otherwise use a salted join.

    `lookup` should have few rows per key. Its size is measured because Spark estimates an aggregate to be as large
    as its input, and would shuffle `rows` before runtime statistics are available.
    """
    lookup = checkpoint(lookup)
    n_rows, n_bytes = lookup.select(
        F.count("*"), total(_estimate_row_bytes(lookup))
    ).first()
    if n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size as 8 bytes per column plus the size of each variable-length value."""

    def byte_length(value: Column, dtype: str) -> Column:
        return coalesce(
            octet_length(to_json(value) if "<" in dtype else value), lit(0)
        ).cast("bigint")

    varlen_cols = [
        (rows[name], dtype)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    return sum(itertools.starmap(byte_length, varlen_cols), lit(8 * len(rows.columns)))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to `keys`, which should be cheap to read.

    `rows` is shuffled only if there are too many keys to broadcast. If the first key column has low cardinality,
    its values are pushed down to the scan as a filter, enabling data skipping on tables sorted by that column.
    """
    first_col = keys.columns[0]
    counts = keys.groupBy(first_col).count().take(MAX_LISTED_KEYS + 1)
    if is_low_cardinality := len(counts) <= MAX_LISTED_KEYS:
        rows = rows.filter(col(first_col).isin([value for value, _ in counts]))
    n_keys = sum(count for _, count in counts) if is_low_cardinality else keys.count()
    return rows.join(
        broadcast(keys) if n_keys <= MAX_BROADCAST_ROWS else keys,
        keys.columns,
        "left_semi",
    )


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], rows_per_salt: int, n_tasks: int
) -> pa.Table:
    """Sample for keys with more than `rows_per_salt` rows, returning their hash (`_key`) and salt count (`_salts`).

    The caps on keys and salts both scale with the join's `n_tasks`: a key outside the top `n_tasks` has fewer rows
    than an average task, and having more salts than tasks adds no parallelism.
    """
    n_tasks = max(n_tasks, MIN_HOT_KEYS)
    samples_per_salt = min(SAMPLED_PER_SALT, rows_per_salt)
    return (
        rows.select(xxhash64(*on).alias("_key"))
        .sample(samples_per_salt / rows_per_salt, SEED)
        .groupBy("_key")
        .count()
        .filter(col("count") > samples_per_salt)
        .orderBy(desc("count"), "_key")
        .limit(min(n_tasks, MAX_BROADCAST_ROWS))
        .select(
            "_key",
            least(ceil(col("count") / samples_per_salt), lit(n_tasks)).alias("_salts"),
        )
        .toArrow()
    )


def _salt(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int,
    n_tasks: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in `rows` and replicate their `lookup` rows once per salt. Return both sides and the join keys."""
    hot_keys = find_hot_keys(rows, on, rows_per_salt, n_tasks)
    if not hot_keys.num_rows:
        return rows, lookup, list(on)
    hot_keys_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df, salt):
        joined = df.withColumn("_key", xxhash64(*on)).join(hot_keys_df, "_key", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    return (
        with_salt(rows, pmod(xxhash64(*spread_by), n_salts)),
        with_salt(lookup, explode(sequence(lit(0), n_salts - 1))),
        [*on, "_salt"],
    )
