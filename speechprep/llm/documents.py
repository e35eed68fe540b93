"""Shared DataFrame helpers for building document keys and joining operator results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from speechprep.functions.draws import SEED, uniform
from speechprep.runtime.session import parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Replaces a null `doc_id` and sorts before all other IDs.
NULL_ID_SENTINEL = -(2**63)
KEY_COLUMNS = ("key_id", "key_hash")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def key_columns() -> list[Column]:
    """Return the `KEY_COLUMNS` expressions. IDs may be null or duplicated, so the key includes a text hash."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("key_id"),
        xxhash64("text").alias("key_hash"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns that `derive` builds from an expensive `expr`, evaluating it only once per row."""
    temp_col = unique_column_name(df, "derived")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` on `KEY_COLUMNS` and add the columns `derive` builds from the matched row (null if none)."""
    key_col = unique_column_name(docs, "own_key")
    result_col = unique_column_name(docs, "finding")
    joined = docs.withColumn(key_col, struct(*key_columns())).join(
        results.select(struct("*").alias(result_col)),
        [col(key_col)[field] == col(result_col)[field] for field in KEY_COLUMNS],
        "left",
    )
    return joined.withColumns(dict(derive(col(result_col)))).drop(key_col, result_col)


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `temp_columns` alongside it to avoid name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_columns.items())
    )


def unwrap_rows(wrapped: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns nested by `wrap_rows`, along with the temporary columns named in `result_columns`."""
    temp_col = unique_column_name(wrapped.select("row.*"), "results")
    unwrapped = wrapped.select("row.*", struct(*result_columns).alias(temp_col))
    return unwrapped.withColumns(
        {name: col(temp_col)[name] for name in result_columns}
    ).drop(temp_col)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary `label` per labelled `doc_id` by majority vote, resolving ties to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isNotNull())
    positive_rate = avg(col(column).cast("boolean").cast("int"))
    return valid_labels.groupBy("doc_id").agg(
        (positive_rate >= 0.5).cast("int").alias("label")
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int = SEED) -> DataFrame:
    """Sample at most `max_rows` rows for model fitting, selected and ordered by a hash of their values."""
    sample_key = uniform(seed, "sample", *df.columns)
    # Filter first, otherwise every partition would contribute up to `max_rows` rows to the global limit.
    return (
        df.filter(sample_key * df.count() < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count for a Python stage, whose cost Spark cannot estimate from data size."""
    spark = df.sparkSession
    return max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
