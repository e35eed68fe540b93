"""Group label sequences into batches and pad each batch to its longest sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    bool_and,
    col,
    concat,
    count,
    get,
    when,
)

from speechprep.functions.draws import SEED, random_bits
from speechprep.functions.labels import pad_with_mask, drop_first_token
from speechprep.functions.numbers import floor_div, safe_divide
from speechprep.functions.signal import N_MELS
from speechprep.operators.numbering import number_rows

# Samples per batch, and batches per optimiser step (gradient accumulation).
BATCH_SIZE = 4
BATCHES_PER_STEP = 8


def assign_batches(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add zero-based `position` and `batch_no` within each group. A group's last batch may be smaller."""
    return number_rows(df, order_by, group_cols).withColumn(
        "batch_no", floor_div(col("position"), batch_size)
    )


def collate(
    batched: DataFrame, bos_id: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pad `labels` to the batch's maximum length with the loss mask, and strip the BOS token if all rows have it.

    The model prepends its own BOS token. `bos_stripped` indicates whether it was removed from the batch.
    """
    return pad_labels(add_batch_stats(add_label_stats(batched, bos_id), group_cols))


def add_label_stats(df: DataFrame, bos_id: int) -> DataFrame:
    """Add `n_labels` and `has_bos`, so batches can be planned without shuffling the `labels` arrays."""
    return df.withColumns(
        {
            "n_labels": array_size("labels"),
            "has_bos": get("labels", 0).eqNullSafe(bos_id),
        }
    )


def add_batch_stats(batched: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Replace the per-row columns from `add_label_stats` with per-batch `bos_stripped` and `batch_labels`."""
    window = Window.partitionBy(*group_cols, "batch_no")
    stats = {
        "bos_stripped": bool_and("has_bos").over(window),
        "batch_labels": F.max("n_labels").over(window),
    }
    return batched.withColumns(stats).drop("n_labels", "has_bos")


def pad_labels(df: DataFrame) -> DataFrame:
    """Pad `labels` and strip the BOS token according to the columns from `add_batch_stats`."""
    padded = df.withColumn(
        "labels", pad_with_mask(col("labels"), col("batch_labels"))
    ).drop("batch_labels")
    labels = col("labels")
    return padded.withColumn(
        "labels", when(col("bos_stripped"), drop_first_token(labels)).otherwise(labels)
    )


def pad_features(df: DataFrame) -> DataFrame:
    """Pad `features` to `batch_frames` with frames at the row's `silence_level`."""
    silence = array_repeat(
        array_repeat("silence_level", N_MELS),
        col("batch_frames") - array_size("features"),
    )
    return df.withColumn("features", concat("features", silence))


def epoch_order(key: str, epoch: int = 0, seed: int = SEED) -> list[Column]:
    """Return sort keys that give a different random row order for each epoch."""
    return [random_bits(seed, f"epoch {epoch}", key), col(key)]


def shuffle_epoch(
    samples: DataFrame, key: str, epoch: int = 0, seed: int = SEED
) -> DataFrame:
    """Add `sample_no`, `batch_no` and the optimiser `step`, following `epoch_order`."""
    batched = assign_batches(samples, epoch_order(key, epoch, seed))
    step = floor_div(col("batch_no"), BATCHES_PER_STEP) + 1
    return batched.withColumnRenamed("position", "sample_no").withColumn("step", step)


def compute_padding_overhead(
    batched: DataFrame, group_cols: Sequence[str], report_by: Sequence[str]
) -> DataFrame:
    """Compare dynamic padding (to the batch's maximum `length`) with fixed padding (to the group's maximum)."""
    batch_stats = batched.groupBy(*group_cols, "batch_no").agg(
        count("*").alias("n_samples"),
        F.sum("length").alias("n_tokens"),
        F.max("length").alias("longest"),
    )
    group_stats = batch_stats.groupBy(*group_cols).agg(
        count("*").alias("n_batches"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(col("longest") * col("n_samples") - col("n_tokens")).alias(
            "batch_padding"
        ),
        (F.max("longest") * F.sum("n_samples") - F.sum("n_tokens")).alias(
            "fixed_padding"
        ),
    )
    return group_stats.groupBy(*report_by).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_batches", "n_tokens", "batch_padding", "fixed_padding")
        ),
        safe_divide(
            F.sum("batch_padding"), F.sum("batch_padding") + F.sum("n_tokens")
        ).alias("padding_share"),
    )
