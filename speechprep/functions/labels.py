"""Column expressions for token id arrays and loss masking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    concat,
    lit,
    transform,
    when,
)

# Label value ignored by the training loss, and the maximum number of tokens generated per sample.
LOSS_MASK = -100
GENERATION_LIMIT = 225


def remove_loss_mask(labels: Column) -> Column:
    return array_remove(labels, LOSS_MASK)


def replace_mask_with_pad(labels: Column, pad_id: int) -> Column:
    """Replace each `LOSS_MASK` value with the padding token id."""
    return transform(
        labels, lambda label: when(label == LOSS_MASK, pad_id).otherwise(label)
    )


def pad_with_mask(labels: Column, length: Column) -> Column:
    return concat(labels, array_repeat(lit(LOSS_MASK), length - array_size(labels)))


def drop_first_token(labels: Column) -> Column:
    return F.slice(labels, 2, array_size(labels))
