"""Deterministic train/validation splits of exact size."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from speechprep.functions.draws import SEED, random_bits
from speechprep.functions.numbers import ceil_div
from speechprep.operators.numbering import number_rows

TRAIN, VALIDATION = "train", "validation"
VALIDATION_FRACTION = 0.1


def validation_size(n_rows: Column, fraction: float) -> Column:
    """Return `ceil(n_rows * fraction)` using integer arithmetic, since doubles would round 100 * 0.07 up to 8."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {fraction}"
        )
    ratio = Fraction(fraction).limit_denominator(10**6)
    return ceil_div(n_rows * ratio.numerator, ratio.denominator)


def split(
    df: DataFrame,
    key_col: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add `split`: 'validation' for exactly `validation_size` rows, 'train' for the rest. `key_col` must be unique.

    Uses systematic sampling: rows are ordered by stratum, then randomly, and a row is selected whenever the
    cumulative validation size increases. Any contiguous range is thus within one row of the target fraction, so
    no per-stratum quotas are needed and a large stratum can span multiple tasks.
    """
    strata_order = (
        [random_bits(seed, "strata", stratify_by), stratify_by] if stratify_by else []
    )
    numbered = number_rows(
        df, [*strata_order, random_bits(seed, "split", key_col), key_col]
    )
    is_validation = validation_size(col("position") + 1, fraction) > validation_size(
        col("position"), fraction
    )
    return numbered.select(
        *df.columns, when(is_validation, VALIDATION).otherwise(TRAIN).alias("split")
    )
