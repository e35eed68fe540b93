"""Estimate quantiles and bootstrap confidence intervals using Spark's partial aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    lit,
    percentile,
    percentile_approx,
    pmod,
    sequence,
    when,
)

from speechprep.functions.draws import SEED, random_bits, uniform
from speechprep.functions.numbers import next_prime, percent
from speechprep.operators.skew import repartition_by_hash

QUANTILE_ACCURACY = 10_000


def estimate_quantiles(
    df: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an `estimate` of `value` per group and percentile `pct`, with a rank error of at most 0.01%."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        df.groupBy(group_col)
        .agg(
            F.count("*").alias("n_values"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimate"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select(group_col, "n_values", inline(arrays_zip("pct", "estimate")))
        .select(group_col, "pct", "n_values", "estimate")
    )


def bootstrap_improvement_intervals(
    comparisons: DataFrame,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each model's `improvement` over the baseline with a paired bootstrap confidence interval.

    Takes the output of `compare_to_baseline`. The Poisson bootstrap draws each utterance's weights independently
    of other utterances, so a resample is a weighted sum and never has to be materialised.
    """
    position = col("start") + col("stride") * col("resample")
    # Resample 0 gives every utterance a weight of 1, which yields the point estimate.
    is_original = col("resample") == 0
    weight = col("weight")
    resamples = (
        repartition_by_hash(comparisons, "model", "utterance_id")
        .withColumns(_stratified_sampling_params(n_resamples, seed))
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("share", position - floor(position))
        .withColumn(
            "weight", when(is_original, 1).otherwise(_poisson_quantile(col("share")))
        )
        .groupBy("model", "resample")
        .agg(
            F.count("*").alias("n_pairs"),
            percent(
                F.sum(weight * col("saved")), F.sum(weight * col("ref_words"))
            ).alias("gain"),
        )
    )
    ci_bounds = percentile(
        when(~is_original, col("gain")), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    return (
        resamples.groupBy("model", "n_pairs")
        .agg(
            F.max(when(is_original, col("gain"))).alias("improvement"),
            ci_bounds[0].alias("ci_low"),
            ci_bounds[1].alias("ci_high"),
        )
        .filter(col("improvement").isNotNull())
    )


def _stratified_sampling_params(n_resamples: int, seed: int) -> dict[str, Column]:
    """Return a random `start` and `stride` per utterance for sampling each equal-width stratum of [0, 1) once.

    An utterance's weights across resamples then match the target distribution almost exactly. Without stratification,
    oversampling a single hypothesis with a repetition loop could shift a confidence bound substantially.
    """
    n_strata = next_prime(n_resamples)
    stride = (
        pmod(random_bits(seed, "bootstrap stride", "utterance_id"), lit(n_strata - 1))
        + 1
    )
    return {
        "start": uniform(seed, "bootstrap start", "utterance_id"),
        "stride": stride / n_strata,
    }


def _poisson_quantile(probability: Column) -> Column:
    """Return the Poisson(1) quantile, expanding the CDF until it stops increasing in double precision."""
    case_expr, count, cdf = F, 0, 0.0
    while cdf < (next_cdf := cdf + math.exp(-1) / math.factorial(count)):
        case_expr = case_expr.when(probability < next_cdf, count)
        count = count + 1
        cdf = next_cdf
    return case_expr.otherwise(count)
