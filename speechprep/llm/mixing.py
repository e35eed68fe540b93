"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among the sampling rates that meet each source's target, entropy balancing picks those closest in relative entropy to
one copy per document. They have the form `min(cap, exp(tilt * size))`, where the per-source tilts minimise a convex
dual. Each Newton step is a single aggregation. Only scalars are collected to the driver, and text is not shuffled
unless there are too many sources to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    asinh,
    coalesce,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    try_divide,
    when,
)

from speechprep.functions.draws import SEED, uniform
from speechprep.functions.numbers import total
from speechprep.llm.documents import unwrap_rows, word_count, wrap_rows
from speechprep.operators.numbering import number_rows
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 100


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    numbered = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    cycle_index = (col("position") % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and `copies`, the number of times each document is sampled.

    `budget` times the total size is allocated to the sources in proportion to `weights` (`source`, `weight`). Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed. Each source's sampled
    size is within about half a document of its target, and the result does not depend on partitioning.

    `size` is an integer column that defaults to the word count; null counts as 0. Documents of size 0 and sources
    without a positive weight get no copies. A null source is treated like any other. Rows with the same source,
    `doc_id` (including null) and size get the same number of copies, so they are rounded as a single document.

    Very long documents are never split or truncated. Empty input produces empty output. Other columns pass through
    unless they have the same name as an output column.
    """
    size = greatest(
        (word_count("text") if size is None else size).cast("bigint"), lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    rows = wrap_rows(docs, source=struct("source"), size=size)
    rows = rows.withColumn("draw", uniform(seed, "mix", "row.doc_id", "size"))
    doc_sizes = stage(rows.drop("row"), "mix-sizes")
    histogram = stage(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("mass")),
        "mix-histogram",
    )

    tilts = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, budget, max_copies),
        max_copies,
    )
    rate = when(
        (col("size") > 0) & (col("target") > 0), _sampling_rate(max_copies)
    ).otherwise(0.0)
    cutoffs = _compute_rounding_cutoffs(
        size_aware_join(doc_sizes, tilts, ["source"], ["draw"]).withColumn("rate", rate)
    )

    with_rates = size_aware_join(
        rows, tilts.join(cutoffs, "source"), ["source"], ["draw"]
    ).withColumn("rate", rate)
    rounds_up = coalesce(_pareto_rank() <= col("cutoff"), lit(False))
    with_copies = with_rates.withColumn(
        "copies", floor("rate").cast("int") + rounds_up.cast("int")
    )
    return unwrap_rows(with_copies, "size", "source_size", "target", "rate", "copies")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a 0-based `copy` index."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    source_weights = weights.groupBy(struct("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("mass").alias("source_size"))
    sources = stage(source_sizes.join(source_weights, "source", "left"), "mix-sources")
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_copies)

    # Water-filling: raise the allocation per unit of weight until no more sources reach their cap.
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining_budget = total("source_size") * budget - total(when(is_capped, cap))
        (next_size_per_weight,) = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight * (
            1 + 1e-12
        ):
            return sources.select(
                "source",
                "source_size",
                least(weight * size_per_weight, cap).alias("target"),
            )
        size_per_weight = next_size_per_weight


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add `tilt` to `targets`. The dual's gradient is `taken - target`, and its Hessian is diagonal.

    Newton steps use the logarithm of `taken` (the expected sampled size), which is nearly linear in the tilt. A step
    that would leave the interval bracketing the solution falls back to bisection.
    """
    tilt = col("tilt")
    expected_size = col("taken")
    target = col("target")
    max_tilt = math.log(max_copies) + 1
    state = targets.withColumns(
        {
            "tilt": when(target >= col("source_size") * max_copies, max_tilt).otherwise(
                0.0
            ),
            "low": least(log(try_divide(target, "source_size")), lit(0.0)) - 1,
            "high": lit(max_tilt),
        }
    )
    tilted_mass = col("mass") * _sampling_rate(max_copies)
    curvature = F.sum(
        when(_sampling_rate(max_copies) < max_copies, tilted_mass * col("size"))
    )
    # Cast to single precision to mask run-to-run differences from Spark's nondeterministic summation order.
    sums = [
        F.sum(tilted_mass).cast("float").alias("taken"),
        curvature.cast("float").alias("curvature"),
    ]

    has_converged = (target == 0) | (
        F.abs(expected_size - target) <= TOLERANCE * target
    )
    low = when(expected_size < target, tilt).otherwise(col("low"))
    high = when(expected_size > target, tilt).otherwise(col("high"))
    newton = tilt - try_divide(
        (log(expected_size) - log(target)) * expected_size, "curvature"
    )
    next_tilt = (
        when(has_converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        aggregated = (
            histogram.join(state, "source")
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(*sums)
        )
        state = stage(
            aggregated.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "solved": has_converged}
            ),
            "mix-tilts",
        )
        if state.filter(~col("solved")).isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _pareto_rank() -> Column:
    """Return the Pareto sampling rank that orders documents for rounding up, or null if the rate is an integer.

    Independent rounding would select exactly the negative ranks, and a source's cutoff approaches zero as its document
    count grows. Ranks are therefore quantised most finely near zero, with at most about 50,000 values per source.
    """

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    log_odds_ratio = log_odds(col("draw")) - log_odds(col("rate") - floor("rate"))
    return floor(asinh(log_odds_ratio * 2.0**24) * 1024)


def _compute_rounding_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Return, for each source, the highest Pareto rank at which rounding up moves it closer to its target."""
    rank_totals = doc_rates.groupBy(
        "source", "target", _pareto_rank().alias("place")
    ).agg(
        F.sum("size").alias("mass"), F.sum(floor("rate") * col("size")).alias("certain")
    )
    source_window = Window.partitionBy("source")
    cumulative_mass = F.sum(when(col("place").isNotNull(), col("mass"))).over(
        source_window.orderBy("place")
    )
    reduces_error = F.sum("certain").over(source_window) + cumulative_mass - col(
        "mass"
    ) / 2 <= col("target")
    eligible_ranks = rank_totals.select(
        "source", when(reduces_error, col("place")).alias("place")
    )
    return eligible_ranks.groupBy("source").agg(F.max("place").alias("cutoff"))
