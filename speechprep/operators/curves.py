"""Fit `wer = plateau + amplitude * exp(-(step - first_step) / tau)` to all runs in parallel by least squares.

For a fixed `tau` the fit is a linear regression that needs only a few moments of the data. The moments are smooth
in `log(tau)`, so Spark aggregates them once at fixed Chebyshev nodes, and they are interpolated for any other
`tau` to about 13 digits. The search for the best `tau` therefore has a fixed input size, regardless of run length.
"""

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    explode,
    lit,
    sort_array,
    struct,
    var_pop,
)

from speechprep.operators.skew import salted_join
from speechprep.runtime.batches import map_rows

TAU_RANGE = (50.0, 5000.0)
MIN_POINTS = 6

# The Chebyshev domain [-1, 1] maps to `TAU_RANGE` on a logarithmic scale.
CHEBYSHEV_DEGREE = 47
CHEBYSHEV_NODES = chebpts1(CHEBYSHEV_DEGREE + 1)
INVERSE_VANDERMONDE = np.linalg.inv(chebvander(CHEBYSHEV_NODES, CHEBYSHEV_DEGREE))

# Each grid search pass refines the interval between the neighbours of the previous best point.
GRID_POINTS = 201
N_SEARCHES = 3


def fit_decay(evaluations: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Return the fitted parameters and sum of squared residuals (`sse`) for each run with enough points after step 0.

    `amplitude` is the curve's height above the plateau at the run's `first_step`, not at step 0.
    """
    points = evaluations.filter(col("step") > 0)
    runs = (
        points.groupBy("run_id")
        .agg(
            count("*").cast("int").alias("n_points"), F.min("step").alias("first_step")
        )
        .filter(col("n_points") >= min_points)
    )
    moments = array(
        avg("decay"),
        var_pop("decay"),
        covar_pop("decay", "wer"),
        avg("wer"),
        var_pop("wer"),
    )
    node_moments = (
        salted_join(points, runs, ["run_id"], ["step"])
        .withColumn("node", explode(lit(_tau_at(CHEBYSHEV_NODES))))
        .withColumn("decay", exp((col("first_step") - col("step")) / col("node")))
        .groupBy(*runs.columns, "node")
        .agg(moments.alias("moments"))
        .groupBy(runs.columns)
        .agg(
            sort_array(collect_list(struct("node", "moments")))["moments"].alias(
                "moments"
            )
        )
    )
    fit_schema = "plateau double, amplitude double, tau double, sse double"
    return map_rows(
        node_moments, _find_best_fit, ["n_points", "moments"], fit_schema, ["moments"]
    )


def _tau_at(coordinates: np.ndarray) -> np.ndarray:
    return np.exp(np.interp(coordinates, [-1, 1], np.log(TAU_RANGE))).clip(*TAU_RANGE)


def _find_best_fit(n_points: int, moments: np.ndarray) -> dict:
    coefficients = INVERSE_VANDERMONDE @ moments
    low, high = -1, 1
    for _ in range(N_SEARCHES):
        grid = np.linspace(low, high, GRID_POINTS)
        mean_decay, decay_variance, covariance, mean_wer, wer_variance = (
            chebvander(grid, CHEBYSHEV_DEGREE) @ coefficients
        ).T
        slopes = covariance / decay_variance
        sse = n_points * (wer_variance - slopes * covariance)
        best_index = sse.argmin()
        low, high = grid.take([best_index - 1, best_index + 1], mode="clip")
    return {
        "plateau": mean_wer[best_index] - slopes[best_index] * mean_decay[best_index],
        "amplitude": slopes[best_index],
        "tau": _tau_at(grid)[best_index],
        "sse": max(sse[best_index], 0.0),
    }
