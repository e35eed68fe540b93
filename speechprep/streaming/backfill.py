"""Backfill a streaming job from a table of historical rows."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from speechprep.streaming.job import StreamJob


def backfill(
    job: StreamJob, history_df: DataFrame, order_by: str, n_batches: int = 3
) -> DataFrame:
    """Replay `history_df` through a new job in batches of roughly equal size, and return the job's result.

    `order_by` must be a non-null numeric or timestamp column. Each batch is appended to the job's `inbox` directory.
    The job then resumes from its checkpoint, processes the available data and stops, like a scheduled run.
    """
    input_dir = f"{job.folder}/inbox"
    order_col = col(order_by)
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = history_df.select(order_col.cast("double")).approxQuantile(
        order_by, probabilities, 0.01
    )
    for low, high in itertools.pairwise(
        [float("-inf"), *sorted(set(boundaries)), float("inf")]
    ):
        batch_df = history_df.filter(
            (order_col.cast("double") > low) & (order_col.cast("double") <= high)
        )
        batch_df.write.parquet(input_dir, mode="append")
        job.start(
            job.spark.readStream.schema(history_df.schema).parquet(input_dir)
        ).awaitTermination()
    return job.result()
