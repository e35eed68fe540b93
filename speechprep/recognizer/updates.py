"""Train an adapter on Spark.

Each step needs the previous step's weights, and one job per step would be dominated by scheduling overhead. Instead,
Spark aligns the samples, shuffles each pass and stores the passes in chunks of `eval_every` steps (the `stretch`
partition column). One job processes each chunk, with one task per lane (model replica) streaming its batches in order.
How much the tasks read depends on the `TuningConfig`, not on the corpus.
"""

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechprep.errors import InputError
from speechprep.functions.draws import random_bits
from speechprep.functions.labels import LOSS_MASK
from speechprep.functions.numbers import floor_div
from speechprep.operators.batching import assign_batches
from speechprep.operators.skew import size_aware_join
from speechprep.recognizer.adapters import (
    OptimizerState,
    TuningConfig,
    compute_batch_loss,
)
from speechprep.recognizer.model import Recognizer, align_batch, levels_to_frames
from speechprep.runtime.batches import map_rows_batched
from speechprep.runtime.scratch import SHUFFLE_CLEANUP_CONF, create_scratch_dir
from speechprep.runtime.session import settings, use_small_batches

UPDATE_SCHEMA = (
    "step bigint, pass_no bigint, row_nos array<bigint>, n_samples int, "
    "learning_rate double, loss double, grad_norm double"
)


class TrainingProgress(NamedTuple):
    """The optimizer state after a chunk of steps, and an `UPDATE_SCHEMA` row for each update that a lane made in it."""

    optimizer: OptimizerState
    updates: pa.Table

    def step_losses(self) -> np.ndarray:
        """Return the mean sample loss of each step across all lanes."""
        steps, n_samples, losses = (
            self.updates[name].to_numpy() for name in ("step", "n_samples", "loss")
        )
        return np.bincount(steps - steps.min(), losses * n_samples) / np.bincount(
            steps - steps.min(), n_samples
        )


def align_samples(model: Recognizer, examples_df: DataFrame) -> DataFrame:
    """Replace `levels` and `text` with `frames` and their `targets`, as aligned by the frozen model.

    A sample left with no frames gets a `reason`. It is still scheduled in every pass, but contributes no gradient.
    """

    def align(rows: Iterable[tuple[bytes, str]]) -> Iterator[dict]:
        batch = list(rows)
        for (levels, text), targets in zip(batch, align_batch(model, batch)):
            has_target = targets != LOSS_MASK
            reason = (
                "fewer_frames_than_characters"
                if len(targets) < len(text)
                else "no_known_character"
            )
            yield {
                "frames": levels_to_frames(levels)[has_target].tobytes(),
                "targets": targets[has_target].astype(np.int32).tobytes(),
                "reason": None if has_target.any() else reason,
            }

    added_ddl = "frames binary, targets binary, reason string"
    return map_rows_batched(
        examples_df, align, ["levels", "text"], added_ddl, ["levels", "text"]
    )


def build_schedule(
    samples: DataFrame, n_samples: int, tuning: TuningConfig
) -> DataFrame:
    """Return `row_no`, `pass_no`, `step`, `batch_no` and `lane` per sample and pass. Each pass is reshuffled."""
    steps_per_pass = tuning.steps_per_pass(n_samples)
    batch_no = col("batch_no")
    passes = sequence(lit(0), lit((tuning.max_steps - 1) // steps_per_pass))
    sample_passes_df = samples.select("row_no", explode(passes).alias("pass"))
    sort_keys = [random_bits(tuning.seed, "tuning", "pass", "row_no"), "row_no"]
    pass_index = col("pass").cast("bigint")
    step = (
        pass_index * steps_per_pass + floor_div(batch_no, tuning.batches_per_step) + 1
    )
    lane = (batch_no % tuning.batches_per_step % tuning.lanes).cast("int")
    return (
        assign_batches(sample_passes_df, sort_keys, ["pass"], tuning.batch_size)
        .select(
            "row_no",
            (pass_index + 1).alias("pass_no"),
            step.alias("step"),
            "batch_no",
            lane.alias("lane"),
        )
        .where(col("step") <= tuning.max_steps)
    )


def fine_tune(
    model: Recognizer,
    samples: DataFrame,
    tuning: TuningConfig,
    optimizer: OptimizerState | None = None,
) -> Iterator[TrainingProgress]:
    """Train on rows of `row_no`, `frames` and `targets`, yielding progress after each chunk of steps.

    Given the `optimizer` of an earlier `TrainingProgress`, training resumes exactly as if it had not been interrupted.
    """
    optimizer = optimizer or OptimizerState.fresh(model, tuning)
    for last_step, chunk_df in _iter_step_chunks(samples, optimizer.step, tuning):
        optimizer, updates = _advance(chunk_df, model, optimizer, last_step, tuning)
        yield TrainingProgress(optimizer, updates)


def _iter_step_chunks(
    samples: DataFrame, steps_done: int, tuning: TuningConfig
) -> Iterator[tuple[int, DataFrame]]:
    """For each chunk after step `steps_done`, yield its last step and a scan of only its scheduled samples."""
    if steps_done >= tuning.max_steps:
        return
    if not (n_samples := samples.count()):
        raise InputError("fine-tuning needs at least one training sample")
    pending_df = build_schedule(samples, n_samples, tuning).where(
        col("step") > steps_done
    )
    uses_col = collect_list(struct(*pending_df.drop("row_no").columns)).alias("uses")
    grouped_df = pending_df.groupBy(
        floor_div(col("step") - 1, tuning.eval_every).alias("stretch"), "row_no"
    ).agg(uses_col)
    joined_df = size_aware_join(
        samples.select("row_no", "frames", "targets"),
        grouped_df,
        ["row_no"],
        ["row_no"],
    )
    path = f"{create_scratch_dir(samples.sparkSession, 'stretches')}/table"
    with use_small_batches(samples.sparkSession):
        joined_df.write.parquet(path, partitionBy="stretch")

    reader = samples.sparkSession.read.schema(joined_df.drop("stretch").schema)
    for start in range(steps_done, tuning.max_steps, tuning.eval_every):
        chunk_df = reader.parquet(f"{path}/stretch={start // tuning.eval_every}")
        yield min(start + tuning.eval_every, tuning.max_steps), chunk_df.select(
            "*", inline("uses")
        ).drop("uses")


def _advance(
    chunk_df: DataFrame,
    model: Recognizer,
    optimizer: OptimizerState,
    last_step: int,
    tuning: TuningConfig,
) -> TrainingProgress:
    schema = StructType.fromDDL(
        f"arrays array<float>, updates array<struct<{UPDATE_SCHEMA}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def train_lane(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, updates = run_optimizer_steps(
            (row for batch in batches for row in batch.to_pylist()),
            model,
            optimizer,
            tuning,
        )
        if updates:
            yield pa.RecordBatch.from_pylist(
                [{"arrays": state.arrays().ravel(), "updates": updates}], arrow_schema
            )

    sorted_df = chunk_df.repartitionById(tuning.lanes, "lane").sortWithinPartitions(
        "step", "batch_no", "row_no"
    )
    with settings(chunk_df.sparkSession, SHUFFLE_CLEANUP_CONF), use_small_batches(
        chunk_df.sparkSession
    ):
        lane_results = sorted_df.mapInArrow(train_lane, schema).toArrow()
    updates = pa.Table.from_struct_array(
        lane_results["updates"].combine_chunks().flatten()
    )
    return TrainingProgress(
        optimizer.moved_to(
            last_step, np.mean(lane_results["arrays"].to_pylist(), axis=0)
        ),
        updates,
    )


def run_optimizer_steps(
    rows: Iterable[dict],
    model: Recognizer,
    optimizer: OptimizerState,
    tuning: TuningConfig,
) -> tuple[OptimizerState, list[dict]]:
    """Apply one update per step of the sorted `rows`, accumulating gradients with one batch in memory at a time."""
    updates = []
    for (step, pass_no), step_rows in itertools.groupby(
        rows, itemgetter("step", "pass_no")
    ):
        row_nos, loss, gradient = [], 0, 0
        for batch in (
            list(batch_rows)
            for _, batch_rows in itertools.groupby(step_rows, itemgetter("batch_no"))
        ):
            batch_loss, batch_gradient = compute_batch_loss(
                model, optimizer.adapter, batch, tuning
            )
            row_nos += [row["row_no"] for row in batch]
            loss = loss + batch_loss
            gradient = gradient + batch_gradient
        loss = loss / len(row_nos)
        gradient = gradient / len(row_nos)
        lr = tuning.rate_at(step)
        optimizer = optimizer.updated(step, gradient, lr)
        step_info = {
            "step": step,
            "pass_no": pass_no,
            "row_nos": row_nos,
            "n_samples": len(row_nos),
        }
        updates.append(
            step_info
            | {"learning_rate": lr, "loss": loss, "grad_norm": np.linalg.norm(gradient)}
        )
    return optimizer, updates
