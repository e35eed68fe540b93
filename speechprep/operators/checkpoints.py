"""Select the best model checkpoint from a training run's evaluations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from speechprep.functions.numbers import finite_or_null

# Intervals in steps for loss logging, evaluation and checkpointing, and the final step of a run.
LOG_EVERY = 50
EVAL_EVERY = 100
SAVE_EVERY = 200
LAST_STEP = 2000


def is_saved(save_every: int = SAVE_EVERY) -> Column:
    """Check whether a checkpoint is saved at `step`."""
    return (col("step") > 0) & (col("step") % save_every == 0)


def get_logged_evaluations(trainer_log: DataFrame) -> DataFrame:
    """Return the latest `wer` per `run_id` and `step`, if it is finite. Resumed runs can log a step more than once."""
    latest = trainer_log.groupBy("run_id", "step").agg(
        finite_or_null(max_by("wer", "entry_id")).alias("wer")
    )
    return latest.filter(col("wer").isNotNull())


def best_saved_checkpoint(save_every: int = SAVE_EVERY) -> Column:
    """Aggregate to the `wer` and `step` of the saved checkpoint with the lowest WER, breaking ties by earliest step."""
    return F.min(
        when(is_saved(save_every) & col("wer").isNotNull(), struct("wer", "step"))
    )


def choose_checkpoints(
    evaluations: DataFrame, save_every: int = SAVE_EVERY
) -> DataFrame:
    """Return the best and last checkpoint of each run that has one, and whether an unsaved step had a lower WER."""
    has_checkpoint = is_saved(save_every)
    best = best_saved_checkpoint(save_every)
    last = F.max(when(has_checkpoint, struct("step", "wer")))
    return (
        evaluations.filter(col("wer").isNotNull())
        .groupBy("run_id")
        .agg(
            best["step"].alias("best_step"),
            best["wer"].alias("best_wer"),
            last["step"].alias("last_step"),
            last["wer"].alias("last_wer"),
            count_if(has_checkpoint).alias("n_candidates"),
            count("*").alias("n_evaluations"),
            (F.min("wer") < best["wer"]).alias("unsaved_better"),
        )
        .filter(col("n_candidates") > 0)
    )
