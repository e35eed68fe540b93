"""Report the progress of each training run from its log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, unix_micros, when

from speechprep.functions.numbers import finite_or_null, safe_divide
from speechprep.operators.checkpoints import LAST_STEP
from speechprep.operators.numbering import number_rows


def summarize_runs(trainer_log: DataFrame, total_steps: int = LAST_STEP) -> DataFrame:
    """Return each run's status ('finished', 'unfinished' or 'diverged'), first and last loss, and hours remaining.

    A step no greater than the previous entry's marks a resume, and the gap before it is excluded from training time.
    Duplicate steps use the latest loss. A NaN or infinite loss indicates divergence; a null loss does not.
    """
    loss, step = col("loss"), col("step")
    loss_point = when(finite_or_null(loss).isNotNull(), struct("step", "loss"))
    loss_stats = (
        trainer_log.groupBy("run_id", "step")
        .agg(max_by("loss", "entry_id").alias("loss"))
        .groupBy("run_id")
        .agg(
            F.min(loss_point)["loss"].alias("first_loss"),
            F.max(loss_point)["loss"].alias("last_loss"),
            F.min(when(loss.isNotNull() & finite_or_null(loss).isNull(), step)).alias(
                "diverged_at"
            ),
        )
    )
    steps_left = total_steps - col("last_step")
    status = when(col("diverged_at").isNotNull(), "diverged").when(
        steps_left <= 0, "finished"
    )
    return (
        _compute_step_rate(trainer_log)
        .join(loss_stats, "run_id")
        .select(
            "run_id",
            status.otherwise("unfinished").alias("status"),
            "last_step",
            "n_resumes",
            *loss_stats.columns[1:],
            "seconds_per_step",
            when(status.isNull(), steps_left * col("seconds_per_step") / 3600).alias(
                "hours_left"
            ),
        )
    )


def _compute_step_rate(trainer_log: DataFrame) -> DataFrame:
    """Compute each run's last step, resume count and seconds per step.

    A self-join on position pairs each entry with the previous one, so no single task processes an entire long run.
    """
    deduped = trainer_log.select(
        "run_id", "entry_id", "step", unix_micros("logged_at").alias("micros")
    ).distinct()
    entries = number_rows(deduped, ["run_id", "entry_id"])
    previous_entries = entries.selectExpr(
        "run_id", "position + 1 AS position", "struct(step, micros) AS was"
    )
    n_steps = col("step") - col("was.step")
    n_micros = col("micros") - col("was.micros")
    seconds_per_step = safe_divide(
        F.sum(when(n_steps > 0, n_micros)) / 1e6, F.sum(when(n_steps > 0, n_steps))
    )
    return (
        entries.join(previous_entries, ["run_id", "position"], "left")
        .groupBy("run_id")
        .agg(
            max_by("step", "entry_id").alias("last_step"),
            count_if(n_steps <= 0).alias("n_resumes"),
            seconds_per_step.alias("seconds_per_step"),
        )
    )
