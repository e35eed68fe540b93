"""Training run metrics computed from token predictions and trainer logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from speechprep.functions.numbers import finite_or_null
from speechprep.operators import estimates, validation
from speechprep.operators.checkpoints import choose_checkpoints, get_logged_evaluations
from speechprep.operators.curves import fit_decay
from speechprep.operators.progress import summarize_runs
from speechprep.operators.tokenizer import Tokenizer
from speechprep.plans import evaluate
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.snapshot import Snapshot


def _load_predictions_and_tokenizer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Tokenizer]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot["val_predictions"], snapshot.tokenizer()


def validation_wer_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation word error rate (WER) and its running minimum per run and evaluation step."""
    scored = validation.score_samples(*_load_predictions_and_tokenizer(spark, data_dir))
    return validation.with_running_min_wer(validation.compute_wer_by_step(scored))


def select_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's token predictions and select the saved checkpoint with the lowest WER."""
    best_checkpoints = evaluate.select_checkpoints(
        *_load_predictions_and_tokenizer(spark, data_dir),
        create_scratch_dir(spark, "runs")
    )
    return best_checkpoints.drop("n_evaluations", "unsaved_better")


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best saved checkpoint by logged WER, flagging runs where an unsaved step was better."""
    best_checkpoints = choose_checkpoints(
        get_logged_evaluations(Snapshot(spark, data_dir)["trainer_log"])
    )
    return best_checkpoints.select(
        "run_id", "best_step", "best_wer", "n_evaluations", "unsaved_better"
    )


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify runs as finished, unfinished or diverged, and estimate the time remaining for unfinished runs."""
    return summarize_runs(Snapshot(spark, data_dir)["trainer_log"])


def wer_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WER per speaker over the last evaluation of each run."""
    predictions, tokenizer = _load_predictions_and_tokenizer(spark, data_dir)
    scored = validation.score_samples(
        validation.filter_last_evaluation(predictions), tokenizer
    )
    return validation.compute_wer_by_speaker(
        scored, Snapshot(spark, data_dir)["manifest"]
    )


def hardest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 samples with the highest WER for transcript review."""
    scored = validation.score_samples(*_load_predictions_and_tokenizer(spark, data_dir))
    return validation.find_hardest_samples(
        scored, Snapshot(spark, data_dir)["manifest"]
    )


def generation_limit_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions per step that are empty or truncated at the generation limit."""
    return validation.count_generation_limit_hits(
        *_load_predictions_and_tokenizer(spark, data_dir)
    )


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct predicted words per run to detect output collapse."""
    return validation.estimate_distinct_words(
        *_load_predictions_and_tokenizer(spark, data_dir)
    )


def wer_sampled_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate validation WER per step, scoring only a 10% random sample of rows for speed."""
    return validation.estimate_wer_from_sample(
        *_load_predictions_and_tokenizer(spark, data_dir)
    )


def wer_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decay curve to each run's WER to determine whether and where training plateaus."""
    return fit_decay(get_logged_evaluations(Snapshot(spark, data_dir)["trainer_log"]))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration and label length quantiles for sizing the feature window and generation limit."""
    snapshot = Snapshot(spark, data_dir)
    durations = snapshot["manifest"].select(
        lit("duration").alias("measure"), finite_or_null(col("duration")).alias("value")
    )
    label_lengths = validation.compute_label_lengths(
        snapshot["val_predictions"]
    ).select(lit("label_tokens"), "length")
    return estimates.estimate_quantiles(
        durations.filter(col("value") > 0).union(label_lengths),
        "measure",
        [1, 10, 50, 90, 99],
    )
