"""Score models and training runs, and write the results."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from speechprep.operators import reports, validation
from speechprep.operators.benchmark import TEST_SET, BenchmarkSlice, filter_transcribed
from speechprep.operators.checkpoints import choose_checkpoints
from speechprep.operators.scoring import BASELINE, TUNED, compute_test_set_wer
from speechprep.operators.tokenizer import Tokenizer
from speechprep.runtime.scratch import checkpoint
from speechprep.sources.sheets import write_result_sheet
from speechprep.sources.tables import read_validated_table, write_table

log = logging.getLogger(__name__)

# Model names as shown in the comparison CSV.
MODEL_DISPLAY_NAMES = {BASELINE: "Baseline", TUNED: "Fine-tuned"}


def read_benchmark(
    spark: SparkSession, path: str, with_audio: bool = False
) -> DataFrame:
    required_columns = [
        "utterance_id",
        "lang",
        "split",
        "raw_transcription",
        *(["audio"] if with_audio else []),
    ]
    return read_validated_table(spark, path, required_columns, "the benchmark")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_validated_table(
        spark,
        path,
        ["prediction_id", "model", "utterance_id", "hypothesis"],
        "the predictions",
    )


def rescore_models(
    utterances: DataFrame,
    predictions: DataFrame,
    path: str,
    part: BenchmarkSlice = TEST_SET,
) -> DataFrame:
    """Score the baseline and tuned models, write a `Model,WER` CSV, and log the comparison table."""
    return _write_comparison(utterances, predictions, path, part)[0]


def compare_models(
    utterances: DataFrame,
    predictions: DataFrame,
    path: str,
    part: BenchmarkSlice = TEST_SET,
) -> DataFrame:
    """Score the models as in `rescore_models`, and also return the counts behind each WER.

    `n_unheard` is the number of utterances without a prediction.
    """
    comparison, wer_by_model = _write_comparison(utterances, predictions, path, part)
    n_utterances = lit(filter_transcribed(part.of(utterances)).count()).cast("bigint")
    counts = [
        n_utterances.alias("n_utterances"),
        (n_utterances - col("n_predictions")).alias("n_unheard"),
    ]
    return comparison.join(wer_by_model, "model").select(
        "model", *counts, "ref_words", "edits", "wer", "improvement"
    )


def _write_comparison(
    utterances: DataFrame, predictions: DataFrame, path: str, part: BenchmarkSlice
) -> tuple[DataFrame, DataFrame]:
    scores = compute_test_set_wer(
        part.of(utterances), predictions, list(MODEL_DISPLAY_NAMES)
    )
    wer_by_model = checkpoint(
        scores.replace(MODEL_DISPLAY_NAMES, subset=["model"]).coalesce(1)
    )
    for missing in wer_by_model.filter(col("n_predictions") == 0).collect():
        log.warning(
            "%s has no predictions for %s, so every word counts as an error",
            missing.model,
            part,
        )

    ordered = wer_by_model.select("model", "wer_percent").orderBy(
        reports.baseline_first(MODEL_DISPLAY_NAMES[BASELINE])
    )
    comparison = write_result_sheet(ordered, ["Model", "WER"], path)
    lines = sorted(
        reports.format_text_table(comparison, MODEL_DISPLAY_NAMES[BASELINE]).collect()
    )
    log.info("\n".join(row.line for row in lines))
    return (
        reports.with_improvement(
            comparison, MODEL_DISPLAY_NAMES[BASELINE]
        ).withColumnRenamed("wer_percent", "wer"),
        wer_by_model,
    )


def write_evaluation_report(
    utterances: DataFrame,
    predictions: DataFrame,
    path: str,
    part: BenchmarkSlice = TEST_SET,
) -> DataFrame:
    """Score every model that has predictions, and write a `Model,WER (%),Notes` CSV."""
    report = reports.with_notes(compute_test_set_wer(part.of(utterances), predictions))
    return write_result_sheet(
        report.orderBy(reports.baseline_first()), ["Model", "WER (%)", "Notes"], path
    )


def select_checkpoints(
    predictions: DataFrame, tokenizer: Tokenizer, output_dir: str
) -> DataFrame:
    """Write the WER per evaluation step to `evaluations`, and each run's selected checkpoint to `checkpoints`."""
    wer_by_step = validation.compute_wer_by_step(
        validation.score_samples(predictions, tokenizer)
    )
    selected_checkpoints = choose_checkpoints(
        write_table(wer_by_step, f"{output_dir}/evaluations")
    )
    return write_table(selected_checkpoints, f"{output_dir}/checkpoints")
