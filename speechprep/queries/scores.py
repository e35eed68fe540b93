"""Model evaluation queries on the benchmark."""

from pyspark.sql import DataFrame, SparkSession

from speechprep.functions.numbers import safe_divide
from speechprep.operators import reports, scoring
from speechprep.operators.benchmark import TEST_SET
from speechprep.operators.estimates import bootstrap_improvement_intervals
from speechprep.plans import evaluate
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.snapshot import Snapshot


def _load_scoring_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot["eval_utterances"], snapshot["test_predictions"]


def _load_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.join_hypotheses_to_references(*_load_scoring_inputs(spark, data_dir))


def wer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edit distance and word error rate (WER) per model and utterance."""
    return scoring.score_pairs(_load_text_pairs(spark, data_dir)).select(
        "model",
        "utterance_id",
        "ref_words",
        "hyp_words",
        "edits",
        safe_divide("edits", "ref_words").alias("wer"),
    )


def wer_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by corpus-level WER over the utterances each one transcribed."""
    return scoring.rank_models(scoring.score_pairs(_load_text_pairs(spark, data_dir)))


def wer_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's WER and improvement over the baseline by language, split and gender."""
    return scoring.compute_wer_by_slice(
        scoring.score_pairs(_load_text_pairs(spark, data_dir))
    )


def wer_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each model's word errors into substitutions, deletions and insertions."""
    return scoring.error_breakdown(_load_text_pairs(spark, data_dir))


def wer_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's WER before and after normalizing case, Unicode form and whitespace."""
    return scoring.measure_normalization_effect(_load_text_pairs(spark, data_dir))


def word_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent word substitutions per model."""
    return scoring.top_confusions(_load_text_pairs(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the baseline on shared utterances and report its worst regression."""
    return scoring.summarize_head_to_head(
        scoring.score_pairs(_load_text_pairs(spark, data_dir))
    )


def wer_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's improvement over the baseline on the test split."""
    utterances, predictions = _load_scoring_inputs(spark, data_dir)
    scored = scoring.score_pairs(
        scoring.join_hypotheses_to_references(TEST_SET.of(utterances), predictions)
    )
    return bootstrap_improvement_intervals(scoring.compare_to_baseline(scored))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, failed, retried, duplicate and unmatched predictions before scoring."""
    return scoring.prediction_coverage(*_load_scoring_inputs(spark, data_dir))


def rescore_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baseline and fine-tuned models on the test split and write a two-row comparison CSV."""
    snapshot = Snapshot(spark, data_dir)
    utterances = evaluate.read_benchmark(spark, snapshot.path("eval_utterances"))
    predictions = evaluate.read_predictions(spark, snapshot.path("test_predictions"))
    return evaluate.rescore_models(
        utterances, predictions, f"{create_scratch_dir(spark, 'scores')}/comparison.csv"
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of each model's test WER and improvement over the baseline."""
    return evaluate.write_evaluation_report(
        *_load_scoring_inputs(spark, data_dir),
        f"{create_scratch_dir(spark, 'scores')}/report.csv",
    )


def wer_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the test WER comparison as a fixed-width text table."""
    utterances, predictions = _load_scoring_inputs(spark, data_dir)
    return reports.format_text_table(
        scoring.compute_test_set_wer(TEST_SET.of(utterances), predictions)
    )
