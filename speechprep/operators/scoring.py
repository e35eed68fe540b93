"""Word error rate (WER) metrics for models on the benchmark.

WER is always a ratio of sums, never a mean of ratios. Texts are reduced to counts right after the join,
and models are compared only on their aggregates, which have one row per model and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    bool_and,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from speechprep.functions.edits import (
    substituted_words,
    word_edit_distance,
    word_errors,
)
from speechprep.functions.numbers import floor_div, percent, safe_divide, total
from speechprep.functions.text import normalize, word_count, words
from speechprep.operators.benchmark import filter_transcribed

BASELINE, TUNED = "baseline", "tuned"


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the `hypothesis` with the highest `prediction_id` per model and utterance, so retries take precedence."""
    return predictions.groupBy("model", "utterance_id").agg(
        max_by("hypothesis", "prediction_id").alias("hypothesis")
    )


def join_hypotheses_to_references(
    utterances: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Join each model's latest `hypothesis` (empty if decoding failed) to the utterance's `reference` text."""
    references = (
        filter_transcribed(utterances)
        .drop("audio")
        .withColumnRenamed("raw_transcription", "reference")
    )
    return (
        get_latest_predictions(predictions)
        .fillna({"hypothesis": ""})
        .join(references, "utterance_id")
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add `ref_words`, `hyp_words` and `edits`, the word edit distance between `reference` and `hypothesis`."""
    ref, hyp = col("_said"), col("_heard")
    return (
        pairs.withColumns(
            {"_said": words(col("reference")), "_heard": words(col("hypothesis"))}
        )
        .withColumns(
            {
                "ref_words": array_size(ref),
                "hyp_words": array_size(hyp),
                "edits": word_edit_distance(ref, hyp),
            }
        )
        .drop("_said", "_heard")
    )


def score_characters(pairs: DataFrame) -> DataFrame:
    """Add `ref_chars` and `char_edits`, the edit distance in code points between `reference` and `hypothesis`."""
    char_edits = levenshtein("reference", "hypothesis")
    return pairs.withColumns(
        {"ref_chars": length("reference"), "char_edits": char_edits}
    )


def wer_aggregates(count_alias: str) -> list[Column]:
    """Return aggregate expressions for scored rows: the row count, `edits`, `ref_words` and `wer`."""
    return [
        count("*").alias(count_alias),
        F.sum("edits").alias("edits"),
        F.sum("ref_words").alias("ref_words"),
        safe_divide(F.sum("edits"), F.sum("ref_words")).alias("wer"),
    ]


def baseline_value(
    value_col: str, partition_cols: Sequence[str] = (), baseline: str = BASELINE
) -> Column:
    """Return the baseline's `value_col` within each `partition_cols` group. Expects one row per model per group."""
    return F.max(when(col("model") == baseline, col(value_col))).over(
        Window.partitionBy(*partition_cols)
    )


def rank_models(scored: DataFrame) -> DataFrame:
    """Compute each model's overall WER and its rank (`place`). Tied models share a rank."""
    rank = F.rank().over(Window.orderBy(asc_nulls_last("wer")))
    wer_by_model = scored.groupBy("model").agg(*wer_aggregates("n_pairs"))
    return wer_by_model.withColumn("place", when(col("wer").isNotNull(), rank))


def compute_test_set_wer(
    test_set: DataFrame, predictions: DataFrame, models: Sequence[str] = ()
) -> DataFrame:
    """Compute `wer_percent`, its totals and `n_predictions` over the full `test_set` for `models` (default: all).

    A missing prediction counts every reference word as an error. A model's edits therefore equal the test set's
    word count plus `edits - ref_words` for each scored pair, which avoids generating rows for missing pairs.
    """
    if models:
        predictions = predictions.filter(col("model").isin(*models))
        models_df = test_set.sparkSession.range(1, numPartitions=1).select(
            explode(lit(list(models))).alias("model")
        )
    else:
        models_df = predictions.select("model")
    edit_deltas = score_pairs(
        join_hypotheses_to_references(test_set, predictions)
    ).select("model", (col("edits") - col("ref_words")).alias("change"))
    total_ref_words = test_set.agg(total(word_count(col("raw_transcription")))).scalar()
    return (
        edit_deltas.unionByName(models_df, allowMissingColumns=True)
        .groupBy("model")
        .agg(total("change").alias("change"), count("change").alias("n_predictions"))
        .withColumn("ref_words", total_ref_words)
        .withColumn("edits", col("ref_words") + col("change"))
        .withColumn("wer_percent", percent(col("edits"), "ref_words"))
        .select("model", "wer_percent", "n_predictions", "ref_words", "edits")
    )


def compute_wer_by_slice(
    scored: DataFrame, dimensions: Sequence[str] = ("lang", "split", "gender")
) -> DataFrame:
    """Compute each model's WER and `improvement` over the baseline for every value of every dimension."""
    slice_cols = ["dimension", "slice_value"]
    pre_aggregated = scored.groupBy("model", *dimensions).agg(
        *wer_aggregates("n_pairs")
    )
    return (
        pre_aggregated.unpivot(
            ["model", "n_pairs", "edits", "ref_words"], list(dimensions), *slice_cols
        )
        .fillna({"slice_value": "unknown"})
        .groupBy("model", *slice_cols)
        .agg(*(F.sum(name).alias(name) for name in ("n_pairs", "edits", "ref_words")))
        .withColumn("wer_percent", percent(col("edits"), "ref_words"))
        .withColumn(
            "improvement",
            baseline_value("wer_percent", slice_cols) - col("wer_percent"),
        )
    )


def compare_to_baseline(scored: DataFrame) -> DataFrame:
    """Return non-baseline pairs with `saved` (baseline edits minus model edits), where a baseline score exists."""
    return (
        scored.select("model", "utterance_id", "ref_words", "edits")
        .withColumn("saved", baseline_value("edits", ["utterance_id"]) - col("edits"))
        .filter((col("model") != BASELINE) & col("saved").isNotNull())
    )


def summarize_head_to_head(scored: DataFrame) -> DataFrame:
    """Count each model's wins, ties and losses against the baseline, and report its worst regression."""
    edits_saved = col("saved")
    worst_regression = F.min(when(edits_saved < 0, struct("saved", "utterance_id")))
    return (
        compare_to_baseline(scored)
        .groupBy("model")
        .agg(
            count_if(edits_saved > 0).alias("n_better"),
            count_if(edits_saved == 0).alias("n_same"),
            count_if(edits_saved < 0).alias("n_worse"),
            percent(F.sum(edits_saved), F.sum("ref_words")).alias("improvement"),
            worst_regression["utterance_id"].alias("worst_utterance_id"),
            (-worst_regression["saved"]).alias("worst_extra_edits"),
        )
    )


def error_breakdown(pairs: DataFrame) -> DataFrame:
    """Count word hits, substitutions, deletions, insertions and error-free pairs per model."""
    ref_words, hyp_words, edits, substitutions = (
        F.sum(f"errors.{name}")
        for name in ("ref_words", "hyp_words", "edits", "substitutions")
    )
    hits = floor_div(ref_words + hyp_words - edits - substitutions, 2)
    return (
        pairs.select(
            "model", word_errors(col("reference"), col("hypothesis")).alias("errors")
        )
        .groupBy("model")
        .agg(
            hits.alias("hits"),
            substitutions.alias("substitutions"),
            (ref_words - hits - substitutions).alias("deletions"),
            (hyp_words - hits - substitutions).alias("insertions"),
            count_if(col("errors.edits") == 0).alias("n_perfect"),
        )
    )


def top_confusions(pairs: DataFrame, limit: int = 20) -> DataFrame:
    """Return each model's most frequent word substitutions. Spark pushes the rank limit down to each task."""
    frequency_window = Window.partitionBy("model").orderBy(
        desc("n_times"), "ref_word", "hyp_word"
    )
    return (
        pairs.select(
            "model", inline(substituted_words(col("reference"), col("hypothesis")))
        )
        .groupBy("model", "ref_word", "hyp_word")
        .agg(count("*").alias("n_times"))
        .select(
            "model",
            row_number().over(frequency_window).alias("place"),
            "ref_word",
            "hyp_word",
            "n_times",
        )
        .filter(col("place") <= limit)
    )


def measure_normalization_effect(pairs: DataFrame) -> DataFrame:
    """Compute each model's WER before and after normalising both texts, and count the pairs that improve."""
    normalized = score_pairs(pairs).select(
        "model",
        col("edits").alias("raw_edits"),
        col("ref_words").alias("raw_words"),
        *(
            normalize(col(text_col)).alias(text_col)
            for text_col in ("reference", "hypothesis")
        ),
    )
    return (
        score_pairs(normalized)
        .groupBy("model")
        .agg(
            safe_divide(F.sum("raw_edits"), F.sum("raw_words")).alias("raw_wer"),
            safe_divide(F.sum("edits"), F.sum("ref_words")).alias("normalized_wer"),
            count_if(col("edits") < col("raw_edits")).alias("n_improved"),
        )
    )


def prediction_coverage(utterances: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count each model's duplicate, retried, unmatched, failed, successful and missing predictions."""
    attempts = predictions.groupBy("model", "utterance_id", "prediction_id").agg(
        count("*").alias("n_rows"), bool_and(col("hypothesis").isNull()).alias("failed")
    )
    utterance_stats = attempts.groupBy("model", "utterance_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_attempts"),
        max_by("failed", "prediction_id").alias("failed"),
    )
    is_matched = col("known").isNotNull()
    n_utterances = utterances.agg(count("*")).scalar()
    return (
        utterance_stats.join(
            utterances.select("utterance_id", lit(True).alias("known")),
            "utterance_id",
            "left",
        )
        .groupBy("model")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_attempts")).alias("n_repeated"),
            F.sum(col("n_attempts") - 1).alias("n_retries"),
            count_if(~is_matched).alias("n_unmatched"),
            count_if(is_matched & col("failed")).alias("n_failed"),
            count_if(is_matched & ~col("failed")).alias("n_answered"),
        )
        .withColumn("n_missing", n_utterances - col("n_failed") - col("n_answered"))
    )
