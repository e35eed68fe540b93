"""Metrics for the token predictions that training runs log for their validation samples.

Rows may be delivered more than once. They are reduced to scalar metrics before deduplication,
which keeps the token id arrays out of the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    row_number,
)

from speechprep.functions.draws import SEED, bernoulli
from speechprep.functions.edits import word_errors
from speechprep.functions.labels import GENERATION_LIMIT, remove_loss_mask
from speechprep.functions.numbers import safe_divide, total
from speechprep.functions.text import words
from speechprep.operators.scoring import wer_aggregates
from speechprep.operators.skew import size_aware_join
from speechprep.operators.tokenizer import EOS, PAD, Tokenizer

EVALUATION_KEY = ["run_id", "step"]
SAMPLE_KEY = [*EVALUATION_KEY, "row_no"]

# HyperLogLog sketches with 2^14 buckets estimate distinct word counts with a standard error of 0.8%.
SKETCH_BITS = 14


def filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("label_ids").isNotNull())


def decode(predictions: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `pred_ids` and `label_ids` with the decoded `hypothesis` and `reference`."""
    return tokenizer.decode(
        predictions, hypothesis="pred_ids", reference="label_ids"
    ).drop("pred_ids", "label_ids")


def score_rows(predictions: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the token ids of each labelled row with word `edits` and `ref_words`, keeping duplicate rows."""
    decoded = decode(filter_labelled(predictions), tokenizer)
    scored = decoded.withColumn(
        "errors", word_errors(col("reference"), col("hypothesis"))
    )
    return scored.select("*", "errors.edits", "errors.ref_words").drop(
        "hypothesis", "reference", "errors"
    )


def score_samples(predictions: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return deduplicated `edits` and `ref_words` for each run, step and sample."""
    return (
        score_rows(predictions, tokenizer)
        .select(*SAMPLE_KEY, "edits", "ref_words")
        .distinct()
    )


def compute_wer_by_step(scored: DataFrame) -> DataFrame:
    """Compute the word error rate (WER) of each run at each step."""
    return scored.groupBy(EVALUATION_KEY).agg(*wer_aggregates("n_samples"))


def with_running_min_wer(wer_by_step: DataFrame) -> DataFrame:
    """Add the running minimum WER per run. The window covers one row per evaluation rather than per sample."""
    return wer_by_step.withColumn(
        "best_so_far", F.min("wer").over(Window.partitionBy("run_id").orderBy("step"))
    )


def filter_last_evaluation(predictions: DataFrame) -> DataFrame:
    """Filter to the labelled rows of each run's latest evaluation, before any decoding."""
    df = filter_labelled(predictions)
    return size_aware_join(
        df,
        df.groupBy("run_id").agg(F.max("step").alias("step")),
        EVALUATION_KEY,
        ["row_no"],
    )


def compute_wer_by_speaker(scored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute WER per speaker. Samples with an unknown speaker are grouped under null."""
    return (
        scored.join(manifest.select("row_no", "speaker_id"), "row_no", "left")
        .groupBy("speaker_id")
        .agg(count_distinct("run_id").alias("n_runs"), *wer_aggregates("n_samples"))
    )


def find_hardest_samples(
    scored: DataFrame, manifest: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the samples with the highest WER across all runs and steps, which may indicate bad transcripts."""
    sort_order = [desc("wer"), "row_no"]
    return (
        scored.groupBy("row_no")
        .agg(*wer_aggregates("n_scored"), F.min("edits").alias("min_edits"))
        .filter(col("ref_words") > 0)
        .join(manifest.select("row_no", "recording_id"), "row_no", "left")
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(sort_order)))
        .select("place", "row_no", "recording_id", "n_scored", "wer", "min_edits")
    )


def estimate_wer_from_sample(
    predictions: DataFrame,
    tokenizer: Tokenizer,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Estimate WER per step across all runs, decoding only a sampled `fraction` of the rows."""
    sampled = score_rows(
        predictions.filter(bernoulli(fraction, seed, "scored", *SAMPLE_KEY)), tokenizer
    )
    return (
        filter_labelled(predictions)
        .select(SAMPLE_KEY)
        .unionByName(sampled, allowMissingColumns=True)
        .groupBy(SAMPLE_KEY)
        .agg(F.max("edits").alias("edits"), F.max("ref_words").alias("ref_words"))
        .groupBy("step")
        .agg(
            count("*").alias("n_rows"),
            count("edits").alias("n_sampled"),
            safe_divide(F.sum("edits"), F.sum("ref_words")).alias("wer_estimate"),
        )
    )


def count_generation_limit_hits(
    predictions: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count failed, truncated and empty generations per step, and compute the mean generation length."""
    length = array_size(
        array_remove(remove_loss_mask(col("pred_ids")), tokenizer.id_of(PAD))
    )
    is_truncated = (length >= GENERATION_LIMIT) & ~array_contains(
        "pred_ids", tokenizer.id_of(EOS)
    )
    return (
        tokenizer.decode(predictions, hypothesis="pred_ids")
        .select(
            *SAMPLE_KEY,
            length.alias("length"),
            is_truncated.alias("is_cut"),
            (col("hypothesis") == "").alias("is_empty"),
        )
        .distinct()
        .groupBy("step")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("length").isNull()).alias("n_failed"),
            count_if("is_cut").alias("n_cut"),
            count_if("is_empty").alias("n_empty"),
            avg("length").alias("mean_length"),
        )
    )


def estimate_distinct_words(predictions: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute exact total and approximate distinct word counts for each run's predictions and labels.

    Rows are decoded once and no words are shuffled. Duplicates do not affect an HLL sketch, and words from rows
    delivered n times are counted separately and divided by n.
    """
    duplicates = (
        predictions.groupBy(SAMPLE_KEY)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    decoded = decode(
        size_aware_join(predictions, duplicates, SAMPLE_KEY, SAMPLE_KEY, "left"),
        tokenizer,
    ).fillna("")
    word_cols = ("hyp", "ref")
    word_pairs = inline_outer(
        arrays_zip(words(col("hypothesis")), words(col("reference")))
    )
    return (
        decoded.select(
            "run_id",
            coalesce("copies", lit(1)).alias("copies"),
            word_pairs.alias(*word_cols),
        )
        .groupBy("run_id", "copies")
        .agg(
            *(
                expr(f"count({name}) div copies").alias(f"{name}_words")
                for name in word_cols
            ),
            *(hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in word_cols),
        )
        .groupBy("run_id")
        .agg(
            *(total(f"{name}_words").alias(f"{name}_words") for name in word_cols),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_distinct")
                for name in word_cols
            ),
        )
    )


def compute_label_lengths(predictions: DataFrame) -> DataFrame:
    """Compute the label `length` of each distinct sample, excluding loss-masked positions."""
    length = array_size(remove_loss_mask(col("label_ids")))
    return (
        filter_labelled(predictions)
        .select(*SAMPLE_KEY, length.alias("length"))
        .distinct()
    )
