"""Quality filtering with two heuristic rules followed by an isolation forest over text statistics.

Feature extraction and scoring are map-only. Only the numeric features are shuffled, for the join with the labels.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, col, greatest, lit, sqrt

from speechprep.functions.draws import SEED
from speechprep.llm.arrays import (
    Words,
    as_bytes,
    map_texts,
    mix,
    run_start_mask,
    window_hashes,
)
from speechprep.llm.documents import (
    bounded_sample,
    resolve_labels,
    with_derived_columns,
)
from speechprep.llm.isolation_forest import IsolationForest
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The characters that each statistic counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    *CHARACTER_CLASSES,
)

# Thresholds are multiples of 1 / SCORE_STEPS. The usual isolation forest cutoff applies unless labels favour another.
SCORE_STEPS = 1000
DEFAULT_THRESHOLD = 0.6


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest
    threshold: float


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over each full text, and the `base_failed` flag.

    `word_chars` counts code points in words, `n_dup_lines` non-blank lines that duplicate an earlier line,
    `n_repeat_words` words covered by repeated 8-grams, and `n_top_word` occurrences of the most frequent word.
    `base_failed` flags texts with fewer than 20 words or with over 30% of their words in repeated 8-grams.
    Null and empty texts have all-zero counts and therefore fail. Rows are processed independently, even duplicates.
    """

    def build_columns(counts: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
        )
        fails_rules = (counts.n_words < MIN_WORDS) | is_repetitive
        return {
            **{name: counts[name] for name in STATISTICS},
            "base_failed": fails_rules,
        }

    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_derived_columns(
        docs, map_texts(_compute_text_statistics, "text", schema), build_columns
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_trees: int = 400,
    samples_per_tree: int = 32,
    seed: int = SEED,
) -> QualityModel:
    """Fit an isolation forest on the `rule_statistics` rows that pass the heuristic rules, and tune its threshold.

    Each tree is fitted on `samples_per_tree` rows, so at most `n_trees * samples_per_tree` rows are collected. Samples
    are small because low-quality documents form clusters, whose members would mask each other in a larger sample.

    The threshold minimizes misclassifications on all passing rows in `labels` (`doc_id`, `quality` 0 or 1); null
    labels are ignored. Ties, including when there are no labels or no rows, go to the threshold closest to 0.6.
    """
    features = stage(
        doc_stats.filter(~col("base_failed")).select(
            "doc_id", _features().alias("point")
        ),
        "quality",
    )
    sample = bounded_sample(features, n_trees * samples_per_tree, seed).toArrow()[
        "point"
    ]
    forest = IsolationForest.fit(
        _as_matrix(sample.combine_chunks()), n_trees, samples_per_tree, seed
    )

    labelled = size_aware_join(
        features, resolve_labels(labels, "quality"), ["doc_id"], ["point"]
    )
    score_bin = ceil(_anomaly_score(forest, col("point")) * SCORE_STEPS)
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for label, bin_idx, n_rows in (
        labelled.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_idx] = n_rows
    false_accepts, true_accepts = histogram.cumsum(axis=1)
    errors = false_accepts + true_accepts[-1] - true_accepts
    best_thresholds = np.flatnonzero(errors == errors.min()) / SCORE_STEPS
    return QualityModel(
        forest,
        float(best_thresholds[np.abs(best_thresholds - DEFAULT_THRESHOLD).argmin()]),
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add an `anomaly` score from 0 to 1 and `kept`, true if the rules pass and the score is at most the threshold."""
    scored = doc_stats.withColumn("anomaly", _anomaly_score(model.forest, _features()))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= model.threshold)
    )


def _features() -> Column:
    """Build the feature vector. Ratios normalize for text length, and square roots stabilize the variance."""
    per_word_stats = (
        "word_chars",
        "n_dup_lines",
        "n_repeat_words",
        "n_top_word",
        "n_symbols",
    )
    return array(
        *(sqrt(col(name) / greatest("n_words", lit(1))) for name in per_word_stats),
        *(
            sqrt(col(name) / greatest("word_chars", lit(1)))
            for name in CHARACTER_CLASSES
        ),
    )


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    @arrow_udf("double")
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_as_matrix(vectors)))

    return score_batch(features)


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    ngram_hashes = window_hashes(mix(words.codes), REPEAT_WINDOW)
    class_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in CHARACTER_CLASSES.values()
        ],
        int,
    )
    counts = np.zeros((len(STATISTICS), len(texts)), np.int64)
    for text_idx, (content, (start, end)) in enumerate(
        zip(as_bytes(texts), pairwise(words.offsets))
    ):
        if end > start:
            lines = [line for line in content.split(b"\n") if line.strip()]
            counts[:, text_idx] = (
                end - start,
                word_lengths[start:end].sum(),
                len(lines) - len(set(lines)),
                _count_repeated_words(
                    ngram_hashes[start : max(start, end - REPEAT_WINDOW + 1)]
                ),
                np.unique_counts(words.codes[start:end]).counts.max(),
                *class_masks
                @ np.bincount(np.frombuffer(content, np.uint8), minlength=256),
            )
    return pa.StructArray.from_arrays(list(counts), STATISTICS)


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[~run_start_mask(sorted_hashes)]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
