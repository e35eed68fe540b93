"""Match terms in texts, and learn lexicons of terms that predict the positive class from labelled texts.

Words are lowercased and stripped of surrounding punctuation. A *term* is either a whole word or a stem of four to
seven characters followed by `*`, which matches any word with that prefix. Words and candidate terms stay in
DataFrames regardless of their number; only the final lexicons are collected to the driver.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    inline,
    lag,
    length,
    lit,
    log,
    pmod,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from speechprep.functions.numbers import total
from speechprep.llm.arrays import Words, distinct, map_texts, iter_text_chunks
from speechprep.llm.superminhash import shingle_sets
from speechprep.operators.skew import size_aware_join
from speechprep.runtime.scratch import stage

STEM_LENGTHS = range(4, 8)
PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"

# Two texts are near-duplicates if their bottom-k shingle sketches overlap by at least this fraction.
SHINGLE_WORDS = 5
SKETCH_SHINGLES = 64
DUPLICATE_OVERLAP = 0.75

# Weight of a text with no duplicates. Weights are integers so that sums do not depend on aggregation order.
UNIT_WEIGHT = 2**20

# Each positive text selects up to three terms, and a term must be selected by more than one text.
TERMS_PER_TEXT = 3
MIN_WEIGHT = 3 * UNIT_WEIGHT // 2

N_FOLDS = 5
NO_FOLD = N_FOLDS
FOLD_SUM_COLUMNS = [
    f"{label}_{fold}" for label in ("negative", "positive") for fold in range(N_FOLDS)
]


class LexiconThresholds(NamedTuple):
    """Thresholds a term must meet to be included in a lexicon.

    `precision` is the minimum fraction of the term's texts that are positive. `evidence` is the required statistical
    significance, scaled so that about one of all the terms reaches 1 by chance.
    """

    precision: float
    evidence: float


SURE = LexiconThresholds(0.9, 1.0)
LIKELY = LexiconThresholds(0.7, 0.8)


class TermMatches(NamedTuple):
    """The `text`, `term` and `word` index of each match. Word indices are global across all texts."""

    text: np.ndarray
    term: np.ndarray
    word: np.ndarray
    words_per_text: np.ndarray


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), PUNCTUATION
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def find_terms(texts: pa.Array, terms: Sequence[str]) -> TermMatches:
    """Find all occurrences of `terms`, which must be distinct."""
    words, match_arrays = _normalize_words(texts), []
    for stem_length in {None, *(len(term) - 1 for term in terms if term.endswith("*"))}:
        if stem_length is None:
            forms, patterns = words.vocabulary, terms
        else:
            forms = pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
            patterns = [
                term[:stem_length] if term[stem_length:] == "*" else None
                for term in terms
            ]
        matches = (
            pc.index_in(forms, pa.array(patterns, forms.type))
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        match_arrays.append(
            np.stack([np.flatnonzero(matches >= 0), matches[matches >= 0]])
        )
    word, term = np.hstack(match_arrays)
    return TermMatches(
        np.searchsorted(words.offsets, word, side="right") - 1,
        term,
        word,
        np.diff(words.offsets),
    )


def group_into_sets(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Return the distinct values of each group in ascending order."""
    pairs = distinct(group_ids.astype(np.int64) << 32 | values)
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(n_groups + 1)), pairs.astype(np.int32)
    )


def assign_weights_and_folds(labelled: DataFrame) -> DataFrame:
    """Add `weight` and `fold` to rows that have a unique `doc_id`, a `label` and a `text`.

    Near-duplicates share the weight of one text and are assigned to the same fold; otherwise every rare word in a
    duplicated text would look discriminative. Each text is compared with the most frequent text that has the same
    minimum shingle hash, so a shared footer alone does not make it a duplicate.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = [
            shingles[:SKETCH_SHINGLES].astype(np.int32)
            for shingles in shingle_sets(texts, SHINGLE_WORDS)
        ]
        return pa.array(sketches, pa.list_(pa.int32()))

    examples = stage(
        labelled.withColumn(
            "sketch", map_texts(compute_sketches, "text", "array<int>")
        ),
        "lexicon-examples",
    )
    sketches = examples.select(
        "doc_id", "label", "sketch", F.hash(get("sketch", 0)).alias("least")
    )
    counts = sketches.groupBy("least", "sketch").count()
    top_sketch = when(count("*") > 1, F.max(struct("count", "sketch")).sketch).alias(
        "other"
    )
    compared = size_aware_join(
        sketches,
        counts.groupBy("least").agg(top_sketch).dropna(),
        ["least"],
        ["doc_id"],
        "left",
    )
    n_shared = array_size(array_intersect("sketch", "other"))
    n_shingles = array_size("sketch")
    is_duplicate = n_shared >= DUPLICATE_OVERLAP * greatest(
        n_shingles, array_size("other")
    )
    cluster_id = xxhash64(
        when(is_duplicate, col("other")).otherwise(col("sketch"))
    ).alias("family")

    members = stage(compared.select("doc_id", "label", cluster_id), "lexicon-families")
    cluster_sizes = members.groupBy("family", "label").count().filter("count > 1")
    weight = ceil(UNIT_WEIGHT / coalesce("count", lit(1))).alias("weight")
    fold = pmod("family", lit(N_FOLDS)).cast("int").alias("fold")
    weights = size_aware_join(
        members, cluster_sizes, ["family", "label"], ["doc_id"], "left"
    ).select("doc_id", weight, fold)
    return size_aware_join(examples.drop("sketch"), weights, ["doc_id"], ["doc_id"])


def learn_lexicons(
    examples: DataFrame, levels: Sequence[LexiconThresholds]
) -> list[list[list[str]]]:
    """Learn lexicons, indexed by `[fold][level]`, from the output of `assign_weights_and_folds`.

    Each lexicon is trained with its fold held out, or on all rows for NO_FOLD. Every positive text selects its
    discriminative terms with the highest positive support. A lexicon holds the terms selected by multiple texts, most
    often selected first. This excludes terms that merely co-occur with the true predictors.
    """
    sum_schema = ", ".join(f"{name} bigint" for name in FOLD_SUM_COLUMNS)
    partial_counts = examples.mapInArrow(_count_words, f"word string, {sum_schema}")
    words = stage(
        _sum_fold_weights(partial_counts.filter("word != ''"), "word"), "word-counts"
    )
    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in STEM_LENGTHS
    )
    word_terms = words.withColumn("term", explode(array("word", *stems))).dropna(
        subset="term"
    )
    discriminative_terms = _select_discriminative_terms(
        _sum_fold_weights(word_terms, "term"), levels
    )

    # Keep only the best-ranked term for each word, so that a word and its stems are not double-counted.
    lexicon_keys = ["left_out", "level"]
    candidates = size_aware_join(
        word_terms["word", "term"], discriminative_terms, ["term"], ["word"]
    )
    best_terms = candidates.groupBy(*lexicon_keys, "word").agg(
        F.min("rank").alias("rank")
    )
    positive_words = examples.filter("label = 1").mapInArrow(
        _explode_words, "doc_id bigint, weight bigint, fold int, word string"
    )
    doc_window = Window.partitionBy(*lexicon_keys, "doc_id").orderBy("rank")
    selected_terms = (
        size_aware_join(positive_words, best_terms, ["word"], ["doc_id"])
        .filter("fold != left_out")
        .withColumns(
            {
                "place": dense_rank().over(doc_window),
                "before": lag("rank").over(doc_window),
            }
        )
        .filter(
            (col("place") <= TERMS_PER_TEXT) & ~col("rank").eqNullSafe(col("before"))
        )
        .groupBy(*lexicon_keys, "rank")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= MIN_WEIGHT)
    )
    lexicons = [[[] for _ in levels] for _ in range(N_FOLDS + 1)]
    for row in sorted(
        selected_terms.collect(), key=lambda row: (-row.weight, row.rank)
    ):
        lexicons[row.left_out][row.level].append(row.rank.term)
    return lexicons


def _sum_fold_weights(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in FOLD_SUM_COLUMNS)
    )


def _training_fold_weight(held_out_fold: int, label: str) -> Column:
    return sum(
        col(f"{label}_{fold}") for fold in range(N_FOLDS) if fold != held_out_fold
    )


def _select_discriminative_terms(
    terms: DataFrame, levels: Sequence[LexiconThresholds]
) -> DataFrame:
    """Return a row per `term`, held-out fold (`left_out`) and `level` it meets, with its `rank` (lower is better).

    Significance is estimated with the Chernoff bound on the binomial tail.
    """
    positive_weight = _training_fold_weight(NO_FOLD, "positive")
    weight = positive_weight + _training_fold_weight(NO_FOLD, "negative")
    terms = stage(terms.filter(weight >= MIN_WEIGHT), "term-counts")
    n_terms, total_weight, total_positive = terms.select(
        count("*"), total(weight), total(positive_weight)
    ).first()
    base_rate = min(max(total_positive / max(total_weight, 1), 1e-12), 1 - 1e-12)

    def stats_excluding_fold(fold: int) -> Column:
        positives = _training_fold_weight(fold, "positive")
        negatives = _training_fold_weight(fold, "negative")
        return struct(
            lit(fold).alias("left_out"),
            positives.alias("hits"),
            (positives + negatives).alias("weight"),
        )

    precision = try_divide("hits", "weight")
    negative_class_kl = coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    significance = (
        col("weight")
        / UNIT_WEIGHT
        * (precision * log(precision / base_rate) + negative_class_kl)
    )

    def level_index_if_met(index: int, level: LexiconThresholds) -> Column:
        is_significant = col("surprise") >= level.evidence * float(
            np.log(max(n_terms, 2))
        )
        return when(
            (precision >= max(level.precision, base_rate)) & is_significant, index
        )

    rank = struct(
        (-col("hits")).alias("rarity"), (-col("surprise")).alias("doubt"), "term"
    )
    return (
        terms.select(
            "term", inline(array(*map(stats_excluding_fold, range(N_FOLDS + 1))))
        )
        .withColumn("surprise", significance)
        .withColumn(
            "level",
            explode(
                array(
                    *(
                        level_index_if_met(*indexed_level)
                        for indexed_level in enumerate(levels)
                    )
                )
            ),
        )
        .filter(col("level").isNotNull())
        .select("term", "left_out", "level", rank.alias("rank"))
    )


def _iter_distinct_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield (rows without `text`, vocabulary, codes) per chunk, with one row and code per distinct word of a text."""
    for batch in batches:
        offset = 0
        for texts in iter_text_chunks(batch["text"]):
            words = _normalize_words(texts)
            text_indices, codes = np.divmod(
                distinct(words.owners() << 32 | words.codes), 2**32
            )
            yield batch.drop_columns("text").take(
                offset + text_indices
            ), words.vocabulary, codes
            offset += len(texts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, vocabulary, codes in _iter_distinct_words(batches):
        sums = np.zeros((len(FOLD_SUM_COLUMNS), len(vocabulary)), np.int64)
        flat_indices = (
            rows["label"].to_numpy() * N_FOLDS + rows["fold"].to_numpy()
        ) * np.int64(len(vocabulary)) + codes
        np.add.at(sums.reshape(-1), flat_indices, rows["weight"].to_numpy())
        yield pa.record_batch({"word": vocabulary, **dict(zip(FOLD_SUM_COLUMNS, sums))})


def _explode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, vocabulary, codes in _iter_distinct_words(batches):
        yield rows.select(["doc_id", "weight", "fold"]).append_column(
            "word", vocabulary.take(codes)
        )
