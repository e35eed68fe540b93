"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Labeling functions (LFs) based on lexicons and regexes vote on every document. A generative label model estimates their
accuracies and correlations from all votes and produces a soft label per document. A logistic regression is trained on
those labels. Its features are the votes plus individual terms, so terms in the same lexicon can have different weights.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
)

from speechprep.errors import InputError
from speechprep.functions.draws import SEED, uniform
from speechprep.llm.arrays import map_texts, iter_text_chunks
from speechprep.llm.documents import bounded_sample, resolve_labels
from speechprep.llm.label_model import UNLABELLED, LabelModel, sigmoid
from speechprep.llm.lexicons import (
    LIKELY,
    SURE,
    TermMatches,
    group_into_sets,
    find_terms,
    learn_lexicons,
    assign_weights_and_folds,
)
from speechprep.runtime.scratch import stage

MAX_LABELLED_ROWS = 50_000
MAX_EXAMPLES = 100_000
MAX_LEARNED_LABELING_FUNCTIONS = 8

RIDGE_PENALTY = 0.05
DESCENT_SWEEPS = 200

# The driver collects one count per observed vote pattern, and there are at most 2^MAX_LABELING_FUNCTIONS patterns.
MAX_LABELING_FUNCTIONS = 20


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires if a text matches the RE2 `pattern` or enough of its words match `terms`, and otherwise abstains.

    The matching words must number at least `min_hits` and make up at least `min_share` of the text's words. `trust`
    is the prior precision: the assumed fraction of flagged texts that are toxic, before any data is seen.
    """

    name: str
    trust: float
    terms: Sequence[str] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0

    def fires_on(
        self, texts: pa.Array, hits: TermMatches, all_terms: Sequence[str]
    ) -> np.ndarray:
        lexicon = set(self.terms)
        in_lexicon = np.array([term in lexicon for term in all_terms], bool)[hits.term]
        _, first_hit_per_word = np.unique(hits.word[in_lexicon], return_index=True)
        n_hits = np.bincount(
            hits.text[in_lexicon][first_hit_per_word], minlength=len(texts)
        )
        fires = n_hits >= np.maximum(
            self.min_hits, self.min_share * hits.words_per_text
        )
        return (
            fires | np.asarray(pc.match_substring_regex(texts, self.pattern))
            if self.pattern
            else fires
        )


# Seed labeling functions for English. Other languages and corpus-specific slang are learned from the labelled rows.
DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "insults",
        0.9,
        (
            "cretin*",
            "dumbass",
            "idiot*",
            "imbecil*",
            "loser",
            "losers",
            "moron*",
            "scum",
            "scumbag",
        ),
    ),
    LabelingFunction(
        "contempt",
        0.7,
        (
            "despicable",
            "disgusting",
            "pathetic",
            "repulsive",
            "stupid",
            "vile",
            "worthless",
        ),
    ),
    LabelingFunction(
        "profanity",
        0.8,
        ("asshole*", "bastard*", "bitch*", "bullshit", "fuck*", "shit", "shitty"),
    ),
    LabelingFunction(
        "name calling",
        0.8,
        pattern=r"(?i)\byou(?: are|'re)(?: such| so)?(?: an?)? (?:dumb|fool|idiot|stupid|ugly)",
    ),
    LabelingFunction(
        "threats",
        0.9,
        pattern=r"(?i)\b(?:drop dead|go to hell|i(?: will|'ll) (?:hurt|kill) you|kill yourself)\b",
    ),
    LabelingFunction("masked words", 0.5, pattern=r"[A-Za-z][*#@$%]{2,}[a-z]"),
    LabelingFunction("shouting", 0.2, pattern=r"[A-Z]{3,}[!?]* [A-Z]{3,}[!?]{2,}"),
)


@dataclass(frozen=True)
class Signals:
    """Binary text features, indexed with the labeling functions first, followed by the terms."""

    voters: Sequence[LabelingFunction]
    terms: Sequence[str]

    @classmethod
    def of(cls, lfs: Sequence[LabelingFunction]) -> "Signals":
        return cls(lfs, sorted({term for lf in lfs for term in lf.terms}))

    def __len__(self) -> int:
        return len(self.voters) + len(self.terms)

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the indices of the signals present in each text."""
        hits = find_terms(texts, self.terms)
        lf_ids, text_ids = np.nonzero(
            [lf.fires_on(texts, hits, self.terms) for lf in self.voters]
        )
        return group_into_sets(
            np.append(text_ids, hits.text),
            np.append(lf_ids, hits.term + len(self.voters)),
            len(texts),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: log-odds are `intercept` plus the `weights` of a text's `signals`. `label_model` describes the LFs."""

    signals: Signals
    label_model: LabelModel
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_examples: int = MAX_EXAMPLES,
    unlabelled_weight: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity model on all `docs`, using at most `max_labelled_rows` of `labels` (`doc_id`, `toxic`).

    The labels are sampled by hash. They anchor the label model and yield up to eight additional LFs, with no limit
    on lexicon size. The label model uses out-of-fold votes for labelled texts, so label leakage does not inflate LF
    accuracy. Null labels are ignored, and `labels` may be empty. With no documents, the model always predicts the prior.

    The label model is fitted on the votes for all documents; see `LabelModel.fit` for `unlabelled_weight`. Documents
    with identical signals are aggregated into one weighted example, and the classifier is fitted on at most
    `max_examples` of these. Training is deterministic for the same input rows.
    """
    if not 0 < len(lfs) <= MAX_LABELING_FUNCTIONS - MAX_LEARNED_LABELING_FUNCTIONS:
        raise InputError(
            f"give 1 to {MAX_LABELING_FUNCTIONS - MAX_LEARNED_LABELING_FUNCTIONS} voters"
        )
    sampled_labels = broadcast(
        stage(
            bounded_sample(resolve_labels(labels, "toxic"), max_labelled_rows),
            "toxicity-labels",
        )
    )
    texts = docs.select(col("doc_id").cast("bigint"), _valid_text().alias("text"))

    examples = assign_weights_and_folds(
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    learned_lfs = [
        _build_learned_labeling_functions(*lexicons)
        for lexicons in learn_lexicons(examples, [SURE, LIKELY])
    ]
    has_terms = [bool(lf.terms) for lf in learned_lfs[-1]]
    *fold_signals, signals = (
        Signals.of([*lfs, *itertools.compress(lf_set, has_terms)])
        for lf_set in learned_lfs
    )

    doc_signals = texts.join(sampled_labels, "doc_id", "left").select(
        coalesce("label", lit(UNLABELLED)).alias("label"),
        map_texts(signals.find, "text", "array<int>").alias("signals"),
    )
    signal_counts = stage(
        doc_signals.groupBy("label", "signals").count(), "toxicity-signals"
    )
    label_model_input = signal_counts.filter(col("label") == UNLABELLED).union(
        _compute_out_of_fold_signals(examples, fold_signals)
    )
    label_model = _fit_label_model(label_model_input, signals.voters, unlabelled_weight)
    return _fit_classifier(
        *_sample_examples(signal_counts, max_examples), signals, label_model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column between 0 and 1, computed by `toxicity_score`."""
    return docs.withColumn("score", toxicity_score(model))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a map-only expression for the probability that `text` is toxic, based solely on the full text.

    Identical texts get identical scores. A null or empty text scores the same as any text with no signals.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        signal_sets = model.signals.find(texts)
        text_ids = pc.list_parent_indices(signal_sets).to_numpy()
        signal_ids = signal_sets.flatten().to_numpy()
        return pa.array(
            sigmoid(
                model.intercept
                + np.bincount(text_ids, model.weights[signal_ids], len(texts))
            )
        )

    return map_texts(score_batch, _valid_text(), "double")


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _build_learned_labeling_functions(
    sure_terms: list[str], likely_terms: list[str]
) -> list[LabelingFunction]:
    """Build LFs from learned lexicons. One sure term is sufficient; likely terms add evidence as their count grows."""
    # Lexicon terms are in descending order of confidence, so estimate a separate accuracy for each quartile.
    quartile_size = -(-len(sure_terms) // 4)
    return [
        *(
            LabelingFunction(
                f"sure terms {i + 1}",
                0.9,
                sure_terms[i * quartile_size :][:quartile_size],
            )
            for i in range(4)
        ),
        LabelingFunction("a likely term", 0.5, sure_terms + likely_terms),
        LabelingFunction(
            "two likely terms", 0.9, sure_terms + likely_terms, min_hits=2
        ),
        LabelingFunction(
            "four likely terms", 0.9, sure_terms + likely_terms, min_hits=4
        ),
        LabelingFunction(
            "dense likely terms",
            0.9,
            sure_terms + likely_terms,
            min_hits=2,
            min_share=0.005,
        ),
    ]


def _compute_out_of_fold_signals(
    examples: DataFrame, fold_signals: Sequence[Signals]
) -> DataFrame:
    """Return `label`, `signals` and a `count` of 1 for each example, using LFs learned with its fold held out."""

    def extract_signals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in pc.unique(batch["fold"]).to_pylist():
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                signal_sets = pa.concat_arrays(
                    [
                        fold_signals[fold].find(texts)
                        for texts in iter_text_chunks(fold_rows["text"])
                    ]
                )
                yield pa.record_batch(
                    {"label": fold_rows["label"], "signals": signal_sets}
                )

    return examples.mapInArrow(
        extract_signals, "label int, signals array<int>"
    ).withColumn("count", lit(1))


def _fit_label_model(
    signal_counts: DataFrame, lfs: Sequence[LabelingFunction], unlabelled_weight: float
) -> LabelModel:
    vote_mask = sum(
        array_contains("signals", index).cast("int") * 2**index
        for index in range(len(lfs))
    )
    vote_counts = (
        signal_counts.groupBy(vote_mask.alias("ballot"), "label")
        .agg(F.sum("count"))
        .toArrow()
    )
    vote_masks, labels, counts = (
        column.to_numpy()
        for column in vote_counts.sort_by("label").sort_by("ballot").columns
    )
    votes = vote_masks[:, None] >> np.arange(len(lfs)) & 1
    return LabelModel.fit(
        votes, counts, labels, [lf.trust for lf in lfs], unlabelled_weight
    )


def _sample_examples(
    signal_counts: DataFrame, max_examples: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return priority-sampled signal sets and weights. Frequent sets are always kept; sampled rare ones are upweighted."""
    priority = col("count") / (1 - uniform(SEED, "examples", "signals"))
    examples = (
        signal_counts.groupBy("signals")
        .agg(F.sum("count").alias("count"))
        .withColumn("priority", priority)
    )
    top_examples = examples.orderBy(desc("priority")).limit(max_examples + 1).toArrow()
    priority_threshold = top_examples["priority"][max_examples:].to_numpy().sum()
    sampled = top_examples[:max_examples]
    return sampled["signals"].combine_chunks(), np.maximum(
        sampled["count"].to_numpy(), priority_threshold
    )


def _fit_classifier(
    signal_sets: pa.ListArray,
    counts: np.ndarray,
    signals: Signals,
    label_model: LabelModel,
) -> ToxicityModel:
    """Fit a ridge logistic regression to the label model's posteriors by coordinate descent with Newton steps.

    The intercept and LF weights are updated sequentially. There may be many terms, so their weights are updated as
    one block, with each step damped by the number of terms that co-occur in its examples.
    """
    example_ids = pc.list_parent_indices(signal_sets).to_numpy()
    signal_ids = signal_sets.flatten().to_numpy()
    is_vote = signal_ids < len(signals.voters)
    votes = np.zeros((len(counts), len(signals.voters)))
    votes[example_ids[is_vote], signal_ids[is_vote]] = 1
    soft_labels = label_model.posterior(votes)

    block_masks = [
        *(signal_ids == lf_id for lf_id in range(len(signals.voters))),
        ~is_vote,
    ]
    intercept_block = np.arange(len(counts)), np.full(len(counts), len(signals))
    blocks = [
        intercept_block,
        *((example_ids[mask], signal_ids[mask]) for mask in block_masks),
    ]
    prior_log_odds = np.log(label_model.prior / (1 - label_model.prior))
    weights = np.zeros(len(signals) + 1)
    log_odds = np.full(len(counts), prior_log_odds)
    for _ in range(DESCENT_SWEEPS):
        for rows, cols in blocks:
            scores = sigmoid(log_odds[rows])
            n_active = np.bincount(rows)[rows]
            gradient = (
                np.bincount(
                    cols, counts[rows] * (scores - soft_labels[rows]), len(weights)
                )
                + RIDGE_PENALTY * weights
            )
            curvature = (
                np.bincount(
                    cols, counts[rows] * scores * (1 - scores) * n_active, len(weights)
                )
                + RIDGE_PENALTY
            )
            steps = np.clip(gradient / curvature, -1, 1)[cols]
            weights[cols] -= steps
            log_odds -= np.bincount(rows, steps, len(counts))
    return ToxicityModel(
        signals, label_model, weights[:-1], float(prior_log_odds + weights[-1])
    )
