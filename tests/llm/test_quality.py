from collections import Counter

import numpy as np
import pytest

from speechprep.llm import queries
from speechprep.llm.isolation_forest import IsolationForest, expected_path_length
from speechprep.llm.quality import (
    DEFAULT_THRESHOLD,
    fit_quality_model,
    score_quality,
    rule_statistics,
)
from tests.helpers import collect_by_key, make_df, read_table_rows
from tests.llm.corpus import (
    documents,
    collect_in_order,
    edge_case_rows,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_counts(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_rule_statistics_on_edge_cases(spark):
    phrase = "a b c d e f g h i"
    texts = [
        f"{phrase} {generate_text(1, 42)} {phrase}",
        f"{phrase} {generate_text(1, 41)} {phrase}",
        "x " * 9,
        "x " * 8,
    ]
    texts += ["a\n \n \na\na \n\n<#>", generate_text(2, 19), generate_text(2, 20)]
    rows = [*enumerate(texts), *edge_case_rows()]
    stats = collect_in_order(rule_statistics(documents(spark, rows)), len(rows))
    assert all(row.items() >= expected_counts(row["text"]).items() for row in stats)
    assert [(row["n_repeat_words"], row["base_failed"]) for row in stats[:2]] == [
        (18, False),
        (18, True),
    ]


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 9, 9]]])
    scores = IsolationForest.fit(points, 100, 256, seed=1).scores(points)
    assert scores[-1] > 0.8 > scores[:-1].max()
    assert np.median(scores) < 0.5


def test_scores_match_reference_tree_traversal():
    points = np.random.default_rng(1).integers(0, 4, (24, 3)).astype(float)
    forest = IsolationForest.fit(points, 20, len(points), seed=2)

    def path_length(tree, point):
        node, node_points = 1, points
        while np.isfinite(threshold := forest.cuts[tree, node]):
            feature = forest.features[tree, node]
            goes_right = int(point[feature] > threshold)
            node = 2 * node + goes_right
            node_points = node_points[
                (node_points[:, feature] > threshold) == goes_right
            ]
        return node.bit_length() - 1 + expected_path_length(len(node_points))

    mean_lengths = np.mean(
        [[path_length(tree, point) for point in points] for tree in range(20)], axis=0
    )
    assert forest.scores(points) == pytest.approx(
        2 ** (-mean_lengths / expected_path_length(len(points)))
    )


def test_tied_scores_use_majority_label(spark):
    stats_df = rule_statistics(
        documents(spark, [(n, generate_text(0, 80)) for n in range(5)])
    )
    model = fit_quality_model(
        stats_df, make_df(spark, enumerate([0, 0, 1]), LABELS_SCHEMA)
    )
    assert (
        score_quality(stats_df, model)["anomaly", "kept"].collect()
        == [(pytest.approx(0.5), False)] * 5
    )


def test_identical_points_have_neutral_anomaly_score():
    assert [expected_path_length(n) for n in (1, 2, 3)] == pytest.approx([0, 1, 5 / 3])
    assert IsolationForest.fit(np.ones((50, 2)), 10, 32, seed=1).scores(
        np.ones((2, 2))
    ) == pytest.approx(0.5)


def test_labels_calibrate_threshold(spark):
    # Synthetic low-quality documents: normal text with symbols after each word.
    rows = [
        (n, generate_text(n, 80).replace(" ", "### " if n < 6 else " "))
        for n in range(150)
    ] + edge_case_rows()
    stats_df = rule_statistics(documents(spark, rows)).cache()
    labels = [(n, int(n >= 6)) for n in range(3, 150)] + [(None, 0), (4, None), (5, 0)]
    scored = collect_in_order(
        score_quality(
            stats_df, fit_quality_model(stats_df, make_df(spark, labels, LABELS_SCHEMA))
        ),
        len(rows),
    )
    assert [row["kept"] for row in scored[:150]] == [False] * 6 + [True] * 144
    assert not any(row["kept"] for row in scored if row["base_failed"])

    lenient_model = fit_quality_model(
        stats_df, make_df(spark, [(n, 1) for n in range(150)], LABELS_SCHEMA)
    )
    assert lenient_model.threshold >= max(row["anomaly"] for row in scored[:150])
    stats_df.unpersist()


def test_empty_documents_and_labels(spark):
    stats_df = rule_statistics(documents(spark, []))
    model = fit_quality_model(stats_df, make_df(spark, [], LABELS_SCHEMA))
    assert model.threshold == DEFAULT_THRESHOLD
    assert score_quality(stats_df, model).collect() == []


def test_quality_verdicts_on_stored_documents(spark, data_dir):
    scored = collect_by_key(queries.quality_verdicts(spark, data_dir), "doc_id")
    docs = read_table_rows(data_dir, "documents")
    assert all(
        scored[doc["doc_id"]].items() >= expected_counts(doc["text"]).items()
        for doc in docs
    )
    assert len(scored) == len(docs)


def test_held_out_accuracy(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        rule_statistics(docs_df), queries.training_labels(spark, data_dir)
    )
    scored_df = score_quality(
        rule_statistics(docs_df.filter(queries.is_held_out())), model
    ).filter("NOT base_failed")
    labels_df = queries.read_table(spark, data_dir, "labels")
    confusion_matrix = Counter(
        scored_df.join(labels_df, "doc_id")["quality", "kept"].collect()
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
