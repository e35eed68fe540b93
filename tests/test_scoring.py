import logging
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from speechprep.functions.edits import substituted_words, word_errors
from speechprep.operators.reports import format_text_table, with_notes
from speechprep.operators.scoring import rank_models, score_pairs
from speechprep.plans.evaluate import rescore_models, write_evaluation_report
from speechprep.queries.scores import word_confusions
from speechprep.queries.scores_sql import PAIRS
from tests import brute_force
from tests.helpers import make_df, collect_rows, run_sql


def compute_all_metrics(spark, text_pairs):
    text_cols = col("reference"), col("hypothesis")
    scored_df = score_pairs(
        make_df(spark, text_pairs, "reference string, hypothesis string").coalesce(2)
    )
    return collect_rows(
        scored_df.withColumns(
            {"errors": word_errors(*text_cols), "swaps": substituted_words(*text_cols)}
        )
    )


def test_edit_distance_kernels_match_brute_force(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(
            rng.choices(
                ["a ", "b ", "c\n", "a", " ", "\t"], k=rng.choice([0, 1, 3, 8, 20, 70])
            )
        )

    for row in compute_all_metrics(
        spark, [(random_text(), random_text()) for _ in range(1500)]
    ):
        ref_words = brute_force.words(row["reference"])
        hyp_words = brute_force.words(row["hypothesis"])
        edits, negated_hits = brute_force.edit_table(ref_words, hyp_words)[-1][-1]
        assert (row["ref_words"], row["hyp_words"], row["edits"]) == (
            len(ref_words),
            len(hyp_words),
            edits,
        )
        substitutions = len(ref_words) + len(hyp_words) - edits + 2 * negated_hits
        assert list(row["errors"].values()) == [
            len(ref_words),
            len(hyp_words),
            edits,
            substitutions,
        ]
        assert [
            tuple(word_pair.values()) for word_pair in row["swaps"]
        ] == brute_force.substitutions(ref_words, hyp_words)


def test_long_texts_are_scored_without_truncation(spark):
    ref_words = [f"w{n}" for n in range(5000)]
    (row,) = compute_all_metrics(
        spark, [(" ".join(ref_words), " ".join([*ref_words[1:-1], "x"]))]
    )
    assert (row["edits"], row["errors"]["edits"], row["swaps"]) == (
        2,
        2,
        [{"ref_word": "w4999", "hyp_word": "x"}],
    )


def test_batch_of_empty_texts_has_no_edits(spark):
    (row,) = compute_all_metrics(spark, [("", " ")])
    assert (row["edits"], row["errors"]["edits"], row["swaps"]) == (0, 0, [])


def test_wer_is_micro_averaged_and_ties_share_rank(spark):
    pairs = [("m", "a b c d", "a x c"), ("m", "e", "e"), ("tie", "a b c d e", "a b c")]
    pairs += [("bad", "a", ""), ("none", "", "a")]
    ranked_df = rank_models(
        score_pairs(
            make_df(spark, pairs, "model string, reference string, hypothesis string")
        )
    )
    assert {row.model: (row.wer, row.place) for row in ranked_df.collect()} == {
        "m": (0.4, 1),
        "tie": (0.4, 1),
        "bad": (1.0, 3),
        "none": (None, None),
    }


def test_improvement_is_computed_before_rounding(spark):
    wer_by_model = {"a": 68.116, "baseline": 74.144, "b": 74.146, "c": None}
    wer_df = make_df(spark, wer_by_model.items(), "model string, wer_percent double")
    assert {row.model: row.notes for row in with_notes(wer_df).collect()} == {
        "baseline": "Baseline",
        "a": "Improvement: 6.03%",
        "b": "Improvement: -0.00%",
        "c": None,
    }
    assert [row.line for row in sorted(format_text_table(wer_df).collect())][:4] == [
        "Model                          WER (%)    Improvement    ",
        "------------------------------------------------------------",
        "baseline                       74.14      \N{EM DASH}              ",
        "a                              68.12      6.03           ",
    ]


@pytest.fixture
def benchmark(spark):
    utterances_df = make_df(
        spark,
        [(1, "hi_in", "test", None, "a b c"), (2, "hi_in", "test", None, "d")],
        "eval_utterances",
    )
    return utterances_df, make_df(
        spark,
        [(1, "baseline", 1, "a b"), (2, "another", 1, "a b c")],
        "test_predictions",
    )


def test_rescore_models_overwrites_csv_and_logs_summary(benchmark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "speechprep")
    path = tmp_path / "result.csv"
    path.write_text("an older and much longer result file\n" * 5)
    rescore_models(*benchmark, str(path))
    assert path.read_text() == "Model,WER\nBaseline,50.0\nFine-tuned,100.0\n"
    assert "Fine-tuned has no predictions" in caplog.text
    assert "Fine-tuned                     100.00     -50.00" in caplog.text


def test_evaluation_report_includes_notes(benchmark, tmp_path):
    write_evaluation_report(*benchmark, f"{tmp_path}/new/report.csv")
    expected = "Model,WER (%),Notes\nbaseline,50.0,Baseline\nanother,25.0,Improvement: 25.00%\n"
    assert (tmp_path / "new" / "report.csv").read_text() == expected


@pytest.mark.parametrize("corpus_dir", ["data_dir", "odd_dir"])
def test_word_confusions_match_brute_force(spark, request, corpus_dir):
    folder = request.getfixturevalue(corpus_dir)
    counts_by_model = {}
    for row in run_sql(f"WITH {PAIRS} SELECT model, said, heard FROM texts", folder):
        counts_by_model.setdefault(row["model"], Counter()).update(
            brute_force.substitutions(row["said"], row["heard"])
        )
    expected = [
        (model, rank, *word_pair, count)
        for model, pair_counts in counts_by_model.items()
        for rank, (word_pair, count) in enumerate(
            sorted(pair_counts.items(), key=lambda item: (-item[1], item[0]))[:20], 1
        )
    ]
    assert sorted(map(tuple, word_confusions(spark, folder).collect())) == sorted(
        expected
    )
