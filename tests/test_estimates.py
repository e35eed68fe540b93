"""Tests that estimates match the exact results within their stated error bounds."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from speechprep.operators.curves import fit_decay
from speechprep.operators.estimates import bootstrap_improvement_intervals
from speechprep.queries import runs, scores
from speechprep.queries.runs_sql import LATEST_ENTRIES, SCORED
from speechprep.queries.scores_sql import PAIRS
from speechprep.queries.tokens_sql import DISTINCT_PREDICTIONS, TOKEN_DECODE
from tests import brute_force
from tests.helpers import collect_by_key, make_df, collect_rows, run_sql


def assert_close_to_resampling(row, edits_saved, ref_words):
    counts = np.random.default_rng(0).multinomial(
        len(edits_saved), np.full(len(edits_saved), 1 / len(edits_saved)), 20_000
    )
    low, high = np.percentile(
        100 * (counts @ edits_saved) / (counts @ ref_words), [2.5, 97.5]
    )
    assert (row["n_pairs"], row["improvement"]) == (
        len(edits_saved),
        pytest.approx(100 * sum(edits_saved) / sum(ref_words)),
    )
    assert [row["ci_low"], row["ci_high"]] == pytest.approx(
        [low, high], abs=0.1 * (high - low)
    )


def test_bootstrap_interval_with_dominant_outlier(spark):
    edits_saved = [-220, *np.random.default_rng(1).integers(-1, 3, 149).tolist()]
    rows = [
        ("m", utterance_id, 6, n_saved)
        for utterance_id, n_saved in enumerate(edits_saved)
    ] + [("no words", 1, 0, -1)]
    comparison_df = make_df(
        spark, rows, "model string, utterance_id bigint, ref_words int, saved int"
    )
    for seed in range(3):
        (row,) = collect_rows(bootstrap_improvement_intervals(comparison_df, seed=seed))
        assert_close_to_resampling(row, edits_saved, [6] * len(edits_saved))
    assert collect_rows(
        bootstrap_improvement_intervals(comparison_df.repartition(5), seed=seed)
    ) == [row]


def test_wer_gain_intervals_match_reference_bootstrap(spark, data_root):
    folder = str(data_root / "sf0.1")
    pairs_pdf = pd.DataFrame(
        run_sql(
            f"WITH {PAIRS} SELECT * FROM pairs WHERE lang = 'hi_in' AND split = 'test'",
            folder,
        )
    )
    baseline_pdf = pairs_pdf.query("model == 'baseline'")
    joined_pdf = pairs_pdf.query("model != 'baseline'").merge(
        baseline_pdf, on="utterance_id", suffixes=("", "_base")
    )
    rows = collect_by_key(scores.wer_gain_interval(spark, folder), "model")
    for model, model_pdf in joined_pdf.groupby("model"):
        assert_close_to_resampling(
            rows.pop(model),
            (model_pdf.edits_base - model_pdf.edits).to_numpy(),
            model_pdf.ref_words.to_numpy(),
        )
    assert not rows


def test_length_quantiles_are_within_rank_error(spark, data_dir):
    statements = {
        "duration": "SELECT duration AS value FROM manifest WHERE isfinite(duration) AND duration > 0",
        "label_tokens": f"""WITH {DISTINCT_PREDICTIONS} SELECT len([id FOR id IN label_ids IF id <> -100]) AS value
                            FROM outputs WHERE label_ids IS NOT NULL""",
    }
    rows = collect_rows(
        runs.length_quantiles(spark, data_dir).orderBy("measure", "pct")
    )
    assert [(row["measure"], row["pct"]) for row in rows] == list(
        itertools.product(statements, [1, 10, 50, 90, 99])
    )
    for row in rows:
        values = sorted(
            record["value"] for record in run_sql(statements[row["measure"]], data_dir)
        )
        ranks = np.flatnonzero(np.equal(values, row["estimate"])) + 1
        assert row["n_values"] == len(values)
        assert (
            np.abs(ranks - row["pct"] * len(values) / 100).min()
            <= 0.0002 * len(values) + 1
        )


@pytest.mark.parametrize("corpus_dir", ["data_dir", "odd_dir"])
def test_distinct_word_counts_are_within_tolerance(spark, request, corpus_dir):
    folder = request.getfixturevalue(corpus_dir)
    rows = collect_by_key(runs.distinct_words(spark, folder), "run_id")
    for run_id, run_pdf in pd.DataFrame(run_sql(TOKEN_DECODE, folder)).groupby(
        "run_id"
    ):
        row = rows.pop(run_id)
        for prefix, texts in (("hyp", run_pdf.hypothesis), ("ref", run_pdf.reference)):
            words = [word for text in texts for word in brute_force.words(text)]
            assert row[f"{prefix}_words"] == len(words)
            assert row[f"{prefix}_distinct"] == pytest.approx(len(set(words)), rel=0.03)
    assert not rows


def test_sampled_wer_is_within_sampling_error(spark, data_dir):
    rows = collect_by_key(runs.wer_sampled_estimate(spark, data_dir), "step")
    exact_pdf = pd.DataFrame(
        run_sql(f"WITH {SCORED} SELECT step, edits, ref_words FROM scored", data_dir)
    )
    for step, step_pdf in exact_pdf.groupby("step"):
        row = rows.pop(step)
        exact_wer = step_pdf.edits.sum() / step_pdf.ref_words.sum()
        standard_error = (
            3
            * np.linalg.norm(step_pdf.edits - exact_wer * step_pdf.ref_words)
            / step_pdf.ref_words.sum()
        )
        assert row["n_rows"] == len(step_pdf)
        assert row["n_sampled"] == pytest.approx(
            len(step_pdf) / 10, abs=1.2 * math.sqrt(len(step_pdf))
        )
        assert row["wer_estimate"] == pytest.approx(exact_wer, abs=6 * standard_error)
    assert not rows


def squared_error(fit, steps, wers):
    return np.sum(
        (
            wers
            - fit["plateau"]
            - fit["amplitude"] * np.exp((fit["first_step"] - steps) / fit["tau"])
        )
        ** 2
    )


def test_fit_decay_recovers_noiseless_curves(spark):
    steps = np.arange(100, 2001, 100)
    curves = {
        tau: (steps, 0.3 + 2 * np.exp(-steps / tau)) for tau in (50, 137, 900, 5000)
    }
    curves |= {
        1: (steps, np.full(20, 0.5)),
        2: (steps + 33_900, curves[50][1]),
        3: (steps[:5], np.ones(5)),
    }
    curves |= {4: (steps + 200_000, curves[900][1])}
    points = [
        (run_id, int(step), wer)
        for run_id, curve in curves.items()
        for step, wer in zip(*curve)
    ]
    fits = collect_by_key(
        fit_decay(make_df(spark, points, "run_id bigint, step bigint, wer double")),
        "run_id",
    )
    assert set(fits) == set(curves) - {3}
    for run_id, fit in fits.items():
        assert fit["sse"] == pytest.approx(
            squared_error(fit, *curves[run_id]), abs=1e-12
        )
        assert fit["sse"] < 1e-10


def test_step_offset_changes_only_first_step(spark):
    points = [
        (offset, offset + 100 * n, 1 - 1 / n)
        for offset in (0, 4_000_000, 2**62)
        for n in range(1, 9)
    ]
    fits = collect_by_key(
        fit_decay(make_df(spark, points, "run_id bigint, step bigint, wer double")),
        "run_id",
    )
    assert list(fits[0]) == [
        "run_id",
        "n_points",
        "first_step",
        "plateau",
        "amplitude",
        "tau",
        "sse",
    ]
    assert [fit.pop("first_step") - fit.pop("run_id") for fit in fits.values()] == [
        100
    ] * 3
    assert all(fit == pytest.approx(fits[0], rel=1e-4) for fit in fits.values())
    assert fits[0]["amplitude"] < 0


def test_wer_curve_fit_is_no_worse_than_grid_search(spark, data_dir):
    points = run_sql(
        f"WITH {LATEST_ENTRIES} SELECT * FROM entries WHERE step > 0 AND isfinite(wer)",
        data_dir,
    )
    fits = collect_by_key(runs.wer_curve_fit(spark, data_dir), "run_id")
    for run_id, run_pdf in pd.DataFrame(points).groupby("run_id"):
        if len(run_pdf) >= 6:
            fit, steps, wers = (
                fits.pop(run_id),
                run_pdf.step.to_numpy(),
                run_pdf.wer.to_numpy(),
            )
            decays = (np.exp(-steps / tau) for tau in np.geomspace(50, 5000, 500))
            min_sse = min(
                np.polyfit(decay, wers, 1, full=True)[1][0] for decay in decays
            )
            assert (fit["n_points"], fit["sse"]) == (
                len(run_pdf),
                pytest.approx(squared_error(fit, steps, wers)),
            )
            assert 50 <= fit["tau"] <= 5000
            assert fit["sse"] <= min_sse * 1.0001
    assert not fits
