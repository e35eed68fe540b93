"""Tests for gradient accumulation, training run logging, and resuming after a crash."""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from speechprep.errors import InputError
from speechprep.plans import prepare, recognize, tune
from speechprep.queries import models as queries
from speechprep.queries.samples_sql import SPLIT_COUNTS
from speechprep.recognizer import updates
from speechprep.recognizer.adapters import (
    GRADIENT_ACCUMULATION_CONFIG,
    Adapter,
    OptimizerState,
    TuningConfig,
    compute_batch_loss,
)
from speechprep.recognizer.model import levels_to_inputs
from speechprep.recognizer.runs import TrainingRun
from speechprep.recognizer.training import features_to_levels
from speechprep.recognizer.updates import align_samples, fine_tune, build_schedule
from speechprep.runtime.folder import Folder, get_temp_name
from speechprep.runtime.scratch import stage
from speechprep.sources.caches import FolderCache
from tests import brute_force
from tests.helpers import (
    collect_by_key,
    populate_folder,
    make_df,
    collect_rows,
    run_sql,
    wav,
)
from tests.speech import (
    ACCENT_FREQUENCIES,
    UNALIGNABLE_ROW,
    examples,
    heard,
    make_accent_samples,
    spoken,
    texts,
)

SHORT_CONFIG = TuningConfig(
    learning_rate=0.01,
    warmup_steps=10,
    max_steps=80,
    log_every=10,
    eval_every=20,
    save_every=40,
)
SINGLE_LANE_CONFIG = replace(SHORT_CONFIG, lanes=1, max_steps=25)


@pytest.fixture(scope="module")
def prepared(spark):
    return stage(make_accent_samples(spark), "prepared")


@pytest.fixture(scope="module")
def aligned(spark, model):
    return stage(
        align_samples(model, examples(spark, 45, ACCENT_FREQUENCIES)), "aligned"
    )


def collect_updates(model, samples_df, config) -> list[dict]:
    return [
        update
        for progress in fine_tune(model, samples_df, config)
        for update in progress.updates.to_pylist()
    ]


def expected_mean_loss(model, adapter, samples) -> float:
    weights = adapter.applied_to(model).weights
    losses = []
    for sample in samples:
        logits = (
            levels_to_inputs(sample["frames"]).astype(float) @ weights
            + model.log_priors
        )
        targets = np.frombuffer(sample["targets"], np.int32)
        losses.append(
            np.mean(
                np.logaddexp.reduce(logits, axis=1)
                - logits[range(len(targets)), targets]
            )
        )
    return np.mean(losses)


@pytest.mark.parametrize("n_samples", [100, 5000])
def test_schedule_assigns_32_samples_per_step_regardless_of_corpus_size(
    spark, n_samples
):
    config = TuningConfig(max_steps=400)
    schedule = build_schedule(
        spark.range(n_samples).toDF("row_no"), n_samples, config
    ).toPandas()
    epoch_batch_sizes = [32] * (n_samples // 32) + [n_samples % 32]
    assert schedule.groupby("step").size().tolist() == (epoch_batch_sizes * 400)[:400]
    assert schedule.groupby(["step", "lane"]).size().max() == 4
    assert len(schedule) == config.samples_seen(400, n_samples)
    first_epoch, second_epoch = (
        schedule[schedule.pass_no == n].sort_values("row_no") for n in (1, 2)
    )
    assert (
        first_epoch.row_no.tolist()
        == second_epoch.row_no.tolist()
        == list(range(n_samples))
    )
    assert first_epoch.step.max() == len(epoch_batch_sizes)
    assert first_epoch.lane.tolist() != second_epoch.lane.tolist()


def test_gradient_matches_finite_difference_of_mean_sample_loss(model, aligned):
    batch = [sample | {"step": 1} for sample in collect_rows(aligned)[:4]]
    rng = np.random.default_rng(0)
    factors, direction = rng.normal(
        0, 0.1, (2, *OptimizerState.fresh(model, SHORT_CONFIG).mean.shape)
    )
    loss, gradient = compute_batch_loss(
        model, Adapter(factors, 4), batch, replace(SHORT_CONFIG, dropout=0)
    )
    loss_minus, expected_loss, loss_plus = (
        expected_mean_loss(model, Adapter(factors + h * direction, 4), batch)
        for h in (-1e-4, 0, 1e-4)
    )
    assert loss / 4 == pytest.approx(expected_loss, rel=1e-5)
    assert np.sum(gradient / 4 * direction) == pytest.approx(
        (loss_plus - loss_minus) / 2e-4, rel=1e-4
    )


def test_steps_match_sequential_adam_updates(model, aligned):
    config = replace(SINGLE_LANE_CONFIG, dropout=0)
    samples = collect_by_key(aligned, "row_no")
    adapter = OptimizerState.fresh(model, config).adapter
    first_moment = 0
    second_moment = 0
    for step, update in enumerate(collect_updates(model, aligned, config), 1):
        batch = [samples[row_no] | {"step": step} for row_no in update["row_nos"]]
        gradient = compute_batch_loss(model, adapter, batch, config)[1] / len(batch)
        assert (update["step"], update["n_samples"]) == (step, 32 if step % 2 else 13)
        assert update["loss"] == pytest.approx(
            expected_mean_loss(model, adapter, batch), rel=1e-4
        )
        assert update["grad_norm"] == pytest.approx(np.linalg.norm(gradient), rel=1e-4)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        adapter = Adapter(
            adapter.factors - update["learning_rate"] * direction, adapter.scale
        )
    assert step == config.max_steps


def test_gradient_accumulation_matches_single_large_batch(model, aligned):
    accumulated = collect_updates(model, aligned, SINGLE_LANE_CONFIG)
    single_batch = collect_updates(
        model,
        aligned.repartition(3),
        replace(SINGLE_LANE_CONFIG, batch_size=32, batches_per_step=1),
    )
    assert [sorted(update["row_nos"]) for update in accumulated] == [
        update["row_nos"] for update in single_batch
    ]
    for metric in ("loss", "grad_norm"):
        assert [update[metric] for update in accumulated] == pytest.approx(
            [update[metric] for update in single_batch], rel=1e-4
        )


def test_fine_tuning_is_deterministic_and_keeps_base_model_frozen(model, aligned):
    original_weights = model.weights.copy()
    runs = (fine_tune(model, aligned.repartition(n), SHORT_CONFIG) for n in (1, 3))
    first_states, second_states = (
        [optimizer.arrays() for optimizer, _ in run] for run in runs
    )
    assert np.array_equal(first_states, second_states)
    assert np.array_equal(model.weights, original_weights)


def test_step_chunk_reads_only_its_own_samples(spark):
    corpus_df = spark.range(50_000).selectExpr(
        "id AS row_no", "X'' AS frames", "X'' AS targets"
    )
    chunks = list(updates._iter_step_chunks(corpus_df, 40, SHORT_CONFIG))
    assert [last_step for last_step, _ in chunks] == [60, 80]
    assert [
        spark.read.parquet(*chunk_df.inputFiles()).count() for _, chunk_df in chunks
    ] == [20 * 32] * 2


def test_feature_packing_is_lossless(spark, tokenizer, tmp_path):
    files = {f"{n}.wav": wav(spoken(text)) for n, text in enumerate(texts(4, seed=1))}
    files |= {f"{n}_trans.json": b'["ac"]' for n in range(4)}
    manifest_df = make_df(spark, [(n, str(n)) for n in range(4)], "manifest")
    corpus_args = (
        manifest_df,
        FolderCache(Folder.at(spark, populate_folder(tmp_path / "cache", files))),
        tokenizer,
    )
    packed_df = tune.prepare_full_audio_set(*corpus_args, f"{tmp_path}/packed")
    array_df = prepare.prepare_training_set(
        *corpus_args, f"{tmp_path}/lists", prepare.PreprocessingConfig(whole_audio=True)
    )
    assert ("features", "binary") in packed_df.dtypes
    assert collect_by_key(features_to_levels(packed_df), "row_no") == collect_by_key(
        features_to_levels(array_df), "row_no"
    )
    for split in prepare.SPLITS:
        unpacked_df, expected_df = (
            prepare.read_prepared(spark, f"{tmp_path}/{name}", split)
            for name in ("packed", "lists")
        )
        assert unpacked_df.dtypes == expected_df.dtypes
        assert collect_by_key(unpacked_df, "row_no") == collect_by_key(
            expected_df, "row_no"
        )
    assert (
        prepare.write_feature_batches(
            spark, f"{tmp_path}/packed", tokenizer, f"{tmp_path}/batches"
        ).count()
        == 4
    )


def test_train_adapter_saves_adapter_and_update_log(
    spark, model, prepared, tokenizer, tmp_path
):
    with pytest.raises(InputError, match="at least one training sample"):
        tune.train_adapter(
            model,
            prepared.where("split != 'train'"),
            tokenizer,
            str(tmp_path),
            SINGLE_LANE_CONFIG,
        )
    tune.train_adapter(model, prepared, tokenizer, str(tmp_path), SINGLE_LANE_CONFIG)
    update_log = collect_rows(spark.read.parquet(f"{tmp_path}/updates").orderBy("step"))
    assert sorted(update_log[0]["row_nos"] + update_log[1]["row_nos"]) == [
        *range(8, 48),
        UNALIGNABLE_ROW,
    ]
    assert update_log[-1]["loss"] < update_log[0]["loss"]
    assert Adapter.load(Folder.at(spark, str(tmp_path))).factors.all()


def test_accumulated_updates_on_stored_corpus(spark, data_dir):
    (counts,) = run_sql(SPLIT_COUNTS, data_dir)
    update_log = collect_rows(
        queries.accumulated_updates(spark, data_dir).orderBy("step")
    )
    assert [update["step"] for update in update_log] == list(range(1, 2001))
    expected_rates = [
        GRADIENT_ACCUMULATION_CONFIG.learning_rate
        * min((step - 1) / 100, (2001 - step) / 1900)
        for step in range(1, 2001)
    ]
    assert [update["learning_rate"] for update in update_log] == pytest.approx(
        expected_rates, abs=1e-15
    )
    assert all(
        np.isfinite([update["loss"], update["grad_norm"]]).all()
        for update in update_log
    )
    *full_epochs, _ = (
        list(epoch)
        for _, epoch in itertools.groupby(update_log, lambda update: update["pass_no"])
    )
    sample_orders = [
        tuple(row_no for update in epoch for row_no in update["row_nos"])
        for epoch in full_epochs
    ]
    assert {(len(order), len(set(order))) for order in sample_orders} == {
        (counts["n_train"],) * 2
    }
    assert len(set(sample_orders)) == len(sample_orders)
    first_loss, last_loss = (
        sum(update["loss"] * update["n_samples"] for update in epoch)
        for epoch in (full_epochs[0], full_epochs[-1])
    )
    assert last_loss < first_loss


def test_best_adapter_reduces_errors_on_accented_speech(
    spark, model, prepared, tokenizer, tmp_path
):
    run = TrainingRun.at(spark, str(tmp_path))
    with pytest.raises(InputError, match="one validation sample"):
        tune.initialize_run(
            run, model, prepared.where("split = 'train'"), tokenizer, TuningConfig()
        )
    tune.initialize_run(run, model, prepared, tokenizer, TuningConfig())
    learning_curve = collect_rows(
        tune.build_learning_curve(
            tune.finish_run(run, model, tokenizer, TuningConfig())
        ).orderBy("step")
    )

    assert [(entry["step"], entry["saved"]) for entry in learning_curve] == [
        (100 * n, n % 2 == 0) for n in range(1, 21)
    ]
    unusable_df = spark.read.parquet(f"{tmp_path}/unusable_samples")
    assert unusable_df.collect() == [(UNALIGNABLE_ROW, "fewer_frames_than_characters")]
    assert learning_curve[0]["samples_seen"] == 50 * 41
    trainer_log = (
        spark.read.parquet(f"{tmp_path}/trainer_log").orderBy("step").collect()
    )
    assert [(row.step, row.wer is None) for row in trainer_log] == [
        (50 * n, n % 2 == 1) for n in range(1, 41)
    ]
    assert learning_curve[0]["loss"] == pytest.approx(
        (trainer_log[0].loss + trainer_log[1].loss) / 2
    )
    assert learning_curve[-1]["loss"] < learning_curve[0]["loss"]
    (best_entry,) = (entry for entry in learning_curve if entry["is_best"])
    assert best_entry == min(learning_curve[1::2], key=lambda entry: entry["wer"])
    best_adapter, checkpoint = (
        Adapter.load(run.folder, name)
        for name in ("adapter", f"checkpoint-{best_entry['step']}")
    )
    assert np.array_equal(best_adapter.factors, checkpoint.factors)

    def count_errors(recognizer):
        return sum(
            brute_force.edits(text, heard(recognizer, text, ACCENT_FREQUENCIES))
            for text in texts(10, seed=3)
        )

    assert count_errors(best_adapter.applied_to(model)) < count_errors(model) / 2


class SimulatedCrash(BaseException):
    pass


@dataclass(frozen=True)
class CrashingFolder(Folder):
    """A folder that crashes while publishing the file `fatal`, leaving the first half of its content in `left_as`."""

    fatal: str
    left_as: str

    def publish(self, name, content):
        if name == self.fatal:
            self.write(self.left_as, content[: len(content) // 2])
            raise SimulatedCrash
        super().publish(name, content)


@pytest.fixture(scope="module")
def unbroken(spark, model, prepared, tokenizer, tmp_path_factory):
    run = TrainingRun.at(spark, str(tmp_path_factory.mktemp("unbroken")))
    tune.initialize_run(run, model, prepared, tokenizer, SHORT_CONFIG)
    return collect_by_key(
        tune.finish_run(run, model, tokenizer, SHORT_CONFIG), "step"
    ), Adapter.load(run.folder)


@pytest.mark.parametrize(
    ("fatal", "is_torn", "last_logged", "resumed_from"),
    [
        ("attempt-1-step-40.parquet", False, 20, None),
        ("adapter.npz", False, 40, 40),
        ("attempt-1-step-80.parquet", False, 60, 40),
        ("checkpoint-80.npz", False, 80, 40),
        ("checkpoint-80.npz", True, 80, 40),
    ],
)
def test_run_resumed_after_crash_matches_uninterrupted_run(
    spark,
    model,
    prepared,
    tokenizer,
    unbroken,
    tmp_path,
    fatal,
    is_torn,
    last_logged,
    resumed_from,
):
    expected_by_step, expected_adapter = unbroken
    folder = Folder.at(spark, str(tmp_path))
    crashing_run = TrainingRun(
        spark,
        CrashingFolder(
            folder.fs,
            folder.root,
            folder.path,
            fatal,
            fatal if is_torn else get_temp_name(fatal),
        ),
    )
    tune.initialize_run(crashing_run, model, prepared, tokenizer, SHORT_CONFIG)
    with pytest.raises(SimulatedCrash):
        tune.finish_run(crashing_run, model, tokenizer, SHORT_CONFIG)
    assert sorted(pq.read_table(tmp_path / "trainer_log")["step"].to_pylist()) == list(
        range(10, last_logged + 1, 10)
    )
    if last_logged > 40:
        assert np.array_equal(
            Adapter.load(folder).factors, Adapter.load(folder, "checkpoint-40").factors
        )

    evaluations_df = tune.finish_run(
        TrainingRun(spark, folder), model, tokenizer, SHORT_CONFIG
    )
    resume_fields = {"attempt": 2, "resumed_from": resumed_from}
    assert collect_rows(evaluations_df.orderBy("attempt", "step")) == [
        *(expected_by_step[step] for step in range(20, last_logged + 1, 20)),
        *(
            expected_by_step[step] | resume_fields
            for step in range((resumed_from or 0) + 20, 81, 20)
        ),
    ]
    assert tune.build_learning_curve(evaluations_df, SHORT_CONFIG).count() == 4
    assert np.array_equal(Adapter.load(folder).factors, expected_adapter.factors)


def test_resume_skips_completed_work_and_rejects_changed_settings(
    spark, model, tokenizer, tmp_path, monkeypatch
):
    content_by_suffix = {
        ".wav": wav(spoken("ac cb", ACCENT_FREQUENCIES)),
        "_trans.json": b'["ac cb"]',
    }
    files = {
        f"{n}{suffix}": content
        for n in range(4)
        for suffix, content in content_by_suffix.items()
    }
    manifest_df = make_df(spark, [(n, str(n)) for n in range(4)], "manifest")
    cache = FolderCache(Folder.at(spark, populate_folder(tmp_path / "cache", files)))
    run = TrainingRun.at(spark, f"{tmp_path}/run")
    config = replace(SHORT_CONFIG, max_steps=40)
    first_result = collect_by_key(
        tune.start_or_resume(run, model, manifest_df, cache, tokenizer, tuning=config),
        "step",
    )

    model.save(run.folder)
    run.folder.write("adapter.npz", b"made-up damage")
    for module, name in [
        (recognize, "pretrain"),
        (tune, "prepare_training_set"),
        (updates, "_advance"),
    ]:
        monkeypatch.delattr(module, name)
    loaded_model = recognize.load_or_pretrain(None, run.folder)
    assert (
        collect_by_key(
            tune.start_or_resume(
                run, loaded_model, manifest_df, cache, tokenizer, tuning=config
            ),
            "step",
        )
        == first_result
    )
    assert np.array_equal(
        Adapter.load(run.folder).factors,
        Adapter.load(run.folder, "checkpoint-40").factors,
    )

    for changed_input, args in {
        "manifest": (model, manifest_df.limit(3), cache, tokenizer),
        "model": (
            replace(model, weights=model.weights + 1),
            manifest_df,
            cache,
            tokenizer,
        ),
    }.items():
        with pytest.raises(InputError, match=f"another {changed_input};"):
            tune.start_or_resume(run, *args, tuning=config)
    with pytest.raises(InputError, match="another tuning"):
        tune.start_or_resume(
            run, model, manifest_df, cache, tokenizer, tuning=SHORT_CONFIG
        )
