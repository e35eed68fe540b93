"""Adapter fine-tuning on a corpus, either as a resumable run with periodic evaluation or with per-update logging."""

import hashlib
import logging
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_xor, ceil, col, count, max_by, xxhash64

from speechprep.errors import InputError
from speechprep.operators.checkpoints import is_saved
from speechprep.operators.scoring import TUNED, wer_aggregates, score_pairs
from speechprep.operators.splits import TRAIN, VALIDATION
from speechprep.operators.tokenizer import Tokenizer
from speechprep.plans.assemble import SAMPLE_COLUMNS
from speechprep.plans.prepare import (
    STANDARD_CONFIG,
    PreprocessingConfig,
    prepare_training_set,
)
from speechprep.recognizer.adapters import GRADIENT_ACCUMULATION_CONFIG, TuningConfig
from speechprep.recognizer.model import Recognizer
from speechprep.recognizer.runs import BestCheckpoint, Checkpoint, TrainingRun
from speechprep.recognizer.training import (
    build_decoding_batches,
    features_to_levels,
    generate,
)
from speechprep.recognizer.updates import TrainingProgress, align_samples, fine_tune
from speechprep.runtime.folder import Folder
from speechprep.runtime.session import use_small_batches
from speechprep.sources.caches import Cache
from speechprep.sources.sidecars import POSITION_COLUMNS, with_row_positions
from speechprep.sources.tables import (
    read_validated_table,
    report_skipped,
    require_columns,
    write_table,
)

log = logging.getLogger(__name__)

SAMPLES_TABLE = "tuning_samples"
VALIDATION_TABLE = "tuning_validation"
TOO_FEW_SAMPLES_MESSAGE = (
    "fine-tuning needs at least one usable training sample and one validation sample"
)

# Number of batches decoded together. Every evaluation decodes the full validation set.
BATCHES_PER_CHUNK = 32


def prepare_full_audio_set(
    manifest: DataFrame,
    cache: Cache,
    tokenizer: Tokenizer,
    output_dir: str,
    recipe: PreprocessingConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Run `prepare_training_set` with untruncated audio and packed features."""
    return prepare_training_set(
        manifest,
        cache,
        tokenizer,
        output_dir,
        replace(recipe, whole_audio=True),
        packed=True,
    )


def start_or_resume(
    run: TrainingRun,
    model: Recognizer,
    manifest: DataFrame,
    cache: Cache,
    tokenizer: Tokenizer,
    recipe: PreprocessingConfig = STANDARD_CONFIG,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Prepare the corpus and fine-tune on it, or resume the existing run. Return the evaluation summary.

    A resumed run reuses its original samples. A different model, manifest, `recipe` or `tuning` is rejected.
    """
    require_columns(manifest.columns, SAMPLE_COLUMNS, "the manifest")
    checksum = manifest.agg(count("*"), bit_xor(xxhash64(*SAMPLE_COLUMNS))).first()
    provenance = {
        "manifest": "{} rows, checksum {}".format(*checksum),
        "recipe": repr(recipe),
    }
    if not run.has_begun(provenance):
        prepared = prepare_full_audio_set(
            manifest, cache, tokenizer, run.folder.path, recipe
        )
        initialize_run(run, model, prepared, tokenizer, tuning, **provenance)
    return finish_run(run, model, tokenizer, tuning)


def initialize_run(
    run: TrainingRun,
    model: Recognizer,
    prepared: DataFrame,
    tokenizer: Tokenizer,
    tuning: TuningConfig,
    **provenance: str,
) -> None:
    """Write the inputs shared by all attempts of a run: aligned training samples and validation batches."""
    if tuning.max_steps % tuning.save_every:
        raise InputError(
            f"a run ends with a checkpoint, so its steps must be a multiple of {tuning.save_every}"
        )
    if run.has_begun({}):
        raise InputError(f"{run.folder.path} holds a run already")
    validation_samples = with_row_positions(prepared.filter(col("split") == VALIDATION))
    if (
        validation_samples.isEmpty()
        or _write_aligned_samples(model, prepared, tokenizer, run.folder)
        .filter("reason IS NULL")
        .isEmpty()
    ):
        raise InputError(TOO_FEW_SAMPLES_MESSAGE)
    examples = _build_examples(
        validation_samples, tokenizer, *POSITION_COLUMNS
    ).withColumnRenamed("text", "reference")
    batches = build_decoding_batches(
        examples,
        validation_samples.select(*POSITION_COLUMNS, "row_no", "n_frames"),
        "row_no",
    )
    with use_small_batches(prepared.sparkSession):
        write_table(batches, run.folder.below(VALIDATION_TABLE).path)
    run.begin(_run_settings(model, tuning) | provenance)


def finish_run(
    run: TrainingRun, model: Recognizer, tokenizer: Tokenizer, tuning: TuningConfig
) -> DataFrame:
    """Train the steps remaining after the run's last checkpoint and return the evaluation summary.

    Each evaluation appends to the `trainer_log` table, and `adapter.npz` holds the best checkpoint so far.
    """
    if not run.has_begun(_run_settings(model, tuning)):
        raise InputError(f"there is no run in {run.folder.path}")
    samples = read_validated_table(
        run.spark, run.folder.below(SAMPLES_TABLE).path, ["frames"], "the run's samples"
    )
    batches = read_validated_table(
        run.spark,
        run.folder.below(VALIDATION_TABLE).path,
        ["members"],
        "the run's batches",
    )
    optimizer, best = run.last_checkpoint() or (None, None)
    attempt_info = {
        "attempt": run.next_attempt(),
        "resumed_from": optimizer and optimizer.step,
    }
    n_samples = samples.count()
    if optimizer:
        log.info("resuming after step %d", optimizer.step)
        best.adapter.save(run.folder)

    for progress in fine_tune(model, samples, tuning, optimizer):
        step = progress.optimizer.step
        adapter = progress.optimizer.adapter
        predictions = generate(
            batches, {TUNED: adapter.applied_to(model)}, tokenizer, BATCHES_PER_CHUNK
        )
        with use_small_batches(run.spark):
            metrics = (
                score_pairs(predictions).agg(*wer_aggregates("n_validation")).first()
            )
        is_checkpoint = step % tuning.save_every == 0
        if is_checkpoint and (best is None or metrics.edits < best.edits):
            best = BestCheckpoint(step, metrics.edits, adapter)
        *earlier_entries, last_entry = (
            attempt_info | entry
            for entry in _build_loss_entries(progress, n_samples, tuning)
        )
        run.append_to_log(
            [
                *earlier_entries,
                last_entry | metrics.asDict() | {"best_step": best and best.step},
            ]
        )
        log.info(
            "step %d: loss %.4f, word error rate %s",
            step,
            last_entry["loss"],
            metrics.wer,
        )
        if is_checkpoint:
            Checkpoint(progress.optimizer, best).save(run.folder)
            best.adapter.save(run.folder)
    return summarize_evaluations(run.read_log(), tuning)


def summarize_evaluations(
    trainer_log: DataFrame, tuning: TuningConfig = TuningConfig()
) -> DataFrame:
    """Aggregate the log to one row per attempt and evaluation, averaging `loss` since the previous evaluation."""
    aggregates = [
        (avg if name == "loss" else F.max)(name).alias(name)
        for name in trainer_log.drop("attempt").columns
    ]
    by_evaluation = trainer_log.groupBy(
        "attempt", ceil(col("step") / tuning.eval_every)
    )
    return by_evaluation.agg(*aggregates).select(trainer_log.columns)


def build_learning_curve(
    evaluations: DataFrame, tuning: TuningConfig = TuningConfig()
) -> DataFrame:
    """Deduplicate evaluations by step. `saved` flags the checkpoints and `is_best` flags the best one."""
    (best_step,) = evaluations.agg(max_by("best_step", "step")).first()
    flags = {
        "saved": is_saved(tuning.save_every),
        "is_best": col("step").eqNullSafe(best_step),
    }
    return (
        evaluations.drop("attempt", "resumed_from", "best_step")
        .dropDuplicates(["step"])
        .withColumns(flags)
    )


def train_adapter(
    model: Recognizer,
    prepared: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    tuning: TuningConfig = GRADIENT_ACCUMULATION_CONFIG,
) -> DataFrame:
    """Train a new adapter without evaluation, save it as `adapter.npz`, and write the `updates` table.

    The table has each update's samples, learning rate, loss and gradient norm, so spikes can be traced to samples.
    """
    spark, updates = prepared.sparkSession, []
    folder = Folder.at(spark, output_dir)
    for progress in fine_tune(
        model, _write_aligned_samples(model, prepared, tokenizer, folder), tuning
    ):
        log.info(
            "step %d: loss %.4f", progress.optimizer.step, progress.step_losses().mean()
        )
        updates.append(progress.updates)
    progress.optimizer.adapter.save(folder)
    return write_table(
        spark.createDataFrame(pa.concat_tables(updates)), f"{output_dir}/updates"
    )


def _write_aligned_samples(
    model: Recognizer, prepared: DataFrame, tokenizer: Tokenizer, folder: Folder
) -> DataFrame:
    """Write the aligned training samples and report those that cannot be trained on in `unusable_samples`."""
    examples = _build_examples(prepared.filter(col("split") == TRAIN), tokenizer)
    with use_small_batches(prepared.sparkSession):
        aligned = write_table(
            align_samples(model, examples), folder.below(SAMPLES_TABLE).path
        )
    report_skipped(
        aligned["row_no", "reason"].dropna(),
        f"{folder.path}/unusable_samples",
        "unusable samples",
    )
    return aligned


def _build_examples(
    samples: DataFrame, tokenizer: Tokenizer, *extra_columns: str
) -> DataFrame:
    return features_to_levels(
        tokenizer.decode(samples, text="labels").select(
            "row_no", "text", "features", *extra_columns
        )
    )


def _run_settings(model: Recognizer, tuning: TuningConfig) -> dict[str, str]:
    return {
        "model": hashlib.sha256(model.weights.tobytes()).hexdigest(),
        "tuning": repr(tuning),
    }


def _build_loss_entries(
    progress: TrainingProgress, n_samples: int, tuning: TuningConfig
) -> list[dict]:
    losses = progress.step_losses().reshape(-1, tuning.log_every).mean(axis=1)
    steps = range(progress.optimizer.step, 0, -tuning.log_every)[: len(losses)][::-1]
    return [
        {
            "step": step,
            "samples_seen": tuning.samples_seen(step, n_samples),
            "loss": loss,
        }
        for step, loss in zip(steps, losses)
    ]
