"""Command-line interface with one subcommand per batch job."""

import argparse
import contextlib
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from speechprep.errors import InputError
from speechprep.functions.draws import SEED
from speechprep.functions.urls import STORE_SCHEME, WEB_PREFIX
from speechprep.operators.augment import OFF
from speechprep.operators.benchmark import TEST_SET, BenchmarkSlice
from speechprep.operators.tokenizer import Tokenizer
from speechprep.plans import (
    assemble,
    audit,
    download,
    evaluate,
    prepare,
    recognize,
    repair,
    tune,
)
from speechprep.recognizer.adapters import GRADIENT_ACCUMULATION_CONFIG, TuningConfig
from speechprep.recognizer.model import Recognizer
from speechprep.runtime.folder import Folder
from speechprep.runtime.session import build_session
from speechprep.sources.caches import FolderCache
from speechprep.sources.sheets import read_manifest
from speechprep.sources.stores import FileStore
from speechprep.sources.tables import read_validated_table, write_table

RECIPES = {"standard": prepare.STANDARD_CONFIG, "documented": prepare.DOCUMENTED_CONFIG}

OPTIONS = {
    "manifest": {
        "required": True,
        "help": "the sheet of recordings: a CSV file or a folder of parts",
    },
    "cache": {"required": True, "help": "the folder of audio and transcript files"},
    "output": {"required": True, "help": "the folder for the job's tables and files"},
    "vocab": {"required": True, "help": "the subword vocabulary, as Parquet"},
    "benchmark": {"required": True, "help": "the benchmark utterances, as Parquet"},
    "predictions": {"required": True, "help": "the models' output, as Parquet"},
    "model": {"required": True, "help": "the folder that the command 'train' wrote"},
    "adapter": {
        "required": True,
        "help": "the folder that 'finetune' or 'train-adapter' wrote",
    },
    "recordings": {"required": True, "help": "a folder of WAV files of any length"},
    "quarantine": {
        "required": True,
        "help": "the folder that keeps the old bytes of replaced files",
    },
    "prepared": {
        "required": True,
        "help": "the folder that the command 'prepare' wrote",
    },
    "epoch": {
        "default": 0,
        "type": int,
        "help": "which shuffle of the training samples to lay out",
    },
    "tries": {
        "default": FileStore.n_tries,
        "type": int,
        "help": "how often to ask for an object if errors may pass",
    },
    "store": {
        "default": STORE_SCHEME,
        "help": "gs:// or a mirror folder with one subfolder per bucket",
    },
    "web-prefix": {
        "default": WEB_PREFIX,
        "help": "how the store's web addresses begin",
    },
    "single-line": {
        "action": "store_true",
        "help": "no cell of the manifest has a line break, which saves a pass",
    },
    "recipe": {
        "default": "standard",
        "choices": list(RECIPES),
        "help": "how to clean, augment and split",
    },
    "no-augment": {"action": "store_true", "help": "leave all waveforms unchanged"},
    "clean-validation": {
        "action": "store_true",
        "help": "augment only the training samples",
    },
    "all-segments": {
        "action": "store_true",
        "help": "use all segments of a transcript, not only the first",
    },
    "seed": {"default": SEED, "type": int, "help": "the seed of all random choices"},
    "steps": {
        "dest": "max_steps",
        "type": int,
        "help": "the number of optimiser steps",
    },
    "warmup-steps": {
        "type": int,
        "help": "the steps over which the learning rate rises",
    },
    "learning-rate": {"type": float, "help": "the learning rate after the warm-up"},
    "batch-size": {"type": int, "help": "the samples in a batch"},
    "batches-per-step": {"type": int, "help": "the batches in a step"},
    "lanes": {
        "type": int,
        "help": "tasks that train side by side; with 1 each step is exactly one update",
    },
    "lang": {"default": TEST_SET.lang, "help": "the benchmark language"},
    "split": {"default": TEST_SET.split, "help": "the benchmark split"},
}
CORPUS_OPTIONS = ("manifest", "single-line", "cache")
STORE_OPTIONS = ("store", "web-prefix", "tries")
RECIPE_OPTIONS = (
    "vocab",
    "recipe",
    "no-augment",
    "clean-validation",
    "all-segments",
    "seed",
)
TUNING_OPTIONS = (
    "steps",
    "warmup-steps",
    "learning-rate",
    "batch-size",
    "batches-per-step",
)
BENCHMARK_OPTIONS = ("benchmark", "lang", "split")

log = logging.getLogger("speechprep")


def _load_manifest(spark, args) -> DataFrame:
    return read_manifest(spark, args.manifest, multiline=not args.single_line)


def _load_corpus(spark, args) -> tuple[DataFrame, FolderCache]:
    return _load_manifest(spark, args), FolderCache(Folder.existing(spark, args.cache))


def _build_transfer_args(spark, args) -> tuple:
    store = FileStore.at(spark, args.store, args.tries)
    cache = Folder.at(spark, args.cache)
    return _load_manifest(spark, args), store, cache, args.output, args.web_prefix


def _load_tokenizer(spark, args) -> Tokenizer:
    return Tokenizer.load(
        read_validated_table(
            spark, args.vocab, ["token", "token_id", "is_special"], "the vocabulary"
        )
    )


def _build_recipe(args) -> prepare.PreprocessingConfig:
    recipe = RECIPES[args.recipe]
    return replace(
        recipe,
        augmentation=OFF if args.no_augment else recipe.augmentation,
        augment_validation=not args.clean_validation,
        join_segments=args.all_segments,
        seed=args.seed,
    )


def _build_tuning_config(args, defaults: TuningConfig) -> TuningConfig:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(TuningConfig)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _download(spark, args):
    """Fetch the manifest's files that the cache lacks; run it again to resume."""
    download.download_corpus(*_build_transfer_args(spark, args))


def _assemble(spark, args):
    """Download, and write the table of audio and transcript samples."""
    assemble.download_and_assemble(*_build_transfer_args(spark, args))


def _repair(spark, args):
    """Replace the cache's damaged files by sound copies from the store, keeping the old bytes in quarantine."""
    store = FileStore.at(spark, args.store, args.tries)
    cache = Folder.existing(spark, args.cache)
    quarantine = Folder.at(spark, args.quarantine)
    repair.repair_cache(
        _load_manifest(spark, args),
        store,
        cache,
        quarantine,
        args.output,
        args.web_prefix,
    )


def _audit(spark, args):
    """Check under which name each recording's audio is cached."""
    manifest_df, cache = _load_corpus(spark, args)
    write_table(audit.audit_cache(manifest_df, cache.folder), f"{args.output}/audit")


def _prepare(spark, args):
    """Write train and validation tables of log-mel features and labels."""
    prepare.prepare_training_set(
        *_load_corpus(spark, args),
        _load_tokenizer(spark, args),
        args.output,
        _build_recipe(args),
    )


def _batch(spark, args):
    """Lay the prepared tables out as batches of padded features and labels."""
    prepare.write_feature_batches(
        spark,
        args.prepared,
        _load_tokenizer(spark, args),
        args.output,
        args.epoch,
        args.seed,
    )


def _prepare_benchmark(spark, args):
    """Write one benchmark slice as evaluation batches."""
    utterances_df = evaluate.read_benchmark(spark, args.benchmark, with_audio=True)
    prepare.prepare_benchmark_set(
        utterances_df,
        _load_tokenizer(spark, args),
        args.output,
        BenchmarkSlice(args.lang, args.split),
    )


def _train(spark, args):
    """Train a small recogniser on the benchmark's training split, and score it."""
    utterances_df = evaluate.read_benchmark(spark, args.benchmark, with_audio=True)
    recognize.train_and_test(
        utterances_df, args.output, BenchmarkSlice(args.lang, args.split)
    )


def _finetune(spark, args):
    """Prepare the corpus, fine-tune a recogniser on it and compare both models; run it again to resume."""
    recognize.finetune_and_evaluate(
        Folder.existing(spark, args.model),
        *_load_corpus(spark, args),
        _load_tokenizer(spark, args),
        evaluate.read_benchmark(spark, args.benchmark, with_audio=True),
        args.output,
        _build_recipe(args),
        _build_tuning_config(args, TuningConfig()),
        BenchmarkSlice(args.lang, args.split),
    )


def _train_adapter(spark, args):
    """Train an adapter with one update per step from all its batches, and log every update."""
    model = Recognizer.load(Folder.existing(spark, args.model))
    tokenizer = _load_tokenizer(spark, args)
    tuning_config = _build_tuning_config(args, GRADIENT_ACCUMULATION_CONFIG)
    prepared = tune.prepare_full_audio_set(
        *_load_corpus(spark, args), tokenizer, args.output, _build_recipe(args)
    )
    tune.train_adapter(model, prepared, tokenizer, args.output, tuning_config)


def _transcribe(spark, args):
    """Write timed transcripts of all recordings in a folder, with a saved recogniser and adapter."""
    model_dirs = Folder.existing(spark, args.model), Folder.existing(
        spark, args.adapter
    )
    recordings_dir = Folder.existing(spark, args.recordings)
    recognize.transcribe_folder(
        spark, *model_dirs, _load_tokenizer(spark, args), recordings_dir, args.output
    )


def _evaluate(spark, args):
    """Transcribe the benchmark with a saved recogniser, without and with a saved adapter, and compare the two."""
    model_dirs = Folder.existing(spark, args.model), Folder.existing(
        spark, args.adapter
    )
    utterances_df = evaluate.read_benchmark(spark, args.benchmark, with_audio=True)
    recognize.evaluate_saved(
        *model_dirs,
        utterances_df,
        _load_tokenizer(spark, args),
        args.output,
        BenchmarkSlice(args.lang, args.split),
    )


def _select_checkpoints(spark, args):
    """Score the token output of training runs, and pick each run's best checkpoint."""
    required_columns = ["run_id", "step", "row_no", "pred_ids", "label_ids"]
    predictions_df = read_validated_table(
        spark, args.predictions, required_columns, "the predictions"
    )
    evaluate.select_checkpoints(
        predictions_df, _load_tokenizer(spark, args), args.output
    )


def _load_scoring_inputs(spark, args) -> tuple[DataFrame, DataFrame]:
    return evaluate.read_benchmark(spark, args.benchmark), evaluate.read_predictions(
        spark, args.predictions
    )


def _rescore(spark, args):
    """Score the models 'baseline' and 'tuned', and write comparison.csv."""
    evaluate.rescore_models(
        *_load_scoring_inputs(spark, args),
        f"{args.output}/comparison.csv",
        BenchmarkSlice(args.lang, args.split),
    )


def _report(spark, args):
    """Score all models, and write report.csv."""
    evaluate.write_evaluation_report(
        *_load_scoring_inputs(spark, args),
        f"{args.output}/report.csv",
        BenchmarkSlice(args.lang, args.split),
    )


COMMANDS = {
    "download": (_download, [*CORPUS_OPTIONS, *STORE_OPTIONS]),
    "assemble": (_assemble, [*CORPUS_OPTIONS, *STORE_OPTIONS]),
    "repair": (_repair, [*CORPUS_OPTIONS, *STORE_OPTIONS, "quarantine"]),
    "audit": (_audit, CORPUS_OPTIONS),
    "prepare": (_prepare, [*CORPUS_OPTIONS, *RECIPE_OPTIONS]),
    "batch": (_batch, ["prepared", "vocab", "epoch", "seed"]),
    "prepare-benchmark": (_prepare_benchmark, [*BENCHMARK_OPTIONS, "vocab"]),
    "train": (_train, BENCHMARK_OPTIONS),
    "finetune": (
        _finetune,
        [
            "model",
            *CORPUS_OPTIONS,
            *RECIPE_OPTIONS,
            *TUNING_OPTIONS,
            "lanes",
            *BENCHMARK_OPTIONS,
        ],
    ),
    "train-adapter": (
        _train_adapter,
        ["model", *CORPUS_OPTIONS, *RECIPE_OPTIONS, *TUNING_OPTIONS],
    ),
    "transcribe": (_transcribe, ["model", "adapter", "vocab", "recordings"]),
    "evaluate": (_evaluate, ["model", "adapter", "vocab", *BENCHMARK_OPTIONS]),
    "select-checkpoints": (_select_checkpoints, ["predictions", "vocab"]),
    "rescore": (_rescore, [*BENCHMARK_OPTIONS, "predictions"]),
    "report": (_report, [*BENCHMARK_OPTIONS, "predictions"]),
}


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="speechprep", description="Spark jobs for speech-recognition corpora."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options, "output"]:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    log.setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    try:
        with (
            contextlib.nullcontext(active_session)
            if active_session
            else build_session(f"speechprep {args.command}")
        ) as spark:
            args.run(spark, args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
