"""Recognizer training and fine-tuning queries. Snapshots have no weights, so the frozen model is pretrained first."""

from pyspark.sql import DataFrame, SparkSession

from speechprep.plans import recognize, tune
from speechprep.recognizer.runs import TrainingRun
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.caches import FolderCache
from speechprep.sources.snapshot import Snapshot


def tune_snapshot(corpus: Snapshot, run: TrainingRun) -> DataFrame:
    """Start or resume a fine-tuning run on a snapshot. The run folder also stores the frozen model."""
    model = recognize.load_or_pretrain(corpus["eval_utterances"], run.folder)
    return tune.start_or_resume(
        run, model, corpus["manifest"], corpus.cache(), corpus.tokenizer()
    )


def _pretrain_and_tune(corpus: Snapshot) -> tuple[Folder, DataFrame]:
    """Pretrain and fine-tune, returning the folder with the recognizer and adapter, and the run's evaluations."""
    run = TrainingRun.at(corpus.spark, create_scratch_dir(corpus.spark, "tuning"))
    return run.folder, tune_snapshot(corpus, run)


def recognizer_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small recognizer on the benchmark's training split, then transcribe and score its test split."""
    transcripts = recognize.train_and_test(
        Snapshot(spark, data_dir)["eval_utterances"], create_scratch_dir(spark, "model")
    )
    return transcripts.select("utterance_id", "hypothesis", "ref_chars", "char_edits")


def adapter_finetune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a rank-8 adapter on the corpus for 2000 steps and return the loss and WER at each evaluation."""
    return tune.build_learning_curve(_pretrain_and_tune(Snapshot(spark, data_dir))[1])


def accumulated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an adapter with gradient accumulation over eight batches of four and return the log of all 2000 updates."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "updates")
    model = recognize.pretrain(corpus["eval_utterances"], work_dir)
    tokenizer = corpus.tokenizer()
    prepared = tune.prepare_full_audio_set(
        corpus["manifest"], corpus.cache(), tokenizer, work_dir
    )
    return tune.train_adapter(model, prepared, tokenizer, work_dir)


def transcribe_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe the test split in batches with the pretrained and fine-tuned models, up to 225 tokens per output."""
    corpus = Snapshot(spark, data_dir)
    model_folder, _ = _pretrain_and_tune(corpus)
    models = recognize.load_models(model_folder, model_folder)
    work_dir = create_scratch_dir(spark, "transcripts")
    predictions = recognize.transcribe_benchmark(
        models, corpus["eval_utterances"], corpus.tokenizer(), work_dir
    )
    return predictions.drop("prediction_id")


def evaluate_saved_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a saved recognizer and adapter, and score the benchmark's test split with and without the adapter."""
    corpus = Snapshot(spark, data_dir)
    model_folder, _ = _pretrain_and_tune(corpus)
    work_dir = create_scratch_dir(spark, "evaluation")
    return recognize.evaluate_saved(
        model_folder,
        model_folder,
        corpus["eval_utterances"],
        corpus.tokenizer(),
        work_dir,
    )


def finetune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: prepare samples, fine-tune, transcribe the benchmark with both models and compare them."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "tuning")
    utterances = corpus["eval_utterances"]
    recognize.pretrain(utterances, work_dir)
    inputs = corpus["manifest"], corpus.cache(), corpus.tokenizer(), utterances
    return recognize.finetune_and_evaluate(
        Folder.at(spark, work_dir), *inputs, work_dir
    )


def transcribe_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe each cached recording in full with the saved fine-tuned model and compare with its reference text."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "recordings")
    model_folder, _ = _pretrain_and_tune(corpus)
    cache_folder = corpus.unpack_files("cache_files", f"{work_dir}/cache")
    transcripts = recognize.transcribe_folder(
        spark, model_folder, model_folder, corpus.tokenizer(), cache_folder, work_dir
    )
    return recognize.compare_with_cache(
        transcripts, corpus["manifest"], FolderCache(cache_folder)
    )
