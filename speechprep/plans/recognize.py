"""Train and compare speech recognizers, and run inference with a fine-tuned model."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, min_by, monotonically_increasing_id

from speechprep.functions.signal import HOP_LENGTH, SAMPLING_RATE
from speechprep.operators import benchmark
from speechprep.operators.benchmark import TEST_SET, BenchmarkSlice
from speechprep.operators.cache import AUDIO, is_kind, match_files
from speechprep.operators.scoring import (
    BASELINE,
    TUNED,
    wer_aggregates,
    score_characters,
    score_pairs,
)
from speechprep.operators.splits import TRAIN
from speechprep.operators.tokenizer import Tokenizer
from speechprep.operators.transcripts import extract_full_transcripts
from speechprep.plans.evaluate import compare_models, write_evaluation_report
from speechprep.plans.prepare import STANDARD_CONFIG, PreprocessingConfig
from speechprep.plans.tune import start_or_resume
from speechprep.recognizer.adapters import Adapter, TuningConfig
from speechprep.recognizer.model import Recognizer
from speechprep.recognizer.recordings import join_segments, transcribe_segments
from speechprep.recognizer.runs import TrainingRun
from speechprep.recognizer.training import (
    can_align,
    build_decoding_batches,
    generate,
    train,
    transcribe,
    waveforms_to_levels,
)
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import checkpoint
from speechprep.runtime.session import use_small_batches
from speechprep.sources.caches import Cache
from speechprep.sources.files import read_formats
from speechprep.sources.listing import list_files
from speechprep.sources.sidecars import POSITION_COLUMNS, with_row_positions
from speechprep.sources.tables import report_skipped, write_table

log = logging.getLogger(__name__)


def pretrain(
    utterances: DataFrame, model_dir: str, lang: str = TEST_SET.lang
) -> Recognizer:
    """Train on the training split of one benchmark language, then save, reload and return the model.

    Utterances with more characters than frames give no training signal and are reported in `unalignable`.
    """
    features = waveforms_to_levels(
        benchmark.select_usable_utterances(BenchmarkSlice(lang, TRAIN).of(utterances))
    )
    folder = Folder.at(utterances.sparkSession, model_dir)
    with use_small_batches(utterances.sparkSession):
        examples = checkpoint(features.withColumnRenamed("raw_transcription", "text"))
        unalignable = examples.filter(~can_align()).select("utterance_id")
        report_skipped(
            unalignable,
            f"{model_dir}/unalignable",
            "utterances that are too short for their text",
        )
        train(examples).save(folder)
    return Recognizer.load(folder)


def load_or_pretrain(
    utterances: DataFrame, folder: Folder, lang: str = TEST_SET.lang
) -> Recognizer:
    """Load the model saved in `folder`, or pretrain one if none exists."""
    return (
        Recognizer.load(folder)
        if Recognizer.is_saved(folder)
        else pretrain(utterances, folder.path, lang)
    )


def train_and_test(
    utterances: DataFrame, output_dir: str, part: BenchmarkSlice = TEST_SET
) -> DataFrame:
    """Pretrain a model, write its scored hypotheses for `part` to the `transcripts` table, and log its WER."""
    model = pretrain(utterances, output_dir, part.lang)
    predictions = transcribe(
        waveforms_to_levels(benchmark.select_usable_utterances(part.of(utterances))),
        model,
    )
    scored = score_characters(
        score_pairs(predictions.withColumnRenamed("raw_transcription", "reference"))
    )
    with use_small_batches(utterances.sparkSession):
        transcripts = write_table(scored, f"{output_dir}/transcripts")
    log.info(
        "word error rate on %s: %s",
        part,
        transcripts.agg(*wer_aggregates("n_utterances")).first().wer,
    )
    return transcripts


def load_models(model_folder: Folder, adapter_folder: Folder) -> dict[str, Recognizer]:
    """Load a recognizer as 'baseline' and, with the adapter applied, as 'tuned'. Raises if either is missing."""
    model = Recognizer.load(model_folder)
    return {BASELINE: model, TUNED: Adapter.load(adapter_folder).applied_to(model)}


def transcribe_benchmark(
    models: Mapping[str, Recognizer],
    utterances: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    part: BenchmarkSlice = TEST_SET,
) -> DataFrame:
    """Transcribe `part` with each model, up to the token limit, and write the `predictions` table.

    Audio can have any sample rate and length. Utterances without usable audio are reported in `unheard`.
    """
    with use_small_batches(utterances.sparkSession):
        subset = with_row_positions(part.of(utterances))
        validated = checkpoint(benchmark.validate_audio(subset, *POSITION_COLUMNS))
    skipped = validated["utterance_id", "reason"].dropna()
    report_skipped(skipped, f"{output_dir}/unheard", "utterances without usable audio")

    n_frames = ceil(col("seconds") * SAMPLING_RATE / HOP_LENGTH).alias("n_frames")
    lengths = validated.filter(col("reason").isNull()).select(
        *POSITION_COLUMNS, "utterance_id", n_frames
    )
    batches = build_decoding_batches(
        waveforms_to_levels(
            benchmark.select_utterances_with_audio(subset, *POSITION_COLUMNS)
        ),
        lengths,
        "utterance_id",
    )
    predictions = generate(batches, models, tokenizer).select(
        monotonically_increasing_id().alias("prediction_id"),
        "model",
        "utterance_id",
        "batch_no",
        "pred_ids",
        "hypothesis",
    )
    with use_small_batches(utterances.sparkSession):
        return write_table(predictions, f"{output_dir}/predictions")


def evaluate_saved(
    model_folder: Folder,
    adapter_folder: Folder,
    utterances: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    part: BenchmarkSlice = TEST_SET,
) -> DataFrame:
    """Transcribe the benchmark with and without a saved adapter, and compare the two in `comparison.csv`."""
    models = load_models(model_folder, adapter_folder)
    predictions = transcribe_benchmark(models, utterances, tokenizer, output_dir, part)
    return compare_models(utterances, predictions, f"{output_dir}/comparison.csv", part)


def finetune_and_evaluate(
    model_folder: Folder,
    manifest: DataFrame,
    cache: Cache,
    tokenizer: Tokenizer,
    utterances: DataFrame,
    output_dir: str,
    recipe: PreprocessingConfig = STANDARD_CONFIG,
    tuning: TuningConfig = TuningConfig(),
    part: BenchmarkSlice = TEST_SET,
) -> DataFrame:
    """Start or resume fine-tuning a saved recognizer on the corpus, and compare it to the baseline in `report.csv`."""
    run = TrainingRun.at(manifest.sparkSession, output_dir)
    start_or_resume(
        run, Recognizer.load(model_folder), manifest, cache, tokenizer, recipe, tuning
    )
    predictions = transcribe_benchmark(
        load_models(model_folder, run.folder), utterances, tokenizer, output_dir, part
    )
    return write_evaluation_report(
        utterances, predictions, f"{output_dir}/report.csv", part
    )


def transcribe_folder(
    spark: SparkSession,
    model_folder: Folder,
    adapter_folder: Folder,
    tokenizer: Tokenizer,
    recordings: Folder,
    output_dir: str,
) -> DataFrame:
    """Transcribe a folder's WAV files, write timestamped `segments` and full `transcripts`, and return the latter.

    Requires a saved recognizer and adapter, but no manifest. Empty or undecodable files are reported in
    `undecodable_audio`.
    """
    model = load_models(model_folder, adapter_folder)[TUNED]
    formats = checkpoint(
        read_formats(list_files(spark, recordings).filter(is_kind(AUDIO)), recordings)
    )
    is_decodable = col("status") == "ok"
    skipped = formats.filter(~is_decodable).select("file_name", "status")
    report_skipped(skipped, f"{output_dir}/undecodable_audio", "undecodable files")
    segments = transcribe_segments(
        formats.filter(is_decodable), recordings, model, tokenizer
    )
    return write_table(
        join_segments(write_table(segments, f"{output_dir}/segments")),
        f"{output_dir}/transcripts",
    )


def compare_with_cache(
    transcripts: DataFrame, manifest: DataFrame, cache: Cache
) -> DataFrame:
    """Add `ref_chars` and `char_edits` to the `transcribe_folder` output, null for audio without a usable transcript.

    The reference is the full text (all segments) of the transcript from the first manifest row that pairs the
    audio file with one.
    """
    manifest_rows = manifest.select("row_no", "recording_id")
    files = cache.inspect(manifest_rows, with_headers=False)
    matched = match_files(
        manifest_rows,
        files.audio.unionByName(
            extract_full_transcripts(files.transcripts), allowMissingColumns=True
        ),
    )
    paired = matched.select(
        "row_no", "audio.file_name", "transcript.full_text"
    ).dropna()
    references = paired.groupBy("file_name").agg(
        min_by("full_text", "row_no").alias("reference")
    )
    return score_characters(transcripts.join(references, "file_name", "left")).drop(
        "reference"
    )
