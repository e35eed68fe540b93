"""Write the feature and label tables used for training and evaluation.

All shuffles run first, on narrow rows. Audio is read in the final stage, and its features are written
directly to the output table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit

from speechprep.errors import InputError
from speechprep.functions.draws import SEED
from speechprep.functions.labels import remove_loss_mask
from speechprep.functions.text import normalize, strip
from speechprep.operators import audio, batching, benchmark
from speechprep.operators.augment import (
    HEAVY,
    LIGHT,
    AugmentationConfig,
    plan_augmentation,
)
from speechprep.operators.samples import (
    MIN_SECONDS,
    select_loaded_samples,
    select_valid_samples,
)
from speechprep.operators.splits import TRAIN, VALIDATION, VALIDATION_FRACTION, split
from speechprep.operators.tokenizer import BOS, Tokenizer
from speechprep.plans.assemble import (
    NO_PAIRS_MESSAGE,
    write_rejected_transcripts,
    match_cache,
)
from speechprep.runtime.scratch import checkpoint
from speechprep.runtime.session import use_small_batches
from speechprep.sources.caches import Cache
from speechprep.sources.sidecars import (
    POSITION_COLUMNS,
    attach_sidecar,
    with_row_positions,
)
from speechprep.sources.tables import (
    SIGNAL_OPTIONS,
    WAVEFORM_OPTIONS,
    read_validated_table,
    report_skipped,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

SPLITS = (TRAIN, VALIDATION)


@dataclass(frozen=True)
class PreprocessingConfig:
    """Options for preprocessing samples.

    By default only a transcript's first segment is used, both splits are augmented, and features cover a 30-second
    window. Set `whole_audio` for models without a fixed input window.
    """

    augmentation: AugmentationConfig = LIGHT
    augment_validation: bool = True
    join_segments: bool = False
    normalize_text: bool = False
    validation_share: float = VALIDATION_FRACTION
    stratify_by: str | None = None
    min_seconds: float = MIN_SECONDS
    whole_audio: bool = False
    seed: int = SEED


STANDARD_CONFIG = PreprocessingConfig()

# For small corpora: normalized text, heavy augmentation, and a larger validation set stratified by speaker.
DOCUMENTED_CONFIG = PreprocessingConfig(
    HEAVY, normalize_text=True, validation_share=0.15, stratify_by="speaker_id"
)


def prepare_training_set(
    manifest: DataFrame,
    cache: Cache,
    tokenizer: Tokenizer,
    output_dir: str,
    recipe: PreprocessingConfig = STANDARD_CONFIG,
    packed: bool = False,
) -> DataFrame:
    """Overwrite the `train` and `validation` tables, then read back and return both.

    Both are built in one pass over the audio and committed together. Skipped rows are reported in
    `rejected_transcripts` and `undecodable_audio`. Use `packed` features for tables that are only read from Python.
    """
    matched = checkpoint(
        match_cache(manifest, cache, join_segments=recipe.join_segments)
    )
    write_rejected_transcripts(matched, output_dir)
    undecodable = matched.filter(col("audio.status") != "ok").select(
        "row_no", "audio.file_name", "audio.status"
    )
    report_skipped(
        undecodable, f"{output_dir}/undecodable_audio", "rows with undecodable audio"
    )

    samples = _split_samples(matched, recipe)
    split_names = samples.select("split").union(
        select_loaded_samples(matched).select(lit("loaded"))
    )
    counts = {
        TRAIN: 0,
        VALIDATION: 0,
        **dict(split_names.groupBy("split").count().collect()),
    }
    if not counts[TRAIN] + counts[VALIDATION]:
        raise InputError(NO_PAIRS_MESSAGE)
    log.info(
        "%(loaded)d samples are loaded: %(train)d for training, %(validation)d for validation",
        counts,
    )

    planned = _plan_samples(samples, tokenizer, recipe)
    features = cache.with_features(planned, recipe.whole_audio, packed).drop(
        "noise_seed"
    )
    return write_tables(
        features, output_dir, "split", {name: name for name in SPLITS}, **SIGNAL_OPTIONS
    )


def read_prepared(spark: SparkSession, prepared_dir: str, side: str) -> DataFrame:
    """Read one split written by `prepare_training_set` and unpack its features."""
    required_columns = ["row_no", "labels", "n_frames", "features", "silence_level"]
    table = read_validated_table(
        spark, f"{prepared_dir}/{side}", required_columns, f"the {side} table"
    )
    return audio.unpack_features(table).withColumn("split", lit(side))


def _split_samples(matched: DataFrame, recipe: PreprocessingConfig) -> DataFrame:
    samples = select_valid_samples(
        matched.filter(col("audio.status") == "ok"), recipe.min_seconds
    )
    if recipe.normalize_text:
        # This keeps exactly the transcriptions that will be non-empty after normalization.
        samples = samples.filter(strip(col("transcription")) != "")
    return split(
        samples, "row_no", recipe.validation_share, recipe.seed, recipe.stratify_by
    )


def _plan_samples(
    samples: DataFrame, tokenizer: Tokenizer, recipe: PreprocessingConfig
) -> DataFrame:
    """Add `labels` and augmentation parameters to the samples."""
    is_eligible = lit(recipe.augment_validation) | (col("split") == TRAIN)
    planned = plan_augmentation(
        samples, "row_no", recipe.augmentation, recipe.seed, is_eligible
    )
    if recipe.normalize_text:
        planned = planned.withColumn("transcription", normalize(col("transcription")))
    return (
        tokenizer.encode(planned, "transcription")
        .withColumn(
            "augmented", coalesce("speed_factor", "noise_amp", "gain").isNotNull()
        )
        .drop("transcription", "selected")
    )


def prepare_benchmark_set(
    utterances: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    part: benchmark.BenchmarkSlice = benchmark.TEST_SET,
) -> DataFrame:
    """Write features and padded labels to the `batches` table. Invalid utterances are reported in `unusable`."""
    subset = with_row_positions(part.of(utterances))
    bos_id = tokenizer.id_of(BOS)
    label_stats = batching.add_label_stats(
        tokenizer.encode(
            benchmark.validate_utterances(subset, *POSITION_COLUMNS),
            "raw_transcription",
        ),
        bos_id,
    )
    validated = checkpoint(label_stats.drop("raw_transcription", "labels"))
    report_skipped(
        validated["utterance_id", "reason"].dropna(),
        f"{output_dir}/unusable",
        "unusable utterances",
    )

    lengths = validated.filter(col("reason").isNull()).drop("reason")
    batch_layout = batching.add_batch_stats(
        batching.assign_batches(lengths, ["utterance_id"])
    )
    batched = attach_sidecar(
        benchmark.select_usable_utterances(subset, *POSITION_COLUMNS),
        batch_layout.drop("utterance_id", "position"),
    )
    labelled = batching.pad_labels(tokenizer.encode(batched, "raw_transcription"))
    features = audio.extract_waveform_features(
        labelled.drop("raw_transcription", "bos_stripped")
    )
    with use_small_batches(utterances.sparkSession):
        return write_table(features, f"{output_dir}/batches", **SIGNAL_OPTIONS)


def write_feature_batches(
    spark: SparkSession,
    prepared_dir: str,
    tokenizer: Tokenizer,
    output_dir: str,
    epoch: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Batch the output of `prepare_training_set`, write `train_batches` and `validation_batches`, and return both.

    Training samples are randomly ordered per `epoch`; validation samples keep the sheet's order. Each row has a
    `batch_no`, with features and labels padded to the longest in that batch. Features are read once and never go
    through a Spark shuffle.
    """

    def batch_split(split_name: str) -> DataFrame:
        samples = with_row_positions(read_prepared(spark, prepared_dir, split_name))
        label_stats = batching.add_label_stats(
            samples.select(*POSITION_COLUMNS, "row_no", "n_frames", "labels"),
            tokenizer.id_of(BOS),
        )
        sort_keys = (
            batching.epoch_order("row_no", epoch, seed)
            if split_name == TRAIN
            else ["row_no"]
        )
        batch_layout = (
            batching.add_batch_stats(
                batching.assign_batches(label_stats.drop("labels"), sort_keys)
            )
            .withColumn(
                "n_frames", F.max("n_frames").over(Window.partitionBy("batch_no"))
            )
            .withColumnsRenamed({"position": "sample_no", "n_frames": "batch_frames"})
        )
        return attach_sidecar(samples, batch_layout.drop("row_no"))

    padded = batching.pad_features(
        batching.pad_labels(batch_split(TRAIN).unionByName(batch_split(VALIDATION)))
    )
    batches = padded.drop("bos_stripped").withColumn(
        "n_tokens", array_size(remove_loss_mask(col("labels")))
    )
    with use_small_batches(spark):
        return write_tables(
            batches,
            output_dir,
            "split",
            {name: f"{name}_batches" for name in SPLITS},
            **SIGNAL_OPTIONS,
        )


def store_benchmark(utterances: DataFrame, output_dir: str) -> DataFrame:
    """Write the `utterances` table partitioned by language and split, so slice reads use partition pruning."""
    return write_table(
        utterances,
        f"{output_dir}/utterances",
        partition_by=["lang", "split"],
        **SIGNAL_OPTIONS,
    )


def store_waveforms(files: DataFrame, output_dir: str) -> DataFrame:
    """Write audio to the `waveforms` table as 16 kHz mono. Undecodable files are reported in `undecodable_audio`."""
    with use_small_batches(files.sparkSession):
        waveforms = write_table(
            audio.resample_files(files), f"{output_dir}/waveforms", **WAVEFORM_OPTIONS
        )
        report_skipped(
            audio.undecodable(files, waveforms),
            f"{output_dir}/undecodable_audio",
            "undecodable files",
        )
    return waveforms
