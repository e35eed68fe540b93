"""Queries that split, batch and write the training and evaluation datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from speechprep.functions.labels import remove_loss_mask
from speechprep.operators import batching, benchmark
from speechprep.operators.audio import stored_rms
from speechprep.operators.splits import split
from speechprep.operators.tokenizer import BOS
from speechprep.operators.validation import (
    EVALUATION_KEY,
    SAMPLE_KEY,
    compute_label_lengths,
    filter_labelled,
)
from speechprep.plans import prepare
from speechprep.queries.samples import valid_samples
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.caches import FolderCache
from speechprep.sources.snapshot import Snapshot
from speechprep.sources.tables import write_table


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the manifest deterministically into 90% training and 10% validation, with exact sizes."""
    return split(
        Snapshot(spark, data_dir)["manifest"].select("row_no", "recording_id"), "row_no"
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the manifest deterministically into 85% training and 15% validation, stratified by speaker."""
    manifest = Snapshot(spark, data_dir)["manifest"].select("row_no", "speaker_id")
    return split(
        manifest,
        "row_no",
        prepare.DOCUMENTED_CONFIG.validation_share,
        stratify_by="speaker_id",
    )


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate each evaluation's labels into padded batches of four, stripping BOS if the whole batch starts with it."""
    corpus = Snapshot(spark, data_dir)
    labels = filter_labelled(corpus["val_predictions"]).select(
        *SAMPLE_KEY, remove_loss_mask(col("label_ids")).alias("labels")
    )
    label_stats = (
        batching.add_label_stats(labels, corpus.tokenizer().id_of(BOS))
        .drop("labels")
        .distinct()
    )
    batch_layout = batching.add_batch_stats(
        batching.assign_batches(label_stats, ["row_no"], EVALUATION_KEY), EVALUATION_KEY
    )
    collated = batching.pad_labels(
        labels.dropDuplicates(SAMPLE_KEY).join(batch_layout, SAMPLE_KEY)
    )
    return collated.select(*SAMPLE_KEY, "batch_no", "labels", "bos_stripped")


def padding_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, compare per-batch padding with fixed padding to the longest sample."""
    lengths = compute_label_lengths(Snapshot(spark, data_dir)["val_predictions"])
    return batching.compute_padding_overhead(
        batching.assign_batches(lengths, ["row_no"], EVALUATION_KEY),
        EVALUATION_KEY,
        ["run_id"],
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one training epoch: shuffled samples in padded batches of four, eight batches per step."""
    tokenizer = Snapshot(spark, data_dir).tokenizer()
    epoch = batching.shuffle_epoch(
        valid_samples(spark, data_dir).select("row_no", "transcription"), "row_no"
    )
    collated = batching.collate(
        tokenizer.encode(epoch, "transcription"), tokenizer.id_of(BOS)
    )
    n_tokens = array_size(remove_loss_mask(col("labels")))
    batches = collated.select(
        "row_no", "sample_no", "batch_no", "step", n_tokens.alias("n_tokens"), "labels"
    )
    return write_table(batches, f"{create_scratch_dir(spark, 'epoch')}/batches")


def benchmark_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the benchmark partitioned by language and split, then read only the Hindi test split."""
    utterances = Snapshot(spark, data_dir)["eval_utterances"]
    stored_benchmark = prepare.store_benchmark(
        utterances, create_scratch_dir(spark, "benchmark")
    )
    return benchmark.describe_utterances(benchmark.TEST_SET.of(stored_benchmark))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and validation tables of augmented features and labels, and return per-sample metadata."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "prepare")
    manifest, cache_folder = corpus.unpack(work_dir)
    return prepare.prepare_training_set(
        manifest, FolderCache(cache_folder), corpus.tokenizer(), work_dir
    ).select(
        "row_no",
        "recording_id",
        "duration",
        "labels",
        "n_source",
        "augmented",
        "n_samples",
        "n_frames",
        "feature_rms",
        "split",
    )


def prepare_documented_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the training set with normalized text, heavier augmentation and an 85/15 split stratified by speaker."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "prepare")
    inputs = corpus["manifest"], corpus.cache(), corpus.tokenizer()
    return prepare.prepare_training_set(
        *inputs, work_dir, prepare.DOCUMENTED_CONFIG
    ).select(
        "row_no",
        "speaker_id",
        "labels",
        "n_source",
        "speed_factor",
        "noise_amp",
        "gain",
        "n_samples",
        "feature_rms",
        "split",
    )


def feature_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate the prepared train and validation tables into batches of four with padded features and labels."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "batches")
    tokenizer = corpus.tokenizer()
    prepare.prepare_training_set(
        corpus["manifest"], corpus.cache(), tokenizer, work_dir
    )
    batches = prepare.write_feature_batches(spark, work_dir, tokenizer, work_dir)
    position_columns = ["split", "sample_no", "batch_no"]
    size_columns = ["n_frames", "batch_frames"]
    feature_rms = stored_rms(col("features"), col("n_frames")).alias("feature_rms")
    return batches.select(
        "row_no",
        *position_columns,
        "augmented",
        "n_tokens",
        "labels",
        *size_columns,
        feature_rms,
    )


def prepare_benchmark_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Hindi test split as evaluation batches of features and padded labels."""
    corpus = Snapshot(spark, data_dir)
    work_dir = create_scratch_dir(spark, "benchmark")
    batches = prepare.prepare_benchmark_set(
        corpus["eval_utterances"], corpus.tokenizer(), work_dir
    )
    return batches.select(
        "utterance_id", "batch_no", "labels", "n_frames", "feature_rms"
    )
