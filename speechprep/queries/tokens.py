"""Subword and word vocabulary queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from speechprep.functions.labels import replace_mask_with_pad, remove_loss_mask
from speechprep.operators import validation
from speechprep.operators.benchmark import filter_transcribed
from speechprep.operators.tokenizer import PAD, compute_vocab_coverage
from speechprep.operators.transcripts import extract_valid_transcripts
from speechprep.operators.word_vocab import build_vocab, encode_words
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.snapshot import Snapshot
from speechprep.sources.tables import write_table


def token_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode benchmark transcripts as label IDs with leading and trailing special tokens."""
    snapshot = Snapshot(spark, data_dir)
    encoded = snapshot.tokenizer().encode(
        filter_transcribed(snapshot["eval_utterances"].drop("audio")),
        "raw_transcription",
    )
    return encoded.select(
        "utterance_id", "labels", array_size("labels").alias("n_tokens")
    )


def token_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode prediction and label IDs to text, skipping special tokens and padding."""
    snapshot = Snapshot(spark, data_dir)
    return validation.decode(
        snapshot["val_predictions"].drop("logged_at"), snapshot.tokenizer()
    ).distinct()


def label_unmask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace loss mask values with the padding ID so label arrays contain only token IDs."""
    snapshot = Snapshot(spark, data_dir)
    labels = col("label_ids")
    return (
        snapshot["val_predictions"]
        .select(*validation.SAMPLE_KEY, labels)
        .distinct()
        .select(
            *validation.SAMPLE_KEY,
            replace_mask_with_pad(labels, snapshot.tokenizer().id_of(PAD)).alias(
                "labels"
            ),
            (array_size(labels) - array_size(remove_loss_mask(labels))).alias(
                "n_masked"
            ),
        )
    )


def tokenizer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subword vocabulary coverage of benchmark transcripts by language and split."""
    snapshot = Snapshot(spark, data_dir)
    return compute_vocab_coverage(
        snapshot["eval_utterances"],
        "raw_transcription",
        snapshot.tokenizer(),
        ["lang", "split"],
    )


def vocab_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a word vocabulary with deterministic IDs from the cached transcripts."""
    vocab = build_vocab(
        extract_valid_transcripts(Snapshot(spark, data_dir)["cache_files"]),
        "transcription",
    )
    return write_table(vocab, f"{create_scratch_dir(spark, 'words')}/vocab")


def word_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode benchmark transcripts with the corpus word vocabulary and count out-of-vocabulary words."""
    snapshot = Snapshot(spark, data_dir)
    vocab = build_vocab(
        extract_valid_transcripts(snapshot["cache_files"]), "transcription"
    )
    return encode_words(
        snapshot["eval_utterances"], "utterance_id", "raw_transcription", vocab
    )
