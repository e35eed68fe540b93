"""Streaming jobs over files that land in the cache, with columns `file_name`, `modified_at` and `content`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    length,
    unix_micros,
    when,
    window,
)

from speechprep.operators.audio import (
    FEATURE_SCHEMA,
    extract_file_features,
    undecodable,
)
from speechprep.operators.cache import AUDIO, TRANSCRIPT, is_kind, parse_file_names
from speechprep.operators.skew import filter_by_keys
from speechprep.operators.tokenizer import Tokenizer
from speechprep.operators.transcripts import extract_transcripts
from speechprep.runtime.scratch import checkpoint, stage
from speechprep.sources.tables import SIGNAL_OPTIONS
from speechprep.sources.versioned import AppendTable, KeyedTable
from speechprep.streaming.job import StreamJob

QUARANTINE_SCHEMA = "file_name string, status string"


class CacheProgress(StreamJob):
    """Counts files and bytes per UTC hour and file kind."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start timestamp, kind string, n_files bigint, n_empty bigint, n_bytes bigint"
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["hour_start", "kind"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        kind = (
            when(is_kind(AUDIO), AUDIO)
            .when(is_kind(TRANSCRIPT), TRANSCRIPT)
            .otherwise("other")
        )
        return (
            stream_df.groupBy(window("modified_at", "1 hour"), kind.alias("kind"))
            .agg(
                count("*").alias("n_files"),
                count_if(length("content") == 0).alias("n_empty"),
                F.sum(length("content")).alias("n_bytes"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id, stateful=True)

    def result(self) -> DataFrame:
        return self.hours.read()


class PairsReady(StreamJob):
    """Tracks when each manifest recording first had both audio and transcript. Late data can move that time earlier."""

    def __init__(self, spark: SparkSession, folder: str, manifest: DataFrame):
        super().__init__(spark, folder)
        self.listed = stage(
            manifest.select("recording_id").distinct().orderBy("recording_id"), "listed"
        )
        schema = "recording_id string, audio_at timestamp, transcript_at timestamp, ready_at timestamp, wait_seconds double"
        self.pairs = KeyedTable(spark, f"{folder}/pairs", schema, ["recording_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        earliest_timestamps = [
            F.min(when(col("kind") == kind, col("modified_at"))).alias(f"{kind}_at")
            for kind in (AUDIO, TRANSCRIPT)
        ]
        wait_seconds = (
            F.abs(unix_micros("audio_at") - unix_micros("transcript_at")) / 1e6
        )
        return (
            parse_file_names(stream_df.select("file_name", "modified_at"))
            .groupBy("recording_id")
            .agg(*earliest_timestamps)
            .withColumns(
                {
                    "ready_at": greatest("audio_at", "transcript_at"),
                    "wait_seconds": wait_seconds,
                }
            )
            .filter(col("wait_seconds").isNotNull())
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        ready_df = checkpoint(batch_df)
        self.pairs.upsert(
            ready_df.join(
                filter_by_keys(self.listed, ready_df.select("recording_id")),
                "recording_id",
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class TranscriptLabels(StreamJob):
    """Appends the text and labels of valid transcripts to the labels table, and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        super().__init__(spark, folder)
        self.tokenizer = tokenizer
        schema = "file_name string, modified_at timestamp, transcription string, labels array<int>"
        self.labels = AppendTable(spark, f"{folder}/labels", schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return extract_transcripts(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == "ok"
        batch_df.persist()
        try:
            self.labels.append(
                self.tokenizer.encode(batch_df.filter(is_valid), "transcription"),
                batch_id,
            )
            self.quarantine.append(batch_df.filter(~is_valid), batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.labels.read()


class AudioFeatures(StreamJob):
    """Appends the log-mel features of each audio file to the features table, and quarantines undecodable files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"file_name string, source_rate int, {FEATURE_SCHEMA}"
        self.features = AppendTable(spark, f"{folder}/features", schema, SIGNAL_OPTIONS)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = self.features.append(extract_file_features(batch_df), batch_id)
        self.quarantine.append(undecodable(batch_df, decoded_df), batch_id)

    def result(self) -> DataFrame:
        return self.features.read()
