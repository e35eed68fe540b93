"""Directory-backed and table-backed caches of the files used to build samples."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from speechprep.operators.audio import extract_sample_features, with_format
from speechprep.operators.cache import AUDIO, TRANSCRIPT, list_candidate_names, is_kind
from speechprep.operators.skew import (
    repartition_by_hash,
    salted_join,
    num_tasks_for_files,
)
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import checkpoint
from speechprep.runtime.session import use_small_batches
from speechprep.sources.addresses import (
    ADDRESS_COLUMNS,
    ColumnCursor,
    repartition_by_address,
    with_addresses,
)
from speechprep.sources.files import read_files, read_formats, with_size


class CachedFiles(NamedTuple):
    """Audio file names, optionally with format metadata, and transcript files with their `content`."""

    audio: DataFrame
    transcripts: DataFrame


class Cache(Protocol):
    def inspect(self, manifest: DataFrame, with_headers: bool = True) -> CachedFiles:
        """Return the cached files that `manifest` can use. The result may include other files too."""

    def with_features(
        self, samples: DataFrame, whole: bool = False, packed: bool = False
    ) -> DataFrame:
        """Run `extract_sample_features` on each sample's `audio_file`, avoiding skew from heavily used files."""


@dataclass(frozen=True)
class FolderCache:
    """Directory-backed cache. Tasks open files by name, so the directory is never listed and no audio is shuffled."""

    folder: Folder

    def inspect(self, manifest: DataFrame, with_headers: bool = True) -> CachedFiles:
        names_df = list_candidate_names(manifest, AUDIO)
        if with_headers:
            audio_df = read_formats(names_df, self.folder).drop("is_cut_off")
        else:
            audio_df = with_size(names_df, self.folder).dropna().select("file_name")
        return CachedFiles(
            audio_df,
            read_files(list_candidate_names(manifest, TRANSCRIPT), self.folder),
        )

    def with_features(
        self, samples: DataFrame, whole: bool = False, packed: bool = False
    ) -> DataFrame:
        partitioned_df = repartition_by_hash(
            samples,
            "row_no",
            n_tasks=num_tasks_for_files(samples.sparkSession, samples.count()),
        )
        return extract_sample_features(
            partitioned_df, "audio_file", self.folder.read, whole, packed
        )


@dataclass(frozen=True)
class TableCache:
    """Cache backed by a table of `file_name` and `content`. Tasks read audio by address to avoid shuffling it."""

    files: DataFrame

    def inspect(self, manifest: DataFrame, with_headers: bool = True) -> CachedFiles:
        files_df = self.files.filter(is_kind(AUDIO) | is_kind(TRANSCRIPT)).select(
            "file_name", "content"
        )
        if with_headers:
            # Audio and transcripts share a column, so scan it once and checkpoint the result without the audio.
            content = col("content")
            content_cols = {
                "wav": when(is_kind(AUDIO), content),
                "content": when(is_kind(TRANSCRIPT), content),
            }
            with use_small_batches(files_df.sparkSession):
                files_df = checkpoint(
                    with_format(files_df.withColumns(content_cols), "wav")
                )
        transcripts_df = files_df.filter(is_kind(TRANSCRIPT)).select(
            "file_name", "content"
        )
        return CachedFiles(
            files_df.filter(is_kind(AUDIO)).drop("content"), transcripts_df
        )

    def with_features(
        self, samples: DataFrame, whole: bool = False, packed: bool = False
    ) -> DataFrame:
        audio_df = (
            with_addresses(self.files)
            .filter(is_kind(AUDIO))["file_name", *ADDRESS_COLUMNS]
            .toDF("audio_file", *ADDRESS_COLUMNS)
        )
        joined_df = repartition_by_address(
            salted_join(samples, audio_df, ["audio_file"], ["row_no"]), "row_no"
        )
        addressed_df = joined_df.withColumn(
            "audio_file", struct(*ADDRESS_COLUMNS)
        ).drop(*ADDRESS_COLUMNS)
        cursor = ColumnCursor("content")
        return extract_sample_features(
            addressed_df,
            "audio_file",
            lambda address: cursor.value(*address.values()),
            whole,
            packed,
        )
