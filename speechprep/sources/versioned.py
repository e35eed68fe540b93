"""Versioned Parquet tables with idempotent writes: each version is committed once, however often a job retries it.

Version `n` is stored in `version=n` and is committed once its marker appears in `_commits`. Versions are contiguous
from 0, so markers are looked up by name and never listed. Concurrent writers are not supported.
"""

import bisect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from speechprep.errors import InputError
from speechprep.operators.skew import filter_by_keys
from speechprep.runtime.batches import force_evaluation
from speechprep.runtime.folder import Folder, hadoop_path

PARTIAL, FULL = "partial", "full"

MAX_MERGE_BYTES = 2**30
MERGED_FILE_BYTES = 64 * 2**20


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.options = options or {}
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._markers = Folder.at(spark, f"{path}/_commits").create()

    def n_versions(self) -> int:
        """Count the committed versions using exponential search."""
        bound = 1
        while self._extent(bound):
            bound *= 2
        return bisect.bisect_left(
            range(bound),
            True,
            bound // 2,
            key=lambda version: not self._extent(version),
        )

    def _extent(self, version: int) -> str | None:
        """Return `PARTIAL` for an incremental version, `FULL` for a full snapshot, or None if it is not committed."""
        return next(
            (
                kind
                for kind in (PARTIAL, FULL)
                if self._markers.size(f"{version}.{kind}") is not None
            ),
            None,
        )

    def _commit(
        self, df: DataFrame, version: int, commit_type: str, stateful: bool
    ) -> DataFrame:
        if not self._extent(version):
            if version and not self._extent(version - 1):
                raise InputError(
                    f"the table at {self.path} lacks version {version - 1}"
                )
            writer = df.select(self.columns).write.options(**self.options)
            writer.parquet(f"{self.path}/version={version}", mode="overwrite")
            self._markers.publish(f"{version}.{commit_type}", b"")
        elif stateful:
            force_evaluation(df)
        return self._scan([version]).drop("version")

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/version={version}" for version in versions)
        )


class AppendTable(_VersionedTable):
    """An append-only table with tiered compaction.

    Every `fanout` versions are compacted into one directory, every `fanout` of those into another, and so on, so a long
    stream of small batches is read from few files. Compaction is skipped if it would copy more than `MAX_MERGE_BYTES`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        fanout: int = 16,
    ):
        super().__init__(spark, path, schema, options)
        self.fanout = max(fanout, 2)

    def append(self, df: DataFrame, version: int, stateful: bool = False) -> DataFrame:
        """Write `df` as `version` unless it is already committed, and return that version's rows.

        With `stateful`, `df` is evaluated even if the write is skipped, because a stream saves its state only then.
        """
        committed_df = self._commit(df, version, PARTIAL, stateful)
        end, span = version + 1, self.fanout
        while end % span == 0 and self._merge(range(end - span, end)):
            span *= self.fanout
        return committed_df

    def read(self) -> DataFrame:
        return self._open(self._folders(range(self.n_versions())))

    def _merge(self, versions: range) -> bool:
        """Compact `versions` into one directory if needed. Return False if they are too large to compact."""
        folders = self._folders(versions)
        if len(folders) > 1:
            hadoop_paths = (hadoop_path(self.spark, folder) for folder in folders)
            n_bytes = sum(
                file_system.getContentSummary(path).getLength()
                for file_system, path in hadoop_paths
            )
            if n_bytes > MAX_MERGE_BYTES:
                return False
            writer = (
                self._open(folders)
                .coalesce(n_bytes // MERGED_FILE_BYTES + 1)
                .write.options(**self.options)
            )
            writer.parquet(f"{self.path}/{_merged_name(versions)}", mode="overwrite")
            self._markers.publish(_merged_name(versions), b"")
        return True

    def _folders(self, versions: range) -> list[str]:
        """Return the fewest directories that cover each of `versions` exactly once."""
        if len(versions) == 1:
            return [f"{self.path}/version={versions.start}"]
        if self._markers.size(_merged_name(versions)) is not None:
            return [f"{self.path}/{_merged_name(versions)}"]
        span = 1
        while span * self.fanout < len(versions):
            span *= self.fanout
        subranges = (
            versions[start : start + span] for start in range(0, len(versions), span)
        )
        return [folder for subrange in subranges for folder in self._folders(subrange)]

    def _open(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


def _merged_name(versions: range) -> str:
    return f"merged-{versions.start}-{versions.stop - 1}"


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows. After `compact_after` upserts the table is compacted into a full snapshot,
    so readers never merge more versions than that. Snapshots are sorted by key, so key lookups can skip most data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(
        self, updates_df: DataFrame, version: int | None = None, stateful: bool = False
    ) -> DataFrame:
        """Upsert one row per key in `updates_df`. Otherwise like `append`, but `version` defaults to the next one."""
        if version is None:
            version = self.n_versions()
        live_versions = self._live_versions(before=version)
        if len(live_versions) < self.compact_after:
            return self._commit(updates_df, version, PARTIAL, stateful)
        versioned_df = updates_df.select(*self.columns, lit(version).alias("version"))
        snapshot_df = self._current(
            self._scan(live_versions).unionByName(versioned_df)
        ).orderBy(self.key)
        return self._commit(snapshot_df, version, FULL, stateful)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally considering only versions earlier than `before`.

        `only` contains one or more leading key columns. If given, rows are filtered to its values before merging.
        """
        versions = self._live_versions(self.n_versions() if before is None else before)
        versioned_df = (
            self._scan(versions)
            if only is None
            else filter_by_keys(self._scan(versions), only)
        )
        return (
            self._current(versioned_df)
            if len(versions) > 1
            else versioned_df.select(self.columns)
        )

    def _live_versions(self, before: int) -> range:
        start = next(
            (
                version
                for version in reversed(range(before))
                if self._extent(version) == FULL
            ),
            0,
        )
        return range(start, before)

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "version").alias(name)
            for name in self.columns
            if name not in self.key
        ]
        return versioned_df.groupBy(self.key).agg(*latest_values).select(self.columns)
