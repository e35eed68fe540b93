"""Table commit protocol. A failed job leaves either the previous tables or none, but never a partial table.

Each table is written to a hidden staging directory (a draft) next to its destination. The commit first moves all
existing tables into `_history` and then renames all drafts into place, so related tables never come from different
runs. Existing data is never deleted. Because object stores rename one file at a time, a marker in `_history` flags
the commit as pending from before the first rename until after the last.
"""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from speechprep.runtime.folder import hadoop_path

HISTORY_DIR = "_history"


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    return posixpath.split(hadoop_path(spark, path)[1].toString())


@contextlib.contextmanager
def draft_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path that readers of `folder` ignore, and delete anything left there on exit."""
    draft_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system, qualified_path = hadoop_path(spark, draft_path)
    try:
        yield draft_path
    finally:
        file_system.delete(qualified_path, True)


def commit(spark: SparkSession, drafts: Mapping[str, str]) -> None:
    """Move staged tables into place. `drafts` maps each destination path to its staging path."""
    commit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    history_paths = {path: _get_history_path(spark, path) for path in drafts}
    for history_path in history_paths.values():
        _write_commit_marker(spark, history_path, commit_id)
    for path, history_path in history_paths.items():
        file_system, table_path = hadoop_path(spark, path)
        if file_system.exists(table_path):
            _rename(spark, path, f"{history_path}-{commit_id}")
    for path, draft_path in drafts.items():
        _rename(spark, draft_path, path)
    for history_path in history_paths.values():
        _write_commit_marker(spark, history_path, "")


def has_pending_commit(spark: SparkSession, path: str) -> bool:
    """Return whether a commit to the table at `path` has started but not completed."""
    file_system, marker_path = hadoop_path(
        spark, f"{_get_history_path(spark, path)}.pending"
    )
    return (
        file_system.exists(marker_path)
        and file_system.getFileStatus(marker_path).getLen() > 0
    )


def _get_history_path(spark: SparkSession, path: str) -> str:
    parent, name = split_path(spark, path)
    return f"{parent}/{HISTORY_DIR}/{name}"


def _write_commit_marker(spark: SparkSession, history: str, text: str) -> None:
    file_system, marker_path = hadoop_path(spark, f"{history}.pending")
    with contextlib.closing(file_system.create(marker_path, True)) as stream:
        stream.writeBytes(text)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = hadoop_path(spark, source)
    if not file_system.rename(source_path, hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")
