"""Whole-file I/O in a flat directory, on any file system supported by both Spark and Arrow."""

from __future__ import annotations

import contextlib
import hashlib
import os
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length

from speechprep.errors import InputError

FORBIDDEN_NAME_CHARS = r"[/\x00]"
MAX_NAME_BYTES = 255

# URI schemes supported by both Spark and Arrow.
SUPPORTED_URI_PATTERN = re.compile("(?:file|hdfs|s3a?|gs):")


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Resolve `path` as Spark would, returning the Hadoop FileSystem and the fully qualified Path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path of `path`."""
    uri = hadoop_path(spark, path)[1].toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def open_uri(uri: str) -> pa.NativeFile:
    """Open a file on an executor, given its URI from Spark's `_metadata.file_path`."""
    file_system, path = pafs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=string.punctuation)
    )
    return file_system.open_input_file(path)


def entries(spark: SparkSession, path: str) -> Iterator[tuple[str, bool]]:
    """Yield `(name, is_dir)` for each direct child of a directory. Remote listings are paginated."""
    scheme, _, absolute_path = qualify_path(spark, path)
    if scheme == "file":
        yield from list_local_entries(absolute_path)
        return
    file_system, dir_path = hadoop_path(spark, path)
    listing = file_system.listStatusIterator(dir_path)
    while listing.hasNext():
        entry = listing.next()
        yield entry.getPath().getName(), entry.isDirectory()


def list_local_entries(path: str) -> Iterator[tuple[str, bool]]:
    with os.scandir(path) as listing:
        yield from ((entry.name, not entry.is_file()) for entry in listing)


@dataclass(frozen=True)
class Folder:
    """A directory on storage shared by all executors. Tasks access it as `root` on `fs`, and Spark as `path`."""

    fs: pafs.FileSystem
    root: str
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        scheme, authority, absolute_path = qualify_path(spark, path)
        if scheme == "file":
            return cls(pafs.LocalFileSystem(), absolute_path, path)
        scheme = "s3" if scheme == "s3a" else scheme
        return cls(
            *pafs.FileSystem.from_uri(f"{scheme}://{authority}{quote(absolute_path)}"),
            path,
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Folder:
        folder = cls.at(spark, path)
        if not folder.exists():
            raise InputError(f"folder {path} does not exist")
        return folder

    def below(self, name: str) -> Folder:
        return replace(self, root=f"{self.root}/{name}", path=f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.fs.get_file_info(self.root).type == pafs.FileType.Directory

    def create(self) -> Folder:
        self.fs.create_dir(self.root)
        return self

    @property
    def is_mounted(self) -> bool:
        return isinstance(self.fs, pafs.LocalFileSystem)

    def names(self) -> Iterator[str]:
        """List file names non-recursively, in arbitrary order. Remote listings are loaded fully into memory."""
        if self.is_mounted:
            return (
                name for name, is_dir in list_local_entries(self.root) if not is_dir
            )
        return (
            info.base_name
            for info in self.fs.get_file_info(pafs.FileSelector(self.root))
            if info.is_file
        )

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if `name` is not a file directly in this directory."""
        if re.search(FORBIDDEN_NAME_CHARS, name) or len(name.encode()) > MAX_NAME_BYTES:
            return None
        info = self.fs.get_file_info(f"{self.root}/{name}")
        return info.size if info.is_file else None

    def open(self, name: str) -> pa.NativeFile:
        return self.fs.open_input_file(f"{self.root}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as source:
            return source.read()

    def write(self, name: str, content: bytes) -> None:
        """Write a file in place. This is not atomic, so readers may see a partial file."""
        path = f"{self.root}/{name}"
        if self.is_mounted:
            # Don't truncate on open: a speculative attempt of this task may have just written the same file.
            with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as target:
                target.write(content)
                target.truncate()
        else:
            with self.fs.open_output_stream(path, compression=None) as target:
                target.write(content)

    def publish(self, name: str, content: bytes) -> None:
        """Write a file atomically by writing a temp file and renaming it.

        Remote file systems truncate on open, so there each attempt uses a unique temp file to avoid truncating
        the output of a concurrent attempt.
        """
        temp_name = get_temp_name(name if self.is_mounted else uuid.uuid4().hex)
        owns_temp_file = self.size(temp_name) is None
        try:
            self.write(temp_name, content)
            self.fs.move(f"{self.root}/{temp_name}", f"{self.root}/{name}")
        except OSError:
            if owns_temp_file:
                with contextlib.suppress(OSError):
                    self.fs.delete_file(f"{self.root}/{temp_name}")
            raise


def get_temp_name(name: str) -> str:
    """Return a deterministic temp file name, so that a retry reuses the file left by a killed attempt."""
    return f".{hashlib.sha256(name.encode()).hexdigest()[:32]}.part"


def is_safe_file_name(name: Column) -> Column:
    """Check that a file name fits the length limit and has no characters that could escape its directory."""
    return ~name.rlike(FORBIDDEN_NAME_CHARS) & (octet_length(name) <= MAX_NAME_BYTES)
