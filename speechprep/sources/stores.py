"""Object stores that recordings are fetched from, addressed by `gs://<bucket>/<path>` URLs."""

from __future__ import annotations

import errno
import functools
import itertools
import re
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechprep.errors import InputError
from speechprep.functions.urls import STORE_SCHEME, object_url
from speechprep.operators.skew import (
    filter_by_keys,
    size_aware_join,
    repartition_by_hash,
    salted_join,
)
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import checkpoint, stage
from speechprep.sources.addresses import (
    ADDRESS_COLUMNS,
    repartition_by_address,
    read_by_address,
    with_addresses,
)

OBJECT_URL = f"(?s)^({STORE_SCHEME}[^/]+)/(.+)"

# Matches access-denied errors by message, because Arrow raises most of them as a plain OSError.
ACCESS_DENIED_PATTERN = re.compile(
    r"(?i)(access|permission)[ _]?denied|forbidden|unauthenticated|unauthorized|credentials"
)

MAX_CONCURRENT_FETCHES = 8


class ObjectStore(Protocol):
    def fetch(self, requests_df: DataFrame, by_address: bool = False) -> DataFrame:
        """Try the requests for each `file_name` in `row_no` order, stopping at the first `url` that succeeds.

        Returns the attempted requests with either the object's `content` or a `message` and a `cause`: 'bad_url',
        'no_bucket', 'no_object', 'denied' or 'unavailable'. The caller must bound the number of requests per file.
        With `by_address`, a table-backed store returns the content's `ADDRESS_COLUMNS` instead of the content.
        """


@dataclass(frozen=True)
class TableStore:
    """An object store backed by a table of `bucket_name`, `object_path` and `content` (null if access is denied).

    The table is scanned once to build `index`. Each fetch then reads only the data files that contain its objects.
    """

    objects: DataFrame

    @functools.cached_property
    def index(self) -> DataFrame:
        """The `bucket`, `url`, `n_bytes` and `ADDRESS_COLUMNS` of every object, sorted for data skipping on `url`."""
        bucket = concat(lit(STORE_SCHEME), "bucket_name").alias("bucket")
        n_bytes = length("content").cast("bigint").alias("n_bytes")
        index_df = with_addresses(self.objects).select(
            bucket, _url(), n_bytes, *ADDRESS_COLUMNS
        )
        return stage(index_df.sortWithinPartitions("url"), "store-index")

    @functools.cached_property
    def buckets(self) -> DataFrame:
        return stage(
            self.index.select("bucket", lit(True).alias("has_bucket")).distinct(),
            "store-buckets",
        )

    def available(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests whose object is readable, with the object size as `n_bytes`."""
        return salted_join(
            requests_df,
            self.index["url", "n_bytes"].dropna(),
            ["url"],
            spread_by=["file_name"],
        )

    def fetch(self, requests_df: DataFrame, by_address: bool = False) -> DataFrame:
        cause = (
            when(col("bucket") == "", "bad_url")
            .when(col("has_bucket").isNull(), "no_bucket")
            .when(col("is_readable").isNull(), "no_object")
            .when(~col("is_readable"), "denied")
        )
        parsed_df = checkpoint(
            requests_df.withColumn("bucket", regexp_extract("url", OBJECT_URL, 1))
        )
        is_readable = col("n_bytes").isNotNull().alias("is_readable")
        objects_df = filter_by_keys(self.index, parsed_df.select("url")).select(
            "url", is_readable, *ADDRESS_COLUMNS
        )
        joined_df = salted_join(parsed_df, objects_df, ["url"], ["file_name"], "left")
        status_df = size_aware_join(
            joined_df, self.buckets, ["bucket"], ["file_name"], "left"
        ).withColumn("cause", cause)

        is_success = col("cause").isNull()
        first_success = F.min(when(is_success, col("row_no"))).over(
            Window.partitionBy("file_name")
        )
        attempts_df = status_df.withColumn(
            "is_late", col("row_no") > first_success
        ).where("is_late IS NOT TRUE")
        message = concat("url", lit(": "), replace("cause", lit("_"), lit(" "))).alias(
            "message"
        )
        attempts_df = stage(
            attempts_df.select(
                *requests_df.columns, "cause", message, *ADDRESS_COLUMNS
            ),
            "store-requests",
        )
        found_df = attempts_df.where(is_success)
        fetched_df = (
            repartition_by_address(found_df, "file_name")
            if by_address
            else read_by_address(found_df, "content", "file_name")
        )
        return fetched_df.unionByName(
            attempts_df.where(~is_success).drop(*ADDRESS_COLUMNS),
            allowMissingColumns=True,
        )

    def readable(self) -> DataFrame:
        return self.objects.where(col("content").isNotNull()).select(_url(), "content")


def _url() -> Column:
    return object_url(col("bucket_name"), col("object_path")).alias("url")


@dataclass(frozen=True)
class FileStore:
    """An object store that tasks read directly and concurrently, so object content is never shuffled.

    Potentially transient errors, such as timeouts or throttling, get up to `n_tries` attempts with exponential backoff.
    """

    fs: pafs.FileSystem
    prefix: str
    n_tries: int = 4
    first_pause_seconds: float = 0.5

    def __post_init__(self):
        if self.n_tries < 1:
            raise InputError("an object needs at least one try")

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, n_tries: int = n_tries
    ) -> FileStore:
        """Open GCS if `location` is `gs://`, otherwise a mirror laid out as `<location>/<bucket>/<path>`."""
        if location == STORE_SCHEME:
            return cls(pafs.GcsFileSystem(), "", n_tries)
        mirror = Folder.existing(spark, location)
        return cls(mirror.fs, f"{mirror.root}/", n_tries)

    def fetch(self, requests_df: DataFrame, by_address: bool = False) -> DataFrame:
        schema = StructType(
            [
                *requests_df.schema,
                *StructType.fromDDL("content binary, cause string, message string"),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            requests_by_file = (
                list(group)
                for _, group in itertools.groupby(rows, lambda row: row["file_name"])
            )
            with ThreadPoolExecutor(MAX_CONCURRENT_FETCHES) as pool:
                for chunk in itertools.batched(
                    requests_by_file, MAX_CONCURRENT_FETCHES
                ):
                    yield pa.RecordBatch.from_pylist(
                        [row for group in pool.map(self._try, chunk) for row in group],
                        arrow_schema,
                    )

        return (
            repartition_by_hash(requests_df, "file_name")
            .sortWithinPartitions("file_name", "row_no")
            .mapInArrow(fetch_partition, schema)
        )

    def _try(self, requests: list[dict]) -> list[dict]:
        attempts = []
        for request in requests:
            attempts.append(request | self._get(request["url"]))
            if "content" in attempts[-1]:
                break
        return attempts

    def _get(self, url: str) -> dict:
        if not re.match(OBJECT_URL, url):
            return {
                "cause": "bad_url",
                "message": f"{url} is not of the form {STORE_SCHEME}<bucket>/<path>",
            }
        location = url.removeprefix(STORE_SCHEME)
        for attempt in itertools.count(1):
            try:
                return self._read(location)
            except OSError as error:
                if isinstance(error, PermissionError) or ACCESS_DENIED_PATTERN.search(
                    str(error).replace(location, "")
                ):
                    return {"cause": "denied", "message": repr(error)}
                if attempt == self.n_tries:
                    return {"cause": "unavailable", "message": repr(error)}
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))

    def _read(self, location: str) -> dict:
        try:
            with self.fs.open_input_file(self._path(location)) as source:
                return {"content": source.read()}
        except OSError as error:
            if not _is_not_found_error(error) and not self._is_folder(location):
                raise
            has_bucket = self._is_folder(location.partition("/")[0])
            return {
                "cause": "no_object" if has_bucket else "no_bucket",
                "message": repr(error),
            }

    def _is_folder(self, location: str) -> bool:
        try:
            return (
                self.fs.get_file_info(self._path(location)).type
                == pafs.FileType.Directory
            )
        except OSError as error:
            if not _is_not_found_error(error):
                raise
            return False

    def _path(self, location: str) -> str:
        """Resolve `location` without normalizing it. URLs come from a hand-edited sheet, so reject path traversal."""
        if "\0" in location or {"", ".", ".."} & set(location.split("/")):
            raise FileNotFoundError(
                errno.ENOENT, "no file can have this path", location
            )
        return self.prefix + location


def _is_not_found_error(error: OSError) -> bool:
    return (
        isinstance(error, (FileNotFoundError, NotADirectoryError))
        or error.errno == errno.ENAMETOOLONG
    )
