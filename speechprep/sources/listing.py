"""Distributed file listing for flat directories.

Object stores list keys in sorted order from any start key, so key ranges can be listed in parallel. The key
distribution is not known in advance, so each task lists a bounded number of names and splits the rest of its range at
prefixes inferred from them. Each round multiplies the number of ranges by ten or more. Mounted file systems and HDFS
can only be listed sequentially, by a single task.
"""

import functools
import importlib
import itertools
import logging
import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechprep.operators.skew import repartition_by_hash
from speechprep.runtime.folder import Folder
from speechprep.runtime.scratch import stage
from speechprep.runtime.session import parallelism

log = logging.getLogger(__name__)

NAMES_PER_BATCH = 10_000
NAMES_PER_RANGE = 50_000
RANGES_PER_TASK = 16

# Lists the file names in a directory that sort after a given name, in code-point order.
SortedNameLister = Callable[[str], Iterator[str]]

LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "after": pa.string(), "up_to": pa.string()}
)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one `file_name` row per file, partitioned across all cores. No names pass through the driver."""
    sorted_lister = _get_sorted_lister(folder)
    return repartition_by_hash(
        (
            list_in_ranges(spark, sorted_lister)
            if sorted_lister
            else _list_sequentially(spark, folder)
        ),
        "file_name",
    )


def list_in_ranges(
    spark: SparkSession,
    names_after: SortedNameLister,
    names_per_range: int = NAMES_PER_RANGE,
) -> DataFrame:
    """List each `file_name` exactly once, in parallel over key ranges `(after, up_to]`. A null `up_to` is unbounded."""

    def list_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for after, up_to in (
            key_range.values() for batch in batches for key_range in batch.to_pylist()
        ):
            names_in_range = (
                itertools.takewhile(up_to.__ge__, names_after(after))
                if up_to
                else names_after(after)
            )
            names = list(itertools.islice(names_in_range, names_per_range))
            remaining_ranges = (
                split_remaining_range(names, up_to)
                if len(names) == names_per_range
                else []
            )
            yield pa.RecordBatch.from_pylist(
                [*({"file_name": name} for name in names), *remaining_ranges],
                LISTING_SCHEMA,
            )

    ranges_df = spark.sql("SELECT '' AS after, CAST(NULL AS string) AS up_to")
    name_dfs = []
    while n_ranges := ranges_df.count():
        n_tasks = min(n_ranges, max(parallelism(spark), n_ranges // RANGES_PER_TASK))
        partitioned_df = repartition_by_hash(ranges_df, "after", n_tasks=n_tasks)
        listing_df = stage(
            partitioned_df.mapInArrow(
                list_ranges, "file_name string, after string, up_to string"
            ),
            "listing",
        )
        name_dfs.append(listing_df.select("file_name").dropna())
        ranges_df = listing_df.filter(col("after").isNotNull()).drop("file_name")
    return functools.reduce(DataFrame.union, name_dfs)


def split_remaining_range(names: Sequence[str], up_to: str | None) -> list[dict]:
    """Split the key range from the last of the sorted `names` through `up_to` into contiguous, disjoint subranges.

    After listing 001000 to 001999, the split points are 002 to 009, 01 to 09 and 1 to 9. This assumes that later
    names vary at earlier positions, using the same characters that vary in `names`.
    """
    last_name = names[-1]
    prefix_len = len(os.path.commonprefix([names[0], names[-1]]))
    varying_chars = {
        char for name in names for char in name[prefix_len : prefix_len + 2]
    }
    prefixes = {
        last_name[:i] + char for i in range(prefix_len + 1) for char in varying_chars
    }
    split_points = sorted(
        prefix
        for prefix in prefixes
        if last_name < prefix and (up_to is None or prefix < up_to)
    )
    return [
        {"after": after, "up_to": end}
        for after, end in itertools.pairwise([last_name, *split_points, up_to])
        if after != end
    ]


def _list_sequentially(spark: SparkSession, folder: Folder) -> DataFrame:
    def list_batches(_) -> Iterator[pa.RecordBatch]:
        for names in itertools.batched(folder.names(), NAMES_PER_BATCH):
            yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(list_batches, "file_name string")


def _list_s3_keys(bucket: str, prefix: str, start: str) -> Iterator[str]:
    paginator = (
        importlib.import_module("boto3").client("s3").get_paginator("list_objects_v2")
    )
    for page in paginator.paginate(
        Bucket=bucket, Prefix=prefix, Delimiter="/", StartAfter=start
    ):
        yield from (entry["Key"] for entry in page.get("Contents", ()))


def _list_gcs_keys(bucket: str, prefix: str, start: str) -> Iterator[str]:
    client = importlib.import_module("google.cloud.storage").Client()
    return (
        blob.name
        for blob in client.list_blobs(
            bucket, prefix=prefix, delimiter="/", start_offset=start
        )
    )


# Arrow cannot start a listing from a given key, so each object store is listed with its own client library.
STORE_CLIENTS = {
    "s3": ("boto3", _list_s3_keys),
    "gcs": ("google.cloud.storage", _list_gcs_keys),
}


def _get_sorted_lister(folder: Folder) -> SortedNameLister | None:
    if folder.fs.type_name not in STORE_CLIENTS:
        return None
    package, list_keys = STORE_CLIENTS[folder.fs.type_name]
    try:
        importlib.import_module(package)
    except ImportError:
        log.warning(
            "without the package %s, one task lists %s and holds all its names",
            package,
            folder.path,
        )
        return None
    bucket, _, prefix = f"{folder.root.rstrip('/')}/".partition("/")

    def list_names_after(name: str) -> Iterator[str]:
        return (
            key.removeprefix(prefix)
            for key in list_keys(bucket, prefix, prefix + name)
            if key > prefix + name
        )

    return list_names_after
