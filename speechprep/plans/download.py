"""Download files from the object store into the cache folder."""

import itertools
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from speechprep.errors import InputError
from speechprep.functions.urls import WEB_PREFIX, object_url
from speechprep.operators.cache import standard_name
from speechprep.operators.skew import repartition_by_hash, salted_join
from speechprep.operators.transfers import (
    deduplicate_requests,
    parse_manifest_urls,
    resolve_task_outcomes,
    build_transfer_tasks,
)
from speechprep.runtime.folder import Folder, is_safe_file_name
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.runtime.session import use_small_batches
from speechprep.sources.files import with_size, write_files
from speechprep.sources.stores import ObjectStore
from speechprep.sources.tables import report_skipped, write_table
from speechprep.sources.versioned import AppendTable

log = logging.getLogger(__name__)

REQUEST_SCHEMA = "file_name string, row_no bigint, url string, n_bytes bigint"

# Maximum number of URLs to try per file in one pass. If they all fail, the next pass continues with the rest.
URLS_PER_PASS = 1000


class Transfers(NamedTuple):
    """Download requests grouped by outcome: already cached, fetched or failed."""

    cached: DataFrame
    fetched: DataFrame
    failed: DataFrame


class DownloadReport(NamedTuple):
    outcomes: DataFrame
    failed_urls: DataFrame


def fetch_missing(
    tasks: DataFrame, store: ObjectStore, cache: Folder, journal_dir: str
) -> Transfers:
    """Download each missing file once, from its first working URL. Cached files are never requested.

    The initial cache state is journaled before any download, followed by the results of each pass. This prevents
    new files from being reported as already cached after an executor loss or a rerun with the same journal.
    """
    spark = tasks.sparkSession
    row_no = col("row_no")
    requests = repartition_by_hash(deduplicate_requests(tasks), "file_name", "url")
    plan = AppendTable(spark, f"{journal_dir}/plan", REQUEST_SCHEMA).append(
        with_size(requests, cache.create()), 0
    )
    has_file = col("n_bytes").isNotNull()
    pending = plan.filter(~has_file & is_safe_file_name(col("file_name"))).drop(
        "n_bytes"
    )

    attempts_table = AppendTable(
        spark,
        f"{journal_dir}/copies",
        f"{REQUEST_SCHEMA}, turn int, cause string, message string",
    )
    url_rank = row_number().over(Window.partitionBy("file_name").orderBy(row_no))
    for pass_no in itertools.count():
        if pending.isEmpty():
            break
        pass_requests = pending.withColumn("turn", url_rank).filter(
            col("turn") <= URLS_PER_PASS
        )
        with use_small_batches(spark):
            pass_results = attempts_table.append(
                _copy_files(pass_requests, store, cache), pass_no
            )
        needs_retry = ~has_file & (
            (col("turn") == URLS_PER_PASS) | (col("cause") == "unwritable")
        )
        last_attempts = pass_results.filter(needs_retry).select(
            "file_name", row_no.alias("last")
        )
        pending = (
            pending.join(last_attempts, "file_name")
            .filter(row_no > col("last"))
            .drop("last")
        )

    attempts = attempts_table.read()
    return Transfers(
        plan.filter(has_file),
        attempts.filter(has_file).select(plan.columns),
        attempts.filter(~has_file),
    )


def _copy_files(requests: DataFrame, store: ObjectStore, target: Folder) -> DataFrame:
    """Copy files to `target` and return the attempts, with `n_bytes` on success or `cause` and `message` on failure."""
    written = write_files(store.fetch(requests, by_address=True), target)
    cause = when(col("error").isNotNull(), "unwritable").otherwise(col("cause"))
    return written.withColumns(
        {"cause": cause, "message": coalesce("error", "message")}
    ).drop("error")


def download_corpus(
    manifest: DataFrame,
    store: ObjectStore,
    cache: Folder,
    report_dir: str,
    web_prefix: str = WEB_PREFIX,
) -> DownloadReport:
    """Download uncached files and write `outcomes` and `failed_urls` to `report_dir`. A rerun resumes the download."""
    tasks = build_transfer_tasks(manifest, web_prefix)
    transfers = fetch_missing(
        tasks, store, cache, create_scratch_dir(manifest.sparkSession, "journal")
    )
    outcomes = write_table(
        resolve_task_outcomes(tasks, transfers.cached, transfers.fetched),
        f"{report_dir}/outcomes",
    )
    failures = report_skipped(
        failed_urls(outcomes, transfers.failed),
        f"{report_dir}/failed_urls",
        "failed URLs",
    )
    if log.isEnabledFor(logging.INFO):
        for cause, n_failed in sorted(failures.groupBy("cause").count().collect()):
            log.info("%d failed as %s", n_failed, cause)
        log.info(
            "%d of %d files are ready",
            *outcomes.agg(count("n_bytes"), count("*")).first(),
        )
    return DownloadReport(outcomes.drop("fetched_by"), failures)


def failed_urls(outcomes: DataFrame, failed_requests: DataFrame) -> DataFrame:
    """Return failed tasks with their `cause`, `message` and `recovered_by`, the later row that fetched the file.

    Besides the store's own causes, `cause` can be 'bad_name' (never requested from the store) or 'unwritable'.
    """
    causes = failed_requests.select("file_name", "url", "cause", "message")
    return salted_join(
        outcomes.filter("status = 'failed'"),
        causes,
        ["file_name", "url"],
        ["row_no"],
        "left",
    ).select(
        "row_no",
        "kind",
        "file_name",
        "url",
        coalesce("cause", lit("bad_name")).alias("cause"),
        coalesce(
            "message", lit("no file in the cache folder can have this name")
        ).alias("message"),
        col("fetched_by").alias("recovered_by"),
    )


def fetch_objects(
    manifest: DataFrame,
    store: ObjectStore,
    target: Folder,
    report_dir: str,
    web_prefix: str = WEB_PREFIX,
) -> DataFrame:
    """Download every URL as entered into a file named after its row, to inspect what the sheet links to.

    Returns `row_no`, `kind`, `raw_url`, `file_name` and a `status` of 'fetched', 'failed' or 'invalid'.
    """
    if any(target.create().names()):
        raise InputError(
            f"{target.root} must be empty, or old files would pass for fetched ones"
        )
    requests = parse_manifest_urls(manifest, web_prefix).select(
        "row_no",
        "kind",
        "raw_url",
        standard_name(col("row_no").cast("string"), col("kind")).alias("file_name"),
        object_url(col("bucket_name"), col("object_path")).alias("url"),
    )
    is_invalid = col("url").isNull()
    attempts = _copy_files(requests.filter(~is_invalid), store, target)
    status = (
        when(is_invalid, "invalid")
        .when(col("cause").isNull(), "fetched")
        .otherwise("failed")
    )
    all_requests = attempts.unionByName(
        requests.filter(is_invalid), allowMissingColumns=True
    )
    with use_small_batches(manifest.sparkSession):
        outcomes = write_table(
            all_requests.withColumn("status", status), f"{report_dir}/outcomes"
        )
    failures = outcomes.filter("status != 'fetched'").select(
        "row_no", "kind", "raw_url", "status", "cause", "message"
    )
    report_skipped(failures, f"{report_dir}/failed_urls", "failed URLs")
    return outcomes.select("row_no", "kind", "raw_url", "file_name", "status")
