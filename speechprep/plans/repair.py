"""Replace damaged files in the cache. Downloads skip existing files, so they never repair them."""

import functools
import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when

from speechprep.errors import InputError
from speechprep.functions.urls import WEB_PREFIX
from speechprep.operators.audio import with_header
from speechprep.operators.cache import AUDIO, TRANSCRIPT, is_kind, standard_name
from speechprep.operators.skew import repartition_by_hash, salted_join
from speechprep.operators.transcripts import extract_transcripts
from speechprep.operators.transfers import (
    deduplicate_requests,
    first_requests,
    build_transfer_tasks,
)
from speechprep.runtime.batches import map_rows
from speechprep.runtime.folder import Folder, is_safe_file_name
from speechprep.runtime.scratch import checkpoint, stage
from speechprep.runtime.session import use_small_batches
from speechprep.sources.addresses import (
    ADDRESS_COLUMNS,
    read_by_address,
    with_addresses,
)
from speechprep.sources.files import read_files, read_formats, with_checksum
from speechprep.sources.stores import ObjectStore
from speechprep.sources.tables import report_skipped, write_table

log = logging.getLogger(__name__)


def repair_cache(
    manifest: DataFrame,
    store: ObjectStore,
    cache: Folder,
    quarantine: Folder,
    report_dir: str,
    web_prefix: str = WEB_PREFIX,
) -> DataFrame:
    """Replace each damaged file in the manifest with the first valid object referenced by one of its rows.

    The `repairs` table has one row per damaged file: its `damage`, the `outcome`, the `source_row` of its
    replacement, and its size and checksum read back after the repair. Unrepaired files are also reported in
    `still_damaged`, with an `error` if a valid replacement could not be written. Missing files are not fetched.
    """
    if (quarantine.fs, quarantine.root) == (cache.fs, cache.root):
        raise InputError("the quarantine must be another folder than the cache")
    tasks = build_transfer_tasks(manifest, web_prefix)
    # Materialize the results before modifying any file, or a retried task would treat a repaired file as never damaged.
    damaged = stage(find_damaged_files(tasks, cache), "damaged-files")
    requests = deduplicate_requests(tasks).join(damaged, "file_name", "left_semi")
    replace_file = functools.partial(_replace, cache, quarantine.create())
    with use_small_batches(manifest.sparkSession):
        attempts = map_rows(
            _fetch_first_valid(requests, store),
            replace_file,
            ["file_name", "content"],
            "error string",
            ["content"],
        )
        outcomes = damaged.join(stage(attempts, "replaced-files"), "file_name", "left")

    source_row = when(col("error").isNull(), col("row_no")).alias("source_row")
    outcome = (
        when(source_row.isNull(), "unrepaired").otherwise("replaced").alias("outcome")
    )
    checksummed = with_checksum(repartition_by_hash(outcomes, "file_name"), cache)
    columns = [
        "file_name",
        "kind",
        "damage",
        outcome,
        source_row,
        "n_bytes",
        "sha256",
        "error",
    ]
    repairs = write_table(checksummed.select(columns), f"{report_dir}/repairs")
    unrepaired = repairs.filter(col("source_row").isNull()).select(
        "file_name", "kind", "damage", "error"
    )
    report_skipped(unrepaired, f"{report_dir}/still_damaged", "files beyond repair")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d of %d damaged files were replaced",
            *repairs.agg(count("source_row"), count("*")).first(),
        )
    return repairs.drop("error")


def find_damaged_files(tasks: DataFrame, cache: Folder) -> DataFrame:
    """Return `file_name`, `kind` and `damage` for the tasks' damaged cache files. For audio, only the header is read.

    Audio is 'bad', 'empty', or 'cut_off' if it has fewer bytes than it declares. A transcript is 'corrupt' or 'empty'.
    """
    distinct_files = (
        tasks.select("file_name", "kind")
        .filter(is_safe_file_name(col("file_name")))
        .distinct()
    )
    files = checkpoint(repartition_by_hash(distinct_files, "file_name"))
    audio = files.filter(is_kind(AUDIO))
    transcripts = files.filter(is_kind(TRANSCRIPT))
    return _classify_damage(
        read_formats(audio, cache), read_files(transcripts, cache)
    ).filter(col("damage").isNotNull())


def _classify_damage(formats: DataFrame, transcripts: DataFrame) -> DataFrame:
    files = formats.unionByName(
        extract_transcripts(transcripts), allowMissingColumns=True
    )
    damage = when(col("status") != "ok", col("status")).when(
        col("is_cut_off"), "cut_off"
    )
    return files.select(*transcripts.drop("content").columns, damage.alias("damage"))


def _fetch_first_valid(requests: DataFrame, store: ObjectStore) -> DataFrame:
    """Return `file_name`, `row_no` and `content` for each file's first request whose object is valid for its kind.

    The store stops at a file's first working URL even if the content is invalid, so each object is requested once
    under a unique name.
    """
    requests = checkpoint(
        requests.withColumn("offer", standard_name(sha2("url", 256), col("kind")))
    )
    unique_requests = requests.groupBy(
        col("offer").alias("file_name"), "kind", "url"
    ).agg(F.min("row_no").alias("row_no"))
    candidates = with_addresses(
        stage(
            store.fetch(unique_requests)["file_name", "kind", "content"].dropna(),
            "offers",
        )
    )
    classified = _classify_damage(
        with_header(candidates.filter(is_kind(AUDIO))), candidates
    )
    valid_candidates = classified.filter(col("damage").isNull()).select(
        col("file_name").alias("offer"), *ADDRESS_COLUMNS
    )
    replacements = first_requests(
        salted_join(
            requests["file_name", "row_no", "offer"],
            valid_candidates,
            ["offer"],
            ["file_name"],
        )
    )
    return read_by_address(replacements.drop("offer"), "content", spread_by="file_name")


def _replace(cache: Folder, quarantine: Folder, name: str, content: bytes) -> dict:
    """Back up the cached file to quarantine, then overwrite it with `content`. Idempotent, so safe to retry.

    If a different file with this name is already quarantined, the backup goes to a subfolder named after its SHA-256.
    """
    try:
        if (old_content := cache.read(name)) != content:
            if (
                quarantine.size(name) is not None
                and quarantine.read(name) != old_content
            ):
                quarantine = quarantine.below(
                    hashlib.sha256(old_content).hexdigest()
                ).create()
            quarantine.publish(name, old_content)
            cache.publish(name, content)
    except OSError as error:
        return {"error": str(error)}
    return {}
