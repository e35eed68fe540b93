"""Build download tasks from manifest rows and resolve each task's outcome from the fetched files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from speechprep.functions.numbers import total
from speechprep.functions.urls import WEB_PREFIX, object_url, parse_url, repair_url
from speechprep.operators.cache import AUDIO, TRANSCRIPT, standard_name
from speechprep.operators.skew import salted_join

URL_COLUMNS = {AUDIO: "rec_url_gcp", TRANSCRIPT: "transcription_url_gcp"}
STATUSES = ("no_url", "cached", "fetched", "failed")


def explode_manifest_urls(manifest: DataFrame) -> DataFrame:
    """Explode each manifest row into two rows of `row_no`, `recording_id`, `kind` and the unmodified `raw_url`."""
    urls = [
        struct(lit(kind).alias("kind"), col(column).alias("raw_url"))
        for kind, column in URL_COLUMNS.items()
    ]
    return manifest.select("row_no", "recording_id", inline(array(*urls)))


def parse_manifest_urls(manifest: DataFrame, web_prefix: str = WEB_PREFIX) -> DataFrame:
    """Extend `explode_manifest_urls` with each raw URL's `bucket_name` and `object_path`, or its `parse_error`."""
    return explode_manifest_urls(manifest).withColumns(
        parse_url(col("raw_url"), web_prefix)
    )


def build_transfer_tasks(
    manifest: DataFrame, web_prefix: str = WEB_PREFIX
) -> DataFrame:
    """Build two tasks per row with a `recording_id`, each with a cache `file_name` and repaired `url` (null if blank)."""
    return (
        explode_manifest_urls(manifest)
        .filter(col("recording_id").isNotNull())
        .select(
            "row_no",
            "kind",
            standard_name(col("recording_id"), col("kind")).alias("file_name"),
            nullif(repair_url(col("raw_url"), web_prefix), lit("")).alias("url"),
        )
    )


def deduplicate_requests(tasks: DataFrame) -> DataFrame:
    """Return one row per file and URL, with the lowest `row_no` and the number of tasks requesting it."""
    return (
        tasks.filter(col("url").isNotNull())
        .groupBy("file_name", "kind", "url")
        .agg(F.min("row_no").alias("row_no"), count("*").alias("n_tasks"))
    )


def find_pending_files(tasks: DataFrame, cached: DataFrame) -> DataFrame:
    """Return the files missing from `cached`, each with its distinct `urls` in the order they should be tried."""
    return (
        deduplicate_requests(tasks)
        .join(cached, "file_name", "left_anti")
        .groupBy("file_name", "kind")
        .agg(
            F.sum("n_tasks").alias("n_tasks"),
            sort_array(collect_list(struct("row_no", "url")))["url"].alias("urls"),
        )
    )


def first_requests(requests: DataFrame) -> DataFrame:
    """Return the request with the lowest `row_no` for each file."""
    other_cols = [
        name for name in requests.columns if name not in ("file_name", "row_no")
    ]
    first_request = F.min(struct("row_no", *other_cols))
    return (
        requests.groupBy("file_name")
        .agg(first_request.alias("first"))
        .select("file_name", "first.*")
    )


def resolve_task_outcomes(
    tasks: DataFrame, cached: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Assign each task the `status` and `n_bytes` it would have if tasks ran sequentially in manifest order.

    `cached` holds `file_name` and `n_bytes` for files present before the run. `fetched` holds the same for
    successful downloads, plus the requesting `row_no`. A cached file takes precedence, then the lowest `row_no`,
    which is recorded as the file's `fetched_by`.
    """
    files = (
        cached.select("file_name", "n_bytes", lit(None).alias("row_no"))
        .unionByName(fetched.select("file_name", "n_bytes", "row_no"))
        .transform(first_requests)
        .withColumnRenamed("row_no", "fetched_by")
    )
    status = (
        when(col("url").isNull(), "no_url")
        .when(col("n_bytes").isNull() | (col("row_no") < col("fetched_by")), "failed")
        .when(col("row_no") == col("fetched_by"), "fetched")
        .otherwise("cached")
    )
    return salted_join(tasks, files, ["file_name"], ["row_no"], "left").select(
        *tasks.columns,
        status.alias("status"),
        when(status.isin("cached", "fetched"), col("n_bytes")).alias("n_bytes"),
        "fetched_by",
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count tasks by status and sum bytes fetched. Returns a row per kind and an 'all' row, even for empty input."""
    status = col("status")

    def build_metrics(kind):
        matches_kind = lit(True) if kind == "all" else col("kind") == kind
        return struct(
            lit(kind).alias("kind"),
            count_if(matches_kind).alias("n_tasks"),
            *(
                count_if(matches_kind & (status == name)).alias(f"n_{name}")
                for name in STATUSES
            ),
            count_if(matches_kind & status.isin("cached", "fetched")).alias("n_ready"),
            total(when(matches_kind & (status == "fetched"), col("n_bytes"))).alias(
                "bytes_fetched"
            ),
        )

    return outcomes.agg(
        array(*map(build_metrics, [*URL_COLUMNS, "all"])).alias("rows")
    ).select(inline("rows"))


def measure_url_repair_gain(
    manifest: DataFrame, live_urls: DataFrame, web_prefix: str = WEB_PREFIX
) -> DataFrame:
    """Count URLs per bucket by whether they match `live_urls` only before repair, only after, both or neither."""
    url_counts = (
        parse_manifest_urls(manifest, web_prefix)
        .groupBy(
            coalesce("bucket_name", lit("")).alias("bucket_name"),
            object_url(col("bucket_name"), col("object_path")).alias("raw"),
            repair_url(col("raw_url"), web_prefix).alias("repaired"),
        )
        .count()
        # Duplicates are already aggregated, but unparsable URLs would still skew the join by sharing a null key.
        .withColumn("raw", coalesce("raw", concat(lit("unparsable "), "repaired")))
    )
    for key in ("raw", "repaired"):
        url_counts = url_counts.join(
            live_urls.select(col("url").alias(key), lit(True).alias(f"{key}_works")),
            key,
            "left",
        )
    raw_works = col("raw_works").isNotNull()
    repaired_works = col("repaired_works").isNotNull()
    conditions = {
        "n_both": raw_works & repaired_works,
        "n_rescued": ~raw_works & repaired_works,
        "n_broken": raw_works & ~repaired_works,
        "n_dead": ~raw_works & ~repaired_works,
    }
    return url_counts.groupBy("bucket_name").agg(
        F.sum("count").alias("n_urls"),
        *(
            total(when(condition, col("count"))).alias(name)
            for name, condition in conditions.items()
        ),
    )
