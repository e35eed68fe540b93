"""Streaming jobs over manifest rows that arrive in sheet order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speechprep.functions.urls import WEB_PREFIX
from speechprep.operators.transfers import resolve_task_outcomes, build_transfer_tasks
from speechprep.plans.download import REQUEST_SCHEMA, failed_urls, fetch_missing
from speechprep.runtime.folder import Folder
from speechprep.sources.stores import ObjectStore
from speechprep.sources.versioned import AppendTable
from speechprep.streaming.job import StreamJob, deduplicate_stream


class WorkList(StreamJob):
    """Appends one download task per file, using the first manifest row that has a URL for it."""

    def __init__(self, spark: SparkSession, folder: str, web_prefix: str = WEB_PREFIX):
        super().__init__(spark, folder)
        self.web_prefix = web_prefix
        self.tasks = AppendTable(
            spark,
            f"{folder}/tasks",
            "file_name string, kind string, row_no bigint, url string",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        tasks_df = build_transfer_tasks(stream_df, self.web_prefix).filter(
            col("url").isNotNull()
        )
        return deduplicate_stream(tasks_df, ["file_name"], ["row_no", "kind", "url"])

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tasks.append(batch_df, batch_id, stateful=True)

    def result(self) -> DataFrame:
        return self.tasks.read()


class Downloader(StreamJob):
    """Downloads the missing files in each micro-batch and records the fetched files and failed URLs.

    The cache directory is the only state. A replayed batch resumes from its journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ObjectStore,
        cache: Folder,
        web_prefix: str = WEB_PREFIX,
    ):
        super().__init__(spark, folder)
        self.store = store
        self.cache = cache
        self.web_prefix = web_prefix
        self.fetched = AppendTable(spark, f"{folder}/fetched", REQUEST_SCHEMA)
        schema = (
            "row_no bigint, file_name string, url string, cause string, message string"
        )
        self.failed = AppendTable(spark, f"{folder}/failed_urls", schema)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        tasks_df = build_transfer_tasks(batch_df, self.web_prefix)
        transfers = fetch_missing(
            tasks_df, self.store, self.cache, f"{self.folder}/journal/{batch_id}"
        )
        self.fetched.append(transfers.fetched, batch_id)
        outcomes_df = resolve_task_outcomes(
            tasks_df, transfers.cached, transfers.fetched
        )
        self.failed.append(failed_urls(outcomes_df, transfers.failed), batch_id)

    def result(self) -> DataFrame:
        return self.fetched.read()
