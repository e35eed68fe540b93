"""Base class and shared helpers for streaming jobs.

Late data is never dropped, so there are no watermarks; state is kept off-heap in RocksDB. Each micro-batch is
committed as one version of the job's tables, so replaying a batch after a crash is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from speechprep.runtime.session import (
    SHUFFLE_PARTITIONS,
    overridden,
    parallelism,
    settings,
)

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder`. Reuse the folder to resume the job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. New and updated rows are passed to `commit`."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `changes` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query. Without a `trigger`, it processes all available data and stops.

        `state_partitions` cannot change after the first start, so set it explicitly for jobs expected to grow. It
        defaults to the session's shuffle partition count if configured, otherwise to one partition per core.
        """
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.commit)
        )
        n_partitions = (
            state_partitions
            or self.spark.conf.get(SHUFFLE_PARTITIONS, None)
            or parallelism(self.spark)
        )
        # A streaming query copies the session config at startup, so these settings are only needed while it starts.
        with settings(self.spark, STATE_DEFAULTS), overridden(
            self.spark, {SHUFFLE_PARTITIONS: str(n_partitions)}
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with that batch's minimum `value_cols` tuple.

    `dropDuplicates` would shuffle all duplicates of a key to one task and keep an arbitrary row. An aggregation
    combines duplicates before the shuffle, and an updated key is new if all its rows share the same batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(struct(*value_cols)).alias("least"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*key_cols, "least.*")
    )
