"""LSM-style store of previously seen line hashes, organised as levels of sorted runs.

A run is a Parquet table bucketed and sorted by `line_hash` that stores the top-k document ids for each line. All runs
use the same bucketing, so only the incoming batch is shuffled; joins and compactions never shuffle existing runs.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    desc,
    sort_array,
    when,
)

from speechprep.runtime.folder import hadoop_path
from speechprep.runtime.scratch import SHUFFLE_CLEANUP_CONF
from speechprep.runtime.session import SHUFFLE_PARTITIONS, overridden, settings

SORTED_RUN_SCHEMA = "line_hash binary, holders array<bigint>"

MERGE_SETTINGS = {
    # Read each bucket in one task so that it is written as one file, which lets the planner rely on its sort order.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class SortedRun:
    level: int
    path: str


class LineRunStore:
    """Runs in `folder` that store each line's `depth` largest ids, and thus whether that many documents contain it.

    When a level reaches `fanout` runs they are compacted into one run at the next level, so each batch is joined with
    only a logarithmic number of runs. Runs are immutable and never deleted, so an older list of runs remains a valid
    snapshot. To resume in a later job, pass the same `n_buckets` and `depth`, and the final `runs` of this job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_buckets: int,
        depth: int,
        fanout: int = 2,
        runs: Sequence[SortedRun] = (),
    ):
        self.spark = spark
        self.n_buckets = n_buckets
        self.depth = depth
        self.fanout = max(fanout, 2)
        self.folder = hadoop_path(spark, folder)[1].toString()
        self.runs = list(runs)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of `line_hash` and `key_id`. Return its run, which omits lines that an existing run covers."""
        row_number = F.row_number().over(
            Window.partitionBy("line_hash").orderBy(desc("key_id"))
        )
        top_ids = (
            lines["line_hash", "key_id"]
            .distinct()
            .withColumn("place", row_number)
            .filter(col("place") <= self.depth)
        )
        ids_by_rank = [
            F.max(when(col("place") == n + 1, col("key_id"))) for n in range(self.depth)
        ]
        new_entries = top_ids.groupBy("line_hash").agg(
            F.slice(array(*ids_by_rank), 1, F.max("place")).alias("holders")
        )
        for run in self.runs:
            existing_entries = self._open(run).toDF("known_hash", "known").hint("merge")
            is_covered = (col("line_hash") == col("known_hash")) & (
                self._united("known") == col("known")
            )
            new_entries = new_entries.join(existing_entries, is_covered, "left_anti")
        batch_run = self._write(new_entries, level=0)
        self.runs.append(batch_run)

        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self.fanout
        ):
            compacted_run = self._write(
                reduce(self._merge, map(self._open, level_runs)),
                level_runs[0].level + 1,
            )
            self.runs = [run for run in self.runs if run not in level_runs] + [
                compacted_run
            ]
        return self._open(batch_run)

    def read(self) -> DataFrame:
        """Return every stored `line_hash` with its document ids (`holders`) in descending order."""
        if not self.runs:
            return self.spark.createDataFrame([], SORTED_RUN_SCHEMA)
        return reduce(self._merge, map(self._open, self.runs))

    def _merge(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        joined = older.join(
            newer.withColumnRenamed("holders", "newer").hint("merge"),
            "line_hash",
            "full",
        )
        return joined.select(
            "line_hash",
            coalesce(self._united("newer"), "holders", "newer").alias("holders"),
        )

    def _united(self, other_column: str) -> Column:
        return F.slice(
            sort_array(array_union("holders", other_column), asc=False), 1, self.depth
        )

    # Spark keeps bucketing metadata only in its catalog, so each run is temporarily registered as an external table.

    def _write(self, df: DataFrame, level: int) -> SortedRun:
        table_name = f"line_run_{level}_{uuid.uuid4().hex}"
        run = SortedRun(level, f"{self.folder}/{table_name}")
        partition_conf = {SHUFFLE_PARTITIONS: str(self.n_buckets)}
        with settings(self.spark, SHUFFLE_CLEANUP_CONF), overridden(
            self.spark, MERGE_SETTINGS | partition_conf
        ):
            writer = df.write.bucketBy(self.n_buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table_name, format="parquet", path=run.path)
        self.spark.sql(f"DROP TABLE {table_name}")
        return run

    def _open(self, run: SortedRun) -> DataFrame:
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({SORTED_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}",
            path=run.path,
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
