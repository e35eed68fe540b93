"""Working space in the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from speechprep.errors import InputError
from speechprep.runtime.folder import hadoop_path
from speechprep.runtime.session import is_single_machine, settings

# Shuffle files are not needed once a table is written, but by default Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="speechprep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to a reliable checkpoint that survives executor loss, preserving its partitions."""
    get_shared_root(df.sparkSession)
    # Re-alias the columns: Spark cannot join a checkpoint to a plan that still produces the same attributes.
    return df.toDF(*df.columns).checkpoint()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when this process exits."""
    path = f"{get_shared_root(spark)}/speechprep-{label}-{uuid.uuid4().hex}"
    file_system, qualified_path = hadoop_path(spark, path)
    file_system.mkdirs(qualified_path)
    file_system.deleteOnExit(qualified_path)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to a scratch table. Unlike a checkpoint, it is compressed and supports column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/table"
    with settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
