"""Spark configuration defaults for audio tables. User-provided settings take precedence."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Audio saturates the Python worker socket in both directions at once, which can hang loopback TCP indefinitely.
    "spark.python.unix.domain.socket.enabled": "true",
    # Reuse existing Python workers and generated code each time a streaming query starts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Audio expands 20 to 30 times when read, so scans use small splits and small batches.
AUDIO_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Spark's defaults (4,096-row reader batches, 64 MB Arrow batches) use gigabytes per task for audio or features.
SMALL_BATCH_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    app_name: str = "speechprep", conf: Mapping[str, str] | None = None
) -> SparkSession:
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    set_defaults(spark, AUDIO_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the `defaults` that are not already set in the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextlib.contextmanager
def settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `defaults` that are not already set, and unset them on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def use_small_batches(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Temporarily use small batches to bound memory for audio or features, even in an externally created session."""
    return settings(spark, SMALL_BATCH_CONF)


@contextlib.contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration with `values`, and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, allowing for executors that have not registered yet."""
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_single_machine(spark)
        else max(n_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )
