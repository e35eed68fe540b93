"""Queries that reconcile the cache folder with the manifest."""

from pyspark.sql import DataFrame, SparkSession

from speechprep.operators import cache
from speechprep.plans.audit import audit_cache
from speechprep.runtime.scratch import create_scratch_dir
from speechprep.sources.snapshot import Snapshot


def cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each row's audio is cached under the expected name, the variant name, or not at all."""
    return audit_cache(
        *Snapshot(spark, data_dir).unpack(create_scratch_dir(spark, "audit"))
    )


def cache_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the cache against the manifest and return a one-row summary."""
    corpus = Snapshot(spark, data_dir)
    cache_files = corpus["cache_files"]
    return cache.summarize_audit(
        cache.audit(corpus["manifest"], cache_files), cache_files
    )


def cache_file_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether training will read each cached file, with the reason for unused files."""
    corpus = Snapshot(spark, data_dir)
    return cache.classify_file_usage(corpus["manifest"], corpus.cache_listing())


def locate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's audio and transcript files, preferring standard names, and keep only complete pairs."""
    corpus = Snapshot(spark, data_dir)
    return cache.locate_pairs(corpus["manifest"], corpus["cache_files"])
