"""Read a corpus snapshot stored as one Parquet table per dataset, and unpack it into working files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, raise_error, when

from speechprep.operators.tokenizer import Tokenizer
from speechprep.runtime.batches import for_each_row
from speechprep.runtime.folder import Folder, is_safe_file_name
from speechprep.sources.caches import TableCache
from speechprep.sources.sheets import read_manifest, write_manifest
from speechprep.sources.stores import TableStore
from speechprep.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Snapshot:
    """The tables in `SCHEMAS`, each stored at `<folder>/<name>.parquet`. `build_session` tunes scan sizes for them."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def tokenizer(self) -> Tokenizer:
        return Tokenizer.load(self["vocab"])

    def store(self) -> TableStore:
        return TableStore(self["bucket_objects"])

    def cache(self) -> TableCache:
        return TableCache(self["cache_files"])

    def cache_listing(self) -> DataFrame:
        return self["cache_files"].select(
            "file_name", length("content").cast("bigint").alias("n_bytes")
        )

    def unpack(self, work_dir: str) -> tuple[DataFrame, Folder]:
        """Write the `manifest` CSV and the `cache` directory used by the jobs to `work_dir`, and return both."""
        write_manifest(self["manifest"], f"{work_dir}/manifest")
        manifest_df = read_manifest(self.spark, f"{work_dir}/manifest", missing=())
        return manifest_df, self.unpack_files("cache_files", f"{work_dir}/cache")

    def unpack_files(self, name: str, path: str) -> Folder:
        """Write each (`file_name`, `content`) row of a table as a file in a new directory."""
        folder = Folder.at(self.spark, path).create()
        safe_name = when(
            is_safe_file_name(col("file_name")), col("file_name")
        ).otherwise(raise_error(concat(lit("not a plain file name: "), "file_name")))
        for_each_row(
            self[name].select(
                safe_name.alias("file_name"), col("content").cast("binary")
            ),
            folder.write,
        )
        return folder
