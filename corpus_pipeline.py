"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is a function of `(spark, docs, data_dir)`. All stages except the last preserve the input columns, regardless
of their names. Every stage handles texts of any length without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from speechprep.llm import queries as production
from speechprep.llm.documents import wrap_rows
from speechprep.llm.line_dedup import drop_shared_lines
from speechprep.llm.mixing import cyclic_weights, mix_sources, explode_copies
from speechprep.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from speechprep.llm.packing import pack_documents
from speechprep.llm.toxicity import toxicity_score, train_toxicity
from speechprep.runtime.scratch import stage
from speechprep.runtime.session import overridden

# Spark sends Arrow batches of up to 64 MB by default, and both the JVM and Python hold several off-heap copies of each.
JOB_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Stages are lazy, so the setting must outlive the stage call. `run` restores it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more. Null and empty texts are kept; duplicates get the same result."""
    _set_arrow_batch_size(spark)
    model = train_toxicity(docs, production.training_labels(spark, data_dir))
    return docs.filter(toxicity_score(model) < production.TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines shared by three or more document ids only under the largest id, and update `n_chars`.

    Rows are kept even if all their lines are removed. Null text stays null, and null ids sort first.
    """
    _set_arrow_batch_size(spark)
    wrapped_df = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    deduped_df = drop_shared_lines(
        wrapped_df.withColumn("row", col("row").withField("text", lit("")))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words are never clustered."""
    _set_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row 0 to 2 times by source weight. Null counts as a source; texts without words are dropped."""
    weights = cyclic_weights(docs, production.SOURCE_WEIGHTS)
    wrapped_df = wrap_rows(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    return explode_copies(
        mix_sources(wrapped_df, weights, production.MIX_BUDGET, production.MAX_COPIES)
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per chunk of each copy, with its token `ids` and position. Null text yields only the end token."""
    _set_arrow_batch_size(spark)
    texts_df = docs.select("doc_id", "text")
    return pack_documents(
        texts_df,
        production.tokenizer_path(),
        production.SEQUENCE_TOKENS,
        production.END_OF_DOCUMENT,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared scratch directory."""
    docs = production.read_table(spark, data_dir, "documents")
    with overridden(spark, JOB_SETTINGS):
        for name, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, data_dir), name)
    return docs
