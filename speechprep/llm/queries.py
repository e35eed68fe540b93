"""Queries that take `(spark, data_dir)` and run each operator with production parameters on a directory of tables.

The results are audit reports, so output texts and token ids are replaced by their digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from speechprep.llm import (
    mixing,
    packing,
    quality,
    search,
    sharding,
    toxicity,
    url_filter,
)
from speechprep.llm.documents import word_count
from speechprep.llm.jaccard_join import group_similar
from speechprep.llm.line_dedup import drop_shared_lines
from speechprep.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from speechprep.llm.prefix_filter import JaccardThreshold
from speechprep.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from speechprep.llm.tokens import tokenize_pieces
from speechprep.runtime.scratch import stage

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

N_SHARDS = 16

VECTOR_SCALE = 256
QUERY_EVERY = 50
N_NEIGHBOURS = 5

TOXICITY_THRESHOLD = 0.7

SITE_POLICY = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer path in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate selecting the one third of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the heuristic rules and the isolation forest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats = stage(quality.rule_statistics(docs).drop("text"), "rule-statistics")
    scored = quality.score_quality(
        stats, quality.fit_quality_model(stats, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the corpus size, with at most two copies each."""
    docs = read_table(spark, data_dir, "documents")
    word_counts = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")), "word-counts"
    )
    weights = mixing.cyclic_weights(word_counts, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(
        word_counts, weights, MIX_BUDGET, MAX_COPIES, col("size")
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "rate",
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, colocating identical texts."""
    loads = sharding.measure_loads(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    with_checksums = loads.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    ).drop("text")
    return sharding.assign_shards(stage(with_checksums, "loads"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by fixed-point inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of `held_out` documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site policy `rule`, falling back to globs for low-value sites."""
    rules = [
        *url_filter.build_site_rules(SITE_POLICY),
        *url_filter.build_low_value_rules(),
    ]
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "glob")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating lines of at least 20 characters found in three or more documents."""
    deduped = drop_shared_lines(
        read_table(spark, data_dir, "documents"), min_chars=20, min_documents=3
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 4096-token training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenize_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        with_checksums, SEQUENCE_TOKENS, *packing.plan_pools(docs)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of at least 200 bytes that are duplicated in the corpus."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), SubstringDedupConfig(window=200)
    )
    n_spans = size("spans").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using an exact similarity join on word trigrams with a Jaccard threshold of 0.9."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_similar(docs, 3, JaccardThreshold(90)).select(
        "doc_id", "n_shingles", "component_id"
    )
