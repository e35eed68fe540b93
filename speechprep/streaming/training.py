"""Streaming jobs that monitor training runs in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from speechprep.functions.numbers import finite_or_null, safe_divide
from speechprep.operators.checkpoints import best_saved_checkpoint, is_saved
from speechprep.operators.tokenizer import BroadcastTokenizer, Tokenizer
from speechprep.operators.validation import EVALUATION_KEY, SAMPLE_KEY, score_rows
from speechprep.runtime.scratch import checkpoint
from speechprep.sources.versioned import KeyedTable
from speechprep.streaming.job import StreamJob, deduplicate_stream

# Per-sample state holds either counts or token IDs. Both share one schema, so the vocabulary can change on restart.
SAMPLE_STATE = {
    "logged_at": "timestamp",
    "edits": "int",
    "ref_words": "int",
    "pred_ids": "array<int>",
    "label_ids": "array<int>",
}


class ValidationScores(StreamJob):
    """Maintains the word error rate of each evaluation from token predictions that may be late or duplicated."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        super().__init__(spark, folder)
        self.tokenizer = tokenizer
        # Scoring before deduplication keeps token IDs out of the state; a join-based tokenizer must score in `commit`.
        self.scores_early = isinstance(tokenizer, BroadcastTokenizer)
        schema = (
            "run_id bigint, step bigint, n_samples bigint, edits bigint, ref_words bigint, wer double, "
            "last_logged_at timestamp"
        )
        self.scores = KeyedTable(spark, f"{folder}/scores", schema, EVALUATION_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        df = score_rows(stream_df, self.tokenizer) if self.scores_early else stream_df
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in SAMPLE_STATE.items()
            if name not in df.columns
        }
        return deduplicate_stream(
            df.withColumns(missing_cols), SAMPLE_KEY, list(SAMPLE_STATE)
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            batch_df
            if self.scores_early
            else score_rows(batch_df.drop("edits", "ref_words"), self.tokenizer)
        )
        increments_df = scored_df.withColumns(
            {"n_samples": lit(1), "last_logged_at": col("logged_at")}
        )
        increments_df = checkpoint(_aggregate_scores(increments_df))
        previous_df = self.scores.read(
            before=batch_id, only=increments_df.select(EVALUATION_KEY)
        )
        self.scores.upsert(
            _aggregate_scores(increments_df.unionByName(previous_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()


def _aggregate_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy(EVALUATION_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_samples", "edits", "ref_words")),
        safe_divide(F.sum("edits"), F.sum("ref_words")).alias("wer"),
        F.max("last_logged_at").alias("last_logged_at"),
    )


class RunProgress(StreamJob):
    """Tracks each run's current step and best checkpoint from the live trainer log.

    A resumed run logs steps again, which can invalidate its best checkpoint, so the latest entry for every saved step
    is kept. Other steps only affect the run's progress, so they share the state key of step 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        entry_schema = (
            "run_id bigint, saved_step bigint, entry_id bigint, step bigint, wer double"
        )
        run_schema = (
            "run_id bigint, current_step bigint, best_step bigint, best_wer double"
        )
        self.entries = KeyedTable(
            spark, f"{folder}/entries", entry_schema, ["run_id", "saved_step"]
        )
        self.runs = KeyedTable(spark, f"{folder}/runs", run_schema, ["run_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            "run_id", when(is_saved(), col("step")).otherwise(0).alias("saved_step")
        ).agg(
            F.max("entry_id").alias("entry_id"),
            max_by("step", "entry_id").alias("step"),
            finite_or_null(max_by("wer", "entry_id")).alias("wer"),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(batch_df)
        self.entries.upsert(updates_df, batch_id)
        runs_df = (
            self.entries.read(before=batch_id + 1, only=updates_df.select("run_id"))
            .groupBy("run_id")
            .agg(
                max_by("step", "entry_id").alias("current_step"),
                best_saved_checkpoint()["step"].alias("best_step"),
                best_saved_checkpoint()["wer"].alias("best_wer"),
            )
        )
        self.runs.upsert(runs_df, batch_id)

    def result(self) -> DataFrame:
        return self.runs.read()
