"""Train a recogniser from scratch and transcribe with it.

Training alternates two steps. First, tasks align their utterances and compute partial sums of each character's frames,
which Spark aggregates. Then a linear discriminant is fitted to the totals, which are as small as the model.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    collect_list,
    explode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from speechprep.functions.labels import GENERATION_LIMIT, LOSS_MASK
from speechprep.functions.numbers import total
from speechprep.functions.signal import N_MELS, SAMPLING_RATE, resample, full_log_mel
from speechprep.operators.audio import to_feature_matrix
from speechprep.operators.batching import assign_batches
from speechprep.operators.skew import num_tasks_for_bytes
from speechprep.operators.tokenizer import Tokenizer
from speechprep.recognizer.model import (
    MAX_LEVEL,
    N_INPUTS,
    SILENCE,
    Recognizer,
    align_batch,
    decode_batch,
    levels_to_frames,
    quantize_features,
)
from speechprep.runtime.batches import map_rows
from speechprep.runtime.lineage import is_plain_scan
from speechprep.runtime.scratch import checkpoint
from speechprep.runtime.session import parallelism
from speechprep.sources.sidecars import POSITION_COLUMNS, attach_sidecar

N_PASSES = 2
VARIANCE_FLOOR = 0.05**2

# Frames overlap, so each is down-weighted instead of counting as an independent observation.
FRAME_WEIGHT = 0.3

CELL_SCHEMA = "cell bigint, value bigint"


def waveforms_to_levels(waveforms_df: DataFrame) -> DataFrame:
    """Replace full-length `samples` and their `sampling_rate` (default 16 kHz) with the model's input `levels`."""

    def convert(samples, rate=SAMPLING_RATE):
        return {"levels": quantize_features(full_log_mel(resample(samples, rate))[0])}

    audio_cols = [
        name for name in ("samples", "sampling_rate") if name in waveforms_df.columns
    ]
    return map_rows(waveforms_df, convert, audio_cols, "levels binary", audio_cols)


def features_to_levels(df: DataFrame) -> DataFrame:
    """Replace stored log-mel `features`, packed or unpacked, with the model's input `levels`."""

    def convert(features):
        return {"levels": quantize_features(to_feature_matrix(features))}

    return map_rows(df, convert, ["features"], "levels binary", ["features"])


def can_align() -> Column:
    """Check that `levels` has at least one frame per character of `text`, as alignment requires."""
    return length("text").cast("bigint") * N_INPUTS <= octet_length("levels")


def train(df: DataFrame, n_passes: int = N_PASSES) -> Recognizer:
    """Train on the rows of `levels` and `text` that satisfy `can_align`. Training is deterministic."""
    df = df.filter(can_align()).select("levels", "text")
    df = df if is_plain_scan(df) else checkpoint(df)
    characters_df = df.select(
        explode(array_distinct(regexp_extract_all("text", lit("(?s)."), 0)))
    )
    alphabet = SILENCE + "".join(
        sorted({row[0] for row in characters_df.distinct().collect()} - {SILENCE})
    )
    model = None
    for _ in range(n_passes):
        model = _fit_linear_discriminant(
            alphabet, _accumulate_frame_stats(df, alphabet, model)
        )
    return model


def _align_uniformly(n_frames: int, text: str, alphabet: str) -> np.ndarray:
    """Return a flat-start alignment that gives equal duration to every character and to a silence at each end."""
    char_ids = np.array([alphabet.index(char) for char in f"{SILENCE}{text}{SILENCE}"])
    return (
        char_ids[np.arange(n_frames) * len(char_ids) // n_frames]
        if text
        else np.full(n_frames, LOSS_MASK)
    )


def _accumulate_frame_stats(
    df: DataFrame, alphabet: str, model: Recognizer | None
) -> np.ndarray:
    """Return the per-character frame sums, stacked above the sum of all frames' outer products."""
    shape = (len(alphabet) + N_INPUTS, N_INPUTS)

    def align_examples(batch):
        examples = list(zip(batch["levels"].to_pylist(), batch["text"].to_pylist()))
        uniform_targets = (
            _align_uniformly(len(levels_to_frames(levels)), text, alphabet)
            for levels, text in examples
        )
        return zip(examples, align_batch(model, examples) if model else uniform_targets)

    def compute_partial_sums(batches):
        sums = np.zeros(shape, np.int64)
        for (levels, _), targets in (
            example for batch in batches for example in align_examples(batch)
        ):
            frames = levels_to_frames(levels).astype(np.float64)
            frames = frames[targets != LOSS_MASK]
            targets = targets[targets != LOSS_MASK]
            np.add.at(sums, targets, frames.astype(np.int64))
            sums[len(alphabet) :] += (frames.T @ frames).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    return _sum_cells(df.mapInArrow(compute_partial_sums, CELL_SCHEMA), shape)


def _sum_cells(cells_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the tasks' `value` for each `cell` of an array. Only the aggregated array is collected to the driver."""
    totals = (
        cells_df.repartition(parallelism(cells_df.sparkSession), "cell")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    array = np.zeros(shape)
    array.flat[totals["cell"].to_numpy()] = totals["sum(value)"].to_numpy()
    return array


def _fit_linear_discriminant(alphabet: str, sums: np.ndarray) -> Recognizer:
    """Fit Gaussians with a mean per character and a shared covariance, and convert them to linear weights."""
    by_character = sums[: len(alphabet)] / MAX_LEVEL
    products = sums[len(alphabet) :] / MAX_LEVEL**2
    counts = by_character[:, N_MELS]
    means = by_character[:, :N_MELS].T / np.maximum(counts, 1)
    covariance = (products[:N_MELS, :N_MELS] - (means * counts) @ means.T) / max(
        counts.sum(), 1
    )
    # Without a variance floor, very uniform audio would make the model too overconfident to fine-tune.
    covariance += np.eye(N_MELS) * VARIANCE_FLOOR
    coefficients = np.linalg.solve(covariance, means)
    weights = FRAME_WEIGHT * np.vstack(
        [coefficients, -0.5 * (means * coefficients).sum(axis=0)]
    )
    log_priors = np.log((counts + 1) / (counts + 1).sum())
    return Recognizer(
        alphabet, weights.astype(np.float32), log_priors.astype(np.float32)
    )


def transcribe(df: DataFrame, model: Recognizer) -> DataFrame:
    """Replace `levels` with the untruncated `hypothesis`."""

    def transcribe_row(levels):
        return {"hypothesis": model.transcribe(levels)}

    return map_rows(df, transcribe_row, ["levels"], "hypothesis string", ["levels"])


def build_decoding_batches(df: DataFrame, lengths_df: DataFrame, key: str) -> DataFrame:
    """Batch rows with `levels` and `POSITION_COLUMNS` in `key` order, returning one row of `members` per `batch_no`.

    `lengths_df` has the `POSITION_COLUMNS`, `key` and `n_frames` of the same rows. Batch numbers are assigned on it
    alone, then attached to the levels in the tasks that compute them. The levels are therefore shuffled only once,
    with a partition count based on their size in bytes.
    """
    layout_df = assign_batches(lengths_df, [key])
    n_tasks = num_tasks_for_bytes(
        df.sparkSession, layout_df.agg(total("n_frames")).first()[0] * N_INPUTS
    )
    batched_df = attach_sidecar(
        df, layout_df.select(*POSITION_COLUMNS, "batch_no")
    ).repartition(n_tasks, "batch_no")
    return batched_df.groupBy("batch_no").agg(
        collect_list(struct(*df.drop(*POSITION_COLUMNS).columns)).alias("members")
    )


def generate(
    batches_df: DataFrame,
    models: Mapping[str, Recognizer],
    tokenizer: Tokenizer,
    batches_per_decode: int = 1,
) -> DataFrame:
    """Decode the output of `build_decoding_batches` into one row per batch member and named `model`.

    `levels` is replaced with `pred_ids` and their `hypothesis`. A batch is decoded together, and decoding stops once
    all its members have reached the token limit. A higher `batches_per_decode` gives the same texts in less time.
    """
    token_count_bound = tokenizer.length_bound()

    @arrow_udf("array<array<string>>")
    def decode_udf(levels: pa.Array) -> pa.Array:
        hypotheses = []
        for start in range(0, len(levels), batches_per_decode):
            batches = levels.slice(start, batches_per_decode).to_pylist()
            members = [member for batch in batches for member in batch]
            texts = iter(
                decode_batch(
                    list(models.values()),
                    members,
                    lambda text: token_count_bound(text) >= GENERATION_LIMIT,
                )
            )
            hypotheses += [[next(texts) for _ in batch] for batch in batches]
        return pa.array(hypotheses, pa.list_(pa.list_(pa.string())))

    rows = transform("members", lambda member: member.dropFields("levels"))
    hypotheses_df = (
        batches_df.select(
            "batch_no", rows.alias("rows"), decode_udf("members.levels").alias("texts")
        )
        .select("batch_no", inline(arrays_zip("rows", "texts")).alias("row", "texts"))
        .select(
            "batch_no",
            "row.*",
            inline(arrays_zip(lit(list(models)), "texts")).alias("model", "hypothesis"),
        )
    )
    encoded_df = tokenizer.encode(hypotheses_df, "hypothesis", into="pred_ids")
    truncated_df = encoded_df.withColumn(
        "pred_ids", F.slice("pred_ids", 1, GENERATION_LIMIT)
    )
    return tokenizer.decode(truncated_df, hypothesis="pred_ids")
