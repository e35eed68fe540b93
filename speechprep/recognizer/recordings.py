"""Transcribe audio files of any length.

A recording is split into segments using only its header, and each task reads only the bytes of its own segments. A long
file is therefore distributed across the cluster like many short ones. Each boundary moves to the quietest point nearby,
which the tasks on either side compute independently, so a word is split only where there is no pause.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from speechprep.functions.numbers import total
from speechprep.functions.signal import WINDOW_SECONDS, log_mel, resample
from speechprep.functions.wav import WavHeader, read_header, read_samples
from speechprep.operators.skew import repartition_by_hash, num_tasks_for_files
from speechprep.operators.tokenizer import Tokenizer
from speechprep.recognizer.model import (
    SILENCE,
    Recognizer,
    decode_batch,
    quantize_features,
)
from speechprep.runtime.batches import map_rows_batched
from speechprep.runtime.folder import Folder

# How far a segment boundary may move in either direction, and the length of the pause to search for.
CUT_SEARCH_SECONDS = 1
PAUSE_SECONDS = 0.02

# Number of similar-length segments that a task decodes in one batch.
SEGMENT_BATCH_SIZE = 64


def transcribe_segments(
    formats_df: DataFrame, folder: Folder, model: Recognizer, tokenizer: Tokenizer
) -> DataFrame:
    """Return `file_name`, `segment_no`, `start` and `end` in seconds, `text` and its `pred_ids` for each segment.

    `formats_df` has the `file_name`, `sampling_rate` and `n_samples` of files that contain audio. A file's segments are
    no longer than the model's window and cover the file without gaps. There is no token limit.
    """
    seconds = col("n_samples") / col("sampling_rate")
    n_segments = when(seconds <= WINDOW_SECONDS, 1).otherwise(
        ceil(seconds / (WINDOW_SECONDS - 2 * CUT_SEARCH_SECONDS))
    )
    files_df = formats_df.select(
        "file_name",
        n_segments.cast("int").alias("n_segments"),
        seconds.alias("seconds"),
    )
    segments_df = files_df.withColumn(
        "segment_no", explode(sequence(lit(0), col("n_segments") - 1))
    )
    n_tasks = num_tasks_for_files(
        formats_df.sparkSession, files_df.agg(total("n_segments")).first()[0]
    )

    def read_segment(
        file_name: str, n_segments: int, segment_no: int
    ) -> tuple[dict, bytes]:
        with folder.open(file_name) as source:
            header = read_header(source)
            start, end = (
                find_segment_boundary(source, header, i, n_segments)
                for i in (segment_no, segment_no + 1)
            )
            samples = read_samples(source, header, start, end)
        levels = (
            quantize_features(log_mel(resample(samples, header.sampling_rate)))
            if samples.any()
            else b""
        )
        return {
            "start": start / header.sampling_rate,
            "end": end / header.sampling_rate,
        }, levels

    def transcribe_rows(rows: Iterable[tuple]) -> Iterator[dict]:
        for batch in itertools.batched(
            itertools.starmap(read_segment, rows), SEGMENT_BATCH_SIZE
        ):
            spans, levels = zip(*batch)
            yield from (
                span | {"text": text}
                for span, (text,) in zip(spans, decode_batch([model], levels))
            )

    input_df = repartition_by_hash(
        segments_df, "file_name", "segment_no", n_tasks=n_tasks
    )
    input_df = input_df.sortWithinPartitions("seconds").drop("seconds")
    decoded_df = map_rows_batched(
        input_df,
        transcribe_rows,
        input_df.columns,
        "start double, end double, text string",
        ["n_segments"],
    )
    return tokenizer.decode(
        tokenizer.encode(decoded_df, "text", into="pred_ids"), text="pred_ids"
    )


def find_segment_boundary(
    source: BinaryIO, header: WavHeader, segment_no: int, n_segments: int
) -> int:
    """Return the first sample index of segment `segment_no`, or the file's length if it equals `n_segments`."""
    boundary = segment_no * header.n_samples // n_segments
    if segment_no in (0, n_segments):
        return boundary
    radius = CUT_SEARCH_SECONDS * header.sampling_rate
    window = max(int(PAUSE_SECONDS * header.sampling_rate), 1)
    samples = np.nan_to_num(
        read_samples(source, header, boundary - radius, boundary + radius)
    ).clip(-1, 1)
    energy = np.append(0, np.cumsum(samples**2))
    return (
        boundary
        - radius
        + int(np.argmin(energy[window:] - energy[:-window]))
        + window // 2
    )


def join_segments(segments_df: DataFrame) -> DataFrame:
    """Aggregate segments by `file_name` into `seconds`, `n_segments` and a `hypothesis` of their texts in order."""
    texts = sort_array(collect_list(struct("segment_no", "text")))["text"]
    return segments_df.groupBy("file_name").agg(
        F.max("end").alias("seconds"),
        count("*").cast("int").alias("n_segments"),
        array_join(array_remove(texts, ""), SILENCE).alias("hypothesis"),
    )
