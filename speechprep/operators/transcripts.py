"""Parse transcript files and extract their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    nullif,
    struct,
    when,
)

from speechprep.functions.structs import expand_struct_once
from speechprep.functions.text import normalize, word_count
from speechprep.functions.transcript_json import try_parse_native, parse_strictly
from speechprep.operators.cache import TRANSCRIPT, is_kind


def _parse_transcripts(files: DataFrame) -> DataFrame:
    """Replace `content` with `damage`, `is_list` and `texts`, using Python only if native parsing is inconclusive."""
    cols = files.drop("content").columns
    parsed = col("sound")
    native_result = struct(try_parse_native(col("content")).alias("sound"))
    return (
        files.filter(is_kind(TRANSCRIPT))
        .select("*", expand_struct_once(native_result))
        .select(
            *cols,
            expand_struct_once(
                struct(parsed, when(parsed.isNull(), col("content")).alias("doubtful"))
            )
        )
        .select(
            *cols, expand_struct_once(coalesce(parsed, parse_strictly(col("doubtful"))))
        )
    )


def _full_text() -> Column:
    return array_join(array_remove("texts", ""), " ")


def extract_transcripts(files: DataFrame, join_segments: bool = False) -> DataFrame:
    """Parse transcript files, replacing `content` with a `status` of 'ok', 'empty' or 'corrupt'.

    For 'ok' files, `transcription` holds the text of the first segment, or of all segments if `join_segments`
    is set. All other files get a `reason`.
    """
    text = nullif(_full_text() if join_segments else get("texts", 0), lit(""))
    parse_error = col("damage")
    return (
        _parse_transcripts(files)
        .withColumns(
            {
                "status": when(parse_error.isNotNull(), "corrupt")
                .when(text.isNull(), "empty")
                .otherwise("ok"),
                "transcription": text,
                "reason": coalesce(parse_error, when(text.isNull(), "no_text")),
            }
        )
        .drop("damage", "is_list", "texts")
    )


def extract_valid_transcripts(files: DataFrame) -> DataFrame:
    return (
        extract_transcripts(files)
        .filter(col("status") == "ok")
        .drop("status", "reason")
    )


def extract_full_transcripts(files: DataFrame) -> DataFrame:
    """Return each transcript's `file_name` and concatenated `full_text` (null if the first segment has no text)."""
    return _parse_transcripts(files).select(
        "file_name", when(get("texts", 0) != "", _full_text()).alias("full_text")
    )


def all_segments(files: DataFrame) -> DataFrame:
    """Return the full text of each list-format transcript and the number of words after its first segment."""
    n_words = word_count(_full_text()).cast("bigint")
    return (
        _parse_transcripts(files)
        .filter("is_list")
        .select(
            "file_name",
            array_size("texts").alias("n_segments"),
            _full_text().alias("full_text"),
            n_words.alias("n_words"),
            (n_words - coalesce(word_count(get("texts", 0)), lit(0))).alias(
                "n_words_lost"
            ),
        )
    )


def normalize_transcripts(transcripts: DataFrame) -> DataFrame:
    """Add the `normalized` text and a `changed` flag for rows where it differs from `transcription`."""
    normalized = transcripts.withColumn("normalized", normalize(col("transcription")))
    return normalized.withColumn("changed", col("normalized") != col("transcription"))
