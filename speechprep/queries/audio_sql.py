"""DuckDB SQL that parses WAV headers from hex-encoded file contents."""


def _unsigned_int_sql(offset: str, n_bytes: int) -> str:
    """Build SQL that reads a little-endian unsigned integer at a byte offset in the `digits` hex column."""
    hex_bytes = (
        f"substr(digits, 2 * ({offset} + {byte_index}) + 1, 2)"
        for byte_index in reversed(range(n_bytes))
    )
    return f"try_cast('0x' || {' || '.join(hex_bytes)} AS BIGINT)"


def _is_tag_sql(offset: str, tag: str) -> str:
    return f"substr(digits, 2 * {offset} + 1, 8) = hex('{tag}')"


def readable_wavs_sql(files_table: str) -> str:
    """Build a query for the `file_name`, `sampling_rate`, `n_samples` and `is_cut_off` of each readable WAV file."""
    return f"""
    WITH RECURSIVE
    wavs AS (
        SELECT file_name, hex(content) AS digits, octet_length(content) AS size
        FROM {files_table} WHERE ends_with(file_name, '.wav') AND {_is_tag_sql("0", "RIFF")} AND {_is_tag_sql("8", "WAVE")}),
    chunks AS (
        SELECT file_name, 12::BIGINT AS start, NULL::BIGINT AS format FROM wavs
        UNION ALL
        SELECT file_name, start + 8 + ({_unsigned_int_sql("start + 4", 4)} + 1) // 2 * 2,
               CASE WHEN {_is_tag_sql("start", "fmt ")} THEN start + 8 ELSE format END
        FROM chunks JOIN wavs USING (file_name) WHERE start + 8 <= size AND NOT {_is_tag_sql("start", "data")}),
    headers AS (
        SELECT file_name, {_unsigned_int_sql("format", 2)} AS encoding, {_unsigned_int_sql("format + 2", 2)} AS channels,
               {_unsigned_int_sql("format + 4", 4)} AS sampling_rate, {_unsigned_int_sql("format + 14", 2)} AS bits,
               least({_unsigned_int_sql("start + 4", 4)}, size - start - 8) // nullif(channels * bits // 8, 0) AS n_samples,
               {_unsigned_int_sql("start + 4", 4)} > size - start - 8 AS is_cut_off
        FROM chunks JOIN wavs USING (file_name) WHERE start + 8 <= size AND {_is_tag_sql("start", "data")})
    SELECT file_name, sampling_rate::INT AS sampling_rate, n_samples, is_cut_off
    FROM headers
    WHERE sampling_rate > 0 AND channels > 0
      AND (encoding = 1 AND bits IN (8, 16, 24, 32) OR encoding = 3 AND bits = 32)"""


VALID_AUDIO_FILES = f"""sound_files AS (
    SELECT file_name, sampling_rate, n_samples / sampling_rate AS seconds
    FROM ({readable_wavs_sql("cache_files")}) WHERE n_samples > 0)"""

WINDOW_TRUNCATION = f"""
WITH {VALID_AUDIO_FILES}
SELECT sampling_rate, count(*) AS n_files, count(*) FILTER (seconds > 30) AS n_cut,
       sum(least(seconds, 30)) AS kept_seconds, sum(greatest(seconds - 30, 0)) AS lost_seconds,
       sum(greatest(30 - seconds, 0)) AS padded_seconds
FROM sound_files GROUP BY sampling_rate"""
