"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from speechprep.queries.downloads_sql import FETCHED, TASKS
from speechprep.queries.runs_sql import EVALUATIONS, LATEST_ENTRIES

STREAM_TASKS = f"""
WITH {TASKS}
SELECT file_name, kind, row_no, url FROM tasks
WHERE url IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY file_name)"""

STREAM_DOWNLOAD = (
    f"WITH {FETCHED} SELECT file_name, row_no, url, n_bytes, sha256 FROM fetched"
)

STREAM_CACHE_PROGRESS = """
SELECT date_trunc('hour', make_timestamp(epoch_us(modified_at))) AS hour_start,
       CASE WHEN ends_with(file_name, '.wav') THEN 'audio'
            WHEN ends_with(file_name, '_trans.json') OR ends_with(file_name, '_transcription.json') THEN 'transcript'
            ELSE 'other' END AS kind,
       count(*) AS n_files, count(*) FILTER (octet_length(content) = 0) AS n_empty,
       sum(octet_length(content))::BIGINT AS n_bytes
FROM cache_files GROUP BY ALL"""

STREAM_PAIRS_READY = """
WITH names AS (
    SELECT DISTINCT recording_id, unnest(['.wav', '_audio.wav', '_trans.json', '_transcription.json']) AS suffix
    FROM manifest),
landed AS (
    SELECT recording_id, min(epoch_us(modified_at)) FILTER (ends_with(suffix, '.wav')) AS audio,
           min(epoch_us(modified_at)) FILTER (ends_with(suffix, '.json')) AS transcript
    FROM names JOIN cache_files ON file_name = recording_id || suffix GROUP BY recording_id)
SELECT recording_id, make_timestamp(audio) AS audio_at, make_timestamp(transcript) AS transcript_at,
       make_timestamp(greatest(audio, transcript)) AS ready_at, abs(audio - transcript) / 1e6 AS wait_seconds
FROM landed WHERE audio IS NOT NULL AND transcript IS NOT NULL"""

STREAM_VALIDATION_WER = f"""
WITH {EVALUATIONS}
SELECT * REPLACE (make_timestamp(epoch_us(last_logged_at)) AS last_logged_at) FROM evaluations"""

STREAM_BEST_CHECKPOINT = f"""
WITH {LATEST_ENTRIES}
SELECT run_id, arg_max(step, entry_id) AS current_step,
       first(step ORDER BY wer, step) FILTER (saved AND isfinite(wer)) AS best_step,
       min(wer) FILTER (saved AND isfinite(wer)) AS best_wer
FROM entries GROUP BY run_id"""
