"""Transcript and sample queries in DuckDB SQL.

DuckDB accepts `NaN` and trailing commas as valid JSON, so files containing them are covered by Python tests instead.
"""

from speechprep.queries.audio_sql import VALID_AUDIO_FILES
from speechprep.queries.cache_sql import LOCATED, locate_files_sql
from speechprep.queries.common_sql import normalized, words


def transcripts_sql(files_table: str) -> str:
    """Build the CTEs `documents` (parsed JSON), `segments` (text per segment) and `transcripts` (first segment)."""

    def truthy_value_sql(key):
        last_value = f"list_where(json_extract(segment, '$.*'), [name = '{key}' FOR name IN json_keys(segment)])[-1]"
        return f"""CASE WHEN {last_value}::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}')
                         AND try_cast({last_value}::VARCHAR AS DOUBLE) IS DISTINCT FROM 0 THEN {last_value} END"""

    return f"""documents AS (
    SELECT file_name, octet_length(content) AS n_bytes, try(decode(content)) AS decoded,
           CASE WHEN json_valid(decoded) THEN decoded::JSON END AS document
    FROM {files_table} WHERE ends_with(file_name, '_trans.json') OR ends_with(file_name, '_transcription.json')),
elements AS (
    SELECT file_name, unnest(parts) AS segment, generate_subscripts(parts, 1) AS place
    FROM (SELECT file_name, CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                                                     WHEN 'OBJECT' THEN [document] END AS parts
          FROM documents)),
segments AS (
    SELECT file_name, place,
           CASE WHEN json_type(segment) = 'OBJECT' THEN coalesce({truthy_value_sql("transcription")}, {truthy_value_sql("text")})
                ELSE segment END AS taken,
           CASE WHEN json_type(taken) NOT IN ('OBJECT', 'ARRAY') THEN nullif(taken ->> '$', '') END AS text
    FROM elements),
transcripts AS (
    SELECT file_name, text AS transcription,
           CASE WHEN document IS NULL THEN 'corrupt' WHEN text IS NULL THEN 'empty' ELSE 'ok' END AS status,
           CASE WHEN n_bytes = 0 THEN 'empty_file' WHEN decoded IS NULL THEN 'not_utf8'
                WHEN document IS NULL THEN 'bad_json' ELSE 'no_text' END AS reason
    FROM documents LEFT JOIN (SELECT * FROM segments WHERE place = 1) USING (file_name))"""


def samples_sql(files_table: str) -> str:
    return f"""
WITH {locate_files_sql(files_table)}, {transcripts_sql(files_table)}
SELECT row_no, recording_id, audio_file, transcription, CASE WHEN NOT isnan(duration) THEN duration END AS duration
FROM located JOIN transcripts ON file_name = transcript_file
WHERE audio_file IS NOT NULL AND status = 'ok'"""


TRANSCRIPTS = transcripts_sql("cache_files")

TRANSCRIPT_EXTRACT = (
    f"WITH {TRANSCRIPTS} SELECT file_name, status, transcription FROM transcripts"
)

TRANSCRIPT_ALL_SEGMENTS = f"""
WITH {TRANSCRIPTS}
SELECT file_name, count(place)::INT AS n_segments, coalesce(string_agg(text, ' ' ORDER BY place), '') AS full_text,
       coalesce(sum(len({words("text")})), 0)::BIGINT AS n_words,
       coalesce(sum(len({words("text")})) FILTER (place > 1), 0)::BIGINT AS n_words_lost
FROM documents LEFT JOIN segments USING (file_name) WHERE json_type(document) = 'ARRAY' GROUP BY file_name"""

TEXT_NORMALIZE = f"""
WITH {TRANSCRIPTS}
SELECT file_name, {normalized("transcription")} AS normalized, normalized <> transcription AS changed
FROM transcripts WHERE status = 'ok'"""

TRANSCRIPT_REJECTS = f"""
WITH {LOCATED}, {TRANSCRIPTS}
SELECT row_no, recording_id, transcript_file, reason
FROM located JOIN transcripts ON file_name = transcript_file WHERE audio_file IS NOT NULL AND status <> 'ok'"""

TRAINING_MANIFEST = samples_sql("cache_files")

VALID_SAMPLES = (
    f"SELECT * FROM ({TRAINING_MANIFEST}) WHERE duration IS NULL OR duration >= 1"
)

CORPUS_HOURS = f"""
SELECT speaker_id, count(*) AS n_samples, count(DISTINCT recording_id) AS n_recordings,
       count(*) FILTER (isfinite(duration) IS NOT TRUE) AS n_no_duration,
       coalesce(sum(duration) FILTER (isfinite(duration)), 0) / 3600 AS listed_hours,
       sum(len({words("transcription")}))::BIGINT AS n_words
FROM ({VALID_SAMPLES}) JOIN (SELECT row_no, speaker_id FROM manifest) USING (row_no) GROUP BY speaker_id"""

STAGED_SAMPLES = f"""{LOCATED}, {TRANSCRIPTS}, {VALID_AUDIO_FILES},
staged AS (
    SELECT duration,
           CASE WHEN recording_id IS NULL THEN 1 WHEN audio_file IS NULL THEN 2 WHEN transcript_file IS NULL THEN 3
                WHEN status = 'corrupt' THEN 4 WHEN status = 'empty' THEN 5 WHEN duration < 1 THEN 6
                WHEN audio_file NOT IN (SELECT file_name FROM sound_files) THEN 7 ELSE 8 END AS stage
    FROM located LEFT JOIN transcripts ON file_name = transcript_file)"""

SAMPLE_FUNNEL = f"""
WITH {STAGED_SAMPLES}
SELECT stage, outcome, count(staged.stage) AS n_rows,
       coalesce(sum(duration) FILTER (isfinite(duration) AND duration > 0), 0) / 3600 AS listed_hours
FROM (VALUES (1, 'no_id'), (2, 'no_audio'), (3, 'no_transcript'), (4, 'corrupt_transcript'),
             (5, 'empty_transcript'), (6, 'too_short'), (7, 'bad_audio'), (8, 'kept')) stages(stage, outcome)
LEFT JOIN staged USING (stage) GROUP BY stage, outcome"""

SPLIT_COUNTS = f"""
WITH {STAGED_SAMPLES}
SELECT count(*) AS n_manifest, count(*) FILTER (stage >= 6) AS n_loaded, count(*) FILTER (stage = 8) AS n_valid,
       n_valid - (n_valid + 9) // 10 AS n_train, n_valid - n_train AS n_validation,
       (n_train + 3) // 4 AS n_train_batches
FROM staged"""

DURATION_AUDIT = f"""
WITH {LOCATED}, {VALID_AUDIO_FILES}
SELECT row_no, CASE WHEN isfinite(duration) THEN duration END AS listed_seconds, seconds AS real_seconds,
       listed_seconds - seconds AS gap_seconds,
       CASE WHEN duration < 1 AND seconds >= 1 THEN 'wrongly_dropped'
            WHEN (duration < 1) IS NOT TRUE AND seconds < 1 THEN 'wrongly_kept' ELSE 'right' END AS verdict
FROM located JOIN sound_files ON file_name = audio_file WHERE transcript_file IS NOT NULL"""
