"""The cache queries in DuckDB SQL."""


def locate_files_sql(files_table: str) -> str:
    """Build a CTE that resolves each manifest row's `audio_file` and `transcript_file` in `files_table`."""

    def first_match_sql(*suffixes):
        candidates = (f"recording_id || '{suffix}'" for suffix in suffixes)
        return f"CASE {' '.join(f'WHEN {name} IN (SELECT file_name FROM {files_table}) THEN {name}' for name in candidates)} END"

    return f"""located AS (
    SELECT *, {first_match_sql(".wav", "_audio.wav")} AS audio_file,
           {first_match_sql("_trans.json", "_transcription.json")} AS transcript_file
    FROM manifest)"""


LOCATED = locate_files_sql("cache_files")

LOCATE_PAIRS = f"""
WITH {LOCATED}
SELECT row_no, recording_id, audio_file, transcript_file
FROM located WHERE audio_file IS NOT NULL AND transcript_file IS NOT NULL"""

CACHE_AUDIT = f"""
WITH {LOCATED}
SELECT row_no, recording_id, recording_id || '.wav' AS expected_name,
       CASE WHEN audio_file IS NULL THEN 'missing' WHEN audio_file = expected_name THEN 'match'
            ELSE 'variant' END AS status,
       audio_file AS found_name
FROM located"""

CACHE_AUDIT_SUMMARY = f"""
SELECT (SELECT count(*) FROM cache_files) AS n_files,
       (SELECT count(*) FROM cache_files WHERE ends_with(file_name, '.wav')) AS n_wav,
       (SELECT min(file_name) FROM cache_files WHERE ends_with(file_name, '.wav')) AS example_file,
       count(*) FILTER (status = 'match') AS n_match,
       count(*) FILTER (status = 'variant') AS n_variant,
       count(*) FILTER (status = 'missing') AS n_missing
FROM ({CACHE_AUDIT})"""

CACHE_FILE_USAGE = f"""
WITH {LOCATED},
chosen AS (
    SELECT unnest([audio_file, transcript_file]) AS name, audio_file || transcript_file IS NOT NULL AS paired
    FROM located),
claimed AS (
    SELECT recording_id || unnest(['.wav', '_audio.wav', '_trans.json', '_transcription.json']) AS name
    FROM manifest)
SELECT file_name, octet_length(content) AS n_bytes,
       CASE WHEN file_name IN (SELECT name FROM chosen WHERE paired) THEN 'used'
            WHEN file_name IN (SELECT name FROM chosen) THEN 'unpaired'
            WHEN file_name IN (SELECT name FROM claimed) THEN 'shadowed'
            ELSE 'unlisted' END AS status
FROM cache_files"""
