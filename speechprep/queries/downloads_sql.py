"""The download queries in DuckDB SQL."""

from speechprep.queries.audio_sql import readable_wavs_sql
from speechprep.queries.manifest_sql import OBJECTS, PARSED, URLS, repaired
from speechprep.queries.samples_sql import samples_sql, transcripts_sql

TASKS = f"""{URLS},
tasks AS (SELECT row_no, kind, file_name, nullif({repaired("raw")}, '') AS url FROM urls WHERE file_name IS NOT NULL)"""

FETCHED = f"""{TASKS}, {OBJECTS},
fetched AS (
    SELECT file_name, row_no, url, n_bytes, sha256, bucket_name, object_path
    FROM tasks JOIN objects USING (url) ANTI JOIN cache_files USING (file_name)
    WHERE NOT contains(file_name, '/')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY file_name))"""

OUTCOMES = f"""{FETCHED},
outcomes AS (
    SELECT tasks.*,
           CASE WHEN tasks.url IS NULL THEN 'no_url'
                WHEN content IS NOT NULL OR fetched.row_no < tasks.row_no THEN 'cached'
                WHEN fetched.row_no = tasks.row_no THEN 'fetched'
                ELSE 'failed' END AS status,
           CASE WHEN status IN ('cached', 'fetched')
                THEN coalesce(octet_length(content), fetched.n_bytes) END AS n_bytes
    FROM tasks LEFT JOIN cache_files USING (file_name) LEFT JOIN fetched USING (file_name))"""

TRANSFER_TASKS = f"WITH {TASKS} SELECT * FROM tasks"

TRANSFER_PENDING = f"""
WITH {TASKS},
wanted AS (
    SELECT file_name, kind, url, min(row_no) AS first_row, count(*) AS n
    FROM tasks ANTI JOIN cache_files USING (file_name) WHERE url IS NOT NULL GROUP BY ALL)
SELECT file_name, kind, sum(n)::BIGINT AS n_tasks, list(url ORDER BY first_row) AS urls FROM wanted GROUP BY ALL"""

DOWNLOAD_CORPUS = f"WITH {OUTCOMES} SELECT * FROM outcomes"

DOWNLOAD_RETRY = f"""
WITH {OUTCOMES}
SELECT failed.row_no, kind, file_name, failed.url,
       CASE WHEN contains(file_name, '/') THEN 'bad_name'
            WHEN NOT regexp_full_match(failed.url, '(?s)gs://[^/]+/.+') THEN 'bad_url'
            WHEN buckets.bucket_name IS NULL THEN 'no_bucket'
            WHEN store.object_path IS NULL THEN 'no_object'
            ELSE 'denied' END AS cause,
       if(cause = 'bad_name', 'no file in the cache folder can have this name',
          failed.url || ': ' || replace(cause, '_', ' ')) AS message,
       fetched.row_no AS recovered_by
FROM (FROM outcomes WHERE status = 'failed') failed LEFT JOIN fetched USING (file_name)
LEFT JOIN bucket_objects store ON failed.url = 'gs://' || store.bucket_name || '/' || store.object_path
LEFT JOIN (SELECT DISTINCT bucket_name FROM bucket_objects) buckets
       ON split_part(failed.url, '/', 3) = buckets.bucket_name"""

TRANSFER_SUMMARY = f"""
WITH {OUTCOMES}
SELECT kinds.kind, count(status) AS n_tasks,
       count(*) FILTER (status = 'no_url') AS n_no_url, count(*) FILTER (status = 'cached') AS n_cached,
       count(*) FILTER (status = 'fetched') AS n_fetched, count(*) FILTER (status = 'failed') AS n_failed,
       n_cached + n_fetched AS n_ready,
       coalesce(sum(n_bytes) FILTER (status = 'fetched'), 0)::BIGINT AS bytes_fetched
FROM (VALUES ('audio'), ('transcript'), ('all')) kinds(kind) LEFT JOIN outcomes ON kinds.kind IN (outcomes.kind, 'all')
GROUP BY kinds.kind"""

OBJECT_FETCH = f"""
WITH {PARSED}, {OBJECTS}
SELECT row_no, kind,
       CASE WHEN parse_error IS NOT NULL THEN 'invalid' WHEN url IS NULL THEN 'failed' ELSE 'fetched' END AS status,
       n_bytes, sha256
FROM parsed LEFT JOIN objects USING (bucket_name, object_path)"""

DOWNLOAD_AND_ASSEMBLE = f"""
WITH {FETCHED},
completed AS (
    SELECT file_name, content FROM cache_files
    UNION ALL
    SELECT file_name, content FROM fetched JOIN bucket_objects USING (bucket_name, object_path))
SELECT *, row_no NOT IN (SELECT row_no FROM ({samples_sql("cache_files")})) AS is_new
FROM ({samples_sql("completed")})"""


def _classify_damage_sql(files_table: str) -> str:
    """Build a query that adds a `damage` column to `files_table`, null for valid files."""
    return f"""
    WITH {transcripts_sql(files_table)}
    SELECT {files_table}.*,
           CASE WHEN kind = 'transcript' THEN nullif(status, 'ok') WHEN n_samples IS NULL THEN 'bad'
                WHEN n_samples = 0 THEN 'empty' WHEN is_cut_off THEN 'cut_off' END AS damage
    FROM {files_table} LEFT JOIN transcripts USING (file_name) LEFT JOIN ({readable_wavs_sql(files_table)}) USING (file_name)"""


CACHE_REPAIR = f"""
WITH {TASKS},
named AS (SELECT DISTINCT file_name, kind, content FROM tasks JOIN cache_files USING (file_name)),
damaged AS (FROM ({_classify_damage_sql("named")}) WHERE damage IS NOT NULL),
offered AS (
    SELECT row_no || ':' || tasks.file_name AS file_name, tasks.file_name AS target, kind, row_no, content
    FROM tasks SEMI JOIN damaged USING (file_name)
    JOIN bucket_objects ON url = 'gs://' || bucket_name || '/' || object_path WHERE content IS NOT NULL GROUP BY ALL),
chosen AS (
    SELECT target, min(row_no) AS source_row, arg_min(content, row_no) AS replacement
    FROM ({_classify_damage_sql("offered")}) WHERE damage IS NULL GROUP BY target)
SELECT file_name, kind, damage, if(source_row IS NULL, 'unrepaired', 'replaced') AS outcome, source_row,
       octet_length(coalesce(replacement, content)) AS n_bytes, sha256(coalesce(replacement, content)) AS sha256
FROM damaged LEFT JOIN chosen ON target = file_name"""
