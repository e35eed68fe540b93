"""The URL queries in DuckDB SQL."""

from speechprep.queries.common_sql import strip_whitespace_sql


def repaired(url: str) -> str:
    return f"replace(replace({strip_whitespace_sql(url)}, 'https://storage.example.com/', 'gs://'), '/hq_data/hi/', '/hq/hi/')"


URLS = """urls AS (
    SELECT row_no, recording_id || '.wav' AS file_name, 'audio' AS kind, rec_url_gcp AS raw FROM manifest
    UNION ALL
    SELECT row_no, recording_id || '_trans.json', 'transcript', transcription_url_gcp FROM manifest)"""

OBJECTS = """objects AS (
    SELECT 'gs://' || bucket_name || '/' || object_path AS url, bucket_name, object_path,
           octet_length(content) AS n_bytes, sha256(content) AS sha256
    FROM bucket_objects WHERE content IS NOT NULL)"""

PARSED = f"""{URLS},
rests AS (
    SELECT *, {strip_whitespace_sql("raw")} AS address,
           CASE WHEN starts_with(address, 'https://storage.example.com/')
                THEN replace(address, 'https://storage.example.com/', '')
                WHEN starts_with(address, 'gs://') THEN address[6:] END AS rest
    FROM urls),
parsed AS (
    SELECT row_no, kind, raw,
           nullif(regexp_extract(rest, '(?s)^([^/]+)/(.+)$', 1), '') AS bucket_name,
           nullif(regexp_extract(rest, '(?s)^([^/]+)/(.+)$', 2), '') AS object_path,
           CASE WHEN raw IS NULL THEN 'null_url' WHEN bucket_name IS NULL THEN 'unparsable' END AS parse_error
    FROM rests)"""

URL_PATCH = f"""
SELECT row_no, {repaired("rec_url_gcp")} AS rec_url, {repaired("transcription_url_gcp")} AS transcription_url
FROM manifest"""

OBJECT_URL_PARSE = f"WITH {PARSED} SELECT * EXCLUDE (raw) FROM parsed"

URL_REPAIR_GAIN = f"""
WITH {PARSED}, {OBJECTS},
tried AS (
    SELECT coalesce(bucket_name, '') AS bucket_name, objects.url IS NOT NULL AS as_typed,
           coalesce({repaired("raw")} IN (SELECT url FROM objects), false) AS after_repair
    FROM parsed LEFT JOIN objects USING (bucket_name, object_path))
SELECT bucket_name, count(*) AS n_urls,
       count(*) FILTER (as_typed AND after_repair) AS n_both,
       count(*) FILTER (NOT as_typed AND after_repair) AS n_rescued,
       count(*) FILTER (as_typed AND NOT after_repair) AS n_broken,
       count(*) FILTER (NOT as_typed AND NOT after_repair) AS n_dead
FROM tried GROUP BY bucket_name"""
