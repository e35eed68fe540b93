"""Brute-force DuckDB implementations of the queries expressible in SQL, run on views named after the input tables."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), divided AS (
    SELECT *, replace(host || path, '\', '/') AS address,
        regexp_replace(split_part(address, '/', 1), '(?s)^.*@|:\d*$', '', 'g') AS domain_name,
        string_split(url_decode(regexp_extract(address, '(?s)/(.*)', 1)), '/') AS segments
    FROM parsed
), resolved AS (
    SELECT page_id, host, path, lower('.' || trim(url_decode(domain_name), '.') || list_reduce(segments,
        lambda so_far, segment: CASE WHEN segment = '..' THEN regexp_replace(so_far, '/[^/]*$', '')
            WHEN segment IN ('', '.') THEN so_far ELSE so_far || '/' || segment END,
        '') || if(segments[-1] IN ('', '.', '..'), '/', '')) AS canonical
    FROM divided
), policy(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), low_value(place, pattern, expression) AS (
    VALUES (1, '*.ads[.-]**', '^[^/]*\.ads[.-]'), (2, '*.adserver*.**', '^[^/]*\.adserver[^/]*\.'),
        (3, '*[.-]spam[.-]**', '^[^/]*[.-]spam[.-]'), (4, '*casino**', '^[^/]*casino'),
        (5, '*[.-]porn**', '^[^/]*[.-]porn'), (6, '*.xxx[./-]**', '^[^/]*\.xxx[./-]'),
        (7, '*/wp-admin/**', '^[^/]*/wp-admin/'), (8, '**/wp-login.php', '/wp-login\.php$'),
        (9, '*/**.exe', '(?s)/.*\.exe$'), (10, '*/**.zip', '(?s)/.*\.zip$')
), matched AS (
    SELECT *,
        (SELECT max((len(domain || prefix), domain || prefix, verdict)) FROM policy
            WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS site,
        (SELECT arg_min(pattern, place) FROM low_value WHERE regexp_matches(canonical, expression)) AS pattern
    FROM resolved
)
SELECT page_id, host, path, site[2] AS rule, coalesce(site[3], if(pattern IS NULL, 'allow', 'block')) AS verdict,
    coalesce('*.' || site[2] || '**', pattern) AS "glob"
FROM matched
"""

SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (doc_id = coalesce(keeper, doc_id)), ''))
        AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""

SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * n_shared >= 90 * (p.n_shingles + q.n_shingles - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
