"""DuckDB reference queries for the site jobs that do not parse documents. Tests compare job output against them."""

ROUTE_RESPONSES = """
SELECT response_id, url,
       CASE WHEN status IS NULL OR status >= 400 THEN 'failed'
            WHEN content_type ILIKE '%application/vnd.openxmlformats-officedocument.spreadsheetml.sheet%'
                THEN 'workbook'
            WHEN content_type ILIKE '%text/html%' THEN 'page' ELSE 'skip' END AS route,
       CASE WHEN route = 'workbook' THEN coalesce(
           nullif(regexp_extract(content_disposition, 'filename="([^"]+)"', 1), ''),
           'file_' || split_part(url, '/', -1) || '.xlsx') END AS file_name
FROM payloads"""

DOWNLOAD_VERSIONS = """
WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS replaced
    FROM payloads WHERE status < 400 AND content IS NOT NULL),
numbered AS (
    SELECT *, (count_if(replaced) OVER (PARTITION BY url ORDER BY fetched_at, response_id))::int AS version FROM marked)
SELECT url, version, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetch_count,
       min(octet_length(content)) AS size_bytes, min(sha256(content)) AS sha256
FROM numbered GROUP BY url, version"""

RETRIED_FETCHES = """
WITH recorded AS (
    SELECT url, site_root, response_id, status, count(*) OVER (PARTITION BY url) AS turns,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS turn,
           coalesce(status IN (408, 425, 429, 500, 502, 503, 504), true) AS transient
    FROM payloads),
attempts AS (
    FROM recorded JOIN (VALUES (1), (2), (3)) numbers(attempt) ON turn = least(attempt, turns)
    QUALIFY attempt <= coalesce(min(attempt) FILTER (NOT transient) OVER (PARTITION BY url), 3)),
pauses AS (
    SELECT url, attempt + 1 AS attempt,
           0.5 * 2 ** (attempt - 1) * (1 + avg(transient::int) OVER (PARTITION BY site_root, attempt)) AS pause_seconds
    FROM attempts)
SELECT url, attempt,
       CASE WHEN status < 400 THEN 'ok' WHEN status >= 400 THEN 'http_error' ELSE 'no_answer' END AS outcome,
       response_id, status, pause_seconds
FROM attempts LEFT JOIN pauses USING (url, attempt)"""
