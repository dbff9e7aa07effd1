WITH e AS (
    SELECT *, regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]*)$', 1) AS seg
    FROM workbook_responses
), v AS (
    SELECT *,
           CASE WHEN contains(seg, '.') THEN lower(regexp_extract(seg, '\.([^.]*)$', 1)) END AS ext,
           coalesce(octet_length(content), 0) AS n,
           coalesce(left(hex(content), 8) = 'D0CF11E0', false) AS ole,
           coalesce(left(hex(content), 4) = '504B', false) AS zip
    FROM e
), c AS (
    SELECT request_id, url, response_id, attempt, fetched_at, md5(content) AS md5,
           CASE WHEN status_code = 404 THEN 'not_found'
                WHEN status_code = 200 AND n >= 5000 AND (CASE WHEN ext = 'xlsx' THEN zip ELSE ole OR zip END)
                THEN 'success' ELSE 'retry' END AS kind
    FROM v
), d AS (
    SELECT request_id, kind, md5,
           row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS rn
    FROM c WHERE attempt BETWEEN 1 AND 5 AND kind <> 'retry'
), g AS (
    SELECT request_id, any_value(url) AS url, min(fetched_at) AS first_fetched_at FROM c GROUP BY request_id
), ok AS (
    SELECT g.url, g.request_id, g.first_fetched_at, d.md5,
           lag(d.md5) OVER (PARTITION BY g.url ORDER BY g.first_fetched_at, g.request_id) AS prev,
           row_number() OVER (PARTITION BY g.url ORDER BY g.first_fetched_at DESC, g.request_id DESC) AS last_rn
    FROM g JOIN d USING (request_id)
    WHERE d.rn = 1 AND d.kind = 'success'
)
SELECT url,
       CAST(count(*) AS BIGINT) AS successes,
       CAST(count(DISTINCT md5) AS BIGINT) AS versions,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> md5) AS BIGINT) AS changes,
       min(first_fetched_at) AS first_success,
       max(first_fetched_at) FILTER (WHERE last_rn = 1) AS last_success,
       max(md5) FILTER (WHERE last_rn = 1) AS last_md5
FROM ok
GROUP BY url
