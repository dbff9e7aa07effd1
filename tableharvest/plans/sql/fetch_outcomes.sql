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
), r AS (
    SELECT *,
           CASE WHEN n < 5000 THEN 'too_small'
                WHEN ext = 'xlsx' AND NOT zip THEN 'not_zip'
                WHEN ext = 'xlsx' THEN NULL
                WHEN NOT (ole OR zip) THEN 'bad_signature' END AS reason
    FROM v
), c AS (
    SELECT request_id, url, run_id, response_id, attempt, fetched_at,
           attempt BETWEEN 1 AND 5 AS counted,
           CASE WHEN status_code = 404 THEN 'not_found'
                WHEN status_code = 200 AND reason IS NULL THEN 'success'
                ELSE 'retry' END AS kind,
           CASE WHEN status_code IS NULL THEN error
                WHEN status_code = 200 THEN reason
                ELSE 'HTTP ' || CAST(status_code AS VARCHAR) END AS cause,
           CAST(octet_length(content) AS BIGINT) AS size, md5(content) AS md5
    FROM r
), d AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS rn
    FROM c WHERE counted AND kind <> 'retry'
), l AS (
    SELECT request_id, cause,
           row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) AS rn
    FROM c WHERE counted
), g AS (
    SELECT request_id, any_value(url) AS url, any_value(run_id) AS run_id,
           min(fetched_at) AS first_fetched_at,
           count(DISTINCT response_id) FILTER (WHERE counted) AS n
    FROM c GROUP BY request_id
)
SELECT g.request_id, g.url, g.run_id,
       CASE WHEN d.kind = 'success' THEN 'success' WHEN d.kind = 'not_found' THEN 'not_found'
            ELSE 'failed' END AS outcome,
       CAST(CASE WHEN d.kind IS NOT NULL THEN d.attempt ELSE g.n END AS INTEGER) AS attempts_used,
       CASE WHEN d.kind = 'success' THEN NULL
            WHEN d.kind = 'not_found' THEN 'File not found (404 Not Found)'
            ELSE l.cause END AS reason,
       CASE WHEN d.kind = 'success' THEN d.response_id END AS response_id,
       CASE WHEN d.kind = 'success' THEN d.size END AS size,
       CASE WHEN d.kind = 'success' THEN d.md5 END AS md5,
       g.first_fetched_at
FROM g
LEFT JOIN (SELECT * FROM d WHERE rn = 1) d USING (request_id)
LEFT JOIN (SELECT * FROM l WHERE rn = 1) l USING (request_id)
