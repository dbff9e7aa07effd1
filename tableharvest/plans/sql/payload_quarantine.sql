WITH r AS (
    SELECT DISTINCT response_id, request_id, url, attempt, fetched_at, content
    FROM workbook_responses WHERE status_code = 200
), e AS (
    SELECT *, regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]*)$', 1) AS seg FROM r
), v AS (
    SELECT *,
           CASE WHEN contains(seg, '.') THEN lower(regexp_extract(seg, '\.([^.]*)$', 1)) END AS ext,
           coalesce(octet_length(content), 0) AS n,
           coalesce(left(hex(content), 8) = 'D0CF11E0', false) AS ole,
           coalesce(left(hex(content), 4) = '504B', false) AS zip
    FROM e
), c AS (
    SELECT *,
           CASE WHEN n < 5000 THEN 'too_small'
                WHEN ext = 'xlsx' AND NOT zip THEN 'not_zip'
                WHEN ext = 'xlsx' THEN NULL
                WHEN NOT (ole OR zip) THEN 'bad_signature' END AS reason
    FROM v
)
SELECT response_id, request_id, url, attempt, fetched_at, CAST(n AS BIGINT) AS size,
       CASE WHEN ole THEN 'xls' WHEN zip THEN 'xlsx' ELSE 'unknown' END AS detected_format,
       reason, CASE WHEN content IS NOT NULL THEN sha256(content) END AS sha256
FROM c WHERE reason IS NOT NULL
