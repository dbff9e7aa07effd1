WITH r AS (
    SELECT DISTINCT response_id, url, content FROM workbook_responses WHERE status_code = 200
), e AS (
    SELECT *, regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]*)$', 1) AS seg FROM r
), v AS (
    SELECT response_id, url,
           CASE WHEN contains(seg, '.') THEN lower(regexp_extract(seg, '\.([^.]*)$', 1)) END AS ext,
           coalesce(octet_length(content), 0) AS size,
           coalesce(left(hex(content), 8) = 'D0CF11E0', false) AS ole,
           coalesce(left(hex(content), 4) = '504B', false) AS zip
    FROM e
)
SELECT response_id, url, ext,
       reason IS NULL AS is_valid, reason
FROM (
    SELECT response_id, url, ext,
           CASE WHEN size < 5000 THEN 'too_small'
                WHEN ext = 'xlsx' AND NOT zip THEN 'not_zip'
                WHEN ext = 'xlsx' THEN NULL
                WHEN NOT (ole OR zip) THEN 'bad_signature' END AS reason
    FROM v
)
