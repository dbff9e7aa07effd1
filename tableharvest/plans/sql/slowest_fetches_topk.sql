WITH r AS (
    SELECT DISTINCT response_id, url, elapsed_s, status_code,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host
    FROM workbook_responses
), k AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY elapsed_s DESC NULLS LAST, response_id) AS rank
    FROM r
)
SELECT host, CAST(rank AS INTEGER) AS rank, response_id, url, elapsed_s, status_code FROM k WHERE rank <= 10
