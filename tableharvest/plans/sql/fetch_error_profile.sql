WITH rows AS (
    SELECT DISTINCT 'page' AS source, response_id, url, status_code, elapsed_s FROM crawl_responses
    UNION ALL
    SELECT DISTINCT 'workbook' AS source, response_id, url, status_code, elapsed_s FROM workbook_responses
), h AS (
    SELECT *, nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host,
           CASE WHEN status_code IS NULL THEN 'transport_error'
                ELSE CAST(floor(status_code / 100) AS INTEGER) || 'xx' END AS status_class
    FROM rows
)
SELECT source, host, status_class, count(*) AS attempts, count(DISTINCT url) AS urls,
       avg(elapsed_s) AS mean_elapsed
FROM h GROUP BY source, host, status_class
