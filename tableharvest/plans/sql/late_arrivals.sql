WITH rows AS (
    SELECT DISTINCT 'page' AS source, response_id, url, fetched_at, recorded_at FROM crawl_responses
    UNION ALL
    SELECT DISTINCT 'workbook' AS source, response_id, url, fetched_at, recorded_at FROM workbook_responses
)
SELECT source, response_id, url, fetched_at, recorded_at,
       (epoch_us(recorded_at) - epoch_us(fetched_at)) / 1000000.0 AS lag_s
FROM rows
WHERE epoch_us(recorded_at) - epoch_us(fetched_at) > 3600000000
