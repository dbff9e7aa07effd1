WITH page_rows AS (
    SELECT 'page' AS source, response_id, url, attempt, status_code, body IS NOT NULL AS has_body, error,
           elapsed_s, fetched_at, recorded_at,
           (response_id, run_id, url, attempt, status_code, body, error, fetched_at, recorded_at, elapsed_s) AS whole
    FROM crawl_responses
), book_rows AS (
    SELECT 'workbook' AS source, response_id, url, attempt, status_code, content IS NOT NULL AS has_body, error,
           elapsed_s, fetched_at, recorded_at,
           (response_id, request_id, run_id, url, attempt, status_code, content, content_type, error,
            fetched_at, recorded_at, elapsed_s) AS whole
    FROM workbook_responses
), checked AS (
    SELECT source, response_id, url, 'attempt_range' AS rule FROM page_rows WHERE attempt < 1
    UNION ALL SELECT source, response_id, url, 'status_range' FROM page_rows WHERE status_code NOT BETWEEN 100 AND 599
    UNION ALL SELECT source, response_id, url, 'transport_body' FROM page_rows WHERE status_code IS NULL AND has_body
    UNION ALL SELECT source, response_id, url, 'missing_error' FROM page_rows WHERE status_code IS NULL AND error IS NULL
    UNION ALL SELECT source, response_id, url, 'negative_elapsed' FROM page_rows WHERE elapsed_s < 0
    UNION ALL SELECT source, response_id, url, 'recorded_before_fetch' FROM page_rows WHERE recorded_at < fetched_at
    UNION ALL SELECT source, response_id, url, 'attempt_range' FROM book_rows WHERE attempt < 1
    UNION ALL SELECT source, response_id, url, 'status_range' FROM book_rows WHERE status_code NOT BETWEEN 100 AND 599
    UNION ALL SELECT source, response_id, url, 'transport_body' FROM book_rows WHERE status_code IS NULL AND has_body
    UNION ALL SELECT source, response_id, url, 'missing_error' FROM book_rows WHERE status_code IS NULL AND error IS NULL
    UNION ALL SELECT source, response_id, url, 'negative_elapsed' FROM book_rows WHERE elapsed_s < 0
    UNION ALL SELECT source, response_id, url, 'recorded_before_fetch' FROM book_rows WHERE recorded_at < fetched_at
), conflicts AS (
    SELECT 'page' AS source, response_id, min(url) AS url, 'conflicting_repeat' AS rule
    FROM page_rows GROUP BY response_id HAVING count(DISTINCT whole) > 1
    UNION ALL
    SELECT 'workbook', response_id, min(url), 'conflicting_repeat'
    FROM book_rows GROUP BY response_id HAVING count(DISTINCT whole) > 1
), urls AS (
    SELECT source, response_id, min(url) AS url FROM page_rows GROUP BY source, response_id
    UNION ALL
    SELECT source, response_id, min(url) FROM book_rows GROUP BY source, response_id
)
SELECT DISTINCT c.source, c.response_id, c.rule, u.url
FROM (SELECT source, response_id, rule FROM checked UNION ALL SELECT source, response_id, rule FROM conflicts) c
JOIN urls u USING (source, response_id)
