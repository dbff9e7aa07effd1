SELECT response_id, any_value(request_id) AS request_id, any_value(url) AS url,
       any_value(attempt) AS attempt, any_value(status_code) AS status_code,
       any_value(fetched_at) AS fetched_at, CAST(count(*) - 1 AS INTEGER) AS duplicates_removed
FROM workbook_responses
GROUP BY response_id
