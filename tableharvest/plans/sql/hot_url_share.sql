WITH r AS (SELECT DISTINCT response_id, request_id, url FROM workbook_responses),
u AS (SELECT url, count(*) AS attempts, count(DISTINCT request_id) AS requests FROM r GROUP BY url),
t AS (SELECT count(*) AS total FROM r)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, url) AS INTEGER) AS rank, url, attempts, requests,
       attempts / total AS share
FROM u, t
ORDER BY attempts DESC, url
LIMIT 20
