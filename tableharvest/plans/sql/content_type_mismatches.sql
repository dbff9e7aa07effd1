WITH rows AS (
    SELECT DISTINCT ON (response_id)
           response_id,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '') AS host,
           lower(trim(split_part(content_type, ';', 1))) AS content_type,
           CASE WHEN content[1:4] = unhex('D0CF11E0') THEN 'xls'
                WHEN content[1:2] = unhex('504B') THEN 'xlsx'
                ELSE 'unknown' END AS detected_format
    FROM workbook_responses
    WHERE status_code = 200
)
SELECT host, content_type, detected_format, count(*) AS responses,
       CASE content_type
            WHEN 'application/vnd.ms-excel' THEN detected_format = 'xls'
            WHEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet' THEN detected_format = 'xlsx'
            WHEN 'text/html' THEN detected_format = 'unknown'
       END AS consistent
FROM rows
GROUP BY host, content_type, detected_format
