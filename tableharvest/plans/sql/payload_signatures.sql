SELECT DISTINCT response_id,
       CASE WHEN left(hex(content), 8) = 'D0CF11E0' THEN 'xls'
            WHEN left(hex(content), 4) = '504B' THEN 'xlsx'
            ELSE 'unknown' END AS detected_format,
       CASE WHEN content IS NULL THEN NULL
            ELSE trim(regexp_replace(left(hex(content), 16), '(..)', '\1 ', 'g')) END AS signature_hex,
       CAST(octet_length(content) AS BIGINT) AS size
FROM workbook_responses
