WITH combined AS (
    SELECT log_file,
           CAST(strptime(regexp_extract(log_file, 'download_log_([0-9]{8}_[0-9]{6})\.csv', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS run_ts,
           row_index, year, table_number, excel_url,
           regexp_replace(file_path, '^downloads/', '') AS file_path, table_title,
           lower(trim(processing_status)) AS processing_status, error_message, download_timestamp,
           download_duration, checksum, file_size, number_of_sheets
    FROM (SELECT DISTINCT ON (log_file, row_index) * FROM run_logs)
)
, g AS (
    SELECT regexp_replace(error_message, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS error_message,
           count(*) AS rows, count(DISTINCT (year, file_path)) AS distinct_tables,
           count(*) FILTER (WHERE processing_status = 'failed') AS failed_rows
    FROM combined WHERE error_message IS NOT NULL
    GROUP BY 1
)
SELECT error_message, rows, distinct_tables, failed_rows,
       CAST(dense_rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM g
