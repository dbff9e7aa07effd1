WITH combined AS (
    SELECT log_file,
           CAST(strptime(regexp_extract(log_file, 'download_log_([0-9]{8}_[0-9]{6})\.csv', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS run_ts,
           row_index, year, table_number, excel_url,
           regexp_replace(file_path, '^downloads/', '') AS file_path, table_title,
           lower(trim(processing_status)) AS processing_status, error_message, download_timestamp,
           download_duration, checksum, file_size, number_of_sheets
    FROM (SELECT DISTINCT ON (log_file, row_index) * FROM run_logs)
)
SELECT * FROM combined
