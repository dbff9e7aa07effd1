WITH combined AS (
    SELECT log_file,
           CAST(strptime(regexp_extract(log_file, 'download_log_([0-9]{8}_[0-9]{6})\.csv', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS run_ts,
           row_index, year, table_number, excel_url,
           regexp_replace(file_path, '^downloads/', '') AS file_path, table_title,
           lower(trim(processing_status)) AS processing_status, error_message, download_timestamp,
           download_duration, checksum, file_size, number_of_sheets
    FROM (SELECT DISTINCT ON (log_file, row_index) * FROM run_logs)
)
, l AS (
    SELECT file_path, checksum, file_size,
           row_number() OVER (PARTITION BY file_path ORDER BY download_timestamp DESC, log_file DESC, row_index DESC) AS rn
    FROM combined WHERE processing_status = 'success' AND checksum IS NOT NULL
)
SELECT f.file_path, l.checksum AS logged_checksum, md5(f.content) AS actual_md5,
       lower(l.checksum) = md5(f.content) AS matches, l.file_size AS logged_size,
       l.file_size = f.file_size AS size_matches
FROM stored_files f JOIN l ON l.file_path = f.file_path AND l.rn = 1
