WITH combined AS (
    SELECT log_file,
           CAST(strptime(regexp_extract(log_file, 'download_log_([0-9]{8}_[0-9]{6})\.csv', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS run_ts,
           row_index, year, table_number, excel_url,
           regexp_replace(file_path, '^downloads/', '') AS file_path, table_title,
           lower(trim(processing_status)) AS processing_status, error_message, download_timestamp,
           download_duration, checksum, file_size, number_of_sheets
    FROM (SELECT DISTINCT ON (log_file, row_index) * FROM run_logs)
)
, runs AS (
    SELECT year, file_path, log_file, arg_max(run_ts, row_index) AS run_ts,
           arg_max(processing_status, row_index) AS processing_status
    FROM combined GROUP BY year, file_path, log_file
), m AS (
    SELECT *, row_number() OVER (PARTITION BY year, file_path ORDER BY run_ts, log_file)
             - row_number() OVER (PARTITION BY year, file_path, processing_status ORDER BY run_ts, log_file) AS g
    FROM runs
), s AS (
    SELECT year, file_path, g, count(*) AS len, min(run_ts) AS start, max(run_ts) AS "end"
    FROM m WHERE processing_status = 'failed' GROUP BY year, file_path, g
), b AS (
    SELECT *, row_number() OVER (PARTITION BY year, file_path ORDER BY len DESC, start) AS rn FROM s
), last AS (
    SELECT year, file_path, arg_max(processing_status, (run_ts, log_file)) AS st FROM runs GROUP BY year, file_path
)
SELECT b.year, b.file_path, CAST(b.len AS INTEGER) AS longest_streak, b.start AS streak_start,
       b."end" AS streak_end, last.st = 'failed' AS currently_failing
FROM b JOIN last USING (year, file_path) WHERE b.rn = 1
