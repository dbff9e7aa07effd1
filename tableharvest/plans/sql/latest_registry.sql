WITH t AS (
    SELECT entry_seq, trim(file_path) AS file_path,
           coalesce(regexp_full_match(hash, '[0-9A-Fa-f]{32}'), false) AS good_hash,
           lower(hash) AS h,
           CAST(try_strptime(download_date, '%Y-%m-%d') AS DATE) AS download_date,
           try_strptime(entry_time, '%Y-%m-%d %H:%M:%S') AS entry_ts
    FROM hash_registry
), typed AS (
    SELECT entry_seq, file_path, CASE WHEN good_hash THEN h END AS hash, download_date, entry_ts,
           good_hash AND download_date IS NOT NULL AND entry_ts IS NOT NULL AS valid
    FROM t
), v AS (SELECT * FROM typed WHERE valid)
SELECT file_path, arg_max(entry_seq, entry_seq) AS entry_seq, arg_max(hash, entry_seq) AS hash,
       arg_max(entry_ts, entry_seq) AS entry_ts, count(*) AS entries
FROM v GROUP BY file_path
