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
, latest AS (
    SELECT file_path, arg_max(hash, entry_seq) AS hash, arg_max(download_date, entry_seq) AS d
    FROM v GROUP BY file_path
)
SELECT f.file_path, md5(f.content) AS md5, l.hash AS registered_hash, l.d AS last_download,
       f.file_size, f.modification_date,
       EXISTS (SELECT 1 FROM v WHERE v.file_path = f.file_path AND v.hash = md5(f.content)) AS matched_earlier
FROM stored_files f JOIN latest l ON f.file_path = l.file_path
WHERE coalesce(l.hash = md5(f.content), false) = false
