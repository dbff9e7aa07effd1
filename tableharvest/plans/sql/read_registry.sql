WITH t AS (
    SELECT entry_seq, trim(file_path) AS file_path,
           coalesce(regexp_full_match(hash, '[0-9A-Fa-f]{32}'), false) AS good_hash,
           lower(hash) AS h,
           CAST(try_strptime(download_date, '%Y-%m-%d') AS DATE) AS download_date,
           try_strptime(entry_time, '%Y-%m-%d %H:%M:%S') AS entry_ts
    FROM hash_registry
), r AS (
    SELECT *, CASE WHEN NOT good_hash THEN 'bad_hash'
                   WHEN download_date IS NULL OR entry_ts IS NULL THEN 'bad_time' END AS reason
    FROM t
)
SELECT entry_seq, file_path, CASE WHEN good_hash THEN h END AS hash, download_date, entry_ts,
       reason IS NULL AS valid, reason
FROM r
