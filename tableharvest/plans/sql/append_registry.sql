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
), new_entries AS (
    SELECT f.file_path, md5(f.content) AS hash
    FROM stored_files f
    WHERE f.file_path NOT IN (SELECT file_path FROM typed WHERE valid)
)
SELECT entry_seq, file_path, hash, download_date, entry_ts FROM typed
UNION ALL
SELECT (SELECT coalesce(max(entry_seq), 0) FROM hash_registry)
           + row_number() OVER (ORDER BY file_path, hash) AS entry_seq,
       file_path, hash, DATE '2025-01-01' AS download_date, TIMESTAMP '2025-01-01 00:00:00' AS entry_ts
FROM new_entries
WHERE hash IS NOT NULL
