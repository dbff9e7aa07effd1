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
, s AS (
    SELECT file_path, entry_seq, hash,
           row_number() OVER (PARTITION BY file_path ORDER BY entry_seq DESC) AS rs,
           row_number() OVER (PARTITION BY file_path ORDER BY entry_ts DESC, entry_seq ASC) AS rt
    FROM v
)
SELECT a.file_path, a.entry_seq AS seq_entry, a.hash AS seq_hash, b.entry_seq AS time_entry,
       b.hash AS time_hash, a.hash = b.hash AS same_hash
FROM (SELECT * FROM s WHERE rs = 1) a JOIN (SELECT * FROM s WHERE rt = 1) b USING (file_path)
WHERE a.entry_seq <> b.entry_seq
