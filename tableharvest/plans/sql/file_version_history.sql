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
, w AS (
    SELECT *, lag(hash) OVER (PARTITION BY file_path ORDER BY entry_seq) AS ph,
              lag(entry_ts) OVER (PARTITION BY file_path ORDER BY entry_seq) AS pt,
              lag(entry_seq) OVER (PARTITION BY file_path ORDER BY entry_seq) AS ps
    FROM v
)
SELECT file_path, count(*) AS entries, count(DISTINCT hash) AS versions,
       CAST(count(*) FILTER (WHERE ps IS NOT NULL AND hash <> ph) AS BIGINT) AS changes,
       arg_min(entry_ts, entry_seq) AS first_ts, arg_max(entry_ts, entry_seq) AS last_ts,
       CAST(count(*) FILTER (WHERE ps IS NOT NULL AND entry_ts < pt) AS BIGINT) AS out_of_order
FROM w GROUP BY file_path
