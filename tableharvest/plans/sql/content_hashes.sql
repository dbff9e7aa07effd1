SELECT file_path, CAST(octet_length(content) AS BIGINT) AS size, md5(content) AS md5,
       sha256(content) AS sha256
FROM stored_files
