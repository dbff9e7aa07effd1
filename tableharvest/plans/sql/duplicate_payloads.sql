SELECT md5(content) AS md5, count(*) AS paths, max(octet_length(content)) AS file_size,
       list_sort(list(file_path)) AS file_paths
FROM stored_files
GROUP BY md5(content)
HAVING count(*) >= 2
