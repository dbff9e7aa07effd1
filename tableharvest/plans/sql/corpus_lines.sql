WITH chosen AS (
    SELECT path, text FROM repo_texts
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) IN ('r', 'md', 'yml')
      AND contains(regexp_extract(path, '([^/]*)$', 1), '.')
), parts AS (
    SELECT path, string_split_regex(text, '\r?\n') AS lines FROM chosen
), numbered AS (
    SELECT path, generate_subscripts(lines, 1) AS i, unnest(lines) AS line, len(lines) AS n FROM parts
)
SELECT path, CAST(i AS INTEGER) AS line_no, line FROM numbered
WHERE NOT (i = n AND line = '')
