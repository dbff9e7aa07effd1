WITH chosen AS (
    SELECT path, text FROM repo_texts
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) = 'md'
      AND contains(regexp_extract(path, '([^/]*)$', 1), '.')
), parts AS (
    SELECT path, string_split_regex(text, '\r?\n') AS lines FROM chosen
), numbered AS (
    SELECT path, generate_subscripts(lines, 1) AS i, unnest(lines) AS line, len(lines) AS n FROM parts
), lines AS (
    SELECT path, CAST(i AS INTEGER) AS line_no, line FROM numbered WHERE NOT (i = n AND line = '')
), matches AS (
    SELECT path, line_no,
           regexp_extract_all(line, '\[([^\]]+)\]\(([^)]+)\)', 1) AS texts,
           regexp_extract_all(line, '\[([^\]]+)\]\(([^)]+)\)', 2) AS targets
    FROM lines
), pairs AS (
    SELECT path, line_no, generate_subscripts(texts, 1) AS k, unnest(texts) AS text, unnest(targets) AS target
    FROM matches
)
SELECT path, line_no, CAST(k AS INTEGER) AS link_pos, text, target FROM pairs
