WITH chosen AS (
    SELECT path, text FROM repo_texts
    WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) = 'md'
      AND contains(regexp_extract(path, '([^/]*)$', 1), '.')
), parts AS (
    SELECT path, string_split_regex(text, '\r?\n') AS lines FROM chosen
), numbered AS (
    SELECT path, generate_subscripts(lines, 1) AS i, unnest(lines) AS line, len(lines) AS n FROM parts
), headings AS (
    SELECT path, CAST(i AS INTEGER) AS line_no,
           regexp_replace(line, '^#{1,6}[ \t\n\x0B\f\r]+', '') AS title
    FROM numbered
    WHERE NOT (i = n AND line = '') AND regexp_matches(line, '^#{1,6}[ \t\n\x0B\f\r]+')
), slugs AS (
    SELECT path, line_no,
           trim(regexp_replace(replace(regexp_replace(lower(title), '[^a-z0-9 -]', '', 'g'), ' ', '-'),
                               '-+', '-', 'g'), '-') AS anchor
    FROM headings
)
SELECT path, line_no, anchor FROM slugs WHERE anchor <> ''
