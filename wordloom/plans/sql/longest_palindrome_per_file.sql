-- longest_palindrome_per_file: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH k AS (SELECT line_id, path, line, replace(line, ' ', '') AS key FROM palindrome_lines WHERE line IS NOT NULL),
pals AS (SELECT line_id, path, line, (length(key))::INTEGER AS length FROM k WHERE key = array_to_string(list_reverse(string_split(key, '')), '')),
m AS (SELECT path, max(length) AS ml FROM pals GROUP BY path)
SELECT p.path, p.line_id, p.line, p.length FROM pals p JOIN m ON p.path = m.path AND p.length = m.ml
