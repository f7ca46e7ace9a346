-- longest_line_arg_max: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH k AS (SELECT line_id, path, line, replace(line, ' ', '') AS key FROM palindrome_lines WHERE line IS NOT NULL),
pals AS (SELECT line_id, path, line, (length(key))::INTEGER AS length FROM k WHERE key = array_to_string(list_reverse(string_split(key, '')), ''))
SELECT line_id, line, length FROM pals ORDER BY length DESC, line_id ASC LIMIT 1
