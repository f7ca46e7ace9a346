-- longest_palindromes_no_space: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH k AS (SELECT line_id, path, line, regexp_replace(line, '[^A-Za-z0-9]', '', 'g') AS key FROM palindrome_lines WHERE line IS NOT NULL AND line <> ''),
pals AS (SELECT line_id, path, line, (length(replace(line, ' ', '')))::INTEGER AS length FROM k WHERE key = array_to_string(list_reverse(string_split(key, '')), ''))
SELECT line_id, line, length FROM pals WHERE length = (SELECT max(length) FROM pals)
