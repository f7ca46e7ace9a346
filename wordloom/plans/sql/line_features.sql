-- line_features: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH k AS (SELECT line_id, replace(line, ' ', '') AS key FROM palindrome_lines)
SELECT line_id, key, length(key)::INTEGER AS length, (key = array_to_string(list_reverse(string_split(key, '')), '')) AS is_palindrome FROM k
