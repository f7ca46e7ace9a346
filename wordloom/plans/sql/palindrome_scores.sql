-- palindrome_scores: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH k AS (SELECT line_id, replace(line, ' ', '') AS key FROM palindrome_lines)
SELECT line_id, (CASE WHEN key IS NULL THEN NULL WHEN key = array_to_string(list_reverse(string_split(key, '')), '') THEN length(key) ELSE 0 END)::INTEGER AS score FROM k
