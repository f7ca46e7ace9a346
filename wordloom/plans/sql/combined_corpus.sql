-- combined_corpus: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT 'prose' AS source, line_id, path, line_no, line FROM prose_lines
UNION ALL SELECT 'palindrome', line_id, path, line_no, line FROM palindrome_lines
UNION ALL SELECT 'number', line_id, path, line_no, line FROM number_lines
