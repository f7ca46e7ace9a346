-- distinct_lines: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT line, count(*)::BIGINT AS occurrences FROM palindrome_lines
WHERE line IS NOT NULL GROUP BY line
