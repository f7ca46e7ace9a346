-- longest_lines: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH l AS (SELECT line_id, length(line)::INTEGER AS length FROM prose_lines WHERE line IS NOT NULL)
SELECT line_id, length FROM l WHERE length = (SELECT max(length) FROM l)
