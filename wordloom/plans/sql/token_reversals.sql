-- token_reversals: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH pieces AS (
  SELECT line_id, regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS p
  FROM number_lines WHERE line IS NOT NULL),
arrs AS (
  SELECT line_id, CASE WHEN len(p) = 1 THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS t
  FROM pieces),
toks AS (
  SELECT line_id, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS token FROM arrs),
dig AS (SELECT line_id, pos, token FROM toks WHERE regexp_full_match(token, '[0-9]+'))
SELECT line_id, pos::INTEGER AS pos, false AS is_reversal, token AS value FROM dig
UNION ALL SELECT line_id, pos::INTEGER, true, array_to_string(list_reverse(string_split(token, '')), '') FROM dig
