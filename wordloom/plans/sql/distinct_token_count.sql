-- distinct_token_count: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH pieces AS (
  SELECT regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+') AS p
  FROM prose_lines WHERE line IS NOT NULL),
arrs AS (
  SELECT CASE WHEN len(p) = 1 THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS t
  FROM pieces),
toks AS (
  SELECT unnest(generate_series(1, len(t))) AS pos, unnest(t) AS token FROM arrs)
SELECT count(DISTINCT token)::BIGINT AS n FROM toks WHERE token <> ''
