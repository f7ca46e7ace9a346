-- odd_semordnilap_job: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH pieces AS (
  SELECT regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS p
  FROM number_lines WHERE line IS NOT NULL),
arrs AS (
  SELECT CASE WHEN len(p) = 1 THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS t
  FROM pieces),
toks AS (
  SELECT unnest(generate_series(1, len(t))) AS pos, unnest(t) AS token FROM arrs),
dig AS (SELECT pos, token AS token FROM toks WHERE regexp_full_match(token, '[0-9]+')),
odd AS (SELECT * FROM dig WHERE right(token, 1) IN ('1', '3', '5', '7', '9')),
s AS (SELECT DISTINCT token FROM odd),
hit AS (SELECT token, array_to_string(list_reverse(string_split(token, '')), '') AS reversed FROM s WHERE array_to_string(list_reverse(string_split(token, '')), '') IN (SELECT token FROM s))
SELECT count(*)::BIGINT AS n FROM hit
