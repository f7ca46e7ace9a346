-- word_associations: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH pieces AS (
  SELECT line_id, regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+') AS p
  FROM prose_lines WHERE line IS NOT NULL),
arrs AS (
  SELECT line_id, CASE WHEN len(p) = 1 THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS t
  FROM pieces),
toks AS (
  SELECT DISTINCT line_id, unnest(t) AS token FROM arrs),
w AS (SELECT * FROM toks WHERE token <> ''),
n AS (SELECT count(DISTINCT line_id) AS n FROM w),
f AS (SELECT token, count(*) AS c FROM w GROUP BY token HAVING 1000 * count(*) >= (SELECT n FROM n)),
x AS (SELECT w.line_id, f.token, f.c FROM w JOIN f ON f.token = w.token)
SELECT a.token AS word_a, b.token AS word_b, count(*)::BIGINT AS lines,
       count(*) * (SELECT n FROM n)::DOUBLE / (a.c::DOUBLE * b.c) AS lift
FROM x a JOIN x b ON a.line_id = b.line_id AND a.token < b.token
GROUP BY a.token, b.token, a.c, b.c HAVING 1000 * count(*) >= (SELECT n FROM n)
