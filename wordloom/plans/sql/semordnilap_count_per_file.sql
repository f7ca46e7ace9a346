-- semordnilap_count_per_file: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH pieces AS (
  SELECT path, regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS p
  FROM number_lines WHERE line IS NOT NULL),
arrs AS (
  SELECT path, CASE WHEN len(p) = 1 THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS t
  FROM pieces),
toks AS (
  SELECT path, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS token FROM arrs),
dig AS (SELECT path, pos, token AS token FROM toks WHERE regexp_full_match(token, '[0-9]+')),
odd AS (SELECT * FROM dig WHERE right(token, 1) IN ('1', '3', '5', '7', '9')),
s AS (SELECT DISTINCT path, token FROM odd),
hit AS (SELECT a.path, a.token FROM s a JOIN s b ON a.path = b.path AND b.token = array_to_string(list_reverse(string_split(a.token, '')), '')),
n AS (SELECT path, count(*) AS n FROM hit GROUP BY path)
SELECT p.path, coalesce(n.n, 0)::BIGINT AS n FROM (SELECT DISTINCT path FROM number_lines) p
LEFT JOIN n ON n.path = p.path
