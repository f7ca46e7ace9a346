-- file_keywords: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH pieces AS (
  SELECT path, regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+') AS p
  FROM prose_lines WHERE line IS NOT NULL),
arrs AS (
  SELECT path, CASE WHEN len(p) = 1 THEN p
              WHEN p[len(p)] <> '' THEN p
              WHEN len(p) = 2 AND p[1] = '' THEN []::VARCHAR[]
              ELSE p[1:len(p) - 1] END AS t
  FROM pieces),
toks AS (
  SELECT path, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS token FROM arrs),
counts AS (SELECT path, token AS word, count(*)::BIGINT AS count FROM toks WHERE token <> '' GROUP BY path, token),
files AS (SELECT word, count(*)::BIGINT AS files FROM counts GROUP BY word),
scored AS (
  SELECT path, word, count, files, round(count * ln((SELECT count(DISTINCT path) FROM counts) / files), 6) AS score
  FROM counts JOIN files USING (word))
SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word)::INTEGER AS rank, word, count, files, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
