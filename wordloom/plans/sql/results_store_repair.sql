-- results_store_repair: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH e AS (SELECT id, suite, name, min(id) OVER (PARTITION BY suite, name) AS first FROM experiment),
r AS (SELECT r.id AS run_id, e.first AS experiment_id, e.suite, e.name, r.run, r.time, r.exit_code
      FROM experiment_run r JOIN e ON e.id = r.experiment_id
      QUALIFY r.id = max(r.id) OVER (PARTITION BY e.first, r.run)),
s AS (SELECT experiment_run_id AS run_id, count(*) AS samples
      FROM (SELECT DISTINCT experiment_run_id, host, name, v_timestamp FROM experiment_event) GROUP BY 1)
SELECT r.*, coalesce(s.samples, 0)::BIGINT AS samples FROM r LEFT JOIN s USING (run_id)
