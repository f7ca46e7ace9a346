-- join_runs_events: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH d AS (SELECT r.id AS run_id, e.suite, e.name, r.run FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id)
SELECT d.run_id, d.suite, d.name, d.run, v.host, v.name AS metric, v.v_timestamp, v.v_double
FROM experiment_event v JOIN d ON d.run_id = v.experiment_run_id
