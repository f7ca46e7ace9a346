-- event_quality_quarantine: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_run_id, name, host, v_timestamp, v_double) AS k
  FROM experiment_event)
SELECT experiment_run_id, name, host, v_timestamp, v_double,
  CASE WHEN experiment_run_id NOT IN (SELECT id FROM experiment_run) THEN 'unknown_run'
       WHEN v_double IS NULL THEN 'null_value'
       WHEN k > 1 THEN 'repeat' ELSE 'ok' END AS status
FROM n
