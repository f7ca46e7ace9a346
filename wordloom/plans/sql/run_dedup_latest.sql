-- run_dedup_latest: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT id, experiment_id, run, time, exit_code FROM experiment_run
QUALIFY row_number() OVER (PARTITION BY experiment_id, run ORDER BY id DESC) = 1
