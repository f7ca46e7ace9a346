-- event_dedup: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT DISTINCT experiment_run_id, name, host, v_timestamp, v_double FROM experiment_event
