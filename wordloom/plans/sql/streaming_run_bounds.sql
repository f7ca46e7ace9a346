-- streaming_run_bounds: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT experiment_run_id, min(v_timestamp) AS t_min, max(v_timestamp) AS t_max
FROM experiment_event WHERE name = 'dstat_total_cpu_usage:usr' GROUP BY experiment_run_id
