-- cpu_minute_rollup: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT experiment_run_id, host, date_trunc('minute', v_timestamp) AS minute,
  avg(v_double) FILTER (WHERE name = 'dstat_total_cpu_usage:usr') AS usr_avg,
  avg(v_double) FILTER (WHERE name = 'dstat_total_cpu_usage:sys') AS sys_avg,
  count(*) FILTER (WHERE name = 'dstat_total_cpu_usage:usr')::BIGINT AS samples
FROM experiment_event WHERE name IN ('dstat_total_cpu_usage:usr', 'dstat_total_cpu_usage:sys')
GROUP BY experiment_run_id, host, date_trunc('minute', v_timestamp)
