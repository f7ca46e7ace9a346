-- cluster_load_profile: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH known AS (
  SELECT DISTINCT experiment_run_id AS run_id, host, name, v_timestamp, v_double FROM experiment_event
  WHERE experiment_run_id IN (SELECT r.id FROM experiment_run r JOIN experiment e ON e.id = r.experiment_id)),
zero AS (SELECT run_id, min(epoch_us(v_timestamp)) AS zero FROM known GROUP BY run_id),
held AS (
  SELECT run_id, host, name, v_double AS rate, epoch_us(v_timestamp) - zero AS upto,
         lag(epoch_us(v_timestamp) - zero) OVER (PARTITION BY run_id, host, name ORDER BY v_timestamp) AS since
  FROM known JOIN zero USING (run_id)
  WHERE v_double IS NOT NULL AND name IN ('dstat_total_cpu_usage:usr', 'dstat_total_cpu_usage:sys', 'dstat_dsk_total:read',
                                          'dstat_dsk_total:writ', 'dstat_net_total:send', 'dstat_net_total:recv')),
steps AS (
  SELECT *, unnest(generate_series(since // 10000000, (upto - 1) // 10000000)) AS step FROM held WHERE since IS NOT NULL),
parts AS (
  SELECT *, rate * (least(upto, (step + 1) * 10000000) - greatest(since, step * 10000000)) / 1e7 AS amount FROM steps)
SELECT run_id, step * 10 AS elapsed_s, count(DISTINCT host) AS hosts,
       sum(amount) FILTER (WHERE name LIKE 'dstat_total_cpu_usage:%') / 100 AS cpu,
       sum(amount) FILTER (WHERE name = 'dstat_dsk_total:read') AS read,
       sum(amount) FILTER (WHERE name = 'dstat_dsk_total:writ') AS written,
       sum(amount) FILTER (WHERE name = 'dstat_net_total:send') AS sent,
       sum(amount) FILTER (WHERE name = 'dstat_net_total:recv') AS received
FROM parts GROUP BY run_id, step
