-- run_resource_totals: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH d AS (SELECT r.id AS run_id, e.suite, e.name, r.run FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id),
s AS (SELECT DISTINCT experiment_run_id AS run_id, host, name, v_timestamp, v_double FROM experiment_event WHERE v_double IS NOT NULL),
a AS (SELECT run_id, name, v_double * (epoch_us(v_timestamp) - lag(epoch_us(v_timestamp)) OVER (PARTITION BY run_id, host, name ORDER BY v_timestamp)) / 1e6 AS amount FROM s),
g AS (SELECT run_id, sum(amount) FILTER (WHERE name IN ('dstat_total_cpu_usage:usr', 'dstat_total_cpu_usage:sys')) / 100 AS cpu_s,
             sum(amount) FILTER (WHERE name = 'dstat_dsk_total:read') AS read_bytes, sum(amount) FILTER (WHERE name = 'dstat_dsk_total:writ') AS written_bytes,
             sum(amount) FILTER (WHERE name = 'dstat_net_total:send') AS sent_bytes, sum(amount) FILTER (WHERE name = 'dstat_net_total:recv') AS received_bytes
      FROM a GROUP BY run_id)
SELECT d.run_id, d.suite, d.name, d.run, g.cpu_s, g.read_bytes, g.written_bytes, g.sent_bytes, g.received_bytes
FROM d LEFT JOIN g ON g.run_id = d.run_id WHERE d.run_id IN (SELECT experiment_run_id FROM experiment_event)
