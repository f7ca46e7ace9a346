-- run_resource_summary: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH d AS (SELECT r.id AS run_id, e.suite, e.name, r.run FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id),
ev AS (SELECT experiment_run_id AS run_id, name, host, v_timestamp, coalesce(v_double, 0.0) AS v
       FROM experiment_event WHERE name IN ('dstat_total_cpu_usage:usr', 'dstat_total_cpu_usage:sys') AND experiment_run_id IN (SELECT run_id FROM d)),
t0 AS (SELECT run_id, min(v_timestamp) AS t0 FROM ev WHERE name = 'dstat_total_cpu_usage:usr' GROUP BY run_id),
p AS (SELECT x.run_id, x.host, x.v_timestamp AS time,
             ((epoch_us(x.v_timestamp) // 1000) - (epoch_us(t0.t0) // 1000)) / 1000.0::DOUBLE AS elapsed_s, x.v AS a, y.v AS b
      FROM ev x JOIN ev y ON x.run_id = y.run_id AND x.host = y.host AND x.v_timestamp = y.v_timestamp
      JOIN t0 ON t0.run_id = x.run_id
      WHERE x.name = 'dstat_total_cpu_usage:usr' AND y.name = 'dstat_total_cpu_usage:sys'),
nev AS (SELECT experiment_run_id AS run_id, name, host, v_timestamp, coalesce(v_double, 0.0) AS v
        FROM experiment_event WHERE name IN ('dstat_net_total:send', 'dstat_net_total:recv')),
p2 AS (SELECT x.run_id, x.v AS a, y.v AS b FROM nev x JOIN nev y
       ON x.run_id = y.run_id AND x.host = y.host AND x.v_timestamp = y.v_timestamp
       WHERE x.name = 'dstat_net_total:send' AND y.name = 'dstat_net_total:recv'),
cpu AS (SELECT run_id, avg(a / 100.0::DOUBLE + b / 100.0::DOUBLE) AS cpu_mean FROM p GROUP BY run_id),
net AS (SELECT run_id, max(round(a / 1000.0::DOUBLE)::BIGINT + round(b / 1000.0::DOUBLE)::BIGINT) AS net_peak_kb
        FROM p2 GROUP BY run_id),
base AS (SELECT v.experiment_run_id AS run_id, count(DISTINCT v.host)::BIGINT AS hosts, count(*)::BIGINT AS samples,
                avg(v.v_double) FILTER (WHERE v.name = 'dstat_dsk_total:read') AS read_mean,
                avg(v.v_double) FILTER (WHERE v.name = 'dstat_dsk_total:writ') AS write_mean
         FROM experiment_event v WHERE v.experiment_run_id IN (SELECT run_id FROM d) GROUP BY v.experiment_run_id)
SELECT d.run_id, d.suite, d.name, d.run, r.time, base.hosts, base.samples, cpu.cpu_mean,
       base.read_mean, base.write_mean, net.net_peak_kb
FROM d JOIN experiment_run r ON r.id = d.run_id JOIN base ON base.run_id = d.run_id
LEFT JOIN cpu ON cpu.run_id = d.run_id LEFT JOIN net ON net.run_id = d.run_id
