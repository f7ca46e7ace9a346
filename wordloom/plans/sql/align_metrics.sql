-- align_metrics: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH d AS (SELECT r.id AS run_id, e.suite, e.name, r.run FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id),
ev AS (SELECT experiment_run_id AS run_id, name, host, v_timestamp, coalesce(v_double, 0.0) AS v
       FROM experiment_event WHERE name IN ('dstat_memory_usage:used', 'dstat_memory_usage:free') AND experiment_run_id IN (SELECT run_id FROM d)),
t0 AS (SELECT run_id, min(v_timestamp) AS t0 FROM ev WHERE name = 'dstat_memory_usage:used' GROUP BY run_id),
p AS (SELECT x.run_id, x.host, x.v_timestamp AS time,
             ((epoch_us(x.v_timestamp) // 1000) - (epoch_us(t0.t0) // 1000)) / 1000.0::DOUBLE AS elapsed_s, x.v AS a, y.v AS b
      FROM ev x JOIN ev y ON x.run_id = y.run_id AND x.host = y.host AND x.v_timestamp = y.v_timestamp
      JOIN t0 ON t0.run_id = x.run_id
      WHERE x.name = 'dstat_memory_usage:used' AND y.name = 'dstat_memory_usage:free')
SELECT run_id, host, time, elapsed_s, a, b FROM p
