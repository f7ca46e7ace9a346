-- engine_runtime_comparison: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH t AS (SELECT e.suite, regexp_extract(e.name, '^wc\.(flink|spark)\.top([0-9]{1,9})$', 1) AS engine,
                  regexp_extract(e.name, '^wc\.(flink|spark)\.top([0-9]{1,9})$', 2)::INTEGER AS hosts, r.time
           FROM scaleout_experiment e JOIN scaleout_run r ON e.id = r.experiment_id
           WHERE regexp_full_match(e.name, 'wc\.(flink|spark)\.top[0-9]{1,9}') AND r.time IS NOT NULL),
g AS (SELECT suite, hosts, count(*) FILTER (WHERE engine = 'flink') AS flink_runs, count(*) FILTER (WHERE engine = 'spark') AS spark_runs,
             median(time) FILTER (WHERE engine = 'flink')::DOUBLE AS flink_ms, median(time) FILTER (WHERE engine = 'spark')::DOUBLE AS spark_ms
      FROM t GROUP BY suite, hosts)
SELECT suite, hosts, flink_runs, spark_runs, flink_ms, spark_ms, CASE WHEN flink_ms <> 0 THEN spark_ms / flink_ms END AS spark_to_flink
FROM g WHERE flink_runs > 0 AND spark_runs > 0
